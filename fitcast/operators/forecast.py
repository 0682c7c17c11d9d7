"""Monthly demand forecasting for many series at once.

Checks, resampling, seasonal naive forecasts, backtest folds and sMAPE
scores are native Spark expressions over a month index
``m = 12 * year + month - 1``. Only the exponential smoothing and ARIMA fits
run in Python: one ``applyInPandas`` group per series (a series has at most
one row per month, so a group is bounded by the history length), fitting the
full history and every backtest origin in one pass.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.predicates import smape_term
from ..session import ship_package
from . import models as md

HORIZON = 12
SEASON = 12
BACKTEST_LENGTH = 12
STRIDE = 3
MIN_TRAIN = 2 * HORIZON
MODEL_NAMES = ("seasonal_naive", "ets", "arima")


def month_index(col: str | F.Column) -> F.Column:
    """Months since year 0: ``12 * year + month - 1``."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def month_end(idx: F.Column) -> F.Column:
    """Last day (a date) of the month with index ``idx``."""
    return F.last_day(F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"),
                                  F.lit(1)))


def check_series(history: DataFrame, horizon: int = HORIZON, ratio: int = 2) -> DataFrame:
    """One row per series: validity, the first failing reason, rows and date range.

    Reasons in order: null value, non-finite value, negative value, two rows
    in one month, a date not at midnight of a month's last day, and a span
    shorter than ``ratio * horizon`` months.
    """
    y, ds = F.col("y_demand"), F.col("ds")
    finite = ~(F.isnan(y) | (y == float("inf")) | (y == float("-inf")))
    per_month = (history.groupBy("series_id", month_index("ds").alias("_m"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    dup = (per_month.groupBy("series_id")
           .agg(F.max(F.col("_n") > 1).alias("_dup")))
    month_end_ts = F.last_day(ds).cast("timestamp_ntz")
    stats = history.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(y.isNull()).alias("_null"),
        F.count_if(y.isNotNull() & ~finite).alias("_nonfinite"),
        F.count_if(y.isNotNull() & finite & (y < 0)).alias("_neg"),
        F.count_if(ds != month_end_ts).alias("_not_end"),
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))
    span = month_index("last_ds") - month_index("first_ds") + 1
    reason = (F.when(F.col("_null") > 0, "null_value")
              .when(F.col("_nonfinite") > 0, "non_finite")
              .when(F.col("_neg") > 0, "negative")
              .when(F.col("_dup"), "duplicate_month")
              .when(F.col("_not_end") > 0, "not_month_end")
              .when(span < ratio * horizon, "too_short"))
    return (stats.join(dup, "series_id", "left")
            .select("series_id", reason.isNull().alias("is_valid"), reason.alias("reason"),
                    "n_rows", "first_ds", "last_ds"))


def resample_indexed(history: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Gap-free grid of valid series: ``(series_id, m, y)`` with missing months as 0.0."""
    checks = checks if checks is not None else check_series(history)
    valid = checks.where(F.col("is_valid")).select(
        "series_id", month_index("first_ds").alias("_lo"), month_index("last_ds").alias("_hi"))
    grid = valid.select("series_id", F.explode(F.sequence("_lo", "_hi")).alias("m"))
    obs = (history.join(valid.select("series_id"), "series_id", "left_semi")
           .select("series_id", month_index("ds").alias("m"), "y_demand"))
    return (grid.join(obs, ["series_id", "m"], "left")
            .select("series_id", "m", F.coalesce("y_demand", F.lit(0.0)).alias("y")))


def resample_monthly(history: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Gap-free monthly history of valid series, ``ds`` at midnight of each month end."""
    return resample_indexed(history, checks).select(
        "series_id", month_end(F.col("m")).cast("timestamp").alias("ds"),
        F.col("y").alias("y_demand"))


def forecast_seasonal_naive(grid: DataFrame, horizon: int = HORIZON,
                            season: int = SEASON) -> DataFrame:
    """``yhat(T + h) = y(T + h - season * ceil(h / season))`` for h = 1..horizon.

    Each of the last ``season`` months is shifted forward by whole seasons, so
    no join is needed.
    """
    last = Window.partitionBy("series_id")
    g = grid.withColumn("_T", F.max("m").over(last)).where(F.col("m") > F.col("_T") - season)
    steps = F.sequence(F.lit(1), F.lit((horizon + season - 1) // season))
    g = (g.select("series_id", "y", "_T", "m", F.explode(steps).alias("_k"))
         .withColumn("_t", F.col("m") + F.col("_k") * season))
    return (g.where(F.col("_t") <= F.col("_T") + horizon)
            .select("series_id", F.lit("seasonal_naive").alias("model"),
                    month_end(F.col("_t")).alias("ds"), F.col("y").alias("yhat"),
                    F.lit("ok").alias("status")))


def fold_lengths(backtest_length: int, stride: int, shortest: int = 1) -> list[int]:
    """Months after the origin of each backtest fold, from the longest fold down to ``shortest``."""
    return [k for k in range(backtest_length, 0, -stride) if k >= shortest]


def fold_origins(grid: DataFrame, backtest_length: int = BACKTEST_LENGTH, stride: int = STRIDE,
                 min_train: int = MIN_TRAIN, shortest: int = 1) -> DataFrame:
    """Backtest origins per series: ``T - backtest_length, ..., T - stride`` that
    leave at least ``min_train`` months up to the origin and ``shortest`` after it."""
    bounds = grid.groupBy("series_id").agg(F.min("m").alias("_lo"), F.max("m").alias("_T"))
    offsets = F.array(*map(F.lit, fold_lengths(backtest_length, stride, shortest))).cast("array<int>")
    o = (bounds.select("series_id", "_lo", "_T",
                       F.explode(offsets).alias("_k"))
         .withColumn("origin_m", F.col("_T") - F.col("_k")))
    return o.where(F.col("origin_m") - F.col("_lo") + 1 >= min_train).select(
        "series_id", "origin_m", "_T")


def backtest_seasonal_naive(grid: DataFrame, horizon: int = HORIZON, season: int = SEASON,
                            backtest_length: int = BACKTEST_LENGTH, stride: int = STRIDE,
                            min_train: int = MIN_TRAIN, shortest: int = 1) -> DataFrame:
    """Seasonal naive predictions of every fold: ``(series_id, model, origin_m, m, y, yhat)``.

    Within a fold the prediction for a month is the value of the same month in
    the last season up to the origin: one season back in the first ``season``
    steps, two in the next, and so on.
    """
    w = Window.partitionBy("series_id").orderBy("m")
    seasons = range(1, (horizon + season - 1) // season + 1)
    lagged = grid.withColumn("_back", F.array(*(F.lag("y", k * season).over(w) for k in seasons)))
    origins = fold_origins(grid, backtest_length, stride, min_train, shortest)
    j = lagged.join(origins, "series_id")
    return (j.where((F.col("m") > F.col("origin_m"))
                    & (F.col("m") <= F.least(F.col("origin_m") + horizon, F.col("_T"))))
            .select("series_id", F.lit("seasonal_naive").alias("model"), "origin_m", "m", "y",
                    F.get("_back", F.floor((F.col("m") - F.col("origin_m") - 1) / season).cast("int")).alias("yhat")))


def score_folds(predictions: DataFrame) -> DataFrame:
    """sMAPE per series, model and fold: ``(series_id, model, origin, n_points, smape)``."""
    return (predictions.groupBy("series_id", "model", "origin_m")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.avg(smape_term(F.col("y"), F.col("yhat"))).alias("smape"))
            .select("series_id", "model", month_end(F.col("origin_m")).alias("origin"),
                    "n_points", "smape"))


_FIT_SCHEMA = ("series_id string, model string, origin_m int, m int, yhat double, "
               "status string")


def _fit_group(models: tuple[str, ...], horizon: int, season: int, backtest_length: int,
               stride: int, min_train: int, shortest: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("m")
        sid = pdf["series_id"].iloc[0]
        m0, y = int(pdf["m"].iloc[0]), pdf["y"].to_numpy(dtype=float)
        n = len(y)
        cuts = [(None, n)]
        for k in fold_lengths(backtest_length, stride, shortest):
            if n - k >= min_train:
                cuts.append((m0 + n - 1 - k, n - k))
        rows = []
        ahead = [(size, horizon if origin is None else min(horizon, n - size)) for origin, size in cuts]
        for model in models:
            fits = md.fit_forecasts(model, y, ahead, season)
            for (origin, _), (size, steps), (yhat, status) in zip(cuts, ahead, fits):
                for h in range(steps):
                    rows.append((sid, model, origin, m0 + size + h, float(yhat[h]), status))
        return pd.DataFrame(rows, columns=["series_id", "model", "origin_m", "m", "yhat",
                                           "status"])
    return run


def fit_models(grid: DataFrame, models: tuple[str, ...] = ("ets", "arima"),
               horizon: int = HORIZON, season: int = SEASON,
               backtest_length: int = BACKTEST_LENGTH, stride: int = STRIDE,
               min_train: int = MIN_TRAIN, partitions: int | None = None, shortest: int = 1) -> DataFrame:
    """Fit each model per series on the full history and at every backtest origin.

    Returns ``(series_id, model, origin_m, m, yhat, status)``; ``origin_m`` is
    null for the forecast from the full history.
    """
    spark = grid.sparkSession
    ship_package(spark)
    # Fitting cost is per series, not per byte: spread the series over a fixed
    # number of buckets. Partitioning on a derived bucket column keeps the
    # count from being merged away by adaptive coalescing, and grouping by
    # (bucket, series) needs no further shuffle.
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")),
                          spark.sparkContext.defaultParallelism)
    bucketed = (grid.select("series_id", "m", "y")
                .withColumn("_bucket", F.xxhash64("series_id"))
                .repartition(n, "_bucket"))
    return bucketed.groupBy("_bucket", "series_id").applyInPandas(
        _fit_group(tuple(models), horizon, season, backtest_length, stride, min_train, shortest),
        _FIT_SCHEMA)


def forecasts_from_fits(fits: DataFrame) -> DataFrame:
    """Forecast rows (full-history fits) in the forecast table's columns."""
    return fits.where(F.col("origin_m").isNull()).select(
        "series_id", "model", month_end(F.col("m")).alias("ds"), "yhat", "status")


def backtest_from_fits(fits: DataFrame, grid: DataFrame) -> DataFrame:
    """Fold predictions of fitted models joined to the actuals."""
    return (fits.where(F.col("origin_m").isNotNull())
            .join(grid.select("series_id", "m", "y"), ["series_id", "m"])
            .select("series_id", "model", "origin_m", "m", "y", "yhat"))


def series_contents(grid: DataFrame, settings: str = "") -> DataFrame:
    """``(series_id, content)``: a digest of each series' months and demand, and of the settings it is fitted with.

    Demand counts to six decimals, as sums of the same lines may differ in their last digits.
    """
    y = F.round("y", 6) + F.lit(0.0)
    return (grid.groupBy("series_id")
            .agg(F.min("m").alias("_first"), F.bit_xor(F.xxhash64("m", y)).alias("_a"), F.bit_xor(F.xxhash64(y, "m")).alias("_b"))
            .select("series_id", F.sha2(F.concat_ws(",", "_first", "_a", "_b", F.lit(settings)), 256).alias("content")))


def best_model_forecast(forecasts: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Per series, the forecast of the model with the lowest mean fold sMAPE (ties by name).

    A series too short for any fold gets the seasonal naive forecast.
    """
    mean = evaluation.groupBy("series_id", "model").agg(F.avg("smape").alias("mean_smape"))
    w = Window.partitionBy("series_id").orderBy(F.col("mean_smape").asc_nulls_last(),
                                                F.col("model"))
    best = (mean.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("series_id", F.col("model").alias("_best"), "mean_smape"))
    return (forecasts.join(best, "series_id", "left")
            .where(F.col("model") == F.coalesce("_best", F.lit("seasonal_naive"))).drop("_best"))


def extend_to(checks: DataFrame, last: str | None = None, by: Column | None = None) -> DataFrame:
    """Valid series of ``checks`` with ``last_ds`` moved to a common last month.

    ``last`` is that month's last day, or None for the latest month of each
    group that ``by`` names (a column expression over ``series_id``).
    """
    valid = checks.where("is_valid")
    if last is not None:
        return valid.withColumn("last_ds", F.lit(last).cast("timestamp_ntz"))
    ends = valid.groupBy(by.alias("_group")).agg(F.max("last_ds").alias("_end"))
    return (valid.withColumn("_group", by).join(ends, "_group")
            .withColumn("last_ds", F.col("_end")).drop("_group", "_end"))


def part_of(series_id: str = "series_id") -> Column:
    """The part of a series: what its id holds before the first ``|``."""
    return F.substring_index(series_id, "|", 1)


def sum_by_part(rows: DataFrame, *values: str) -> DataFrame:
    """Sum forecasts or fold predictions of series to their part, which becomes ``series_id``."""
    keys = [c for c in rows.columns if c not in ("series_id", "status", *values)]
    return (rows.groupBy(part_of().alias("series_id"), *keys)
            .agg(*(F.sum(v).alias(v) for v in values)))


def ordered_forecast(forecast: DataFrame) -> DataFrame:
    """Forecast rows sorted by series and month."""
    return forecast.orderBy("series_id", "ds")


def monthly_demand(sales: DataFrame) -> DataFrame:
    """Monthly demand per part and market from sale lines (never from claims).

    Re-sent copies share a ``sale_id`` and count once; rows without a market
    are dropped; returns reduce demand.
    """
    lines = (sales.where(F.col("market_code").isNotNull())
             .dropDuplicates(["sale_id"]))
    return (lines.groupBy(F.concat_ws("|", "part_number", "market_code").alias("series_id"),
                          F.last_day("sale_date").alias("_me"))
            .agg(F.sum("sold_qty").alias("y_demand"))
            .select("series_id", F.col("_me").cast("timestamp").alias("ds"), "y_demand"))



def model_summary(evaluation: DataFrame) -> DataFrame:
    """Per model: series it wins on mean fold sMAPE (ties by name), folds scored,
    mean fold sMAPE and an approximate median.

    The median is a mergeable quantile sketch, so no model's folds are
    gathered into one task.
    """
    mean = evaluation.groupBy("series_id", "model").agg(F.avg("smape").alias("_mean"))
    w = Window.partitionBy("series_id").orderBy(F.col("_mean").asc_nulls_last(), F.col("model"))
    wins = (mean.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .groupBy("model").agg(F.count(F.lit(1)).alias("series_won")))
    stats = evaluation.groupBy("model").agg(
        F.count(F.lit(1)).alias("folds"),
        F.countDistinct("series_id").alias("series"),
        F.avg("smape").alias("mean_smape"),
        F.percentile_approx("smape", 0.5, 10000).alias("approx_median_smape"))
    return stats.join(wins, "model", "left").select(
        "model", "series", F.coalesce("series_won", F.lit(0)).cast("bigint").alias("series_won"),
        "folds", "mean_smape", "approx_median_smape")
