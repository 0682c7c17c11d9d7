"""Forecast jobs: demand history, series checks, backtests and forecasts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF_DATE
from ..operators import forecast as fc
from ..session import shared_dir, scratch_path
from ..sources.schemas import COMMERCIAL_SALES, DEMAND_HISTORY, conform, read_sources
from ..sources.tables import publish_tables, read_table, write_parquet


#: Which series a run fitted, and a digest of what each was fitted on.
FITTED_SERIES = "fitted_series"


@dataclass(frozen=True)
class ForecastSettings:
    """Settings of a forecast job.

    A series is valid from ``ratio`` times the horizon on, and a backtest fold
    needs as many months before it. With ``complete_folds`` only folds that
    have all months of the horizon count. Tables go to the catalog schema
    ``schema`` if it is given, else to folders of the same names. The three
    columns are those of a catalog table that holds the demand history.
    """

    horizon: int = fc.HORIZON
    backtest_length: int = fc.BACKTEST_LENGTH
    stride: int = fc.STRIDE
    ratio: int = 2
    models: tuple[str, ...] = fc.MODEL_NAMES
    catalog: str = "spark_catalog"
    schema: str | None = None
    history_table: str = "demand_history"
    skipped_table: str = "skipped_series"
    forecast_table: str = "forecast"
    evaluation_table: str = "evaluation"
    series_column: str = "series_id"
    date_column: str = "ds"
    demand_column: str = "y_demand"
    complete_folds: bool = False

    @property
    def folds(self) -> dict[str, int]:
        """How backtest folds are cut."""
        return {"backtest_length": self.backtest_length, "stride": self.stride, "min_train": self.ratio * self.horizon,
                "shortest": self.horizon if self.complete_folds else 1}

    def store(self, df: DataFrame, name: str, out_dir: str) -> DataFrame:
        """Write a table (overwrite) and read it back."""
        if self.schema is None:
            return write_parquet(df, f"{out_dir}/{name}")
        return df.sparkSession.table(publish_tables({name: df}, self.catalog, self.schema)[0])


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_sources(spark, base_dir, "demand_history")["demand_history"]


def _grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.resample_indexed(_history(spark, base_dir))


def _fits(grid: DataFrame, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Model fits, checkpointed so that forecasts and scores share one Python pass."""
    shared_dir(grid.sparkSession)
    fitted = tuple(m for m in settings.models if m != "seasonal_naive")
    return fc.fit_models(grid, fitted, settings.horizon, **settings.folds).checkpoint()


def monthly_demand_history(spark: SparkSession, base_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """Build the monthly demand history from sale lines and write it (overwrite)."""
    sales = read_sources(spark, base_dir, "commercial_sales")["commercial_sales"]
    path = out_path or scratch_path(spark, "demand_history")
    return write_parquet(fc.monthly_demand(sales), path)


def check_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity and first failing reason of every demand series."""
    return fc.check_series(_history(spark, base_dir))


def resample_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free monthly grid of valid series, gaps as zero."""
    return fc.resample_monthly(_history(spark, base_dir))


def forecast_seasonal_naive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-month seasonal naive forecast of every valid series."""
    return fc.forecast_seasonal_naive(_grid(spark, base_dir))


def backtest_seasonal_naive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expanding-window backtest of seasonal naive, sMAPE per series and fold."""
    return fc.score_folds(fc.backtest_seasonal_naive(_grid(spark, base_dir)))


def forecast_ets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-month forecast per valid series from the AICc-best exponential smoothing."""
    grid = _grid(spark, base_dir)
    return fc.forecasts_from_fits(fc.fit_models(grid, ("ets",), backtest_length=0))


def forecast_arima(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-month forecast per valid series from the AICc-best seasonal ARIMA."""
    grid = _grid(spark, base_dir)
    return fc.forecasts_from_fits(fc.fit_models(grid, ("arima",), backtest_length=0))


def _predictions(grid: DataFrame, fits: DataFrame, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Fold predictions of all models beside the actuals."""
    fitted = fc.backtest_from_fits(fits, grid)
    if "seasonal_naive" not in settings.models:
        return fitted
    naive = fc.backtest_seasonal_naive(grid, settings.horizon, **settings.folds)
    return naive.unionByName(fitted)


def _evaluation(grid: DataFrame, fits: DataFrame, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    return fc.score_folds(_predictions(grid, fits, settings))


def _forecasts(grid: DataFrame, fits: DataFrame, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    fitted = fc.forecasts_from_fits(fits)
    if "seasonal_naive" not in settings.models:
        return fitted
    return fc.forecast_seasonal_naive(grid, settings.horizon).unionByName(fitted)


def backtest_all_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluation table: sMAPE of seasonal naive, ETS and ARIMA per series and fold."""
    grid = _grid(spark, base_dir)
    return _evaluation(grid, fc.fit_models(grid))


def forecast_best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, the forecast of the model with the lowest mean backtest sMAPE."""
    grid = _grid(spark, base_dir)
    fits = _fits(grid)
    return fc.best_model_forecast(_forecasts(grid, fits), _evaluation(grid, fits))


def forecast_model_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model comparison over all series: wins, folds and fold sMAPE per model."""
    grid = _grid(spark, base_dir)
    return fc.model_summary(_evaluation(grid, fc.fit_models(grid)))


def run_forecast_job(history: DataFrame, out_dir: str,
                     settings: ForecastSettings = ForecastSettings()) -> tuple[DataFrame, DataFrame]:
    """The forecast job on a demand history frame: check and resample the
    series, backtest the models, forecast, and write the forecast and
    evaluation tables.

    Returns (forecast, evaluation) read back from the written tables.
    """
    grid = fc.resample_indexed(history, fc.check_series(history, settings.horizon, settings.ratio))
    fits = _fits(grid, settings)
    evaluation = settings.store(_evaluation(grid, fits, settings), settings.evaluation_table, out_dir)
    forecast = settings.store(_forecasts(grid, fits, settings), settings.forecast_table, out_dir)
    return forecast, evaluation


def forecast_from_table(spark: SparkSession, table: str, out_dir: str | None = None,
                        settings: ForecastSettings = ForecastSettings()) -> tuple[DataFrame, DataFrame]:
    """Run the forecast job on a catalog table holding the demand history.

    Fails with the expected columns if the table does not exist, and with the
    missing columns if it lacks any.
    """
    names = {"series_id": settings.series_column, "ds": settings.date_column, "y_demand": settings.demand_column}
    found = read_table(spark, table, list(names.values()))
    if missing := [name for name in names.values() if name not in found.columns]:
        raise ValueError(f"table {table!r} lacks required columns {missing}; expected {list(names.values())}")
    history = conform(found.select(*(F.col(name).alias(own) for own, name in names.items())), DEMAND_HISTORY, table)
    return run_forecast_job(history, out_dir or scratch_path(spark, "forecast"), settings)


def forecast_from_sales(sales: DataFrame, last_month: str, out_dir: str,
                        settings: ForecastSettings = ForecastSettings(), previous: str | None = None) -> DataFrame:
    """Forecast the months after ``last_month`` (its last day) from sale lines.

    Writes the monthly history, the series that fail a check with their
    reason, the evaluation of every model and fold, and the forecast of each
    series' best model. Series run up to ``last_month``; months without sales
    are 0. Returns the forecast table.

    ``previous`` names the folder of an earlier run. Series whose history and
    settings are as they were then keep its scores and forecasts; only the
    others are fitted. The table ``fitted_series`` tells which.
    """
    spark = sales.sparkSession
    built = fc.monthly_demand(sales).where(F.col("ds") <= F.lit(last_month).cast("date"))
    history = conform(settings.store(built, settings.history_table, out_dir), DEMAND_HISTORY, settings.history_table)
    checks = fc.check_series(history, settings.horizon, settings.ratio)
    settings.store(checks.where("not is_valid").drop("is_valid"), settings.skipped_table, out_dir)
    grid = fc.resample_indexed(history, fc.extend_to(checks, last_month))

    how = f"{last_month} {settings.horizon} {settings.models} {settings.folds}"
    series = fc.series_contents(grid, how).withColumn("refitted", F.lit(True))
    if previous is not None:
        known = spark.read.parquet(f"{previous}/{FITTED_SERIES}").select("series_id", "content", F.lit(True).alias("_known"))
        series = series.join(known, ["series_id", "content"], "left").select(
            "series_id", "content", F.col("_known").isNull().alias("refitted"))
    series = write_parquet(series, f"{out_dir}/{FITTED_SERIES}")

    def with_kept(rows: DataFrame, table: str) -> DataFrame:
        if previous is None:
            return rows
        kept = spark.read.parquet(f"{previous}/{table}").join(series.where("not refitted"), "series_id", "left_semi")
        return rows.unionByName(kept)

    grid = grid.join(series.where("refitted"), "series_id", "left_semi")
    fits = _fits(grid, settings)
    evaluation = settings.store(with_kept(_evaluation(grid, fits, settings), settings.evaluation_table),
                                settings.evaluation_table, out_dir)
    best = fc.best_model_forecast(_forecasts(grid, fits, settings), evaluation).select(
        "series_id", "ds", "model", "yhat", F.col("mean_smape").alias("backtest_smape"))
    return settings.store(with_kept(best, settings.forecast_table), settings.forecast_table, out_dir)


def refit_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(refitted, series)``: how many series a run fitted, and how many it kept."""
    return spark.read.parquet(f"{out_dir}/{FITTED_SERIES}").groupBy("refitted").agg(F.count("*").alias("series"))


def forecast_from_sales_table(spark: SparkSession, table: str, last_month: str, out_dir: str | None = None,
                              settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """:func:`forecast_from_sales` on a catalog table; fails with the expected columns if it is missing."""
    names = [f.name for f in COMMERCIAL_SALES.fields]
    sales = conform(read_table(spark, table, names), COMMERCIAL_SALES, table)
    return forecast_from_sales(sales, last_month, out_dir or scratch_path(spark, "forecast"), settings)


def sales_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand of the year after the reporting year per part and market, from sale lines."""
    sales = read_sources(spark, base_dir, "commercial_sales")["commercial_sales"]
    return forecast_from_sales(sales, AS_OF_DATE, scratch_path(spark, "sales-forecast"))


def demand_forecast_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next year's demand after late sale lines arrived, with the series that were fitted again for them.

    A first run has the lines that were there when the reporting year closed, a second one has all.
    """
    sales = read_sources(spark, base_dir, "commercial_sales")["commercial_sales"]
    first, second = (f"{scratch_path(spark, 'sales-forecast')}/run" for _ in range(2))
    in_time = F.col("loaded_at") < F.date_add(F.lit(AS_OF_DATE).cast("date"), 1).cast("timestamp_ntz")
    forecast_from_sales(sales.where(in_time), AS_OF_DATE, first)
    forecast = forecast_from_sales(sales, AS_OF_DATE, second, previous=first)
    return forecast.join(spark.read.parquet(f"{second}/{FITTED_SERIES}").drop("content"), "series_id")


def part_level_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand per part over all its markets and depots, with backtest scores at that level.

    Each series is forecast on its own and runs to the latest month of its
    part; forecasts, fold predictions and actuals are then summed.
    """
    history = _history(spark, base_dir)
    checks = fc.extend_to(fc.check_series(history), by=fc.part_of())
    grid = fc.resample_indexed(history, checks)
    fits = _fits(grid)
    evaluation = fc.score_folds(fc.sum_by_part(_predictions(grid, fits), "y", "yhat"))
    best = fc.best_model_forecast(fc.sum_by_part(_forecasts(grid, fits), "yhat"), evaluation)
    series = checks.groupBy(fc.part_of().alias("series_id")).agg(F.count(F.lit(1)).alias("series_count"))
    return best.join(series, "series_id").select(
        F.col("series_id").alias("part_number"), "ds", "model", "yhat",
        F.col("mean_smape").alias("backtest_smape"), "series_count")


def part_demand_forecast(spark: SparkSession, base_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """End-to-end forecast job: check and resample the history, backtest three
    models, write the forecast and evaluation tables; returns the forecast table."""
    forecast, _ = run_forecast_job(_history(spark, base_dir),
                                   out_dir or scratch_path(spark, "forecast"))
    return fc.ordered_forecast(forecast)
