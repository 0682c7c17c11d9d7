"""Forecast steps on small made-up series with known answers."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitcast.operators import forecast as fc
from fitcast.operators import models as md
from fitcast.plans import forecast_jobs
from fitcast.sources.schemas import COMMERCIAL_SALES, DEMAND_HISTORY


def month_ends(start_year, start_month, n):
    out, y, m = [], start_year, start_month
    for _ in range(n):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(dt.datetime.combine(nxt - dt.timedelta(days=1), dt.time()))
        y, m = y + (m == 12), m % 12 + 1
    return out


def series(name, values, start=(2023, 1)):
    return [(name, ds, v) for ds, v in zip(month_ends(*start, len(values)), values)]


PERIODIC = [10.0 + (i % 12) + 1 for i in range(36)]


@pytest.fixture(scope="module")
def history(spark):
    rows = []
    rows += series("periodic", PERIODIC)
    rows += series("steps", [10.0] * 12 + [20.0] * 12 + [30.0] * 12)
    rows += series("zeros", [0.0] * 36)
    gappy = series("gappy", PERIODIC)
    rows += [r for r in gappy if r[1] != dt.datetime(2024, 2, 29)]
    rows += series("short", PERIODIC[-23:], start=(2024, 2))
    neg = series("negative", PERIODIC)
    neg[5] = (neg[5][0], neg[5][1], -1.0)
    rows += neg
    dup = series("duplicate", PERIODIC)
    rows += dup + [dup[3]]
    mid = series("mid_month", PERIODIC)
    mid[7] = (mid[7][0], mid[7][1] - dt.timedelta(days=10), mid[7][2])
    rows += mid
    nul = series("null_value", PERIODIC)
    nul[2] = (nul[2][0], nul[2][1], None)
    rows += nul
    nan = series("nan_value", PERIODIC)
    nan[2] = (nan[2][0], nan[2][1], float("nan"))
    rows += nan
    return spark.createDataFrame(rows, DEMAND_HISTORY)


def test_check_series_reasons(history):
    got = {r.series_id: (r.is_valid, r.reason) for r in fc.check_series(history).collect()}
    assert got["periodic"] == (True, None) and got["zeros"] == (True, None)
    assert got["short"] == (False, "too_short")
    assert got["negative"] == (False, "negative")
    assert got["duplicate"] == (False, "duplicate_month")
    assert got["mid_month"] == (False, "not_month_end")
    assert got["null_value"] == (False, "null_value")
    assert got["nan_value"] == (False, "non_finite")


def test_resample_fills_gap(history):
    g = fc.resample_monthly(history).where(F.col("series_id") == "gappy")
    assert g.count() == 36
    feb = g.where(F.col("ds") == dt.datetime(2024, 2, 29)).first()
    assert feb.y_demand == 0.0


def test_seasonal_naive_repeats_last_year(history):
    grid = fc.resample_indexed(history)
    f = fc.forecast_seasonal_naive(grid).where(F.col("series_id") == "periodic")
    rows = sorted((r.ds, r.yhat) for r in f.collect())
    assert len(rows) == 12
    assert rows[0] == (dt.date(2026, 1, 31), 11.0) and rows[-1] == (dt.date(2026, 12, 31), 22.0)


def test_seasonal_naive_backtest(history):
    scores = fc.score_folds(fc.backtest_seasonal_naive(fc.resample_indexed(history)))
    got = {(r.series_id, r.n_points): r.smape for r in scores.collect()}
    for n in (12, 9, 6, 3):
        assert got[("periodic", n)] == 0.0
        assert got[("zeros", n)] == 0.0
        assert math.isclose(got[("steps", n)], 0.4)
    assert not any(k[0] == "short" for k in got)


def test_fold_never_sees_after_origin(spark, history):
    grid = fc.resample_indexed(history).where(F.col("series_id") == "periodic")
    changed = grid.withColumn("y", F.when(F.col("m") > F.max("m").over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("series_id")) - 3,
        F.col("y") + 100.0).otherwise(F.col("y")))
    a = fc.fit_models(grid, ("ets",)).where(F.col("origin_m").isNotNull())
    b = fc.fit_models(changed, ("ets",)).where(F.col("origin_m").isNotNull())
    # The earliest fold (origin T-12) ends before the changed months, so its
    # predictions cannot move.
    first = a.agg(F.min("origin_m")).first()[0]
    pa = sorted((r.m, r.yhat) for r in a.where(F.col("origin_m") == first).collect())
    pb = sorted((r.m, r.yhat) for r in b.where(F.col("origin_m") == first).collect())
    assert pa == pb


def test_zero_series_predicts_zero():
    for model in ("ets", "arima", "seasonal_naive"):
        yhat, status = md.fit_forecast(model, np.zeros(36), 12, 12)
        assert status == "ok" and np.allclose(yhat, 0.0)


def test_models_beat_seasonal_naive_on_trend_and_season():
    rng = np.random.default_rng(7)
    t = np.arange(84)
    y = 100 + 2 * t + 10 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 1, 84)
    train, test = y[:72], y[72:]

    def smape(f):
        return np.mean(2 * np.abs(test - f) / (np.abs(test) + np.abs(f)))

    naive = smape(md.seasonal_naive(train, 12, 12))
    for model in ("ets", "arima"):
        yhat, status = md.fit_forecast(model, train, 12, 12)
        assert status == "ok"
        assert smape(yhat) < naive, model


def test_best_model_and_forecast_table(history):
    grid = fc.resample_indexed(history)
    fits = fc.fit_models(grid)
    forecasts = fc.forecast_seasonal_naive(grid).unionByName(fc.forecasts_from_fits(fits))
    evaluation = fc.score_folds(fc.backtest_seasonal_naive(grid)
                                .unionByName(fc.backtest_from_fits(fits, grid)))
    best = fc.best_model_forecast(forecasts, evaluation)
    per_series = best.groupBy("series_id").agg(F.countDistinct("model").alias("k"),
                                               F.count("*").alias("n")).collect()
    assert all(r.k == 1 and r.n == 12 for r in per_series)
    assert {r.series_id for r in per_series} == {"periodic", "steps", "zeros", "gappy"}


def test_monthly_demand_counts_sale_once(spark):
    from fitcast.sources.schemas import COMMERCIAL_SALES
    t = dt.datetime(2025, 3, 1)
    rows = [("S1", "US", "P1", dt.date(2025, 1, 5), 2.0, t),
            ("S1", "US", "P1", dt.date(2025, 1, 5), 2.0, t),
            ("S2", "US", "P1", dt.date(2025, 1, 20), -1.0, t),
            ("S3", None, "P1", dt.date(2025, 1, 20), 5.0, t),
            ("S4", "US ", "P1", dt.date(2025, 2, 1), None, t)]
    out = {(r.series_id, r.ds): r.y_demand for r in
           fc.monthly_demand(spark.createDataFrame(rows, COMMERCIAL_SALES)).collect()}
    assert out == {("P1|US", dt.datetime(2025, 1, 31)): 1.0,
                   ("P1|US ", dt.datetime(2025, 2, 28)): None}


def test_forecast_job_from_catalog_table(spark, history, tmp_path):
    import uuid
    schema = f"forecast_test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{tmp_path / 'warehouse'}'")
    history.write.saveAsTable(f"{schema}.demand_history")
    forecast, evaluation = forecast_jobs.forecast_from_table(
        spark, f"{schema}.demand_history", str(tmp_path / "out"))
    assert forecast.select("series_id").distinct().count() == 4
    assert forecast.groupBy("series_id", "model").count().where(F.col("count") != 12).count() == 0
    assert {r.model for r in evaluation.select("model").distinct().collect()} == {
        "seasonal_naive", "ets", "arima"}
    with pytest.raises(ValueError, match="does not exist"):
        forecast_jobs.forecast_from_table(spark, "no_such_history", str(tmp_path / "x"))


def test_sales_become_a_forecast_of_the_best_model(spark, tmp_path):
    """Made-up sale lines: a yearly pattern that ends early, a returned month, and a short series."""
    def months(part, first, last, qty):
        return [(f"{part}{m}", "m", part, dt.date(2021 + m // 12, m % 12 + 1, 9), qty(m), None)
                for m in range(first, last)]
    rows = (months("a", 0, 58, lambda m: 10.0 + m % 12) + months("b", 0, 60, lambda m: 5.0 - 6.0 * (m == 7))
            + months("c", 50, 60, lambda m: 1.0))
    sales = spark.createDataFrame(rows + rows[:3], COMMERCIAL_SALES)
    settings = forecast_jobs.ForecastSettings(models=("seasonal_naive",), forecast_table="next_year")
    got = forecast_jobs.forecast_from_sales(sales, "2025-12-31", str(tmp_path), settings).orderBy("ds").collect()
    # November and December 2025 have no sales and count as 0, then the year repeats.
    assert [(r.series_id, r.ds.month, r.yhat) for r in got] == [
        ("a|m", m + 1, 10.0 + m if m < 10 else 0.0) for m in range(12)]
    assert {r.ds.year for r in got} == {2026} and got[0].backtest_smape > 0
    skipped = spark.read.parquet(str(tmp_path / "skipped_series")).collect()
    assert {(r.series_id, r.reason) for r in skipped} == {("b|m", "negative"), ("c|m", "too_short")}
    assert spark.read.parquet(str(tmp_path / "evaluation")).count() == 4
    assert spark.read.parquet(str(tmp_path / "next_year")).count() == 12


def test_part_forecasts_add_up_their_series(spark):
    rows = spark.createDataFrame([("p|a|1", "ets", 1, 1.0), ("p|b|1", "ets", 1, 2.0), ("p", "ets", 1, 4.0),
                                  ("q|a", "ets", 1, 8.0)], "series_id string, model string, ds int, yhat double")
    assert sorted(map(tuple, fc.sum_by_part(rows, "yhat").collect())) == [("p", "ets", 1, 7.0), ("q", "ets", 1, 8.0)]


def test_series_run_to_the_last_month_of_their_part(spark):
    day = dt.datetime
    checks = spark.createDataFrame([("p|a", True, day(2025, 3, 31)), ("p|b", True, day(2025, 5, 31)),
                                    ("p|c", False, day(2025, 9, 30)), ("q", True, day(2025, 1, 31))],
                                   "series_id string, is_valid boolean, last_ds timestamp_ntz")
    ends = {r.series_id: r.last_ds.month for r in fc.extend_to(checks, by=fc.part_of()).collect()}
    assert ends == {"p|a": 5, "p|b": 5, "q": 1}


def test_long_backtest_folds_see_no_month_after_their_origin(spark):
    """With a horizon of 24, changing all months after an origin moves none of its predictions."""
    months = [("s", m, float(m % 12 + m)) for m in range(72)]
    origin = 47
    changed = [(s, m, y if m <= origin else -1000.0) for s, m, y in months]

    def predicted(rows):
        grid = spark.createDataFrame(rows, "series_id string, m int, y double")
        folds = fc.backtest_seasonal_naive(grid, horizon=24, backtest_length=24, stride=12)
        return {r.m: r.yhat for r in folds.where(F.col("origin_m") == origin).collect()}

    found = predicted(months)
    assert found == predicted(changed) and len(found) == 24
    assert found[48] == months[36][2] and found[60] == months[36][2]


def test_complete_folds_have_the_whole_horizon(spark):
    grid = spark.createDataFrame([("s", m, 1.0) for m in range(60)], "series_id string, m int, y double")
    assert {r.origin_m for r in fc.fold_origins(grid).collect()} == {47, 50, 53, 56}
    assert [r.origin_m for r in fc.fold_origins(grid, shortest=12).collect()] == [47]


def test_refresh_fits_changed_series_only(spark, tmp_path):
    """One late line changes one series; the second run then equals a full one."""
    rows = [(f"{part}{y}{m}", "DE", part, f"{y}-{m:02d}-15", float(1 + (m * 7 + i) % 11)) for i, part in enumerate("abc")
            for y in range(2021, 2026) for m in range(1, 13)]
    schema = "sale_id string, market_code string, part_number string, sale_date string, sold_qty double"
    def sales(rows):
        return spark.createDataFrame(rows, schema).withColumn("sale_date", F.col("sale_date").cast("date"))
    late = sales(rows + [("late", "DE", "b", "2025-11-03", 40.0)])
    first, second, full = (str(tmp_path / name) for name in ("first", "second", "full"))
    forecast_jobs.forecast_from_sales(sales(rows), "2025-12-31", first)
    refreshed = forecast_jobs.forecast_from_sales(late, "2025-12-31", second, previous=first)
    whole = forecast_jobs.forecast_from_sales(late, "2025-12-31", full)
    assert {tuple(r) for r in forecast_jobs.refit_counts(spark, second).collect()} == {(True, 1), (False, 2)}
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, whole.collect())) and whole.count() == 36
    evaluations = [sorted(map(tuple, spark.read.parquet(f"{d}/evaluation").select("series_id", "model", "origin", "smape").collect()))
                   for d in (second, full)]
    assert evaluations[0] == evaluations[1]


def test_backtest_origins_share_one_smoothing_run(monkeypatch):
    y = 5 + np.arange(60) % 12 + np.random.default_rng(3).poisson(2, 60).astype(float)
    cuts = [(60, 12), (48, 12), (54, 6), (3, 2)]
    alone = {(model, cut): md.fit_forecasts(model, y, [cut], 12)[0] for model in ("ets", "arima") for cut in cuts}
    runs, grid = [], md._ets_grid
    monkeypatch.setattr(md, "_ets_grid", lambda y, *form: runs.append(len(y)) or grid(y, *form))
    for model in ("ets", "arima"):
        for cut, (yhat, status) in zip(cuts, md.fit_forecasts(model, y, cuts, 12)):
            assert status == alone[model, cut][1] and np.array_equal(yhat, alone[model, cut][0])
    assert sorted(runs) == [3] * 3 + [60] * 9  # a run per form, and one more where the history is under four months
