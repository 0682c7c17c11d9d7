"""Hand-worked cases: rate gaps, rule overlaps, short series, ARIMA scaling, late sale lines, column order."""

import datetime as dt

import numpy as np

from fitcast.operators import fitment, forecast, models, quality
from fitcast.sources.schemas import COMMERCIAL_SALES
from fitcast.streaming import maintain


def test_rate_band_gaps(spark):
    rows = [("a", "m", 0, 3, True), ("a", "m", 10, 40, True), ("b", "m", 0, 3, True), ("b", "m", 4, 9, True),
            ("c", "m", 2, 5, True), ("c", "m", 2, 5, True), ("c", "m", 3, 4, True), ("c", "m", 9, 9, True),
            ("d", "m", 5, 9, False), ("d", "m", 5, None, True), ("d", "m", 7, 6, True)]
    rates = spark.createDataFrame(rows, "part_number string, market_code string, age_min_years long, "
                                        "age_max_years long, is_active boolean")
    assert sorted(map(tuple, quality.rate_band_gaps(rates).collect())) == [
        ("a", "m", 4, 9), ("c", "m", 0, 1), ("c", "m", 6, 8)]


def test_rule_overlaps(spark):
    rows = [("v", "p", "m", None, "r", "1"), ("v", "p", "m", None, "r", "2"), ("v", "p", "m", "x", "r", "1"),
            ("v", "p", None, "x", "r", "1"), ("w", "p", "m", "x", "r", "1"), ("w", "p", "m", "x", "r", "1")]
    matches = spark.createDataFrame(rows, "vin string, part_number string, market_code string, "
                                          "fitment_position string, matched_rule_id string, matched_rule_version string")
    assert sorted(map(tuple, fitment.rule_overlaps(matches).collect())) == [
        ("v", "p", "m", None, "r", "1", 1, 2), ("v", "p", "m", None, "r", "2", 1, 2)]


def test_series_without_folds_keep_a_forecast(spark):
    forecasts = spark.createDataFrame([(s, m, 1.0) for s in ("long", "short") for m in ("ets", "seasonal_naive")],
                                      "series_id string, model string, yhat double")
    evaluation = spark.createDataFrame([("long", "ets", 0.1), ("long", "seasonal_naive", 0.2)],
                                       "series_id string, model string, smape double")
    best = forecast.best_model_forecast(forecasts, evaluation)
    assert sorted((r["series_id"], r["model"]) for r in best.collect()) == [("long", "ets"), ("short", "seasonal_naive")]


def test_arima_follows_the_unit_of_the_data():
    rng = np.random.default_rng(1)
    for n in (30, 48, 60):
        y = 50 + 10 * np.sin(np.arange(n) * np.pi / 6) + np.cumsum(rng.normal(0, 1, n))
        forecasts = [models.fit_forecast("arima", y * scale, 12, 12)[0] / scale for scale in (1, 1000, 0.001)]
        assert np.allclose(forecasts[0], forecasts[1], rtol=1e-4) and np.allclose(forecasts[0], forecasts[2], rtol=1e-4)


def test_forecasts_are_never_negative():
    y = np.maximum(0, 60.0 - 2 * np.arange(36))
    assert all((models.fit_forecast(m, y, 12, 12)[0] >= 0).all() for m in ("ets", "arima", "seasonal_naive"))


def test_sale_lines_count_however_late_they_arrive(spark, tmp_path):
    """The second file arrives a month behind the first and repeats one of its lines."""
    def line(sale, loaded):
        return {"sale_id": sale, "market_code": "m", "part_number": "p", "sale_date": dt.date(2025, 1, 5),
                "sold_qty": 2.0, "loaded_at": loaded}
    names = [f.name for f in COMMERCIAL_SALES.fields]
    march, january = dt.datetime(2025, 3, 1), dt.datetime(2025, 1, 20)
    for rows in ([line("a", march), line("b", None)], [line("c", january), line("a", march), line("b", None)]):
        spark.createDataFrame([tuple(r[n] for n in names) for r in rows], COMMERCIAL_SALES).coalesce(1).write.mode(
            "append").parquet(str(tmp_path / "in"))
        stream = maintain.read_stream(spark, str(tmp_path / "in"), COMMERCIAL_SALES)
        maintain.streaming_monthly_demand(stream, str(tmp_path / "table"), str(tmp_path / "progress"))
    table = maintain.read_demand(spark, str(tmp_path / "table"))
    assert [(r["series_id"], r["y_demand"]) for r in table.collect()] == [("p|m", 6.0)]


def test_columns_keep_their_order(spark):
    rules = spark.createDataFrame([("r", "p")], "rule_id string, part_number string")
    parts = spark.createDataFrame([("p", True)], "part_number string, is_active boolean")
    assert fitment.rules_for_parts(rules, parts).columns == ["rule_id", "part_number"]
    assert quality.anti_join_keyed(rules, parts, ["part_number"]).columns == ["rule_id", "part_number"]
