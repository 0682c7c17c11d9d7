"""The stored match table equals a full match at every date, however rules, versions and parts change."""

import os

import pytest
from pyspark.sql import functions as F

from fitcast.operators import fitment as fit
from fitcast.plans import fitment_jobs
from fitcast.sources.schemas import MATCH_COLUMNS, read_sources


def rows(df, *more):
    return sorted((tuple(map(str, r)) for r in df.select(*MATCH_COLUMNS, *more).collect()))


def test_yearly_refresh_equals_full_matches(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    s = read_sources(spark, base, "parts", "fitment_rules", "vehicles")
    dates = ["2024-12-31", *(f"2025-{m:02d}-{d}" for m, d in zip(range(1, 13), (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)))]
    since, before = {}, set()
    for date in dates:
        now = set(rows(fit.match_fitment(s["parts"], s["vehicles"], s["fitment_rules"], date)))
        since = {match: since[match] if match in before else date for match in now}
        before = now
    found = fitment_jobs.applicability_rule_refresh(spark, base)
    assert rows(found, "in_table_since") == sorted((*match, date) for match, date in since.items())
    assert len(set(since.values())) > 3


@pytest.fixture
def tables(spark):
    parts = spark.createDataFrame([("p", True), ("q", True), ("q", True)], "part_number string, is_active boolean")
    vehicles = spark.createDataFrame(
        [("v1", "DE", "m", "b", None, ["x"]), ("v1", "DE", "m", "b", None, ["x", "y"]), ("v2", None, "m", None, None, None),
         ("v2", None, "m", None, None, None), ("v3", "DE", "other", "b", "r", [])],
        "vin string, market_code string, model_type string, bm_type string, br_type string, installed_options array<string>")
    rules = spark.createDataFrame(
        [("r1", "1", "p", "m", None, None, None, None, ["x"]), ("r1", "1", "p", "m", None, None, None, None, ["y"]),
         ("r2", "1", "q", "m", "b", None, "DE", "FRONT", None), ("r3", "1", "q", "other", None, None, None, None, None)],
        "rule_id string, rule_version string, part_number string, model_type string, bm_type string, br_type string, "
        "market_code string, fitment_position string, required_options array<string>")
    dated = [F.lit("2020-01-01").cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
             F.lit(True).alias("is_active")]
    return parts, vehicles, rules.select("*", *dated)
