"""Matches, a hundred times the fleet, stay where they were made; only the small tables move to them."""

import re

import pytest
from pyspark.sql import functions as F

from fitcast.operators import fitment as fit
from fitcast.operators import planning as pl
from fitcast.plans import fitment_jobs, quality_jobs
from fitcast.streaming import maintain as st


@pytest.fixture
def s(spark):
    """Two vehicles, of which one has a part that fits and a claim for it."""
    day = "date'2020-01-01'"
    rows = {
        "parts": "'p' part_number, true is_active",
        "vehicles": "'v1' vin, 'DE' market_code, 'm' model_type, 'b' bm_type, 'r' br_type, array('x') installed_options",
        "fitment_rules": "'r1' rule_id, '1' rule_version, 'p' part_number, 'm' model_type, 'b' bm_type, string(null) br_type, "
                         "string(null) market_code, 'FRONT' fitment_position, array('x') required_options, "
                         f"{day} valid_from, date(null) valid_to, true is_active",
        "fleet": f"'v1' vin, 'DE' market_code, 5 vehicle_age_years, {day} valid_from, date(null) valid_to, true is_active",
        "replacement_rates": "'p' part_number, 'DE' market_code, 0L age_min_years, 9L age_max_years, "
                             "0.5D annual_replacement_rate, true is_active",
        "vehicle_builds": f"'v1' vin, {day} built_on",
        "claims": "'c1' claim_id, 'v1' vin, 'DE' market_code, 'p' part_number, date'2025-03-01' claim_date, "
                  "'APPROVED' claim_status, 2D replacement_qty, timestamp_ntz'2025-03-02 00:00:00' loaded_at",
        "commercial_sales": "'s1' sale_id, 'DE' market_code, 'p' part_number, date'2025-03-01' sale_date, 1D sold_qty, "
                            "timestamp_ntz'2025-03-02 00:00:00' loaded_at"}
    made = {name: spark.sql(f"select {row}") for name, row in rows.items()}
    tables = {name: spark.createDataFrame(df.collect(), df.schema) for name, df in made.items()}  # not constants to the optimizer
    tables["vehicles"] = tables["vehicles"].unionByName(
        tables["vehicles"].withColumn("vin", F.lit("v2")).withColumn("model_type", F.lit("other")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    yield tables
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def moved_by_vin(df):
    """Shuffles by VIN above the join with the rules."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(lines) if "Join" in line and "rule_model" in line)
    depth, found = len(lines[at]), []
    for line in reversed(lines[:at + 1]):
        if (start := re.search(r"[A-Za-z*]", line).start()) < depth:
            depth = start
            found += re.findall(r"Exchange hashpartitioning\(.*vin#.*", line)
    return found


def fitting(s):
    return fit.fitting_parts_on_dates(s["parts"], s["vehicles"], s["fitment_rules"], ["2025-12-31"])


def test_build_years(s):
    found = pl.build_year_claims(fitting(s), s["fleet"], s["vehicle_builds"], s["claims"], [2024, 2025])
    assert not moved_by_vin(found)
    assert [tuple(r)[:4] for r in found.collect()] == [("p", 2020, 2, 1)]


def test_parts_per_vehicle(s, monkeypatch):
    monkeypatch.setattr(fitment_jobs, "read_sources", lambda spark, base, *names: s)
    found = fitment_jobs.parts_per_vehicle(None, "")
    assert not moved_by_vin(found)
    assert [tuple(r) for r in found.collect()] == [("v1", 1, 1, 1)]


def test_only_claimed_matches_meet_the_claims(s):
    others = s["claims"].withColumn("vin", F.lit("v2"))
    found = quality_jobs._claims_without_fitment(s | {"claims": s["claims"].unionByName(others)})
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString().split("rule_model")[0]
    assert [r.vin for r in found.collect()] == ["v2"]


def on_two_dates(s, **how):
    """The part fits by its rule on both dates, and on the second by another rule too."""
    later = s["fitment_rules"].withColumns({"rule_id": F.lit("r2"), "required_options": F.array().cast("array<string>"),
                                            "valid_from": F.lit("2025-01-01").cast("date")})
    return fit.fitting_parts_on_dates(s["parts"], s["vehicles"], s["fitment_rules"].unionByName(later),
                                      ["2024-12-31", "2025-12-31"], **how)


def test_a_vehicle_is_sketched_once_for_all_its_years(s):
    for fitting_parts in (on_two_dates(s), on_two_dates(s, one_row=False)):
        sketches = pl.reach_sketches(fitting_parts, s["fleet"], [2024, 2025])
        plan = sketches._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall(r"hll_sketch_agg\(", plan)) == 1
        assert sorted(map(tuple, pl.reach(sketches, "reporting_year").collect())) == [(2024, 1), (2025, 1)]


def test_only_rules_with_rivals_are_matched_for_overlaps(s, monkeypatch):
    rule, position = s["fitment_rules"], F.lit(None).cast("string")
    rules = (rule.unionByName(rule.withColumns({"rule_id": F.lit("r2"), "fitment_position": position}))
             .unionByName(rule.withColumns({"rule_id": F.lit("r3"), "fitment_position": position})))
    assert sorted(r.rule_id for r in fit.rules_with_rivals(rules, "2025-12-31").collect()) == ["r2", "r3"]
    monkeypatch.setattr(fitment_jobs, "read_sources", lambda spark, base, *names: s | {"fitment_rules": rules})
    assert sorted(r.matched_rule_id for r in fitment_jobs.rule_overlap_review(None, "").collect()) == ["r2", "r3"]


def test_partitions_follow_the_number_of_vehicles(s, monkeypatch):
    monkeypatch.setattr(fit, "VEHICLES_PER_TASK", 1)
    monkeypatch.setattr(fit, "shuffle_partitions", lambda spark: 1)
    assert fit.snapshots_by_vin(s["vehicles"]).rdd.getNumPartitions() == 3


def test_only_vehicles_seen_before_are_compared_with_stored_matches(spark, s, tmp_path, monkeypatch):
    landing, table, matched = str(tmp_path / "in"), str(tmp_path / "table"), []
    match = st.match_fitment
    monkeypatch.setattr(st, "match_fitment", lambda parts, v, *more: matched.append({r.vin for r in v.collect()}) or match(parts, v, *more))
    first = s["vehicles"].where("vin = 'v1'")
    for arriving in (first, first.unionByName(first.withColumn("vin", F.lit("v3")))):
        arriving.coalesce(1).write.mode("append").parquet(landing)
        st.incremental_applicability(st.read_stream(spark, landing, arriving.schema), s["parts"], s["fitment_rules"],
                                     "2025-12-31", table, str(tmp_path / "checkpoint"))
    assert matched == [{"v1"}, {"v3"}, {"v1"}]
    assert sorted(r.vin for r in st.read_applicability(spark, table).collect()) == ["v1", "v3"]
