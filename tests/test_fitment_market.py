"""Hand-sized fitment and market cases with answers worked out by hand."""

import pytest
from pyspark.sql import functions as F

import fixtures
from fitcast.operators import fitment, quality

AS_OF, YEAR = "2025-12-31", 2025


@pytest.fixture(scope="module")
def src(spark):
    return fixtures.frames(spark)


def match(src, **kw):
    return fitment.match_fitment(src["parts"], src["vehicles"], src["fitment_rules"], AS_OF, **kw)


def test_match_rows(src):
    rows = {(r.vin, r.part_number, r.market_code, r.fitment_position, r.matched_rule_id)
            for r in match(src).collect()}
    assert rows == {
        ("V1", "P1", "US", "FRONT", "X1"), ("V1", "P1", "US", "REAR", "X2"),
        ("V2", "P1", "US", "REAR", "X2"), ("V1", "P2", "US", "ENGINE", "X3"),
        ("V3", "P2", "DE", "ENGINE", "X3"), ("V1", "P4", "US", None, "X4"),
        ("V2", "P4", "US", None, "X4"), ("V3", "P4", "DE", None, "X4"),
        ("V5", "P4", None, None, "X4"),
    }
    assert match(src).count() == 9
    assert match(src).select("vin", "part_number", "market_code").distinct().count() == 8


@pytest.mark.parametrize("broadcast", [True, False])
def test_broadcast_and_salted_paths_agree(src, broadcast):
    a = match(src, broadcast_rules=broadcast, salt_buckets=3)
    assert a.exceptAll(match(src)).count() == 0 and match(src).exceptAll(a).count() == 0


def test_union_of_classes_equals_match(src):
    parts = [match(src, classes=(c,)) for c in fitment.SPECIFICITY_CLASSES]
    u = fitment.union_matches(*parts)
    assert u.count() == 9 and u.exceptAll(match(src)).count() == 0


def test_repeated_inputs_do_not_change_matches(src):
    doubled = fitment.match_fitment(src["parts"].union(src["parts"]),
                                    src["vehicles"].union(src["vehicles"]),
                                    src["fitment_rules"].union(src["fitment_rules"]), AS_OF)
    assert doubled.count() == 9


def test_rate_overlaps_quarantined(src):
    _, bad = quality.quarantine_rate_overlaps(src["replacement_rates"])
    assert sorted((r.part_number, r.market_code, r.age_min_years, r.reason)
                  for r in bad.collect()) == [("P2", "US", 0, "overlap"), ("P2", "US", 5, "overlap")]


def test_fitting_parts_on_dates_equal_single_dates(src):
    years = [2024, 2025]
    args = src["parts"], src["vehicles"], src["fitment_rules"], [f"{y}-12-31" for y in years]
    for rows in (fitment.fitting_parts_on_dates(*args), fitment.fitting_parts_on_dates(*args, max_broadcast_rows=0)):
        for i, y in enumerate(years):
            one = fitment.match_fitment(*args[:3], f"{y}-12-31").select("vin", "part_number", "market_code").distinct()
            on = rows.where(F.col("on_dates").bitwiseAND(F.lit(1 << i)) != 0).drop("on_dates").distinct()
            assert on.exceptAll(one).count() == 0 and one.exceptAll(on).count() == 0 and one.count() > 0
