"""Quality operators against brute-force Python on small made-up tables."""

import datetime as dt
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fitcast.operators import quality
from fitcast.sources.schemas import FLEET, REPLACEMENT_RATES

BASE = dt.date(2025, 1, 1)


def brute_fleet_overlaps(rows):
    rows = sorted(set(r for r in rows if r[5]), key=repr)
    out = {}
    for a, b in itertools.combinations(rows, 2):
        if a[0] != b[0]:
            continue
        ea = a[4] or dt.date(9999, 12, 31)
        eb = b[4] or dt.date(9999, 12, 31)
        if ea < a[3] or eb < b[3]:
            continue
        if a[3] <= eb and b[3] <= ea:
            p, c = out.get(a[0], (0, 0))
            out[a[0]] = (p + 1, c + (a[1] != b[1]))
    return out


interval = st.tuples(st.sampled_from(["V1", "V2"]), st.sampled_from(["US", "DE"]),
                     st.integers(0, 3), st.integers(0, 20), st.one_of(st.none(), st.integers(-2, 20)),
                     st.sampled_from([True, False]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(interval, max_size=8))
def test_fleet_overlaps_match_brute_force(spark, raw):
    rows = [(v, m, a, BASE + dt.timedelta(days=s),
             None if e is None else BASE + dt.timedelta(days=s + e), act)
            for v, m, a, s, e, act in raw]
    got = {r.vin: (r.overlap_pairs, r.cross_market_pairs)
           for r in quality.fleet_interval_overlaps(spark.createDataFrame(rows, FLEET)).collect()}
    assert got == brute_fleet_overlaps(rows)


band = st.tuples(st.sampled_from(["P1", "P2"]), st.sampled_from(["US"]),
                 st.one_of(st.none(), st.integers(0, 12)), st.one_of(st.none(), st.integers(0, 12)),
                 st.just(0.5), st.sampled_from([True, None]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(band, max_size=7))
def test_rate_overlaps_match_brute_force(spark, rows):
    active = [r for r in rows if r[5]]
    valid = [r[2] is not None and r[3] is not None and r[2] <= r[3] for r in active]
    want = []
    for i, r in enumerate(active):
        if not valid[i]:
            want.append((r[0], r[2], r[3], "invalid_band"))
        elif any(j != i and valid[j] and active[j][0] == r[0] and active[j][2] <= r[3]
                 and r[2] <= active[j][3] for j in range(len(active))):
            want.append((r[0], r[2], r[3], "overlap"))
    _, bad = quality.quarantine_rate_overlaps(spark.createDataFrame(rows, REPLACEMENT_RATES))
    got = [(r.part_number, r.age_min_years, r.age_max_years, r.reason) for r in bad.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_rule_quarantine_round_trips_and_splits_big_groups(spark, monkeypatch):
    from fitcast.sources.schemas import FITMENT_RULES, PARTS
    d = dt.date(2024, 1, 1)
    good = ("R1", "1", "P1", "F", None, None, None, "FRONT", ["A"], d, None, True)
    rows = ([good] * 7
            + [("R2", "1", "P1", None, None, None, None, None, None, d, None, True)] * 2
            + [("R3", "1", "P9", "F", None, None, None, None, [], d, None, True)]
            + [("R4", "1", "P1", "F", None, None, None, None, [], d, dt.date(2023, 1, 1), None)])
    rules = spark.createDataFrame(rows, FITMENT_RULES)
    parts = spark.createDataFrame([("P1", True)], PARTS)
    monkeypatch.setattr(quality, "REPEAT_CHUNK", 2)
    clean, bad = quality.quarantine_invalid_rules(rules, parts)
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["null_is_active", "null_model_type", "null_model_type",
                       "repeated_row", "repeated_row", "repeated_row", "repeated_row",
                       "repeated_row", "repeated_row", "unknown_part"]
    both = clean.unionByName(bad.drop("reason"))
    assert both.count() == rules.count() and both.exceptAll(rules).count() == 0
    assert rules.exceptAll(both).count() == 0
