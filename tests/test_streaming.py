"""Streaming maintenance on small made-up arrivals: copies, late lines, restarts."""

import datetime as dt
import os
import tempfile

import pytest

from fitcast.sources.schemas import CLAIMS, COMMERCIAL_SALES
from fitcast.streaming import maintain as st

D, T = dt.date, dt.datetime


def claim(i, day, status="APPROVED", qty=1.0, market="US", loaded=None):
    loaded = loaded or T(2025, 1, day)
    return (f"C{i}", f"V{i}", market, "P1", D(2025, 1, day), status, qty, loaded)


BATCHES = [
    [claim(1, 1), claim(1, 1), claim(2, 2, qty=None)],
    [claim(1, 1), claim(3, 3, market=None), claim(4, 4, status="approved")],
    [claim(5, 5, loaded=T(2026, 2, 1)), claim(6, 6, qty=-1.0)],
]


def land(spark, root, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, CLAIMS).coalesce(1).write.parquet(f"{root}/b{i:03d}")
        stamp = 1_600_000_000 + 60 * i
        for dirpath, _, files in os.walk(f"{root}/b{i:03d}"):
            for f in files:
                os.utime(os.path.join(dirpath, f), (stamp, stamp))


@pytest.fixture
def tmp():
    return tempfile.mkdtemp(prefix="fitcast-stream-test-")


def test_ingest_drops_copies_and_resumes(spark, tmp):
    landing, table, ckpt = f"{tmp}/landing", f"{tmp}/table", f"{tmp}/ckpt"
    land(spark, landing, BATCHES[:2])
    st.ingest_claims(st.read_stream(spark, landing + "/*", CLAIMS), table, ckpt)
    # Stop, then more files arrive; the restart reads only the new file.
    spark.createDataFrame(BATCHES[2], CLAIMS).coalesce(1).write.parquet(f"{landing}/b002")
    st.ingest_claims(st.read_stream(spark, landing + "/*", CLAIMS), table, ckpt)
    got = st.read_claims_table(spark, table)
    want = spark.createDataFrame([r for b in BATCHES for r in b], CLAIMS).distinct()
    assert got.count() == want.count() == 6
    assert got.exceptAll(want).count() == 0


def test_ingest_batch_replay_is_idempotent(spark, tmp):
    table = f"{tmp}/table"
    batch = spark.createDataFrame(BATCHES[0], CLAIMS)
    st.ingest_claims_batch(batch, 0, table)
    st.ingest_claims_batch(batch, 0, table)
    st.ingest_claims_batch(spark.createDataFrame(BATCHES[1], CLAIMS), 1, table)
    assert st.read_claims_table(spark, table).count() == 4


def test_claim_totals_count_late_and_repeated_lines(spark, tmp):
    landing, table, ckpt = f"{tmp}/landing", f"{tmp}/totals", f"{tmp}/ckpt"
    land(spark, landing, BATCHES)
    st.streaming_claim_totals(st.read_stream(spark, landing + "/*", CLAIMS), table, ckpt)
    rows = {(r.market_code, r.claim_year): (r.approved_qty, r.line_count)
            for r in st.read_claim_totals(spark, table).collect()}
    # Approved lines: C1 three times, C2 (null qty), C3 (null market), C5 (late), C6 (-1).
    assert rows == {("US", 2025): (3.0 + 1.0 - 1.0, 6), (None, 2025): (1.0, 1)}


def test_demand_ignores_resent_sale_ids_across_batches(spark, tmp):
    landing, table, ckpt = f"{tmp}/landing", f"{tmp}/demand", f"{tmp}/ckpt"
    t = T(2025, 3, 1)
    sales = [
        [("S1", "US", "P1", D(2025, 1, 5), 2.0, t), ("S2", "US", "P1", D(2025, 1, 6), 1.0, t)],
        [("S1", "US", "P1", D(2025, 1, 5), 2.0, t),
         ("S3", "US", "P1", D(2025, 1, 9), 4.0, T(2025, 9, 1))],
    ]
    for i, rows in enumerate(sales):
        spark.createDataFrame(rows, COMMERCIAL_SALES).coalesce(1).write.parquet(f"{landing}/b{i}")
        for dirpath, _, files in os.walk(f"{landing}/b{i}"):
            for f in files:
                os.utime(os.path.join(dirpath, f), (1_600_000_000 + i * 60,) * 2)
    st.streaming_monthly_demand(st.read_stream(spark, landing + "/*", COMMERCIAL_SALES),
                                table, ckpt)
    out = st.read_demand(spark, table).collect()
    assert [(r.series_id, r.ds, r.y_demand) for r in out] == [("P1|US", T(2025, 1, 31), 7.0)]


def test_metrics_add_up_over_batches_and_replays(spark, tmp):
    potential = spark.createDataFrame(
        [("US", "P1", 2, 1.0), ("US", "P2", 1, 0.0)],
        "market_code string, part_number string, eligible_vehicle_count bigint, "
        "total_market_potential_qty double")
    table = f"{tmp}/metrics"
    st.store_sums(potential.selectExpr("*", "2025 as reporting_year"), 0, f"{table}/potential")
    before = {r.part_number: (r.warranty_claim_qty, r.commercial_sales_qty) for r in st.read_market_metrics(spark, table).collect()}
    assert before == {"P1": (0.0, None), "P2": (0.0, None)}
    claims = spark.createDataFrame([claim(1, 1, qty=2.0), claim(2, 2, market="FR")], CLAIMS)
    sales = spark.createDataFrame([("S1", "US", "P1", D(2025, 2, 1), 3.0, T(2025, 2, 2)),
                                   ("S2", "US", "P1", D(2024, 2, 1), 9.0, T(2025, 2, 2))], COMMERCIAL_SALES)
    for batch_id in (0, 0, 1):  # the first batch is replayed, the second has the same lines again
        st.store_actuals(st.arrival_lines(claims, sales), batch_id, table, 2025)
    got = {(r.market_code, r.part_number):
           (r.warranty_claim_qty, r.commercial_sales_qty, r.captured_market_share_pct)
           for r in st.read_market_metrics(spark, table).collect()}
    assert got == {("US", "P1"): (4.0, 6.0, 600.0), ("US", "P2"): (0.0, None, None)}


def test_sums_treat_null_keys_as_equal_and_skip_null_values(spark, tmp):
    schema = spark.createDataFrame([], "part string, ds date, qty double").schema
    table, day = f"{tmp}/table", D(2025, 1, 1)
    assert st.read_sums(spark, table, schema, ["part", "ds"]).count() == 0
    for batch_id in range(4):
        rows = [("A", day, float(batch_id)), (None, day, None if batch_id % 2 else 1.0), (f"P{batch_id}", None, None)]
        for _ in range(2):
            st.store_sums(spark.createDataFrame(rows, schema), batch_id, table)
    got = {(r.part, r.ds): r.qty for r in st.read_sums(spark, table, schema, ["part", "ds"]).collect()}
    assert got == {("A", day): 6.0, (None, day): 2.0} | {(f"P{i}", None): None for i in range(4)}
