"""Streaming and incremental maintenance of claims, claim totals, demand and metrics.

All jobs read arriving lines with Structured Streaming (file sources with a
declared schema), checkpoint their progress in the shared checkpoint folder,
and write through ``foreachBatch`` sinks that are idempotent per batch id, so
a restart after a stop replays at most the last uncommitted batch with no
lost or repeated effect.

Re-sent copies are exact copies, so they share ``loaded_at``; a batch is
compared with the stored lines of its own range of arrival times only, and
lines may come in any order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.predicates import in_year, share_pct
from ..operators.common import DEFAULT_MAX_BROADCAST_ROWS, has_at_most
from ..operators.fitment import match_fitment
from ..operators.forecast import monthly_demand
from ..operators.quality import CLAIM_COLUMNS
from ..sources.schemas import CLAIMS, COMMERCIAL_SALES, MARKET_METRICS, MATCH_COLUMNS


def read_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving in ``landing_dir``, read as a stream with ``schema``."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def _run(writer, available_now: bool = True):
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- claims ingest

def _null_safe_match(a: DataFrame, b: DataFrame, cols: list[str]) -> F.Column:
    cond = None
    for c in cols:
        term = a[c].eqNullSafe(b[c])
        cond = term if cond is None else cond & term
    return cond


def _stored_by_others(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame | None:
    """Rows that other batches stored in ``table_dir``, or None before the first."""
    try:
        return spark.read.parquet(table_dir).where(F.col("batch_id") != batch_id)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def store_new_rows(rows: DataFrame, batch_id: int, table_dir: str, same: list[str]) -> DataFrame:
    """Write a batch's rows that no earlier batch stored to ``table_dir/batch_id=<id>`` and read them back.

    Rows equal in the columns ``same`` are copies. Copies share ``loaded_at``,
    so only stored rows in the batch's range of it, and those without one, are
    compared: a line counts however late it arrives. A replay overwrites its
    own folder.
    """
    spark = rows.sparkSession
    rows = rows.dropDuplicates(same)
    first, last = rows.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    target = f"{table_dir}/batch_id={batch_id}"
    stored = _stored_by_others(spark, table_dir, batch_id)
    if stored is not None:
        stored = stored.where(F.col("loaded_at").isNull() | F.col("loaded_at").between(first, last)).select(*rows.columns)
        rows = rows.join(stored, _null_safe_match(rows, stored, same), "left_anti")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def ingest_claims_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Append the batch's distinct new claim rows to the claims table."""
    store_new_rows(batch.select(*CLAIM_COLUMNS), batch_id, table_dir, CLAIM_COLUMNS)


def ingest_claims(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Stream claim lines into a clean claims table, dropping exact copies across batches."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: ingest_claims_batch(df, bid, table_dir)))
    _run(writer)


def read_claims_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested claims table, without its batch column."""
    return spark.read.parquet(table_dir).select(*CLAIM_COLUMNS)


# ---------------------------------------------------------------- fitment matches

def incremental_applicability(stream: DataFrame, parts: DataFrame, rules: DataFrame, as_of: str,
                              table_dir: str, checkpoint_dir: str) -> None:
    """Keep the fitment matches current as vehicle snapshots arrive.

    Only the snapshots of a batch are matched. A match that an earlier batch
    stored, from another snapshot of the vehicle, is not stored again; only
    the matches of vehicles that earlier batches had are compared with the
    table, the others are written as they are. Each batch has its own folder,
    which a replay overwrites.
    """
    spark = stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        target = f"{table_dir}/batch_id={batch_id}"
        stored = _stored_by_others(spark, table_dir, batch_id)
        if stored is None:
            match_fitment(parts, batch, rules, as_of).write.mode("overwrite").parquet(target)
            return
        before = stored.select(F.col("vin").alias("_vin")).distinct()
        known = (batch.select(F.col("vin").alias("_known")).distinct()
                 .join(before, F.col("_known").eqNullSafe(F.col("_vin")), "left_semi").persist())
        seen = F.broadcast(known) if has_at_most(known, DEFAULT_MAX_BROADCAST_ROWS) else known
        is_known = F.col("vin").eqNullSafe(F.col("_known"))
        new = match_fitment(parts, batch.join(seen, is_known, "left_anti"), rules, as_of)
        again = match_fitment(parts, batch.join(seen, is_known, "left_semi"), rules, as_of)
        stored = stored.join(seen, is_known, "left_semi").select(*MATCH_COLUMNS)
        again = again.join(stored, _null_safe_match(again, stored, MATCH_COLUMNS), "left_anti")
        new.unionByName(again).write.mode("overwrite").parquet(target)
        known.unpersist()

    _run(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add))


def read_applicability(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained match table, without its batch column."""
    return spark.read.parquet(table_dir).drop("batch_id")


# ---------------------------------------------------------------- sums kept by batch

def store_sums(sums: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write what one batch adds to a table of sums; a replay overwrites it, so it counts once."""
    sums.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_sums(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The table of sums: one row per key, null keys being equal, with what all batches add up to."""
    stored = _stored_by_others(spark, table_dir, -1)
    if stored is None:
        return spark.createDataFrame([], schema)
    return (stored.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in schema.names if c not in keys))
            .select(*schema.names))


# ---------------------------------------------------------------- claim totals

CLAIM_TOTALS = T.StructType([
    T.StructField("market_code", T.StringType()), T.StructField("part_number", T.StringType()),
    T.StructField("claim_year", T.IntegerType()), T.StructField("approved_qty", T.DoubleType()),
    T.StructField("line_count", T.LongType())])
CLAIM_KEYS = ["market_code", "part_number", "claim_year"]


def streaming_claim_totals(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Approved quantity and lines per market, part and claim year, summed per batch; late lines always count."""
    def add(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("claim_status") == "APPROVED").withColumn("claim_year", F.year("claim_date").cast("int"))
        store_sums(lines.groupBy(*CLAIM_KEYS).agg(F.sum("replacement_qty").alias("approved_qty"),
                                                  F.count(F.lit(1)).alias("line_count")), batch_id, table_dir)

    _run(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add))


def read_claim_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The running totals over all batches."""
    return read_sums(spark, table_dir, CLAIM_TOTALS, CLAIM_KEYS)


# ---------------------------------------------------------------- monthly demand

DEMAND = T.StructType([T.StructField("series_id", T.StringType()),
                       T.StructField("ds", T.TimestampType()),
                       T.StructField("y_demand", T.DoubleType())])


def streaming_monthly_demand(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Maintain the monthly demand history from the sales stream.

    Lines are kept beside the history, and a re-sent ``sale_id`` is dropped by
    comparison with them. Each batch stores what its new lines add to their
    series and months, so late lines revise their month.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        lines = store_new_rows(batch, batch_id, f"{table_dir.rstrip('/')}-lines", ["sale_id", "loaded_at"])
        store_sums(monthly_demand(lines), batch_id, table_dir)

    _run(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add))


def read_demand(spark: SparkSession, table_dir: str) -> DataFrame:
    """The demand history over all batches."""
    return read_sums(spark, table_dir, DEMAND, ["series_id", "ds"])


# ---------------------------------------------------------------- market metrics

def arrival_lines(claims: DataFrame, sales: DataFrame) -> DataFrame:
    """Claim and sale lines on one schema: kind, pair, date, quantity, approval, arrival."""
    c = claims.select(F.lit("claim").alias("kind"), "market_code", "part_number",
                      F.col("claim_date").alias("event_date"),
                      F.col("replacement_qty").alias("qty"),
                      (F.col("claim_status") == "APPROVED").alias("approved"), "loaded_at")
    s = sales.select(F.lit("sale").alias("kind"), "market_code", "part_number",
                     F.col("sale_date").alias("event_date"), F.col("sold_qty").alias("qty"),
                     F.lit(True).alias("approved"), "loaded_at")
    return c.unionByName(s)


PAIR = ["market_code", "part_number"]
ACTUALS = T.StructType([T.StructField("market_code", T.StringType()), T.StructField("part_number", T.StringType()),
                        T.StructField("warranty_claim_qty", T.DoubleType()),
                        T.StructField("commercial_sales_qty", T.DoubleType())])


def store_actuals(lines: DataFrame, batch_id: int, table_dir: str, year: int) -> None:
    """Store what a batch of arrival lines adds to the year's claims and sales of each pair."""
    claimed = F.when((F.col("kind") == "claim") & F.col("approved"), F.col("qty"))
    sums = lines.where(in_year(F.col("event_date"), year)).groupBy(*PAIR).agg(
        F.sum(claimed).alias("warranty_claim_qty"),
        F.sum(F.when(F.col("kind") == "sale", F.col("qty"))).alias("commercial_sales_qty"))
    store_sums(sums, batch_id, f"{table_dir}/actuals")


def incremental_market_metrics(potential: DataFrame, stream: DataFrame, table_dir: str,
                               checkpoint_dir: str, year: int) -> None:
    """Keep the year's market metrics current as claim and sale lines arrive.

    The potential is stored by the first run; each batch stores the claims and
    sales that it adds.
    """
    if _stored_by_others(stream.sparkSession, f"{table_dir}/potential", -1) is None:
        store_sums(potential.withColumn("reporting_year", F.lit(year).cast("int")), 0, f"{table_dir}/potential")
    _run(stream.writeStream.option("checkpointLocation", checkpoint_dir)
         .foreachBatch(lambda batch, batch_id: store_actuals(batch, batch_id, table_dir, year)))


def read_market_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Market metrics from the stored potential and what all batches add up to."""
    actuals = read_sums(spark, f"{table_dir}/actuals", ACTUALS, PAIR)
    return (spark.read.parquet(f"{table_dir}/potential").join(actuals, PAIR, "left")
            .withColumn("warranty_claim_qty", F.coalesce("warranty_claim_qty", F.lit(0.0)))
            .withColumn("captured_market_share_pct",
                        share_pct(F.col("commercial_sales_qty"), F.col("total_market_potential_qty")))
            .select(*MARKET_METRICS.names))


__all__ = ["read_stream", "ingest_claims", "ingest_claims_batch", "read_claims_table",
           "incremental_applicability", "read_applicability",
           "streaming_claim_totals", "read_claim_totals", "streaming_monthly_demand", "read_demand",
           "arrival_lines", "incremental_market_metrics", "read_market_metrics",
           "CLAIMS", "COMMERCIAL_SALES"]
