"""Input quality: contract checks, quarantines and anomaly reports.

Interval and band overlaps are found with sweeps over window functions (per
VIN, or per part and market), never by pairing every row of a group with
every other row, so a group's cost stays linear in its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.predicates import wildcard_allows
from .fitment import normalize_options

# Grain (key columns) of each source table that has one.
GRAINS: dict[str, list[str]] = {
    "parts": ["part_number"],
    "fitment_rules": ["rule_id", "rule_version", "fitment_position"],
    "fleet": ["vin", "market_code", "valid_from"],
    "replacement_rates": ["part_number", "market_code", "age_min_years"],
    "commercial_sales": ["sale_id"],
    "demand_history": ["series_id", "ds"],
}

# Columns that must be filled in each source table.
REQUIRED: dict[str, list[str]] = {
    "parts": ["part_number", "is_active"],
    "fitment_rules": ["rule_id", "rule_version", "fitment_position", "is_active",
                      "model_type", "valid_from"],
    "vehicles": ["vin", "model_type"],
    "fleet": ["vin", "market_code", "valid_from", "is_active"],
    "replacement_rates": ["part_number", "market_code", "age_min_years", "is_active"],
    "claims": ["claim_id", "vin", "market_code", "part_number", "claim_date", "claim_status"],
    "commercial_sales": ["sale_id"],
    "demand_history": ["series_id", "ds"],
}


def duplicate_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of rows whose key (nulls equal) occurs more than once, as one row."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("violation_count")))


def any_null(cols: list[str]) -> F.Column:
    """Aggregate: number of rows with a null in any of ``cols``."""
    return F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])).cast("bigint")


def null_required_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Number of rows with a null in any of ``cols``, as one row."""
    return df.agg(any_null(cols).alias("violation_count"))


def check_contract(tables: dict[str, DataFrame]) -> DataFrame:
    """Contract violations per table: ``duplicate_key`` for tables with a grain and
    ``null_required`` for all, zero counts included.

    Tables are expected to be read through the declared schemas, which already
    fail on a missing column or a wrong type.
    """
    rows = []
    for name in REQUIRED:
        if name not in tables:
            continue
        df = tables[name]
        if name in GRAINS:
            rows.append(duplicate_key_rows(df, GRAINS[name]).select(
                F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                "violation_count"))
        rows.append(null_required_rows(df, REQUIRED[name]).select(
            F.lit(name).alias("table_name"), F.lit("null_required").alias("check_name"),
            "violation_count"))
    return reduce(DataFrame.unionByName, rows)


RULE_COLUMNS = ["rule_id", "rule_version", "part_number", "model_type", "bm_type", "br_type",
                "market_code", "fitment_position", "required_options", "valid_from",
                "valid_to", "is_active"]


def _row_checks(rules: DataFrame, parts: DataFrame) -> DataFrame:
    """Every rule row with its first row-level violation (null when it passes)."""
    known = parts.select(F.col("part_number").alias("_known")).distinct()
    r = rules.join(known, rules["part_number"] == known["_known"], "left")
    first = (F.when(F.col("model_type").isNull(), "null_model_type")
             .when(F.col("valid_from").isNull(), "null_valid_from")
             .when(F.col("is_active").isNull(), "null_is_active")
             .when(F.col("valid_to") < F.col("valid_from"), "reversed_interval")
             .when(F.col("_known").isNull(), "unknown_part"))
    return r.select(*RULE_COLUMNS, first.alias("reason"))


# Largest number of repeated copies one task writes for a single group of
# identical rows; bigger groups are split over several tasks.
REPEAT_CHUNK = 100_000


def quarantine_invalid_rules(rules: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rule rows into (clean rows, quarantined rows with reason).

    Reasons in order: null model, null start, null flag, reversed interval,
    unknown part, and ``repeated_row`` for all but one of k identical rows
    that pass those checks. Identical rows are counted with a grouped
    aggregation (combined map-side, so a huge group of copies costs no single
    task more than its share), and the k - 1 repeats are re-emitted in chunks
    of at most ``REPEAT_CHUNK`` rows spread over partitions. Clean plus
    quarantined rows equal the input as a multiset.
    """
    checked = _row_checks(rules, parts)
    failed = checked.where(F.col("reason").isNotNull())
    groups = (checked.where(F.col("reason").isNull()).groupBy(*RULE_COLUMNS)
              .agg(F.count(F.lit(1)).alias("_k")))
    clean = groups.select(*RULE_COLUMNS)
    extra = F.col("_k") - 1
    chunks = (groups.where(extra > 0)
              .select(*RULE_COLUMNS, "_k", F.explode(F.sequence(
                  F.lit(0), ((extra - 1) / REPEAT_CHUNK).cast("long"))).alias("_c")))
    chunks = chunks.repartition(*RULE_COLUMNS[:3], "_c")
    first_copy = F.col("_c") * REPEAT_CHUNK + 1
    last_copy = F.least(extra, (F.col("_c") + 1) * REPEAT_CHUNK)
    repeats = (chunks.select(*RULE_COLUMNS, F.explode(F.sequence(first_copy, last_copy)))
               .select(*RULE_COLUMNS, F.lit("repeated_row").alias("reason")))
    return clean, failed.unionByName(repeats)


def classify_rules(rules: DataFrame, parts: DataFrame) -> DataFrame:
    """Every rule row with the first contract violation it has (null when clean)."""
    clean, bad = quarantine_invalid_rules(rules, parts)
    return clean.withColumn("reason", F.lit(None).cast("string")).unionByName(bad)


RATE_COLUMNS = ["part_number", "market_code", "age_min_years", "age_max_years",
                "annual_replacement_rate", "is_active"]


def classify_rates(rates: DataFrame) -> DataFrame:
    """Active rate rows with ``invalid_band``, ``overlap`` or null (clean).

    The sweep runs over distinct bands per part and market (at most one row
    per pair of integer ages, however many rows repeat a band): ordered by
    band start, a band overlaps an earlier one when the largest earlier band
    end reaches its start, and a later one when the next band start is within
    it; a band held by two or more rows overlaps itself. The flags are then
    joined back to every row occurrence.
    """
    a = rates.where(F.col("is_active"))
    valid = (F.col("age_min_years").isNotNull() & F.col("age_max_years").isNotNull()
             & (F.col("age_min_years") <= F.col("age_max_years")))
    band_keys = ["part_number", "market_code", "age_min_years", "age_max_years"]
    bands = a.where(valid).groupBy(*band_keys).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("part_number", "market_code").orderBy("age_min_years",
                                                                 "age_max_years")
    prev_max = F.max("age_max_years").over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_min = F.lead("age_min_years").over(w)
    overlap = ((F.col("_n") > 1) | F.coalesce(prev_max >= F.col("age_min_years"), F.lit(False))
               | F.coalesce(next_min <= F.col("age_max_years"), F.lit(False)))
    flags = bands.select(*band_keys, overlap.alias("_overlap"))
    checked = a.where(valid).join(flags, band_keys, "left").select(
        *RATE_COLUMNS, F.when(F.col("_overlap"), F.lit("overlap")).alias("reason"))
    invalid = a.where(~valid).select(*RATE_COLUMNS, F.lit("invalid_band").alias("reason"))
    return checked.unionByName(invalid)


def quarantine_rate_overlaps(rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split active rate rows into (clean rows, quarantined rows with reason)."""
    c = classify_rates(rates)
    return (c.where(F.col("reason").isNull()).select(*RATE_COLUMNS),
            c.where(F.col("reason").isNotNull()))


def fleet_interval_overlaps(fleet: DataFrame) -> DataFrame:
    """Per VIN, unordered pairs of distinct active fleet rows whose intervals share a
    day, and how many of those pairs span two markets.

    Intervals are first summed to starts and ends per VIN, market and day, so
    a window holds at most one row per day however many rows a VIN has. On a
    day, each of its starts overlaps the intervals still open (an interval is
    closed on the day after its end) and the other starts of that day.
    """
    rows = (fleet.where(F.col("is_active")).distinct()
            .where(F.col("valid_from").isNotNull()
                   & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from")))))
    days = F.array(F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                   F.struct(F.date_add("valid_to", 1).alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    per_day = (rows.select("vin", "market_code", F.inline(days)).where("day is not null")
               .groupBy("vin", "market_code", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))

    def pairs(events: DataFrame, keys: list[str], name: str) -> DataFrame:
        until = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        starts = F.col("starts")
        still_open = F.sum(starts - F.col("ends")).over(until) - starts
        found = events.withColumn("_pairs", starts * still_open + F.floor(starts * (starts - 1) / 2))
        return found.groupBy("vin").agg(F.sum("_pairs").cast("bigint").alias(name))

    per_vin = per_day.groupBy("vin", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    every = pairs(per_vin, ["vin"], "overlap_pairs").where("overlap_pairs > 0")
    return every.join(pairs(per_day, ["vin", "market_code"], "_same_pairs"), "vin").select(
        "vin", "overlap_pairs", (F.col("overlap_pairs") - F.col("_same_pairs")).alias("cross_market_pairs"))


def vehicle_snapshot_conflicts(vehicles: DataFrame) -> DataFrame:
    """VINs with two or more different snapshots (options compared as sets)."""
    snaps = vehicles.select("vin", "market_code", "model_type", "bm_type", "br_type",
                            normalize_options("installed_options").alias("opts"))
    return (snaps.groupBy("vin")
            .agg(F.count_distinct(F.struct("market_code", "model_type", "bm_type",
                                           "br_type", "opts")).alias("snapshot_count"),
                 F.count_distinct("market_code").alias("market_count"))
            .where(F.col("snapshot_count") >= 2))


CLAIM_COLUMNS = ["claim_id", "vin", "market_code", "part_number", "claim_date",
                 "claim_status", "replacement_qty", "loaded_at"]


def duplicate_claim_lines(claims: DataFrame) -> DataFrame:
    """Claim lines equal in all columns that occur more than once, with their copies."""
    return (claims.groupBy(*CLAIM_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def anti_join_keyed(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``rows`` whose keys equal no row of ``other``; a null key never equals.

    Rows with a null key are passed around the join instead of through it, so
    however many there are they are not shuffled into the one partition that
    null hashes to.
    """
    has_null = None
    for k in keys:
        term = F.col(k).isNull()
        has_null = term if has_null is None else has_null | term
    keyed = rows.where(~has_null).join(other, keys, "left_anti")
    return keyed.unionByName(rows.where(has_null)).select(*rows.columns)


def claims_unknown_vin(claims: DataFrame, vehicles: DataFrame, fleet: DataFrame) -> DataFrame:
    """Claim lines whose VIN is null or known to neither vehicles nor fleet."""
    known = vehicles.select("vin").unionByName(fleet.select("vin")).distinct()
    return anti_join_keyed(claims.select(*CLAIM_COLUMNS), known, ["vin"])


MISMATCH_REASONS = ("unknown_vehicle", "other_market", "inactive_part", "no_rule", "model", "variant",
                    "rule_market", "options")


def claim_mismatch_reasons(claims: DataFrame, parts: DataFrame, rules: DataFrame,
                           vehicles: DataFrame) -> DataFrame:
    """Why the part of a claim does not fit its vehicle, per distinct vehicle, market and part.

    ``claims`` are lines without a fitting rule and ``rules`` those in force.
    The conditions of ``MISMATCH_REASONS`` are tested in order, each on what met
    the earlier ones: the reason is the one that the best pair of a vehicle
    snapshot and a rule fails.
    """
    key = ["vin", "market_code", "part_number"]
    claimed = claims.groupBy(*key).agg(F.count(F.lit(1)).alias("claim_lines"))
    snapshots = vehicles.select("vin", F.col("market_code").alias("_market"), F.col("model_type").alias("_model"),
                                F.col("bm_type").alias("_bm"), F.col("br_type").alias("_br"),
                                normalize_options("installed_options").alias("_installed")).distinct()
    active = parts.where("is_active").select("part_number", F.lit(True).alias("_active")).distinct()
    ruled = rules.select("part_number", F.lit(True).alias("_ruled")).distinct()
    per_model = rules.select(
        F.col("part_number").alias("_part"), F.col("model_type").alias("_rule_model"), "bm_type", "br_type",
        F.col("market_code").alias("_rule_market"), normalize_options("required_options").alias("_required")).distinct()
    pairs = (claimed.join(snapshots.withColumn("_known", F.lit(True)), "vin", "left")
             .join(active, "part_number", "left").join(ruled, "part_number", "left")
             .join(per_model, (F.col("part_number") == F.col("_part")) & (F.col("_model") == F.col("_rule_model"))
                   & (F.col("market_code") == F.col("_market")), "left"))
    met = [F.col("_known"), F.col("market_code") == F.col("_market"), F.col("_active"), F.col("_ruled"),
           F.col("_part").isNotNull(),
           wildcard_allows(F.col("bm_type"), F.col("_bm")) & wildcard_allows(F.col("br_type"), F.col("_br")),
           wildcard_allows(F.col("_rule_market"), F.col("market_code"))]
    failed = F.lit(len(met))
    for i, condition in reversed(list(enumerate(met))):
        failed = F.when(F.coalesce(condition, F.lit(False)), failed).otherwise(F.lit(i))
    reasons = F.array(*map(F.lit, MISMATCH_REASONS))
    return (pairs.groupBy(*key, "claim_lines").agg(F.max(failed).alias("_failed"))
            .select(*key, F.get(reasons, F.col("_failed")).alias("reason"), "claim_lines"))


def rate_band_gaps(rates: DataFrame) -> DataFrame:
    """Longest runs of ages, from 0 to a part and market's largest band end, that no active band covers.

    Equal bands are merged first, so a window holds at most the distinct age
    bands of one part and market.
    """
    pair = ["part_number", "market_code"]
    bands = (rates.where(F.col("is_active") & (F.col("age_min_years") <= F.col("age_max_years")))
             .select(*pair, "age_min_years", "age_max_years").distinct())
    before = (Window.partitionBy(*pair).orderBy("age_min_years", "age_max_years")
              .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.greatest(F.lit(-1).cast("bigint"), F.max("age_max_years").over(before))
    return (bands.withColumn("_covered", covered)
            .where(F.col("age_min_years") > F.col("_covered") + 1)
            .select(*pair, (F.col("_covered") + 1).alias("gap_from_age"),
                    (F.col("age_min_years") - 1).alias("gap_to_age")))
