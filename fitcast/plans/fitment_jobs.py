"""Fitment jobs: read the source folder and answer one fitment question each.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
file per source table, and returns a lazy DataFrame. The as-of date is the
last day of the reporting year.
"""

from __future__ import annotations

from calendar import monthrange

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF_DATE, REPORTING_YEAR
from ..operators import fitment as fit
from ..session import scratch_path
from ..sources.schemas import read_sources
from . import match_table

_FIT_TABLES = ("parts", "fitment_rules", "vehicles")


def _matches(spark: SparkSession, base_dir: str, as_of: str = AS_OF_DATE,
             classes: tuple[str, ...] = fit.SPECIFICITY_CLASSES) -> DataFrame:
    s = read_sources(spark, base_dir, *_FIT_TABLES)
    return fit.match_fitment(s["parts"], s["vehicles"], s["fitment_rules"], as_of,
                             classes=classes)


def match_fitment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vehicle/part/position/rule match in force on the as-of date."""
    return _matches(spark, base_dir)


def match_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches from rules naming both BM and BR."""
    return _matches(spark, base_dir, classes=("exact",))


def match_bm_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches from rules naming BM with any BR."""
    return _matches(spark, base_dir, classes=("bm_only",))


def match_br_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches from rules naming BR with any BM."""
    return _matches(spark, base_dir, classes=("br_only",))


def match_model_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches from model-wide rules."""
    return _matches(spark, base_dir, classes=("model_only",))


def rules_in_force(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule rows active and effective on the as-of date."""
    rules = read_sources(spark, base_dir, "fitment_rules")["fitment_rules"]
    return fit.rules_in_force(rules, AS_OF_DATE)


def active_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct part numbers with an active parts row."""
    return fit.active_parts(read_sources(spark, base_dir, "parts")["parts"])


def rule_specificity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules in force counted per specificity class."""
    rules = read_sources(spark, base_dir, "fitment_rules")["fitment_rules"]
    return fit.rule_specificity_counts(rules, AS_OF_DATE)


def rules_for_active_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule rows of active parts, at any date."""
    s = read_sources(spark, base_dir, "fitment_rules", "parts")
    return fit.rules_for_parts(s["fitment_rules"], s["parts"])


def distinct_vehicle_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct fitting (vin, part, market) with the number of match rows behind each."""
    return (_matches(spark, base_dir)
            .groupBy("vin", "part_number", "market_code")
            .agg(F.count(F.lit(1)).alias("match_rows")))


def fitment_coverage_by_part(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per part that fits anything: distinct vehicles, markets and rules."""
    return (_matches(spark, base_dir).groupBy("part_number")
            .agg(F.count_distinct("vin").alias("vehicle_count"),
                 F.count_distinct("market_code").alias("market_count"),
                 F.count_distinct("matched_rule_id", "matched_rule_version").alias("rule_count")))


def parts_per_vehicle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fitting VIN: distinct parts, distinct non-null positions and match rows.

    Sets of a vehicle's few hundred parts are built where it was matched;
    several distinct counts would repeat and shuffle the matches for each.
    """
    return (_matches(spark, base_dir).groupBy("vin")
            .agg(F.size(F.collect_set("part_number")).cast("bigint").alias("part_count"),
                 F.size(F.collect_set("fitment_position")).cast("bigint").alias("position_count"),
                 F.count(F.lit(1)).alias("match_rows")))


def unmatched_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """VINs that fit no active part, with their number of snapshot rows."""
    s = read_sources(spark, base_dir, *_FIT_TABLES)
    fitting = fit.fitting_pairs(s["parts"], s["vehicles"], s["fitment_rules"],
                                AS_OF_DATE).select("vin").distinct()
    return (s["vehicles"].where(F.col("vin").isNotNull())
            .groupBy("vin").agg(F.count(F.lit(1)).alias("snapshot_count"))
            .join(fitting, "vin", "left_anti"))


def idle_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules in force for active parts that fit no vehicle."""
    s = read_sources(spark, base_dir, *_FIT_TABLES)
    live = fit.rules_for_parts(fit.rules_in_force(s["fitment_rules"], AS_OF_DATE), s["parts"])
    used = (fit.fitting_pairs(s["parts"], s["vehicles"], s["fitment_rules"], AS_OF_DATE)
            .select(F.col("matched_rule_id").alias("rule_id"),
                    F.col("matched_rule_version").alias("rule_version")).distinct())
    return (live.join(used, ["rule_id", "rule_version"], "left_anti")
            .select("rule_id", "rule_version", "part_number", "model_type").distinct())


def rules_for_unknown_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part numbers used by rules but absent from the parts master."""
    s = read_sources(spark, base_dir, "fitment_rules", "parts")
    known = s["parts"].select("part_number").distinct()
    return (s["fitment_rules"].join(known, "part_number", "left_anti")
            .groupBy("part_number")
            .agg(F.count(F.lit(1)).alias("rule_rows"),
                 F.count_distinct("rule_id", "rule_version").alias("distinct_rules")))


def rule_overlap_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches where several rules or versions give a vehicle the same part at the same position."""
    s = read_sources(spark, base_dir, *_FIT_TABLES)
    rules = fit.rules_with_rivals(s["fitment_rules"], AS_OF_DATE)
    return fit.rule_overlaps(fit.match_fitment(s["parts"], s["vehicles"], rules, AS_OF_DATE))


def applicability_rule_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The match table, built at the end of the year before the reporting year and then followed month by month.

    ``in_table_since`` tells from which of these dates on a match has been in the table.
    """
    s, table_dir = read_sources(spark, base_dir, *_FIT_TABLES), scratch_path(spark, "match-table")
    months = [f"{REPORTING_YEAR}-{month:02d}-{monthrange(REPORTING_YEAR, month)[1]}" for month in range(1, 13)]
    for as_of in (f"{REPORTING_YEAR - 1}-12-31", *months):
        match_table.refresh_matches(s["parts"], s["vehicles"], s["fitment_rules"], as_of, table_dir)
    return match_table.read_matches(spark, table_dir)
