"""Quality jobs: contract checks, quarantines and anomaly reports over the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF_DATE, REPORTING_YEAR
from ..functions.predicates import in_year
from ..operators import fitment as fit
from ..operators import market as mk
from ..operators import quality as q
from ..session import scratch_path
from ..sources.schemas import read_sources
from ..sources.tables import write_parquet


def check_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated grain keys and missing required values of every source table.

    Reading through the declared schemas fails on a missing column or type.
    """
    return q.check_contract(read_sources(spark, base_dir, *q.REQUIRED))


def quarantine_invalid_rules(spark: SparkSession, base_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Validate rules: write clean and quarantined rows as tables, return the quarantined."""
    s = read_sources(spark, base_dir, "fitment_rules", "parts")
    clean, bad = q.quarantine_invalid_rules(s["fitment_rules"], s["parts"])
    out = out_dir or scratch_path(spark, "rule_quarantine")
    write_parquet(clean, f"{out}/fitment_rules_clean")
    return write_parquet(bad, f"{out}/fitment_rules_quarantine")


def quarantine_rate_overlaps(spark: SparkSession, base_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Split active rates: write clean and quarantined rows as tables, return the quarantined."""
    rates = read_sources(spark, base_dir, "replacement_rates")["replacement_rates"]
    clean, bad = q.quarantine_rate_overlaps(rates)
    out = out_dir or scratch_path(spark, "rate_quarantine")
    write_parquet(clean, f"{out}/replacement_rates_clean")
    return write_parquet(bad, f"{out}/replacement_rates_quarantine")


def fleet_interval_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """VINs whose active fleet intervals overlap, with pair counts."""
    return q.fleet_interval_overlaps(read_sources(spark, base_dir, "fleet")["fleet"])


def vehicle_snapshot_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """VINs whose snapshots disagree."""
    return q.vehicle_snapshot_conflicts(read_sources(spark, base_dir, "vehicles")["vehicles"])


def duplicate_claim_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim lines delivered more than once, with their copies."""
    return q.duplicate_claim_lines(read_sources(spark, base_dir, "claims")["claims"])


def claims_unknown_vin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim lines whose VIN is known to neither vehicles nor fleet."""
    s = read_sources(spark, base_dir, "claims", "vehicles", "fleet")
    return q.claims_unknown_vin(s["claims"], s["vehicles"], s["fleet"])


def claims_without_fitment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved claim lines of the year whose part does not fit the claimed vehicle."""
    return _claims_without_fitment(read_sources(spark, base_dir, "claims", "parts", "fitment_rules", "vehicles"))


def claim_mismatch_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first fitment condition that fails for each vehicle and part claimed without fitment."""
    s = read_sources(spark, base_dir, "claims", "parts", "fitment_rules", "vehicles")
    return q.claim_mismatch_reasons(_claims_without_fitment(s), s["parts"],
                                    fit.rules_in_force(s["fitment_rules"], AS_OF_DATE), s["vehicles"])


def _claims_without_fitment(s: dict[str, DataFrame]) -> DataFrame:
    approved = s["claims"].where((F.col("claim_status") == "APPROVED")
                                 & in_year(F.col("claim_date"), REPORTING_YEAR))
    # Only claimed vehicles and parts can decide a claim line.
    vehicles = s["vehicles"].join(approved.select("vin"), "vin", "left_semi").select(*s["vehicles"].columns)
    rules = s["fitment_rules"].join(approved.select("part_number"), "part_number", "left_semi").select(
        *s["fitment_rules"].columns)
    key = ["vin", "market_code", "part_number"]
    fitting = fit.fitting_parts_on_dates(s["parts"], vehicles, rules, [AS_OF_DATE]).select(*key)
    fitting_claimed = mk.join_by_vin(fitting, approved.select(*key).distinct(), ("market_code", "part_number"), "left_semi")
    return q.anti_join_keyed(approved.select(*q.CLAIM_COLUMNS), fitting_claimed.distinct(), key)


def rate_band_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle ages that the active rate bands of a part and market leave out."""
    return q.rate_band_gaps(read_sources(spark, base_dir, "replacement_rates")["replacement_rates"])
