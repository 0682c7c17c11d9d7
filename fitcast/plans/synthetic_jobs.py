"""Stand-in data jobs: claims and sales drawn from real matches, and source
tables drawn from the real ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF_DATE, REPORTING_YEAR
from ..operators import fitment as fit
from ..sources import generate as gen
from ..sources.schemas import read_sources


def _matches(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_sources(spark, base_dir, "parts", "fitment_rules", "vehicles")
    return fit.fitting_pairs(s["parts"], s["vehicles"], s["fitment_rules"], AS_OF_DATE)


def synthetic_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved stand-in claims for a 1-in-37 hash draw of fitting (vin, market, part)."""
    return gen.generate_claims(_matches(spark, base_dir), REPORTING_YEAR, 37)


def synthetic_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in sale lines for a 1-in-23 hash draw of fitting (vin, market, part)."""
    return gen.generate_sales(_matches(spark, base_dir), REPORTING_YEAR, 23)


def synthetic_sources(spark: SparkSession, base_dir: str, vehicle_count: int | None = None,
                      part_count: int | None = None) -> DataFrame:
    """Draw linked stand-in tables, as large as the real ones by default, and describe each."""
    s = read_sources(spark, base_dir, "parts", "fitment_rules", "replacement_rates", "vehicles", "fleet")
    return gen.describe_sources(gen.generate_sources(
        s, vehicle_count or max(1, s["vehicles"].select("vin").distinct().count()),
        part_count or max(1, s["parts"].select("part_number").distinct().count())))
