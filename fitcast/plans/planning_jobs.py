"""Planning jobs: changes of potential, expected share, build-year defects, learned rates and vehicle reach.

Each job takes ``(spark, base_dir)``. Those that write tables take the folder
to write to as ``out_dir``; without it they use a new folder in the scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF_DATE, REPORTING_YEAR
from ..functions.predicates import in_year
from ..operators import fitment as fit
from ..operators import learned_rates as lr
from ..operators import market as mk
from ..operators import planning as pl
from ..operators import quality as q
from ..session import scratch_path
from ..sources.schemas import read_sources
from ..sources.tables import write_parquet
from .forecast_jobs import forecast_from_sales

_FITMENT = ("parts", "vehicles", "fitment_rules", "fleet")


def _fitting(s: dict[str, DataFrame], dates: list[str], one_row: bool = True) -> DataFrame:
    return fit.fitting_parts_on_dates(s["parts"], s["vehicles"], s["fitment_rules"], dates, one_row=one_row)


def _year_ends(years: list[int]) -> list[str]:
    return [f"{y}-12-31" for y in years]


def potential_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why potential changed from last year to this, per market and part: rules or vehicles in service."""
    s = read_sources(spark, base_dir, *_FITMENT, "replacement_rates")
    years = [REPORTING_YEAR - 1, REPORTING_YEAR]
    return pl.potential_changes(_fitting(s, _year_ends(years)), s["fleet"], s["replacement_rates"], *years)


def build_year_claim_ratio(spark: SparkSession, base_dir: str,
                           years: tuple[int, ...] = (2021, 2022, 2023, 2024, 2025)) -> DataFrame:
    """Claims of each part and build year against those expected at the same ages, to find defects."""
    s = read_sources(spark, base_dir, *_FITMENT, "vehicle_builds", "claims")
    return pl.build_year_claims(_fitting(s, [AS_OF_DATE]), s["fleet"], s["vehicle_builds"], s["claims"], list(years))


def vehicle_reach_cube(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       years: tuple[int, ...] = (2021, 2022, 2023, 2024, 2025)) -> DataFrame:
    """Approximate number of vehicles served by every grouping of markets, parts and years.

    Writes the table ``vehicle_sketches``, from which :func:`fitcast.operators.planning.reach`
    answers further groups without matching again.
    """
    s = read_sources(spark, base_dir, *_FITMENT)
    out = out_dir or scratch_path(spark, "vehicle-reach")
    sketches = pl.reach_sketches(_fitting(s, _year_ends(list(years)), one_row=False), s["fleet"], list(years))
    return pl.reach_cube(write_parquet(sketches, f"{out}/vehicle_sketches"))


def market_share_outlook(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expected share of next year's potential per market and part, from forecast commercial sales.

    Only series that have potential are forecast.
    """
    year = REPORTING_YEAR + 1
    s = read_sources(spark, base_dir, *_FITMENT, "replacement_rates", "vehicle_builds", "commercial_sales")
    out = out_dir or scratch_path(spark, "share-outlook")
    series = F.concat_ws("|", "part_number", "market_code")
    potential = write_parquet(
        mk.potential_outlook(_fitting(s, _year_ends([year])), s["fleet"], s["replacement_rates"], s["vehicle_builds"],
                             [year]).withColumn("series_id", series), f"{out}/potential")
    sold = s["commercial_sales"].withColumn("series_id", series).join(potential.select("series_id"), "series_id", "left_semi")
    forecast = (forecast_from_sales(sold.drop("series_id"), AS_OF_DATE, f"{out}/forecast").where(F.year("ds") == year)
                .groupBy("series_id").agg(F.sum("yhat").alias("forecast_sales_qty")))
    total = F.col("total_market_potential_qty")
    return potential.join(forecast, "series_id", "left").select(
        *mk.PAIR, "reporting_year", "eligible_vehicle_count", "total_market_potential_qty", "forecast_sales_qty",
        F.when(total > 0, 100 * F.col("forecast_sales_qty") / total).alias("expected_market_share_pct"))


def learned_replacement_rates(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              years: tuple[int, ...] = (2021, 2022, 2023, 2024)) -> DataFrame:
    """A complete rate table learned from the claims of earlier years.

    Writes it as ``replacement_rates.parquet``, the form the market jobs read,
    and as ``rate_comparison`` how well it foretells the reporting year's claims.
    """
    s = read_sources(spark, base_dir, *_FITMENT, "claims")
    out = out_dir or scratch_path(spark, "learned-rates")
    every = [*years, REPORTING_YEAR]
    exposure = write_parquet(lr.vehicle_years(_fitting(s, _year_ends(every)), s["fleet"], every), f"{out}/vehicle_years")
    rates = write_parquet(lr.learn_rates(exposure, s["claims"], s["fleet"], list(years), REPORTING_YEAR),
                          f"{out}/replacement_rates.parquet")
    write_parquet(lr.compare_with_claims(rates, exposure, s["claims"], REPORTING_YEAR), f"{out}/rate_comparison")
    return rates


def quarantined_market_share(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             year: int = REPORTING_YEAR) -> DataFrame:
    """The yearly market job with faulty input set aside and reported; returns the written metrics.

    Tables written: ``rejected_rates`` with the reason, ``uncovered_vehicles``
    per part, market and age, ``resent_lines`` of claims and sales in the year,
    and ``market_metrics``.
    """
    s = read_sources(spark, base_dir, *_FITMENT, "replacement_rates", "claims", "commercial_sales")
    out = out_dir or scratch_path(spark, "market-share")
    clean, rejected = q.quarantine_rate_overlaps(s["replacement_rates"])
    write_parquet(rejected, f"{out}/rejected_rates")
    by_age = write_parquet(pl.vehicles_by_age(_fitting(s, _year_ends([year])), s["fleet"], clean, year),
                           f"{out}/vehicles_by_age")
    write_parquet(by_age.where("rate is null").drop("rate"), f"{out}/uncovered_vehicles")

    claims, sales = s["claims"], s["commercial_sales"]
    totals = {
        "claims": pl.totals_without_copies(claims.where(in_year(F.col("claim_date"), year)),
                                           F.col("claim_status") == "APPROVED", "replacement_qty", "warranty_claim_qty"),
        "commercial_sales": pl.totals_without_copies(sales.where(in_year(F.col("sale_date"), year)), F.lit(True),
                                                     "sold_qty", "commercial_sales_qty")}
    totals = {name: write_parquet(df, f"{out}/{name}_totals") for name, df in totals.items()}
    resent = [df.agg(F.coalesce(F.sum("resent_lines"), F.lit(0)).alias("resent_lines"))
              .select(F.lit(name).alias("table_name"), "resent_lines") for name, df in totals.items()]
    write_parquet(resent[0].unionByName(resent[1]), f"{out}/resent_lines")

    actuals = (df.drop("resent_lines") for df in totals.values())
    metrics = mk.captured_share(mk.attach_actuals(pl.covered_potential(by_age), *actuals), year, "uncovered_vehicle_count")
    return write_parquet(metrics, f"{out}/market_metrics")
