"""Planning figures derived from fitment, fleet and facts.

Why potential changed between two years, which build years claim more than
their age explains, how many vehicles any group of markets and parts reaches,
and a yearly potential that sets faulty rates and re-sent lines aside. As in
:mod:`fitcast.operators.market`, vehicles are counted per age before rates are
joined, and years are bits of one row until counts are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.predicates import in_year
from .market import PAIR, active_rates, fleet_on_years, join_by_vin, one_fleet_row


def served_years(fitting: DataFrame, fleet: DataFrame, years: list[int]) -> DataFrame:
    """``(vin, part_number, market_code, on_dates, in_years)``, once per fitting part of a vehicle in service.

    Bits of ``in_years`` are the years in which a fleet row of the vehicle and market is in service.
    """
    in_years = fleet_on_years(fleet, years).groupBy("vin", "market_code").agg(F.bit_or("in_years").alias("in_years"))
    return join_by_vin(fitting, in_years)


def potential_changes(fitting: DataFrame, fleet: DataFrame, rates: DataFrame, before: int, after: int) -> DataFrame:
    """Potential of two years per market and part, and what made the difference.

    ``fitting`` has bit 0 for ``before`` and bit 1 for ``after``. Gained and
    lost fitment is valued with the fleet of ``before``, a changed fleet with
    the fitment of ``after``, so the parts add up to the whole difference.
    Every fleet and rate row counts; without a rate a vehicle adds 0.
    """
    names = [f"potential_{before}_qty", f"potential_{after}_qty", "fitment_gained_qty", "fitment_lost_qty",
             "fleet_gained_qty", "fleet_lost_qty"]
    on, rows = F.col("on_dates"), F.col("in_years")
    old_fit, new_fit = on.bitwiseAND(1) > 0, on.bitwiseAND(2) > 0
    old_row, new_row = rows.bitwiseAND(1) > 0, rows.bitwiseAND(2) > 0
    kinds = [old_fit & old_row, new_fit & new_row, new_fit & ~old_fit & old_row, old_fit & ~new_fit & old_row,
             new_fit & new_row & ~old_row, new_fit & old_row & ~new_row]
    counts = (join_by_vin(fitting, fleet_on_years(fleet, [before, after]))
              .where(new_fit | old_row).groupBy(*PAIR, F.col("vehicle_age_years").alias("age"))
              .agg(*(F.sum(F.when(kind, F.col("n_rows")).otherwise(0)).alias(name)
                     for kind, name in zip(kinds, names))))
    r = (active_rates(rates).groupBy("part_number", "market_code", "age_min_years", "age_max_years")
         .agg(F.sum("annual_replacement_rate").alias("_rate"))
         .withColumnsRenamed({"part_number": "_part", "market_code": "_market"}))
    covers = ((F.col("part_number") == F.col("_part")) & (F.col("market_code") == F.col("_market"))
              & F.col("age").between(F.col("age_min_years"), F.col("age_max_years")))
    return counts.join(r, covers, "left").groupBy(*PAIR).agg(
        *(F.sum(F.col(name) * F.coalesce("_rate", F.lit(0.0))).alias(name) for name in names))


def build_year_claims(fitting: DataFrame, fleet: DataFrame, builds: DataFrame, claims: DataFrame,
                      years: list[int]) -> DataFrame:
    """Claims per part and build year beside those expected at the same vehicle ages.

    A vehicle and part make one vehicle-year per year in service, in whatever
    markets. The expected number is the part's claims per vehicle-year at each
    age, over all build years. Vehicles without a real build date are left out.
    """
    unknown = F.lit("1900-01-01").cast("date")
    built = (builds.where(F.col("built_on") != unknown).groupBy("vin")
             .agg(F.year(F.min("built_on")).alias("build_year")))
    claimed = (claims.where((F.col("claim_status") == "APPROVED") & (F.col("replacement_qty") > 0)
                            & F.col("vin").isNotNull()
                            & F.col("claim_date").between(F.lit(f"{min(years)}-01-01").cast("date"),
                                                          F.lit(f"{max(years)}-12-31").cast("date")))
               .groupBy("vin", "part_number")
               .agg(F.struct(*(F.count_if(in_year(F.col("claim_date"), y)).alias(f"_c{y}") for y in years)).alias("_counts"))
               .groupBy("vin").agg(F.map_from_entries(F.collect_list(F.struct("part_number", "_counts"))).alias("_claimed")))
    # The claims of a vehicle come with it, so that its parts, far more rows, stay where they were matched.
    vehicles = built.join(claimed, "vin", "left")
    served = (served_years(fitting, fleet, years).groupBy("vin", "part_number").agg(F.bit_or("in_years").alias("in_years"))
              .join(vehicles.hint("shuffle_hash"), "vin")
              .select("part_number", "build_year", "in_years", F.try_element_at("_claimed", F.col("part_number")).alias("_c")))
    bit = {y: F.shiftright("in_years", i).bitwiseAND(F.lit(1)) for i, y in enumerate(years)}
    sums = served.groupBy("part_number", "build_year").agg(
        *(F.sum(bit[y]).alias(f"_n{y}") for y in years),
        *(F.coalesce(F.sum(bit[y] * F.col(f"_c._c{y}")), F.lit(0)).alias(f"_k{y}") for y in years))
    by_age = sums.select("part_number", "build_year", F.inline(F.array(*(
        F.struct((F.lit(y) - F.col("build_year")).alias("age"), F.col(f"_n{y}").alias("n"), F.col(f"_k{y}").alias("k"))
        for y in years)))).where("n > 0 and age >= 0")
    same_age = Window.partitionBy("part_number", "age")  # at most one row per year
    rate = F.sum("k").over(same_age) / F.sum("n").over(same_age)
    expected = F.col("expected_claim_count")
    return (by_age.withColumn("_expected", F.col("n") * rate).groupBy("part_number", "build_year")
            .agg(F.sum("n").alias("vehicle_years"), F.sum("k").alias("claim_count"),
                 F.sum("_expected").alias("expected_claim_count"))
            .withColumn("claim_ratio", F.when(expected > 0, F.col("claim_count") / expected)))


REACH = ["market_code", "part_number", "reporting_year"]


def reach_sketches(fitting: DataFrame, fleet: DataFrame, years: list[int], precision: int = 12) -> DataFrame:
    """A distinct-count sketch of the vehicles served per market, part and year.

    ``fitting`` has one bit per year. Sketches of any groups merge without
    counting a vehicle twice; 2^``precision`` registers give a standard error of 1.04 / sqrt(2^precision).
    """
    served = served_years(fitting, fleet, years).withColumn("_on", F.col("on_dates").bitwiseAND(F.col("in_years")))
    # One sketch for all years that a vehicle has in common; the leading number spares comparing the codes when rows are sorted.
    together = (served.where("_on <> 0").groupBy(F.xxhash64(*PAIR, "_on").alias("_group"), *PAIR, "_on")
                .agg(F.hll_sketch_agg("vin", precision).alias("_vehicles")))
    each = F.array(*(F.when(F.getbit("_on", F.lit(i)) == 1, F.lit(year)) for i, year in enumerate(years)))
    return (together.select(*PAIR, F.explode(F.array_compact(each)).alias("reporting_year"), "_vehicles")
            .groupBy(*REACH).agg(F.hll_union_agg("_vehicles").alias("vehicles")))


def reach(sketches: DataFrame, *by: str) -> DataFrame:
    """Approximate number of distinct vehicles per group of stored sketches; filter the sketches first to narrow it."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("approx_vehicle_count"))


def reach_cube(sketches: DataFrame) -> DataFrame:
    """:func:`reach` for every grouping of market, part and year; null stands for all values."""
    return sketches.cube(*REACH).agg(
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("approx_vehicle_count"))


def vehicles_by_age(fitting: DataFrame, fleet: DataFrame, clean_rates: DataFrame, year: int) -> DataFrame:
    """``(market_code, part_number, vehicle_age_years, vehicle_count, rate)``, each vehicle at its latest fleet row.

    ``clean_rates`` has at most one band for an age; ``rate`` is null where none covers it.
    """
    rows = one_fleet_row(fleet, year).select("vin", "market_code", "vehicle_age_years")
    counts = (join_by_vin(fitting, rows)
              .groupBy(*PAIR, "vehicle_age_years").agg(F.count(F.lit(1)).alias("vehicle_count")))
    r = clean_rates.select(F.col("part_number").alias("_part"), F.col("market_code").alias("_market"),
                           "age_min_years", "age_max_years", F.col("annual_replacement_rate").alias("rate"))
    covers = ((F.col("part_number") == F.col("_part")) & (F.col("market_code") == F.col("_market"))
              & F.col("vehicle_age_years").between(F.col("age_min_years"), F.col("age_max_years")))
    return counts.join(r, covers, "left").select(*PAIR, "vehicle_age_years", "vehicle_count", "rate")


def covered_potential(by_age: DataFrame) -> DataFrame:
    """Vehicles, vehicles without a rate, and potential of the others; null, not 0, if there are no others."""
    return by_age.groupBy(*PAIR).agg(
        F.sum("vehicle_count").alias("eligible_vehicle_count"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("vehicle_count"))), F.lit(0)).alias("uncovered_vehicle_count"),
        F.sum(F.col("vehicle_count") * F.col("rate")).alias("total_market_potential_qty"))


def totals_without_copies(lines: DataFrame, counted: F.Column, qty: str, name: str) -> DataFrame:
    """Quantity of the ``counted`` lines per market and part, with lines equal in all columns taken once.

    ``resent_lines`` is the number of copies that were set aside, counted or not.
    """
    once = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return once.groupBy(*PAIR).agg(F.sum(F.when(counted, F.col(qty))).alias(name),
                                   F.sum(F.col("_copies") - 1).alias("resent_lines"))
