"""Replacement rates learned from past claims.

The rate of a part, market and age is a product: the overall claims per
vehicle-year, a factor of the age band, one of the part and one of the part in
that market. Each factor compares claims with those expected from the factors
before it, and is drawn towards 1 as if ``PRIOR`` more claims had come in just
as expected. So a part without claims gets a small positive rate rather than
none, and a pair with many claims its own. The level is that of the last year learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .market import PAIR, count_years, fleet_on_years, join_by_vin

#: Expected claims that a factor is drawn towards 1 with.
PRIOR = 2.0
#: Width of an age band in years, and the number of the last, open band.
BAND_YEARS, LAST_BAND = 3, 8


def vehicle_years(fitting: DataFrame, fleet: DataFrame, years: list[int]) -> DataFrame:
    """``(market_code, part_number, age, reporting_year, fleet_rows)``: fleet rows in service per age and year."""
    j = (join_by_vin(fitting, fleet_on_years(fleet, years))
         .withColumnRenamed("vehicle_age_years", "age").where("age >= 0"))
    both = F.col("on_dates").bitwiseAND(F.col("in_years"))
    return count_years(j, [*PAIR, "age"], years, both, both, F.col("n_rows")).drop("vehicles")


def _band(age: str) -> F.Column:
    return F.least(F.floor(F.col(age) / BAND_YEARS), F.lit(LAST_BAND))


def _approved(claims: DataFrame, first_year: int, last_year: int) -> DataFrame:
    return claims.where((F.col("claim_status") == "APPROVED")
                        & F.col("claim_date").between(F.lit(f"{first_year}-01-01").cast("date"),
                                                      F.lit(f"{last_year}-12-31").cast("date")))


def _factor(claimed: str, expected: str, prior: float) -> F.Column:
    return ((F.greatest(F.coalesce(claimed, F.lit(0.0)), F.lit(0.0)) + prior)
            / (F.coalesce(expected, F.lit(0.0)) + prior))


def learn_rates(exposure: DataFrame, claims: DataFrame, fleet: DataFrame, years: list[int], target_year: int,
                prior: float = PRIOR) -> DataFrame:
    """A rate table for every part and market of ``target_year``, learned from the claims of ``years``.

    ``exposure`` comes from :func:`vehicle_years` and covers all these years;
    it is read several times, so pass a stored table. Bands run from age 0 to
    the highest age of the part and market, without gaps. Claims count for the
    part and market that they name; their vehicles only decide the age bands.
    """
    seen = exposure.where(F.col("reporting_year").isin(years)).groupBy(*PAIR, _band("age").alias("band")).agg(
        F.sum("fleet_rows").alias("n"),
        F.sum(F.when(F.col("reporting_year") == max(years), F.col("fleet_rows")).otherwise(0)).alias("n_last"))
    approved = _approved(claims, min(years), max(years))
    in_last = F.year("claim_date") == max(years)
    per_pair = approved.groupBy(*PAIR).agg(
        F.sum("replacement_qty").alias("qty"), F.sum(F.when(in_last, F.col("replacement_qty"))).alias("qty_last"))
    claimed = seen.select(*PAIR).distinct().join(per_pair, PAIR)
    total = seen.agg(F.sum("n")).first()[0] or 0
    qty, qty_last = (float(v or 0) for v in claimed.agg(F.sum("qty"), F.sum("qty_last")).first())
    base = (max(qty, 0.0) + 0.5) / (total + 1)

    ages = fleet.where("is_active").select("vin", "market_code", "vehicle_age_years", "valid_from", "valid_to").distinct()
    aged = (approved.join(ages, ["vin", "market_code"])
            .where((F.col("claim_date") >= F.col("valid_from"))
                   & (F.col("valid_to").isNull() | (F.col("claim_date") <= F.col("valid_to"))) & (F.col("vehicle_age_years") >= 0))
            .groupBy(_band("vehicle_age_years").alias("band")).agg(F.sum("replacement_qty").alias("qty")))
    counted = {r["band"]: (float(r["n"]), max(float(r["qty"] or 0), 0.0))  # at most LAST_BAND + 1 rows
               for r in seen.groupBy("band").agg(F.sum("n").alias("n")).join(aged, "band", "left").collect()}
    aged_rate = sum(q for _, q in counted.values()) / max(sum(n for n, _ in counted.values()), 1.0)
    curve = [(q + prior) / (n * aged_rate + prior) for n, q in (counted.get(b, (0.0, 0.0)) for b in range(LAST_BAND + 1))]
    by_band = F.get(F.array(*map(F.lit, curve)), F.col("band").cast("int"))

    expected = (seen.withColumn("e", F.col("n") * base * by_band).withColumn("e_last", F.col("n_last") * base * by_band)
                .groupBy(*PAIR).agg(F.sum("e").alias("e"), F.sum("e_last").alias("e_last")))
    pairs = expected.join(per_pair, PAIR, "left")
    parts = (pairs.groupBy("part_number").agg(F.sum("e").alias("_e"), F.sum("qty").alias("_qty"))
             .select("part_number", _factor("_qty", "_e", prior).alias("part_factor")))
    factors = (pairs.join(parts, "part_number").withColumn("e", F.col("e") * F.col("part_factor"))
               .withColumn("factor", F.col("part_factor") * _factor("qty", "e", prior)))
    expected_last = factors.agg(F.sum(F.col("e_last") * F.col("factor"))).first()[0] or 0.0
    level = base * (max(qty_last, 0.0) + prior) / (expected_last + prior)

    wanted = (exposure.where(F.col("reporting_year") == target_year).groupBy(*PAIR).agg(F.max("age").alias("_oldest"))
              .join(factors.select(*PAIR, "factor"), PAIR, "left").join(parts, "part_number", "left"))
    factor = F.coalesce("factor", "part_factor", F.lit(1.0))
    banded = wanted.select(*PAIR, "_oldest", factor.alias("factor"),
                           F.explode(F.sequence(F.lit(0).cast("long"), _band("_oldest"))).alias("band"))
    start = F.col("band") * BAND_YEARS
    return banded.select(
        "part_number", "market_code", start.cast("long").alias("age_min_years"),
        F.when(F.col("band") == LAST_BAND, F.greatest(start + BAND_YEARS - 1, F.col("_oldest")))
        .otherwise(start + BAND_YEARS - 1).cast("long").alias("age_max_years"),
        (F.lit(level) * F.col("factor") * by_band).alias("annual_replacement_rate"), F.lit(True).alias("is_active"))


def compare_with_claims(rates: DataFrame, exposure: DataFrame, claims: DataFrame, year: int) -> DataFrame:
    """Claims of ``year`` per part and market beside those that the rates predict and that one common rate does.

    The deviances are those of Poisson counts: 0 for a perfect prediction, and
    lower over all rows for the better set of rates. The common rate is the one
    that meets the year's total, which is known only afterwards.
    """
    n = exposure.where(F.col("reporting_year") == year)
    predicted = (n.join(rates, PAIR).where(F.col("age").between(F.col("age_min_years"), F.col("age_max_years")))
                 .groupBy(*PAIR).agg(F.sum("fleet_rows").alias("fleet_rows"),
                                     F.sum(F.col("fleet_rows") * F.col("annual_replacement_rate")).alias("predicted_qty")))
    actual = _approved(claims, year, year).groupBy(*PAIR).agg(F.sum("replacement_qty").alias("_qty"))
    both = predicted.join(actual, PAIR, "left").withColumn(
        "claimed_qty", F.greatest(F.coalesce("_qty", F.lit(0.0)), F.lit(0.0))).drop("_qty")
    totals = both.agg(F.sum("claimed_qty"), F.sum("fleet_rows")).first()
    common = (totals[0] or 0.0) / (totals[1] or 1)

    def deviance(p: F.Column) -> F.Column:
        a = F.col("claimed_qty")
        return F.when(a > 0, p - a + a * F.log(a / p)).otherwise(p)

    return both.select(*PAIR, "fleet_rows", "claimed_qty", "predicted_qty", deviance(F.col("predicted_qty")).alias("deviance"),
                       deviance(F.col("fleet_rows") * common).alias("common_rate_deviance"))
