"""Tables whose number of matches follows from remainders of row numbers."""

from pyspark.sql import functions as F


def remainder_tables(spark, vehicle_count, part_count):
    """Small linked tables in which vehicle v fits part p if both leave the same remainder by 8 and,
    for every third part, v is a third vehicle."""
    v, p = F.col("id"), F.col("id")
    text = lambda value: F.lit(value).cast("string")
    since = F.to_date(F.lit("2019-06-01")).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    active = F.lit(True).alias("is_active")
    options = lambda third: F.when(F.col("id") % 3 == 0, F.array(F.lit(third))).otherwise(
        F.array().cast("array<string>"))
    return {
        "parts": spark.range(part_count).select(p.cast("string").alias("part_number"), active),
        "vehicles": spark.range(vehicle_count).select(
            v.cast("string").alias("vin"), F.lit("M").alias("market_code"), (v % 8).cast("string").alias("model_type"),
            text(None).alias("bm_type"), text(None).alias("br_type"), options("third").alias("installed_options")),
        "fitment_rules": spark.range(part_count).select(
            p.cast("string").alias("rule_id"), F.lit("1").alias("rule_version"), p.cast("string").alias("part_number"),
            (p % 8).cast("string").alias("model_type"), text(None).alias("bm_type"), text(None).alias("br_type"),
            text(None).alias("market_code"), text(None).alias("fitment_position"),
            options("third").alias("required_options"), *since, active),
    }
