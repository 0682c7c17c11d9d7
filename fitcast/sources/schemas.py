"""Declared schemas of the source and output tables, and the reader that checks them."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, B, I, L, D, DT = (T.StringType(), T.BooleanType(), T.IntegerType(), T.LongType(),
                     T.DoubleType(), T.DateType())
TS = T.TimestampNTZType()
OPTS = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PARTS = _schema(("part_number", S), ("is_active", B))
FITMENT_RULES = _schema(
    ("rule_id", S), ("rule_version", S), ("part_number", S), ("model_type", S),
    ("bm_type", S), ("br_type", S), ("market_code", S), ("fitment_position", S),
    ("required_options", OPTS), ("valid_from", DT), ("valid_to", DT), ("is_active", B))
VEHICLES = _schema(("vin", S), ("market_code", S), ("model_type", S), ("bm_type", S),
                   ("br_type", S), ("installed_options", OPTS))
FLEET = _schema(("vin", S), ("market_code", S), ("vehicle_age_years", I),
                ("valid_from", DT), ("valid_to", DT), ("is_active", B))
REPLACEMENT_RATES = _schema(("part_number", S), ("market_code", S), ("age_min_years", L),
                            ("age_max_years", L), ("annual_replacement_rate", D),
                            ("is_active", B))
CLAIMS = _schema(("claim_id", S), ("vin", S), ("market_code", S), ("part_number", S),
                 ("claim_date", DT), ("claim_status", S), ("replacement_qty", D),
                 ("loaded_at", TS))
COMMERCIAL_SALES = _schema(("sale_id", S), ("market_code", S), ("part_number", S),
                           ("sale_date", DT), ("sold_qty", D), ("loaded_at", TS))
VEHICLE_BUILDS = _schema(("vin", S), ("built_on", DT))
DEMAND_HISTORY = _schema(("series_id", S), ("ds", TS), ("y_demand", D))

SOURCES: dict[str, T.StructType] = {
    "parts": PARTS,
    "fitment_rules": FITMENT_RULES,
    "vehicles": VEHICLES,
    "fleet": FLEET,
    "replacement_rates": REPLACEMENT_RATES,
    "claims": CLAIMS,
    "commercial_sales": COMMERCIAL_SALES,
    "demand_history": DEMAND_HISTORY,
    "vehicle_builds": VEHICLE_BUILDS,
}

MATCH_COLUMNS = ["vin", "part_number", "market_code", "fitment_position",
                 "matched_rule_id", "matched_rule_version"]

MARKET_METRICS = _schema(
    ("market_code", S), ("part_number", S), ("reporting_year", I),
    ("eligible_vehicle_count", L), ("total_market_potential_qty", D),
    ("warranty_claim_qty", D), ("commercial_sales_qty", D),
    ("captured_market_share_pct", D))

# Timestamp flavours are interchangeable on input: a file written with or
# without a time zone flag carries the same wall-clock values here.
_COMPATIBLE = {
    (T.TimestampType, T.TimestampNTZType), (T.TimestampNTZType, T.TimestampType),
    (T.IntegerType, T.LongType), (T.LongType, T.IntegerType),
    (T.DateType, T.TimestampNTZType), (T.DateType, T.TimestampType),
}


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against a declared schema and project it onto that schema.

    Raises ``ValueError`` naming every missing column or incompatible type.
    Extra columns are dropped; compatible types are cast to the declared one.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {table!r} lacks required columns {missing}; "
                         f"expected {[f.name for f in schema.fields]}")
    bad = []
    cols = []
    for f in schema.fields:
        have = present[f.name]
        if have == f.dataType:
            cols.append(F.col(f.name))
        elif (type(have), type(f.dataType)) in _COMPATIBLE:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            bad.append(f"{f.name}: {have.simpleString()} (expected {f.dataType.simpleString()})")
    if bad:
        raise ValueError(f"table {table!r} has columns of the wrong type: {bad}")
    return df.select(*cols)


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` stored as ``<base_dir>/<name>.parquet``; ``ValueError`` with its columns if it is missing."""
    if name not in SOURCES:
        raise ValueError(f"unknown source table {name!r}")
    path = os.path.join(base_dir, f"{name}.parquet")
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ValueError(f"table {name!r} does not exist at {path}; expected columns "
                         f"{[f.name for f in SOURCES[name].fields]}") from err
    return conform(df, SOURCES[name], name)


def read_sources(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several source tables from one folder."""
    return {n: read_source(spark, base_dir, n) for n in names}
