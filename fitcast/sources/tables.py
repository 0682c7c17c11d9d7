"""Table sinks: writing, publishing to a catalog namespace and reading back."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def check_identifier(name: str, what: str = "identifier") -> str:
    """Return ``name`` if it is a plain SQL identifier, else raise ``ValueError``."""
    if not isinstance(name, str) or not _IDENT.fullmatch(name):
        raise ValueError(f"invalid {what} {name!r}: must match [A-Za-z_][A-Za-z0-9_]*")
    return name


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a frame reading it back.

    The read-back frame has no lineage to the computation, so later actions
    do not recompute it.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, name: str, expected_columns: list[str] | None = None) -> DataFrame:
    """Scan a catalog table; ``ValueError`` naming the expected columns if it is missing."""
    if not spark.catalog.tableExists(name):
        cols = f" with columns {expected_columns}" if expected_columns else ""
        raise ValueError(f"table {name!r} does not exist; expected a table{cols}")
    return spark.table(name)


def publish_tables(tables: dict[str, DataFrame], catalog: str, schema: str,
                   fmt: str = "parquet", location: str | None = None) -> list[str]:
    """Create ``catalog.schema`` if absent and overwrite each table in it.

    Identifiers are checked before anything is written. ``location`` places a
    newly created schema (and so its managed tables) in a given folder.
    Returns the fully qualified table names in the order written.
    """
    check_identifier(catalog, "catalog name")
    check_identifier(schema, "schema name")
    for t in tables:
        check_identifier(t, "table name")
    spark = next(iter(tables.values())).sparkSession
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{catalog}`.`{schema}`{loc}")
    names = []
    for t, df in tables.items():
        name = f"`{catalog}`.`{schema}`.`{t}`"
        df.write.format(fmt).mode("overwrite").saveAsTable(name)
        names.append(name)
    return names


def table_row_counts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Read each table back and count it: ``(table_name, row_count)``."""
    frames = [spark.table(full).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(short).alias("table_name"), "row_count")
              for short, full in names.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
