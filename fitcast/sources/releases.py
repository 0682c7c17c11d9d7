"""Sets of tables that are published as one release and switched as one.

Every table holds all releases, partitioned by release id, and readers see it
through a view that shows the current release only. Which one that is stands in
a single view, ``current_release``; replacing it is one change of the catalog,
so all tables move together, and it happens after the last table is written. A
release that fails partway leaves rows that no view shows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import check_identifier

#: Log of complete releases, and what is put behind a table's name where all its releases are stored.
LOG, STORED = "releases", "_releases"


class Releases:
    """Releases of a fixed set of tables in one catalog schema.

    Identifiers are checked before anything is written. ``location`` places a
    schema that is created here, and its tables, in a given folder.
    """

    def __init__(self, spark: SparkSession, catalog: str, schema: str, tables: list[str], fmt: str = "parquet",
                 location: str | None = None):
        for name, what in ((catalog, "catalog name"), (schema, "schema name"), *((t, "table name") for t in tables)):
            check_identifier(name, what)
        self.spark, self.tables, self.fmt = spark, tables, fmt
        self.schema = f"`{catalog}`.`{schema}`"
        place = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema}{place}")

    def _stored(self, table: str) -> str:
        return f"{self.schema}.`{table}{STORED}`"

    def start(self) -> str:
        """A new release id."""
        return uuid.uuid4().hex

    def write(self, release_id: str, table: str, rows: DataFrame) -> DataFrame:
        """Store a table of a release that readers don't see yet, and read it back."""
        if table not in self.tables:
            raise ValueError(f"{table!r} is not one of the released tables {self.tables}")
        (rows.withColumn("release_id", F.lit(release_id)).write.format(self.fmt).mode("append")
         .partitionBy("release_id").saveAsTable(self._stored(table)))
        return self._of(table, release_id)

    def _of(self, table: str, release_id: str) -> DataFrame:
        return self.spark.table(self._stored(table)).where(F.col("release_id") == release_id).drop("release_id")

    def complete(self, release_id: str, year: int) -> None:
        """Show a release, all of whose tables are written, to readers."""
        for table in self.tables:
            self._of(table, release_id)  # fails if a table was never written
        entry = self.spark.range(1).select(F.lit(release_id).alias("release_id"), F.lit(year).alias("release_year"),
                                           F.current_timestamp().alias("released_at"))
        entry.coalesce(1).write.format(self.fmt).mode("append").saveAsTable(f"{self.schema}.{LOG}")
        self._point_to(release_id, year)
        for table in self.tables:
            columns = ", ".join(f"`{c}`" for c in self._of(table, release_id).columns)
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.schema}.`{table}` AS SELECT {columns} FROM {self._stored(table)} "
                           f"WHERE release_id = (SELECT release_id FROM {self.schema}.current_release)")

    def _point_to(self, release_id: str, year: int) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.schema}.current_release AS "
                       f"SELECT '{release_id}' AS release_id, {int(year)} AS release_year")

    def complete_releases(self) -> DataFrame:
        """``(release_year, release_id)``: the latest complete release of each year."""
        return self.spark.table(f"{self.schema}.{LOG}").groupBy("release_year").agg(
            F.max_by("release_id", "released_at").alias("release_id"))

    def make_current(self, year: int) -> None:
        """Show the latest complete release of a year, such as an earlier one, to readers."""
        found = self.complete_releases().where(F.col("release_year") == year).first()
        if found is None:
            raise ValueError(f"no complete release of {year}")
        self._point_to(found.release_id, year)

    def read(self, year: int | None = None) -> dict[str, DataFrame]:
        """All tables of the current release, or of a year's; they stay with it when another becomes current."""
        source = self.spark.table(f"{self.schema}.current_release") if year is None else \
            self.complete_releases().where(F.col("release_year") == year)
        found = source.first()
        if found is None:
            raise ValueError(f"no complete release of {year}")
        return {table: self._of(table, found.release_id) for table in self.tables}

    def row_counts(self) -> DataFrame:
        """``(release_year, table_name, row_count, is_current)``, read back from the latest release of each year."""
        releases = self.complete_releases().crossJoin(
            self.spark.table(f"{self.schema}.current_release").select(F.col("release_id").alias("current_id")))
        counts = [self.spark.table(self._stored(t)).groupBy("release_id").agg(F.count("*").alias("row_count"))
                  .join(releases, "release_id", "right")
                  .select(F.col("release_year").cast("int"), F.lit(t).alias("table_name"),
                          F.coalesce("row_count", F.lit(0)).alias("row_count"),
                          (F.col("release_id") == F.col("current_id")).alias("is_current")) for t in self.tables]
        return reduce(DataFrame.unionByName, counts)
