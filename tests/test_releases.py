"""Readers see whole releases only, whatever fails while one is written."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from fitcast.sources.releases import Releases
from fitcast.sources.schemas import read_source

TABLES = [f"t{i}" for i in range(9)]


@pytest.fixture
def schema(spark):
    name = f"releases_{uuid.uuid4().hex[:12]}"
    yield name
    spark.sql(f"DROP SCHEMA IF EXISTS {name} CASCADE")


def publish(releases, spark, year, rows, failing=None):
    new = releases.start()
    for table in TABLES:
        frame = spark.range(rows).select(F.lit(year).alias("year"), "id")
        if table == failing:
            frame = frame.withColumn("id", F.raise_error(F.lit("stopped for the test")).cast("long"))
        releases.write(new, table, frame)
    releases.complete(new, year)


def seen(spark, schema):
    return {(r.year, r.n) for t in TABLES for r in spark.sql(f"SELECT year, count(*) n FROM {schema}.{t} GROUP BY year").collect()}


def test_failed_release_changes_nothing(spark, schema, tmp_path):
    releases = Releases(spark, "spark_catalog", schema, TABLES, location=str(tmp_path))
    publish(releases, spark, 2024, 3)
    assert seen(spark, schema) == {(2024, 3)}
    with pytest.raises(Exception, match="stopped for the test"):
        publish(releases, spark, 2025, 5, failing="t4")
    assert seen(spark, schema) == {(2024, 3)}
    with pytest.raises(ValueError, match="2025"):
        releases.make_current(2025)
    publish(releases, spark, 2025, 5)
    publish(releases, spark, 2025, 5)
    assert seen(spark, schema) == {(2025, 5)}
    kept = releases.read()
    releases.make_current(2024)
    assert seen(spark, schema) == {(2024, 3)}
    assert {df.count() for df in kept.values()} == {5} and {df.count() for df in releases.read(2025).values()} == {5}
    assert {tuple(r) for r in releases.row_counts().collect()} == {
        (year, t, n, year == 2024) for year, n in ((2024, 3), (2025, 5)) for t in TABLES}


@pytest.mark.parametrize("catalog, schema_name, table", [("a b", "s", "t"), ("spark_catalog", "s;--", "t"), ("spark_catalog", "s", "1t")])
def test_bad_identifiers_fail_before_any_write(spark, catalog, schema_name, table):
    before = spark.sql("SHOW SCHEMAS").count()
    with pytest.raises(ValueError, match="invalid"):
        Releases(spark, catalog, schema_name, [table])
    assert spark.sql("SHOW SCHEMAS").count() == before


def test_missing_source_names_its_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="commercial_sales.*sold_qty"):
        read_source(spark, str(tmp_path), "commercial_sales")
