"""What the yearly market job writes beside its metrics, run twice, and the checksum of candidate pairs."""

import os

import pytest
import xxhash
from fitcast.sources.tables import publish_tables


def test_bad_identifiers_write_nothing(spark, tmp_path):
    one = spark.range(1)
    for schema, table in (("bad-name", "t"), ("identifier_test", "t; x"), ("identifier_test", "1t")):
        with pytest.raises(ValueError):
            publish_tables({"fine": one, table: one}, "spark_catalog", schema, location=str(tmp_path / "w"))
    assert not spark.catalog.databaseExists("identifier_test")
