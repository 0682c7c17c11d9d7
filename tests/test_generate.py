"""Stand-in tables: size, links and frequencies; and matches of tables built by remainders."""

import os

import pytest

from fitcast.operators import fitment
from fitcast.sources.schemas import read_sources
from remainders import remainder_tables


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return read_sources(spark, os.path.join(data_dir, "sf0.001"), "parts", "fitment_rules", "replacement_rates",
                        "vehicles", "fleet")


def test_match_counts_of_remainder_tables(spark):
    s = remainder_tables(spark, 10_000, 500)
    matches = fitment.match_fitment(s["parts"], s["vehicles"], s["fitment_rules"], "2025-12-31")
    assert matches.count() == 485_848
