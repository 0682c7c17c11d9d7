"""Estimates and draws stay within their stated error of the exact answers."""

import os

import pytest

from fitcast.plans import fitment_jobs, synthetic_jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_synthetic_claims_are_drawn_from_matches(spark, base):
    claims = synthetic_jobs.synthetic_claims(spark, base)
    triples = fitment_jobs.match_fitment(spark, base).select(
        "vin", "market_code", "part_number").distinct()
    n = triples.count()
    same = ((claims["vin"] == triples["vin"]) & (claims["part_number"] == triples["part_number"])
            & claims["market_code"].eqNullSafe(triples["market_code"]))
    assert claims.join(triples, same, "left_anti").count() == 0
    assert abs(claims.count() - n / 37) <= 0.1 * n / 37
    sales = synthetic_jobs.synthetic_sales(spark, base)
    assert abs(sales.count() - n / 23) <= 0.1 * n / 23
