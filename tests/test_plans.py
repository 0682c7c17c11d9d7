"""Physical plan shape of the main jobs: the joins and shuffles we intend."""

import contextlib
import io
import os
import re

import pytest

from fitcast.plans import fitment_jobs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_match_is_one_broadcast_hash_join_without_pairs(spark, base):
    p = plan(fitment_jobs.match_fitment(spark, base))
    assert "BroadcastHashJoin" in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    # One shuffle of vehicles by VIN; the match output is de-duplicated in place.
    vin_shuffles = re.findall(r"Arguments: hashpartitioning\(vin#\d+, \d+\)", p)
    assert len(vin_shuffles) == 1
    assert not re.search(r"hashpartitioning\(vin#\d+, part_number", p)


def test_filters_and_columns_reach_the_scan(spark, base):
    p = plan(fitment_jobs.match_fitment(spark, base))
    assert "PushedFilters: [IsNotNull(valid_from), LessThanOrEqual(valid_from,2025-12-31)" in p
    assert "ReadSchema: struct<part_number:string,is_active:boolean>" in p


@pytest.mark.parametrize("job", [fitment_jobs.match_fitment
                                 ])
def test_no_python_in_relational_jobs(spark, base, job):
    p = plan(job(spark, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p
