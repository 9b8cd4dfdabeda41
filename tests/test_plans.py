"""Physical plans of the layer joins: equi-joins only, no row-at-a-time Python, filters at the scan."""

import os

import pytest

from speciesframe.plans import cleaning, genes, occurrences, spatial

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

JOINS = [cleaning.keep_on_land, cleaning.drop_near_centroids, cleaning.cleaning_job, spatial.annotate_climate,
         spatial.annotate_regions, spatial.merge_annotations, occurrences.select_occurrences, genes.parse_gtf]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOINS, ids=[j.__name__ for j in JOINS])
def test_no_cartesian_nested_loop_or_python_udf(spark, data_root, job):
    plan = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert not [b for b in BAD if b in plan]


def test_cap_limits_before_the_shuffle_and_prunes_columns(spark, data_root):
    plan = plan_text(occurrences.cap_per_species(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "ReadSchema: struct<gbifID:bigint,taxonKey:bigint,lastInterpreted:timestamp,fetched_at:timestamp>" in plan
