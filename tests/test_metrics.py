"""Stage counters: observed while a stage is written, equal to counting the rows directly."""

import os

from pyspark.sql import functions as F

from speciesframe.operators.metrics import metric_rows, observed
from speciesframe.plans import cleaning, genes, metrics
from speciesframe.plans.stages import Stages


def test_observed_counts_during_a_write(spark, scratch):
    df = spark.createDataFrame([(1,), (2,), (None,), (4,)], "v int")
    probe, obs = observed(df, "s", missing=F.col("v").isNull(), big=F.col("v") > 1)
    probe.write.parquet(f"{scratch}/o")
    got = {(r.stage, r.metric): r.value for r in metric_rows(spark, {"s": obs}).collect()}
    assert got == {("s", "rows"): 4, ("s", "missing"): 1, ("s", "big"): 2}


def test_stage_metrics_agree_with_direct_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {(r.stage, r.metric): r.value for r in metrics.stage_metrics(spark, folder).collect()}
    steps = {r.step: r for r in cleaning.cleaning_stage_counts(spark, folder).collect()}
    assert got[("raw", "rows")] == steps["raw"].in_rows
    assert got[("raw", "bad_coordinates")] == steps["coordinates"].skipped
    assert got[("raw", "uncertainty_out_of_band")] == steps["uncertainty"].skipped
    assert got[("cleaned", "rows")] == steps["dedupe"].out_rows == got[("buffers", "rows")]
    assert got[("buffers", "generated_buffers")] + got[("buffers", "missing_fields")] \
        + got[("buffers", "invalid_numeric")] == got[("buffers", "rows")]
    validated = Stages(spark, folder).validated().count()
    found = genes.lookup_gtf_urls(spark, folder).select("tax_id").distinct().count()
    assert got[("gtf_lookup", "rows")] == validated
    assert got[("gtf_lookup", "gtf_found")] + got[("gtf_lookup", "gtf_missing")] == validated
    assert found <= got[("gtf_lookup", "gtf_found")]
