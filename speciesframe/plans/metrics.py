"""Stage counters of one window: what each stage emitted, skipped and failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import genes as gn
from ..operators.cleaning import LAT, LON, UNC, coordinates_ok, uncertainty_ok
from ..operators.metrics import metric_rows, observed
from ..operators.spatial import uncertainty_buffers
from .stages import SpatialStages


def stage_metrics(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Counters of the occurrence, cleaning, buffer and annotation-lookup stages of a window.

    Each stage is written once under the run folder with its counters observed on the way:

    - raw: records downloaded, with bad coordinates and with uncertainty outside the band;
    - cleaned: records kept by cleaning;
    - buffers: cleaned records with a missing input, with a non-numeric (NaN) input, and
      buffers generated;
    - gtf_lookup: validated taxa with an annotation file URL found or missing.
    """
    out = output_dir or config.run_folder(spark, "stage_metrics")
    s = SpatialStages(spark, tables_dir)
    validated = config.materialize(s.validated(), "validated_rows")
    obs = {}

    raw, obs["raw"] = observed(
        s.raw(validated), "raw",
        bad_coordinates=~coordinates_ok(),
        uncertainty_out_of_band=coordinates_ok() & ~uncertainty_ok(s.cleaning.min_uncertainty, s.cleaning.max_uncertainty),
    )
    raw.write.parquet(f"{out}/raw")
    cleaned, obs["cleaned"] = observed(s.cleaned(spark.read.parquet(f"{out}/raw")), "cleaned")
    cleaned.write.parquet(f"{out}/cleaned")

    rows = spark.read.parquet(f"{out}/cleaned")
    inputs = [F.col(c) for c in (LAT, LON, UNC)]
    missing = F.lit(False)
    nan = F.lit(False)
    for c in inputs:
        missing = missing | c.isNull()
        nan = nan | F.isnan(c)
    probe, obs["buffers"] = observed(
        rows.withColumn("_missing", missing).withColumn("_nan", F.coalesce(nan, F.lit(False))), "buffers",
        missing_fields=F.col("_missing"), invalid_numeric=~F.col("_missing") & F.col("_nan"),
        generated_buffers=~F.col("_missing") & ~F.col("_nan"),
    )
    uncertainty_buffers(probe.drop("_missing", "_nan")).write.parquet(f"{out}/buffers")

    urls = gn.lookup_gtf_urls(validated, s.t.genome_catalog).select(F.col("tax_id").alias("_tax")).distinct()
    taxa = validated.select("tax_id").join(urls, F.col("tax_id") == F.col("_tax"), "left")
    looked, obs["gtf_lookup"] = observed(taxa, "gtf_lookup", gtf_found=F.col("_tax").isNotNull(),
                                         gtf_missing=F.col("_tax").isNull())
    looked.write.parquet(f"{out}/gtf_lookup")
    return metric_rows(spark, obs)
