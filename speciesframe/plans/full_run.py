"""A whole window in stage order, each stage reading what the previous one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import genes as gn
from ..operators import provenance as pv
from ..operators import ranges as rg
from ..operators import summaries as sm
from ..sources.io import append_table, read_appended, write_jsonl
from .audit import audit_finished_run
from .genes import GENE_TABLE, PROVENANCE_TABLE
from .reruns import run_stages
from .spatial import RANGE_TABLE
from .stages import DEFAULT_RUN_TS, SpatialStages


def full_run(spark: SparkSession, tables_dir: str, page_size: int = 10, max_pages: int = 0,
             run_ts: str = DEFAULT_RUN_TS, output_dir: str | None = None) -> DataFrame:
    """Taxonomy, downloads, cleaning, spatial annotation, summaries, ranges, provenance, genes and the audit.

    Returns one row per stage with the rows it wrote. The audit is of this run's own files.
    """
    out = output_dir or config.run_folder(spark, "full_run")
    s = SpatialStages(spark, tables_dir, page_size=page_size, max_pages=max_pages)
    t = s.t
    stages = run_stages(spark, s, out, run_ts)
    counts = [(name, rows.count()) for name, rows in stages.items()]
    validated = stages["taxonomy"].filter(F.col("status") == "validated")
    cleaned, annotated = stages["cleaning"], stages["spatial"]

    climate = sm.climate_summary(annotated, "accession")
    write_jsonl(climate, f"{out}/summaries/climate")
    regions = sm.region_summary(annotated, "species")
    write_jsonl(regions, f"{out}/summaries/regions")
    counts.append(("climate_summary", spark.read.json(f"{out}/summaries/climate").count()))

    ranges = rg.range_estimates(cleaned)
    append_table(ranges, f"{out}/tables/range_estimates", RANGE_TABLE, "range_estimates", run=run_ts)
    counts.append(("ranges", read_appended(spark, f"{out}/tables/range_estimates").count()))

    links = pv.provenance_links(validated, t.genome_catalog)
    append_table(links, f"{out}/tables/provenance", PROVENANCE_TABLE, "provenance", run=run_ts)
    counts.append(("provenance", read_appended(spark, f"{out}/tables/provenance").count()))

    status = gn.stage_gtf(gn.lookup_gtf_urls(validated, t.genome_catalog), t.staged_gtf, t.gtf_lines)
    status.write.mode("overwrite").parquet(f"{out}/staging_status_rows")
    manifest = spark.read.parquet(f"{out}/staging_status_rows").filter(F.col("status") == "DOWNLOADED").drop("status")
    append_table(gn.load_genes(manifest, t.gtf_lines), f"{out}/tables/gene_annotations", GENE_TABLE, "gene_annotations",
                 cluster_by=("accession", "record_type", "gene_biotype"), run=run_ts)
    counts.append(("genes", read_appended(spark, f"{out}/tables/gene_annotations").count()))

    _, summary = audit_finished_run(spark, out, run_ts)
    counts.append(("audit", summary.count()))

    return spark.createDataFrame(counts, "stage string, rows bigint")
