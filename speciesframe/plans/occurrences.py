"""Occurrence download jobs: selection from the snapshot, per-species raw files, outcomes and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import occurrences as occ
from ..sources.io import write_jsonl, write_per_species
from ..tables import Tables
from .stages import Stages


def select_occurrences(spark: SparkSession, tables_dir: str, limit: int = 150) -> DataFrame:
    """Each validated taxon's usable current records, capped per taxon, in the raw file layout."""
    s = Stages(spark, tables_dir)
    return occ.select_occurrences(s.validated(), s.t.occurrence_records, limit)


def cap_per_species(spark: SparkSession, tables_dir: str, n: int = 150) -> DataFrame:
    """At most n current records per taxonKey, smallest gbifID first, with their rank."""
    return occ.cap_per_taxon(Tables(spark, tables_dir).occurrence_records, n)


def occurrence_status(spark: SparkSession, tables_dir: str, output_dir: str = "occurrences/raw", limit: int = 150) -> DataFrame:
    """One outcome row per validated taxon: SUCCESS with its count and file, or FAILURE with an error."""
    s = Stages(spark, tables_dir)
    return occ.occurrence_status(s.validated(), s.t.occurrence_records, output_dir, limit)


def download_summary(spark: SparkSession, tables_dir: str, limit: int = 150) -> DataFrame:
    """One-row total of a download run."""
    return occ.download_summary(occurrence_status(spark, tables_dir, limit=limit))


def run_download(spark: SparkSession, stages: Stages, validated: DataFrame, out: str) -> DataFrame:
    """Write raw files per species, status rows, dead letters (only when there are failures) and the summary.

    The validated taxa and their capped records are written once and feed both the raw files
    and the status rows, so neither the taxonomy stages nor the snapshot reduction run twice.
    """
    validated = config.materialize(validated, "validated_rows")
    taxa = validated.filter(F.col("gbif_usageKey").isNotNull())
    capped = config.materialize(occ.records_by_usage_key(stages.t.occurrence_records, taxa, stages.limit),
                                "capped_records")
    raw = occ.with_species_key(occ.raw_layout(taxa, capped))
    raw.write.mode("overwrite").parquet(f"{out}/raw_rows")
    rows = spark.read.parquet(f"{out}/raw_rows")
    status = occ.occurrence_status(validated, stages.t.occurrence_records, f"{out}/occurrences/raw", stages.limit,
                                   capped=capped)
    status.write.mode("overwrite").parquet(f"{out}/status")
    status = spark.read.parquet(f"{out}/status")
    succeeded = occ.with_species_key(status.filter(F.col("status") == "SUCCESS"))
    write_per_species(rows, f"{out}/occurrences/raw", expected=succeeded)
    write_jsonl(status.filter(F.col("status") == "SUCCESS"), f"{out}/occurrences/status")
    write_jsonl(status.filter(F.col("status") == "FAILURE"), f"{out}/occurrences/raw/dead_records", skip_if_empty=True)
    write_jsonl(occ.download_summary(status), f"{out}/occurrences/download_summary", single_file=True)
    return rows


def occurrences_job(spark: SparkSession, tables_dir: str, limit: int = 150, output_dir: str | None = None) -> DataFrame:
    """Download each validated taxon's occurrences into one raw file per species and report outcomes."""
    out = output_dir or config.run_folder(spark, "occurrences_job")
    s = Stages(spark, tables_dir, limit=limit)
    return run_download(spark, s, s.validated(), out)


def occurrence_refresh_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Processed taxa whose usable records have changed since, with what changed; written as JSON lines for a new download."""
    out = output_dir or config.run_folder(spark, "occurrence_refresh_job")
    t = Tables(spark, tables_dir)
    taxa = config.materialize(occ.processed_taxa(t.gate_history), "processed_taxa")
    rows = config.materialize(occ.changed_taxa(taxa, t.occurrence_records), "changed_taxa")
    write_jsonl(rows, f"{out}/taxonomy/taxonomy_validated")
    return rows


# Reference SQL (DuckDB, input tables as views).
CAP_PER_SPECIES_SQL = """
WITH cur AS (
  SELECT gbifID, taxonKey,
         row_number() OVER (PARTITION BY gbifID ORDER BY lastInterpreted DESC, fetched_at DESC) AS v
  FROM occurrence_records
),
ranked AS (
  SELECT taxonKey, gbifID, row_number() OVER (PARTITION BY taxonKey ORDER BY gbifID) AS rank
  FROM cur WHERE v = 1
)
SELECT taxonKey, gbifID, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 150
"""
