"""Gene annotation jobs: URL lookup, staging, loading, per-file status and biotype counts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.gtf import GTF_KEYS
from ..functions.names import WS_CHARS, base_name
from ..operators import genes as gn
from ..operators import provenance as pv
from ..sources.gtf_lines import parse_lines, skipped_lines
from ..sources.io import append_table, list_files, write_jsonl, write_named_files
from ..tables import Tables
from .stages import DEFAULT_RUN_TS, Stages

GENE_TABLE = [("accession", "string", True), ("record_type", "string", False), *[(k, "string", False) for k in GTF_KEYS]]
PROVENANCE_TABLE = [("tax_id", "string", True), ("accession", "string", True), ("portal_url", "string", False),
                    ("GTF", "string", False), ("Ensembl_browser", "string", False), ("gbif_url", "string", False)]


def lookup_gtf_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GTF URL of each validated taxon's newest catalog annotation."""
    s = Stages(spark, tables_dir)
    return gn.lookup_gtf_urls(s.validated(), s.t.genome_catalog)


def stage_gtf(spark: SparkSession, tables_dir: str, staging_path: str = "staging/gtf") -> DataFrame:
    """Staging decision per annotation file: NO_URL, ALREADY_EXISTS, DOWNLOADED or FAILED."""
    t = Tables(spark, tables_dir)
    return gn.stage_gtf(lookup_gtf_urls(spark, tables_dir), t.staged_gtf, t.gtf_lines, staging_path)


def manifest_rows(spark: SparkSession, tables_dir: str, staging_path: str = "staging/gtf") -> DataFrame:
    return stage_gtf(spark, tables_dir, staging_path).filter(F.col("status") == "DOWNLOADED").drop("status")


def gtf_ingest_job(spark: SparkSession, tables_dir: str, staging_path: str = "staging/gtf",
                   output_dir: str | None = None) -> DataFrame:
    """Stage newly downloaded annotation files and write the manifest and every staging status.

    Each file is written gzip-compressed at its ``gtf_path`` under ``output_dir``. Files that are
    already there are skipped, so a second run into the same folder stages and returns nothing. Every
    run has a manifest of its own, written before its files: files of a stopped run are in its manifest,
    and those it did not reach are staged and listed by the next run.
    """
    out = output_dir or config.run_folder(spark, "gtf_ingest_job")
    t = Tables(spark, tables_dir)
    prefix = staging_path.rstrip("/") + "/"
    here = list_files(spark, f"{out}/{staging_path}", "*.gtf.gz").select(F.concat(F.lit(prefix), base_name(F.col("path"))).alias("gtf_path"))
    staged = t.staged_gtf.select("gtf_path").union(here)
    status = config.materialize(gn.stage_gtf(lookup_gtf_urls(spark, tables_dir), staged, t.gtf_lines, staging_path), "staging_status")
    manifest = status.filter(F.col("status") == "DOWNLOADED").drop("status")
    files = manifest.groupBy("gtf_path").agg(F.min("gtf_url").alias("gtf_url"))
    lines = t.gtf_lines.join(files, "gtf_url").select(
        base_name(F.col("gtf_path")).alias("file_name"), "line_no", F.col("line").cast("string").alias("value")
    )
    run = uuid.uuid4().hex[:12]
    write_jsonl(manifest, f"{out}/gtf_manifest/{run}")
    write_jsonl(status, f"{out}/staging_status/{run}")
    write_named_files(lines, f"{out}/{staging_path}", order=("line_no",))
    return manifest


def parse_gtf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of every annotation file line."""
    return parse_lines(Tables(spark, tables_dir).gtf_lines)


def gtf_skipped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation file lines that give no feature row, with the reason."""
    return skipped_lines(Tables(spark, tables_dir).gtf_lines)


def gene_biotype_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and distinct genes per accession, record type and gene biotype."""
    return gn.gene_biotype_counts(parse_gtf(spark, tables_dir))


def representative_transcripts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One transcript per coding gene, the longest, so that genomes can be compared with one protein per gene."""
    return gn.representative_transcripts(Tables(spark, tables_dir).gtf_lines)


def gtf_load_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Load the manifest's files into the gene annotation table and report each file's status."""
    out = output_dir or config.run_folder(spark, "gtf_load_job")
    t = Tables(spark, tables_dir)
    manifest = manifest_rows(spark, tables_dir)
    manifest.write.mode("overwrite").parquet(f"{out}/manifest_rows")
    manifest = spark.read.parquet(f"{out}/manifest_rows")
    genes = gn.load_genes(manifest, t.gtf_lines)
    genes.write.mode("overwrite").parquet(f"{out}/gene_rows")
    rows = spark.read.parquet(f"{out}/gene_rows")
    append_table(rows, f"{out}/tables/gene_annotations", GENE_TABLE, "gene_annotations",
                 cluster_by=("accession", "record_type", "gene_biotype"), run=run_ts)
    write_jsonl(gn.gtf_file_status(manifest, t.gtf_lines), f"{out}/gtf_file_status")
    return rows


def gtf_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifest file: SUCCESS, EMPTY or FAILED."""
    return gn.gtf_file_status(manifest_rows(spark, tables_dir), Tables(spark, tables_dir).gtf_lines)


def provenance_job(spark: SparkSession, tables_dir: str, portal_prefix: str = pv.PORTAL_PREFIX,
                   gbif_prefix: str = pv.GBIF_PREFIX, output_dir: str | None = None,
                   run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Provenance links of each validated taxon; written as JSON lines and appended to the provenance table."""
    out = output_dir or config.run_folder(spark, "provenance_job")
    s = Stages(spark, tables_dir)
    links = pv.provenance_links(s.validated(), s.t.genome_catalog, portal_prefix, gbif_prefix)
    links.write.mode("overwrite").parquet(f"{out}/provenance_rows")
    rows = spark.read.parquet(f"{out}/provenance_rows")
    write_jsonl(rows, f"{out}/provenance")
    append_table(rows, f"{out}/tables/provenance", PROVENANCE_TABLE, "provenance", run=run_ts)
    return rows


# Reference SQL (DuckDB, input tables as views) for the line parsing. White space is the set of
# functions.names.WS_CHARS written as one RE2 character class.
_WS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WS_CHARS) + "]"

_CLASSIFIED_LINES_SQL = f"""
WITH d AS (SELECT gtf_url, line_no, try(decode(line)) AS text FROM gtf_lines),
t AS (SELECT gtf_url, line_no, text, regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g') AS s FROM d),
c AS (
  SELECT gtf_url, line_no, s, string_split(s, chr(9)) AS parts,
         CASE WHEN text IS NULL THEN 'undecodable' WHEN s = '' THEN 'blank' WHEN starts_with(s, '#') THEN 'comment'
              WHEN len(string_split(s, chr(9))) < 9 THEN 'short' END AS reason
  FROM t
)
"""

GTF_SKIPPED_LINES_SQL = _CLASSIFIED_LINES_SQL + """
SELECT gtf_url, line_no, reason FROM c WHERE reason IS NOT NULL
"""

PARSE_GTF_SQL = _CLASSIFIED_LINES_SQL + f""",
p AS (
  SELECT gtf_url, line_no, parts[3] AS record_type,
         [string_split_regex(regexp_replace(i, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+')
          FOR i IN string_split(parts[9], ';')] AS items
  FROM c WHERE reason IS NULL
)
SELECT gtf_url, line_no, nullif(regexp_extract(gtf_url, '([^/]+)/geneset/', 1), '') AS accession, record_type,
       {", ".join(f"replace([x[2] FOR x IN items IF len(x) = 2 AND x[1] = '{k}'][-1], '\"', '') AS {k}" for k in GTF_KEYS)}
FROM p
"""

GENE_BIOTYPE_COUNTS_SQL = f"""
SELECT accession, record_type, gene_biotype, CAST(count(*) AS BIGINT) AS features,
       CAST(count(DISTINCT gene_id) AS BIGINT) AS genes
FROM ({PARSE_GTF_SQL}) GROUP BY accession, record_type, gene_biotype
"""
