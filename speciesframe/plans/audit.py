"""Audit and backfill jobs over the output files of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import audit as au
from ..operators import backfill as bf
from ..operators import taxonomy as tx
from ..sources import legacy as lg
from ..sources.io import GateLog, append_table, json_lines, list_files, read_appended, read_jsonl, table_exists, write_jsonl, write_named_files
from ..tables import Tables
from .cleaning import CLEANED_TABLE
from .stages import DEFAULT_RUN_TS
from .taxonomy import run_taxonomy

SUMMARY_TABLE = [("run", "string", False), ("accession", "string", True), ("species", "string", False),
                 ("tax_id", "bigint", False), ("variable", "string", False)] + [(k, "double", False) for k in bf.STATS]


def _legacy(spark: SparkSession, tables_dir: str, window_start: str | None = None, run_ts: str | None = None) -> DataFrame:
    legacy = Tables(spark, tables_dir).legacy_lines
    if window_start is not None:
        legacy = legacy.filter(F.col("path").contains(f"window_start={window_start}/"))
    if run_ts is not None:
        legacy = legacy.filter(F.col("path").contains(f"run_ts={run_ts}/"))
    return legacy


def list_stage_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence files each earlier run wrote per stage, empty files included."""
    return lg.stage_files(_legacy(spark, tables_dir)).select("path", "run", "stage", "file_key", "empty")


def species_from_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each old occurrence file with the species its name gives and its line count."""
    return lg.stage_files(_legacy(spark, tables_dir)).select("path", "run", "stage", "species", "lines")


def audit_stage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and species key: stage memberships and the gaps between stages."""
    return au.stage_gaps(_legacy(spark, tables_dir))


def missed_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the species keys missed anywhere in the pipeline."""
    return au.missed_species(au.stage_gaps(_legacy(spark, tables_dir)))


def rerun_worklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, validated taxa to rerun: all missed, download, cleaning and spatial lists."""
    legacy = _legacy(spark, tables_dir)
    return au.rerun_worklists(au.taxon_lines(legacy, lg.VALIDATED), au.stage_gaps(legacy))


def triage_to_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, to_check taxa sorted into lineage reruns and taxonomic issues."""
    return au.triage_to_check(au.taxon_lines(_legacy(spark, tables_dir), lg.TOCHECK))


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven audit counts per run."""
    legacy = _legacy(spark, tables_dir)
    return au.audit_summary(_runs(legacy), au.stage_gaps(legacy), au.triage_to_check(au.taxon_lines(legacy, lg.TOCHECK)))


def _runs(legacy: DataFrame) -> DataFrame:
    return lg.with_run(legacy).select("run").distinct()


def _write_lists(rows: DataFrame, runs: DataFrame, kind: str, kinds: tuple[str, ...], path: str) -> None:
    """One JSON-lines file ``<run>_<kind>.jsonl`` for every run and kind, empty where there are no rows."""
    name = F.concat(F.regexp_replace("run", "[^A-Za-z0-9]+", "-"), F.lit("_"), F.col(kind), F.lit(".jsonl")).alias("file_name")
    every = runs.select("run", F.explode(F.array(*map(F.lit, kinds))).alias(kind)).select(name)
    write_named_files(rows.select(name, json_lines(rows).alias("value")), path, expected=every)


def write_audit(runs: DataFrame, gaps: DataFrame, validated: DataFrame, to_check: DataFrame, out: str) -> DataFrame:
    """Write the rerun lists, triage lists and summary of the given runs; return the summary rows."""
    triage = config.materialize(au.triage_to_check(to_check), "triage")
    _write_lists(au.rerun_worklists(validated, gaps), runs, "list", tuple(name for name, _ in au.LISTS), f"{out}/rerun_lists")
    _write_lists(triage, runs, "kind", au.TRIAGE_KINDS, f"{out}/to_check_triage")
    rows = config.materialize(au.audit_summary(runs, gaps, triage), "audit_summary")
    _write_lists(rows.withColumn("part", F.lit("summary")), runs, "part", ("summary",), f"{out}/audit_summary")
    return rows


def audit_finished_run(spark: SparkSession, folder: str, run: str) -> tuple[DataFrame, DataFrame]:
    """Audit a finished run from the files in its folder alone: the stage gaps per species key, and the summary row.

    The lists and the summary are written to ``audit`` in the same folder.
    """
    def taxa(name: str) -> DataFrame:
        if not table_exists(spark, f"{folder}/{name}"):
            return spark.createDataFrame([], au.TAXON_SCHEMA)
        return read_jsonl(spark, f"{folder}/{name}", au.TAXON_SCHEMA)

    validated, to_check = taxa("taxonomy/taxonomy_validated"), taxa("taxonomy/taxonomy_tocheck")
    stages = [list_files(spark, f"{folder}/occurrences/{stage}", "occ_*.jsonl") for stage in ("raw", "cleaned")]
    sets = au.run_sets(run, validated, taxa("occurrences/raw/dead_records"), stages[0].union(stages[1]), taxa("spatial/spatial_annotations_summary"))
    gaps = config.materialize(au.gaps_between(sets), "gaps")
    this = F.lit(run).alias("run")
    summary = write_audit(spark.range(1).select(this), gaps, validated.select("*", this), to_check.select("*", this), f"{folder}/audit")
    return gaps, summary


def audit_job(spark: SparkSession, tables_dir: str, window_start: str | None = None, run_ts: str | None = None,
              output_dir: str | None = None) -> DataFrame:
    """Audit one run folder (or every run when none is named): rerun lists, triage lists and the summary.

    Each run has one file per rerun list, per triage kind and for its summary, also where it is empty.
    """
    out = output_dir or config.run_folder(spark, "audit_job")
    legacy = _legacy(spark, tables_dir, window_start, run_ts)
    validated, to_check = au.taxon_lines(legacy, lg.VALIDATED), au.taxon_lines(legacy, lg.TOCHECK)
    runs = config.materialize(_runs(legacy), "runs")
    return write_audit(runs, config.materialize(au.stage_gaps(legacy), "gaps"), validated, to_check, out)


def taxonomy_rerun_job(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS,
                       output_dir: str | None = None, gate_log_path: str | None = None) -> DataFrame:
    """Re-validate taxa flagged for a lineage rerun, without the gate; outputs and log append as a taxonomy run."""
    out = output_dir or config.run_folder(spark, "taxonomy_rerun_job")
    t = Tables(spark, tables_dir)
    rerun = au.triage_to_check(au.taxon_lines(t.legacy_lines, lg.TOCHECK)).filter(F.col("kind") == "rerun")
    narrowed = rerun.select("tax_id", "accession", "species").distinct()
    routed = tx.validate_taxa(narrowed, t.ena_lineage, t.name_lookups)
    log = GateLog(spark, gate_log_path or f"{out}/gate_log", base=t.gate_history)
    return run_taxonomy(spark, routed, out, log, run_ts)


def read_species_files(spark: SparkSession, tables_dir: str, strict: bool = True) -> DataFrame:
    """Typed rows of old raw and cleaned occurrence files, tagged with run, stage and species."""
    return bf.read_species_files(_legacy(spark, tables_dir), strict)


def normalize_license(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License of every old cleaned line, mapping the former key name."""
    return bf.normalize_license(_legacy(spark, tables_dir))


def occurrence_reingest_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Re-load every old cleaned line of every run into the cleaned occurrence table."""
    out = output_dir or config.run_folder(spark, "occurrence_reingest_job")
    rows = bf.reingest_rows(_legacy(spark, tables_dir))
    append_table(rows, f"{out}/tables/cleaned_occurrences", CLEANED_TABLE, "cleaned_occurrences", run="reingest")
    return read_appended(spark, f"{out}/tables/cleaned_occurrences")


def cleaning_summary_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Retention per run and species file of old raw and cleaned files; written as JSON lines."""
    out = output_dir or config.run_folder(spark, "cleaning_summary_job")
    rows = bf.cleaning_summary(_legacy(spark, tables_dir))
    rows.write.mode("overwrite").parquet(f"{out}/report_rows")
    rows = spark.read.parquet(f"{out}/report_rows")
    write_jsonl(rows, f"{out}/cleaning_summary")
    return rows


def read_legacy_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat climate statistics rows of old per-accession summary lines."""
    return bf.legacy_summaries(_legacy(spark, tables_dir))


def summary_reload_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reload old per-accession climate summaries into a table of flat statistics rows."""
    out = output_dir or config.run_folder(spark, "summary_reload_job")
    append_table(read_legacy_summaries(spark, tables_dir), f"{out}/tables/climate_summaries", SUMMARY_TABLE,
                 "climate_summaries", run="reload")
    return read_appended(spark, f"{out}/tables/climate_summaries")


# Reference SQL (DuckDB, input tables as views).
# Lines of the occ_*.jsonl files directly in a run's raw or cleaned occurrence folder, with run and stage.
STAGE_FILE_LINES_SQL = """
WITH f AS (
  SELECT path, line, regexp_extract(path, '^(.*run_ts=[^/]*)', 1) AS run FROM legacy_lines
),
g AS (
  SELECT path, line, run, substr(path, length(run) + 2) AS rel,
         regexp_extract(path, '([^/]*)$', 1) AS base
  FROM f WHERE run <> ''
),
s AS (
  SELECT path, line, run, base,
         CASE WHEN regexp_matches(rel, '^occurrences/raw/[^/]*$') THEN 'raw'
              WHEN regexp_matches(rel, '^occurrences/cleaned/[^/]*$') THEN 'cleaned' END AS stage
  FROM g WHERE regexp_matches(base, '^occ_.*\\.jsonl$')
)
"""

SPECIES_FROM_PATHS_SQL = STAGE_FILE_LINES_SQL + """
SELECT path, run, stage,
       CASE WHEN regexp_extract(base, '^occ_(.*)\\.jsonl$', 1) = '' THEN 'Unknown species'
            ELSE replace(regexp_extract(base, '^occ_(.*)\\.jsonl$', 1), '_', ' ') END AS species,
       count(line) AS lines
FROM s WHERE stage IS NOT NULL
GROUP BY path, run, stage, base
"""

# Per run and species of the old raw and cleaned files: lines in each stage and the percentage kept.
CLEANING_SUMMARY_SQL = STAGE_FILE_LINES_SQL + """,
k AS (
  SELECT run, stage, line,
         CASE WHEN regexp_extract(base, '^occ_(.*)\\.jsonl$', 1) = '' THEN 'Unknown species'
              ELSE replace(regexp_extract(base, '^occ_(.*)\\.jsonl$', 1), '_', ' ') END AS species
  FROM s WHERE stage IS NOT NULL
),
c AS (
  SELECT run, species, count(line) FILTER (WHERE stage = 'raw') AS t, count(line) FILTER (WHERE stage = 'cleaned') AS r
  FROM k GROUP BY run, species
)
SELECT run, species, CAST(t AS BIGINT) AS total_records, CAST(r AS BIGINT) AS retained_records,
       CASE WHEN t = 0 THEN 0.0 ELSE round_even(100.0 * r / t, 2) END AS percent_retained
FROM c
"""

# Every non-null line of the old raw and cleaned files as typed columns, tagged with run, stage and species.
READ_SPECIES_FILES_SQL = STAGE_FILE_LINES_SQL + """
SELECT path, run, stage,
       CASE WHEN regexp_extract(base, '^occ_(.*)\\.jsonl$', 1) = '' THEN 'Unknown species'
            ELSE replace(regexp_extract(base, '^occ_(.*)\\.jsonl$', 1), '_', ' ') END AS species,
       json_extract_string(line, '$.accession') AS accession, json_extract_string(line, '$.tax_id') AS tax_id,
       json_extract_string(line, '$.gbifID') AS gbifID,
       TRY_CAST(TRY_CAST(json_extract_string(line, '$.gbif_usageKey') AS DECIMAL(38, 0)) AS BIGINT) AS gbif_usageKey,
       TRY_CAST(json_extract_string(line, '$.decimalLatitude') AS DOUBLE) AS decimalLatitude,
       TRY_CAST(json_extract_string(line, '$.decimalLongitude') AS DOUBLE) AS decimalLongitude,
       TRY_CAST(json_extract_string(line, '$.coordinateUncertaintyInMeters') AS DOUBLE) AS coordinateUncertaintyInMeters,
       json_extract_string(line, '$.license') AS license
FROM s WHERE stage IS NOT NULL AND line IS NOT NULL
"""

# The occ_*.jsonl files of the raw and cleaned stages, with the file key and whether the file is empty.
LIST_STAGE_FILES_SQL = STAGE_FILE_LINES_SQL + """
SELECT path, run, stage, regexp_extract(base, '^occ_(.*)\\.jsonl$', 1) AS file_key, count(line) = 0 AS empty
FROM s WHERE stage IS NOT NULL
GROUP BY path, run, stage, base
"""

TRIAGE_TO_CHECK_SQL = """
WITH f AS (
  SELECT path, CASE WHEN json_valid(line) THEN line END AS doc
  FROM legacy_lines
  WHERE line IS NOT NULL AND regexp_matches(path, 'run_ts=[^/]*/taxonomy/taxonomy_tocheck\\.jsonl$')
),
t AS (
  SELECT regexp_extract(path, '^(.*run_ts=[^/]*)', 1) AS run,
         json_extract_string(doc, '$.ena_error') AS ena_error,
         json_extract_string(doc, '$.gbif_matchType') AS gbif_matchType,
         json_extract_string(doc, '$.accession') AS accession,
         json_extract_string(doc, '$.species') AS species,
         json_extract_string(doc, '$.tax_id') AS tax_id
  FROM f
),
k AS (
  SELECT *, CASE WHEN coalesce(ena_error, '') <> '' THEN 'rerun'
                 WHEN coalesce(gbif_matchType, '') <> '' THEN 'taxonomic_issue' END AS kind
  FROM t
)
SELECT run, kind, accession, species, tax_id, gbif_matchType FROM k WHERE kind IS NOT NULL
"""

NORMALIZE_LICENSE_SQL = """
SELECT path, json_extract_string(line, '$.gbifID') AS gbifID,
       CASE WHEN list_contains(json_keys(line), 'license') THEN json_extract_string(line, '$.license')
            ELSE json_extract_string(line, '$.licence') END AS license
FROM legacy_lines
WHERE line IS NOT NULL AND regexp_matches(path, 'run_ts=[^/]*/occurrences/cleaned/occ_[^/]*\\.jsonl$')
"""


def _species_key_sql(expr: str) -> str:
    """SQL for the species key of ``expr``: first two words joined by '_', other characters as '_'."""
    words = f"string_split_regex(regexp_replace(coalesce({expr}, ''), '^\\s+|\\s+$', '', 'g'), '\\s+')"
    joined = f"array_to_string({words}[1:2], '_')"
    return f"trim(regexp_replace(regexp_replace({joined}, '[^A-Za-z0-9_]', '_', 'g'), '_+', '_', 'g'), '_')"


def _json_field_sql(field: str) -> str:
    return f"json_extract_string(CASE WHEN json_valid(line) THEN line END, '$.{field}')"


# Per run and species key: membership of the five stage sets and the gaps between stages. Summary
# lines are Python literals, so their species is read from the quoted value after 'species':.
AUDIT_STAGE_GAPS_SQL = STAGE_FILE_LINES_SQL + f""",
r AS (
  SELECT run, line, substr(path, length(run) + 2) AS rel FROM f WHERE run <> '' AND line IS NOT NULL
),
val AS (SELECT run, {_json_field_sql('species')} AS species FROM r WHERE rel = 'taxonomy/taxonomy_validated.jsonl'),
dead AS (SELECT run, {_json_field_sql('species')} AS species FROM r WHERE rel = 'occurrences/raw/dead_records.jsonl'),
summ AS (
  SELECT run,
         CASE WHEN regexp_matches(line, '''species'':\\s*''') THEN regexp_extract(line, '''species'':\\s*''([^'']*)''', 1)
              WHEN regexp_matches(line, '''species'':\\s*"') THEN regexp_extract(line, '''species'':\\s*"([^"]*)"', 1)
         END AS species
  FROM r WHERE rel = 'spatial/spatial_annotations_summary.jsonl'
),
sets AS (
  SELECT run, {_species_key_sql('species')} AS species_key, 'expected' AS s FROM val
    WHERE species IS NOT NULL AND trim(species) <> ''
  UNION ALL SELECT DISTINCT run, regexp_extract(base, '^occ_(.*)\\.jsonl$', 1), stage FROM s WHERE stage IS NOT NULL
  UNION ALL SELECT run, {_species_key_sql('species')}, 'dead' FROM dead WHERE species IS NOT NULL
  UNION ALL SELECT run, {_species_key_sql('species')}, 'spatial' FROM summ WHERE species IS NOT NULL
),
flags AS (
  SELECT run, species_key, bool_or(s = 'expected') AS e, bool_or(s = 'raw') AS rw, bool_or(s = 'dead') AS d,
         bool_or(s = 'cleaned') AS c, bool_or(s = 'spatial') AS sp
  FROM sets GROUP BY run, species_key
)
SELECT run, species_key, e AS expected, rw AS raw, d AS dead, c AS cleaned, sp AS spatial,
       e AND NOT rw AS download_gap, e AND NOT rw AND NOT d AS uncaptured_gap, rw AND NOT c AS cleaning_gap,
       c AND NOT sp AS spatial_gap, (e AND NOT rw) OR (rw AND NOT c) OR (c AND NOT sp) AS missed
FROM flags
"""

MISSED_SPECIES_SQL = f"""
SELECT run, species_key FROM ({AUDIT_STAGE_GAPS_SQL}) WHERE missed
"""

# Validated lines of each run whose species key is in the missed set or one of the three gaps.
RERUN_WORKLISTS_SQL = f"""
WITH g AS ({AUDIT_STAGE_GAPS_SQL}),
lists AS (
  SELECT run, species_key, 'missed' AS list FROM g WHERE missed
  UNION ALL SELECT run, species_key, 'download' FROM g WHERE download_gap
  UNION ALL SELECT run, species_key, 'cleaning' FROM g WHERE cleaning_gap
  UNION ALL SELECT run, species_key, 'spatial' FROM g WHERE spatial_gap
),
runs AS (SELECT path, line, regexp_extract(path, '^(.*run_ts=[^/]*)', 1) AS run FROM legacy_lines),
v AS (
  SELECT run, {_json_field_sql('accession')} AS accession, {_json_field_sql('species')} AS species,
         {_json_field_sql('tax_id')} AS tax_id
  FROM runs
  WHERE run <> '' AND line IS NOT NULL AND substr(path, length(run) + 2) = 'taxonomy/taxonomy_validated.jsonl'
)
SELECT v.run, l.list, v.accession, v.species, v.tax_id
FROM v JOIN lists l ON v.run = l.run AND {_species_key_sql('v.species')} = l.species_key
"""

# Seven counts per run that has any line: expected species, missed (with both triage kinds) and the gaps.
AUDIT_SUMMARY_SQL = f"""
WITH g AS ({AUDIT_STAGE_GAPS_SQL}),
runs AS (
  SELECT DISTINCT run FROM (SELECT regexp_extract(path, '^(.*run_ts=[^/]*)', 1) AS run FROM legacy_lines) WHERE run <> ''
),
gc AS (
  SELECT run, count(*) FILTER (WHERE expected) AS e, count(*) FILTER (WHERE missed) AS m,
         count(*) FILTER (WHERE download_gap) AS dg, count(*) FILTER (WHERE cleaning_gap) AS cg,
         count(*) FILTER (WHERE spatial_gap) AS sg
  FROM g GROUP BY run
),
t AS (
  SELECT run, count(*) FILTER (WHERE kind = 'taxonomic_issue') AS ti, count(*) FILTER (WHERE kind = 'rerun') AS tr
  FROM ({TRIAGE_TO_CHECK_SQL}) GROUP BY run
)
SELECT runs.run,
       CAST(coalesce(e, 0) AS BIGINT) AS total_species_in_run,
       CAST(coalesce(m, 0) + coalesce(ti, 0) + coalesce(tr, 0) AS BIGINT) AS total_species_missed_in_pipeline,
       CAST(coalesce(ti, 0) AS BIGINT) AS taxonomy_issues, CAST(coalesce(tr, 0) AS BIGINT) AS taxonomy_ena_rerun,
       CAST(coalesce(dg, 0) AS BIGINT) AS rerun_occs_download, CAST(coalesce(cg, 0) AS BIGINT) AS rerun_occs_cleaning,
       CAST(coalesce(sg, 0) AS BIGINT) AS rerun_spatial_issues
FROM runs LEFT JOIN gc ON runs.run = gc.run LEFT JOIN t ON runs.run = t.run
"""
