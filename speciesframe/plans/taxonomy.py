"""Taxonomy jobs: catalog scan, gate, lineage, name match, routing and the log append."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.names import occurrence_file_name, species_key
from ..operators import lookup
from ..operators import taxonomy as tx
from ..sources import catalog as cat
from ..sources.io import GateLog, append_table, write_jsonl
from ..tables import Tables
from .stages import DEFAULT_RUN_TS, Stages

# Warehouse schema of validated taxa: (name, type, required).
TAXONOMY_TABLE = [
    ("accession", "string", True), ("species", "string", True), ("tax_id", "bigint", True),
    ("scientificName", "string", False), ("kingdom", "string", False), ("phylum", "string", False),
    ("class", "string", False), ("order", "string", False), ("family", "string", False), ("genus", "string", False),
    ("gbif_usageKey", "bigint", False), ("gbif_scientificName", "string", False), ("gbif_matchType", "string", False),
    ("gbif_confidence", "bigint", False), ("gbif_rank", "string", False), ("gbif_status", "string", False),
]


def scan_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished catalog documents with the accession and species of their newest annotation."""
    return cat.scan_catalog(Tables(spark, tables_dir).genome_catalog)


def limit_catalog(spark: SparkSession, tables_dir: str, page_size: int = 10, max_pages: int = 1) -> DataFrame:
    """The first page_size * max_pages finished documents by numeric tax_id, as a limited run takes them."""
    return cat.limit_catalog(scan_catalog(spark, tables_dir), page_size, max_pages)


def gate_new_taxa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished catalog taxa whose tax_id no earlier run logged."""
    t = Tables(spark, tables_dir)
    return tx.gate_new(cat.scan_catalog(t.genome_catalog), t.gate_history, "tax_id")


def gate_new_accessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished catalog taxa whose newest accession no earlier run logged."""
    t = Tables(spark, tables_dir)
    return tx.gate_new(cat.scan_catalog(t.genome_catalog), t.gate_history, "accession")


def enrich_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog taxa with lineage names and errors from the lineage replies."""
    t = Tables(spark, tables_dir)
    return tx.enrich_lineage(cat.scan_catalog(t.genome_catalog), t.ena_lineage)


def match_backbone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage-checked catalog taxa with their backbone name match."""
    t = Tables(spark, tables_dir)
    return tx.match_backbone(tx.enrich_lineage(cat.scan_catalog(t.genome_catalog), t.ena_lineage), t.name_lookups).drop(
        "_acceptedUsageKey", "_alternatives"
    )


def route_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name-matched catalog taxa routed to validated or to_check."""
    t = Tables(spark, tables_dir)
    return tx.validate_taxa(cat.scan_catalog(t.genome_catalog), t.ena_lineage, t.name_lookups)


def two_part_names(names: list[str | None]) -> list[str | None]:
    """Genus and species epithet of each name."""
    return [" ".join(n.split()[:2]) if n else None for n in names]


def batched_lookup(spark: SparkSession, tables_dir: str, service: Callable[[list], list] = two_part_names) -> DataFrame:
    """Ask a name service about the species of every finished catalog taxon.

    ``service`` maps a list of names to a list of answers; the default needs no network.
    """
    return lookup.batched_lookup(scan_catalog(spark, tables_dir), service, key_col="species", pause_s=0.0)


def species_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-safe species key and occurrence file name of each catalog taxon."""
    rows = scan_catalog(spark, tables_dir)
    key = species_key(F.col("species"))
    return rows.select("tax_id", "species", key.alias("species_key"), occurrence_file_name(key).alias("file_name"))


def review_queue(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Logged taxa waiting for taxonomic review, sorted by species; also written as one CSV file with a header."""
    rows = tx.review_queue(Tables(spark, tables_dir).gate_history)
    out = output_dir or config.run_folder(spark, "review_queue")
    rows.coalesce(1).write.mode("overwrite").option("header", True).csv(out)
    return rows


def review_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backbone's candidate names of every taxon that needs review, best first, for a reviewer to choose from."""
    return tx.review_candidates(Stages(spark, tables_dir).routed())


def gate_log_append(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The log rows a full taxonomy run appends, stamped ``run_ts``."""
    return tx.gate_rows(Stages(spark, tables_dir, max_pages=0).routed(), run_ts)


def run_taxonomy(spark: SparkSession, routed: DataFrame, out: str, log: GateLog, run_ts: str) -> DataFrame:
    """Write a run's routed rows, its JSON-lines outputs and the taxonomy table, then append to the log.

    The routed rows are materialised first: the log is an input of the gate, so a lazy
    result read after the append would gate itself away. The table append is named by the run and
    the log's length: a run that stopped before its log append replaces its own rows.
    """
    routed.write.mode("overwrite").parquet(f"{out}/routed")
    result = spark.read.parquet(f"{out}/routed")
    write_jsonl(result.filter(F.col("status") == "validated").drop("status", "ena_error", "ena_warning",
                                                                   "gbif_acceptedUsageKey", "gbif_alternatives"),
                f"{out}/taxonomy/taxonomy_validated")
    write_jsonl(result.filter(F.col("status") == "to_check"), f"{out}/taxonomy/taxonomy_tocheck")
    append_table(result.filter(F.col("status") == "validated"), f"{out}/tables/taxonomy", TAXONOMY_TABLE, "taxonomy",
                 run=f"{run_ts} {log.read().count()}")
    log.append(tx.gate_rows(result, run_ts))
    return result


def taxonomy_job(spark: SparkSession, tables_dir: str, page_size: int = 10, max_pages: int = 0,
                 run_ts: str = DEFAULT_RUN_TS, output_dir: str | None = None, gate_log_path: str | None = None) -> DataFrame:
    """Gate new finished catalog taxa, enrich, match and route them; write outputs, then append the log.

    The log is the input table ``gate_history`` plus the runs appended under
    ``gate_log_path`` (by default inside the run folder).
    """
    out = output_dir or config.run_folder(spark, "taxonomy_job")
    t = Tables(spark, tables_dir)
    log = GateLog(spark, gate_log_path or f"{out}/gate_log", base=t.gate_history)
    stages = Stages(spark, tables_dir, page_size=page_size, max_pages=max_pages, gate_log=log.read())
    return run_taxonomy(spark, stages.routed(), out, log, run_ts)


# Reference SQL (DuckDB, input tables as views) for the queries above that SQL can state directly.
SCAN_CATALOG_SQL = """
SELECT tax_id, annotation[-1].accession AS accession, annotation[-1].species AS species
FROM genome_catalog WHERE annotation_complete = 'Done'
"""

GATE_NEW_TAXA_SQL = f"""
WITH scan AS ({SCAN_CATALOG_SQL})
SELECT * FROM scan s
WHERE NOT EXISTS (SELECT 1 FROM gate_history g WHERE g.tax_id IS NOT NULL AND g.tax_id = s.tax_id)
"""

GATE_NEW_ACCESSIONS_SQL = f"""
WITH scan AS ({SCAN_CATALOG_SQL})
SELECT * FROM scan s
WHERE NOT EXISTS (SELECT 1 FROM gate_history g WHERE g.accession IS NOT NULL AND g.accession = s.accession)
"""

SPECIES_KEYS_SQL = f"""
WITH scan AS ({SCAN_CATALOG_SQL}),
w AS (
  SELECT tax_id, species,
         string_split_regex(regexp_replace(coalesce(species, ''), '^\\s+|\\s+$', '', 'g'), '\\s+') AS parts
  FROM scan
),
k AS (
  SELECT tax_id, species,
         trim(regexp_replace(regexp_replace(array_to_string(parts[1:2], '_'), '[^A-Za-z0-9_]', '_', 'g'), '_+', '_', 'g'), '_')
           AS species_key
  FROM w
)
SELECT tax_id, species, species_key, 'occ_' || species_key || '.jsonl' AS file_name FROM k
"""

REVIEW_QUEUE_SQL = """
SELECT DISTINCT tax_id, accession, species, gbif_usageKey, gbif_matchType, gbif_rank, gbif_scientificName,
       gbif_status, gbif_confidence, date_seen
FROM gate_history WHERE status = 'to_check' AND species IS NOT NULL
ORDER BY species
"""
