"""Jobs that make a run and audit it, and that run again what earlier runs missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.names import species_key
from ..operators import audit as au
from ..operators.spatial import KEY
from ..operators.summaries import NON_VARIABLES
from ..sources import legacy as lg
from ..sources.io import GateLog
from ..tables import Tables
from .audit import audit_finished_run
from .cleaning import run_cleaning
from .occurrences import run_download
from .spatial import run_spatial
from .stages import DEFAULT_RUN_TS, SpatialStages
from .taxonomy import run_taxonomy


def run_stages(spark: SparkSession, stages: SpatialStages, out: str, run_ts: str) -> dict[str, DataFrame]:
    """Taxonomy, downloads, cleaning and spatial annotation in order, each reading what the one before it wrote."""
    log = GateLog(spark, f"{out}/gate_log", base=stages.t.gate_history)
    stages._gate_log = log.read()
    routed = run_taxonomy(spark, stages.routed(), out, log, run_ts)
    raw = run_download(spark, stages, routed.filter(F.col("status") == "validated"), out)
    cleaned = run_cleaning(spark, stages.cleaned(raw), out, run_ts, raw)
    return {"taxonomy": routed, "occurrences": raw, "cleaning": cleaned, "spatial": run_spatial(spark, stages.annotated(cleaned), out, run_ts)}


def run_audit_job(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS, output_dir: str | None = None) -> DataFrame:
    """Make a run and audit it from its own files: per species key, which stages hold it and where it fell out."""
    out = output_dir or config.run_folder(spark, "run_audit_job")
    run_stages(spark, SpatialStages(spark, tables_dir), out, run_ts)
    return audit_finished_run(spark, out, run_ts)[0].drop("run")


def missed_taxa(legacy: DataFrame) -> DataFrame:
    """Distinct ``accession, species, tax_id, gbif_usageKey`` of the validated taxa that earlier runs missed at some stage."""
    lines = lg.lines_of(legacy, lg.VALIDATED).select(
        "run", lg.parse(F.col("line"), "accession string, species string, tax_id string, gbif_usageKey string").alias("r")
    )
    missed = au.missed_species(au.stage_gaps(legacy))
    rows = lines.select("run", "r.*").withColumn("species_key", species_key(F.col("species"))).join(missed, ["run", "species_key"], "left_semi")
    usage_key = F.col("gbif_usageKey").try_cast("decimal(38,0)").cast("bigint")
    return rows.select("accession", "species", "tax_id", usage_key.alias("gbif_usageKey")).distinct()


def missed_species_rerun_job(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS, output_dir: str | None = None) -> DataFrame:
    """Download, clean and annotate again the species that earlier runs missed, and report which are recovered.

    Files are replaced and tables are appended to under the name of the run, so a second run with the
    same ``run_ts`` into the same folder leaves files and tables as they are.
    """
    out = output_dir or config.run_folder(spark, "missed_species_rerun_job")
    s = SpatialStages(spark, tables_dir)
    taxa = config.materialize(missed_taxa(Tables(spark, tables_dir).legacy_lines), "missed_taxa")
    raw = run_download(spark, s, taxa, out)
    cleaned = run_cleaning(spark, s.cleaned(raw), out, run_ts, raw)
    # Runs may have given one accession different names, so the species is part of a record's key.
    annotated = run_spatial(spark, s.annotated(cleaned, ("species_key", *KEY)), out, run_ts)

    climate = F.coalesce(*[c for c in annotated.columns if c not in NON_VARIABLES]).isNotNull()
    none = F.lit(False)
    parts = [
        taxa.select(species_key(F.col("species")).alias("species_key"), F.lit("taxon").alias("of"), none.alias("climate"), none.alias("regions")),
        raw.select("species_key", F.lit("raw"), none, none),
        cleaned.select("species_key", F.lit("cleaned"), none, none),
        annotated.select(species_key(F.col("species")), F.lit("annotated"), climate, F.col("realm").isNotNull()),
    ]
    rows = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    return rows.groupBy("species_key").agg(
        F.count_if(F.col("of") == "raw").alias("total_records"), F.count_if(F.col("of") == "cleaned").alias("retained_records"),
        F.count_if("climate").alias("climate_records"), F.count_if("regions").alias("region_records"),
        F.bool_or(F.col("of") == "annotated").alias("recovered"),
    )
