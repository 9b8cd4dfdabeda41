"""Cleaning jobs: filters on the snapshot, the cleaning of downloaded raw rows, counts and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.names import file_key, species_key
from ..operators import cleaning as cl
from ..sources.io import append_table, list_files, write_jsonl, write_per_species
from ..tables import Tables
from .stages import DEFAULT_RUN_TS, CleaningParams, Stages

SNAPSHOT_POINT = ("gbifID", "taxonKey", cl.LAT, cl.LON)

# Warehouse schema of cleaned occurrences.
CLEANED_TABLE = [
    ("accession", "string", False), ("tax_id", "string", False), ("species", "string", False),
    ("gbif_usageKey", "bigint", False), ("gbif_species", "string", False), ("decimalLatitude", "double", False),
    ("decimalLongitude", "double", False), ("coordinateUncertaintyInMeters", "double", False),
    ("geodeticDatum", "string", False), ("elevation", "double", False), ("eventDate", "string", False),
    ("countryCode", "string", False),
    ("gadm", "struct<level0:struct<name:string,gid:string>,level1:struct<name:string,gid:string>,"
             "level2:struct<name:string,gid:string>,level3:struct<name:string,gid:string>>", False),
    ("basisOfRecord", "string", False), ("datasetKey", "string", False), ("occurrenceID", "string", False),
    ("gbifID", "string", False), ("institutionCode", "string", False), ("collectionCode", "string", False),
    ("catalogNumber", "string", False), ("license", "string", False), ("iucnRedListCategory", "string", False),
]


def drop_bad_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot records with usable coordinates."""
    r = Tables(spark, tables_dir).occurrence_records.select(*SNAPSHOT_POINT)
    return cl.drop_bad_coordinates(r)


def filter_uncertainty(spark: SparkSession, tables_dir: str, min_uncertainty: float = 1000,
                       max_uncertainty: float = 5000) -> DataFrame:
    """Snapshot records whose coordinate uncertainty lies in [min, max] metres."""
    r = Tables(spark, tables_dir).occurrence_records.select("gbifID", "taxonKey", cl.UNC)
    return cl.filter_uncertainty(r, min_uncertainty, max_uncertainty)


def keep_on_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot points with usable coordinates strictly inside land and outside lakes."""
    t = Tables(spark, tables_dir)
    return cl.keep_on_land(cl.drop_bad_coordinates(t.occurrence_records.select(*SNAPSHOT_POINT)), t.land_polygons)


def drop_near_centroids(spark: SparkSession, tables_dir: str, max_centroid_dist: float = 5000) -> DataFrame:
    """Snapshot points with usable coordinates farther than the limit from every administrative centroid."""
    t = Tables(spark, tables_dir)
    pts = cl.drop_bad_coordinates(t.occurrence_records.select(*SNAPSHOT_POINT))
    return cl.drop_near_centroids(pts, t.admin_centroids, max_centroid_dist)


def dedupe_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One snapshot record per species key and coordinate pair, the most precise."""
    r = Tables(spark, tables_dir).occurrence_records
    kept = cl.filter_uncertainty(cl.drop_bad_coordinates(r.select("gbifID", "species", cl.LAT, cl.LON, cl.UNC)))
    keyed = kept.select(species_key(F.col("species")).alias("species_key"), cl.LAT, cl.LON, "gbifID", cl.UNC)
    return cl.dedupe_locations(keyed)


def _stages(spark, tables_dir, min_uncertainty, max_uncertainty, max_centroid_dist) -> Stages:
    return Stages(spark, tables_dir, cleaning=CleaningParams(min_uncertainty, max_uncertainty, max_centroid_dist))


def cleaning_rows(spark: SparkSession, tables_dir: str, min_uncertainty: float = 1000, max_uncertainty: float = 5000,
                  max_centroid_dist: float = 5000) -> DataFrame:
    """Cleaned rows of the window's downloaded raw rows (no side outputs)."""
    return _stages(spark, tables_dir, min_uncertainty, max_uncertainty, max_centroid_dist).cleaned()


def run_cleaning(spark: SparkSession, cleaned: DataFrame, out: str, run_ts: str = DEFAULT_RUN_TS,
                 raw: DataFrame | None = None) -> DataFrame:
    """Write cleaned rows per species, one consolidated JSON-lines output and the table append.

    With the ``raw`` rows given, an older cleaned file of a species that keeps no row becomes an empty one.
    """
    cleaned.write.mode("overwrite").parquet(f"{out}/cleaned_rows")
    rows = spark.read.parquet(f"{out}/cleaned_rows")
    # A species that was cleaned before and keeps no row now must not keep its old file.
    old = list_files(spark, f"{out}/occurrences/cleaned", "occ_*.jsonl").select(file_key(F.col("path")).alias("species_key"))
    write_per_species(rows, f"{out}/occurrences/cleaned", expected=None if raw is None else old.join(raw, "species_key", "left_semi"))
    write_jsonl(rows.drop("species_key"), f"{out}/occurrences/cleaned_all")
    append_table(rows, f"{out}/tables/cleaned_occurrences", CLEANED_TABLE, "cleaned_occurrences", run=run_ts)
    return rows


def cleaning_job(spark: SparkSession, tables_dir: str, min_uncertainty: float = 1000, max_uncertainty: float = 5000,
                 max_centroid_dist: float = 5000, output_dir: str | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Clean each species' raw rows: coordinates, uncertainty, land, centroids, one row per location."""
    out = output_dir or config.run_folder(spark, "cleaning_job")
    return run_cleaning(spark, cleaning_rows(spark, tables_dir, min_uncertainty, max_uncertainty, max_centroid_dist), out, run_ts)


def cleaning_stage_counts(spark: SparkSession, tables_dir: str, min_uncertainty: float = 1000,
                          max_uncertainty: float = 5000, max_centroid_dist: float = 5000) -> DataFrame:
    """Rows entering and leaving each cleaning step."""
    s = _stages(spark, tables_dir, min_uncertainty, max_uncertainty, max_centroid_dist)
    raw = s.raw()
    return s.cleaner().stage_counts(raw, s.cleaned(raw))


def cleaning_rejects(spark: SparkSession, tables_dir: str, min_uncertainty: float = 1000,
                     max_uncertainty: float = 5000, max_centroid_dist: float = 5000) -> DataFrame:
    """Raw rows removed by cleaning, with the first step that removed each."""
    s = _stages(spark, tables_dir, min_uncertainty, max_uncertainty, max_centroid_dist)
    return s.cleaner().rejects(s.raw())


def dataset_citation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source datasets behind the cleaned occurrences, so that published results can cite them."""
    return cl.dataset_citations(Stages(spark, tables_dir).cleaned())


def retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per species: raw rows, cleaned rows and the percentage retained."""
    s = Stages(spark, tables_dir)
    raw = s.raw()
    return cl.retention_report(raw, s.cleaned(raw))


# Reference SQL (DuckDB, input tables as views): brute-force statements of the filters.
DROP_BAD_COORDINATES_SQL = """
SELECT gbifID, taxonKey, decimalLatitude, decimalLongitude FROM occurrence_records
WHERE decimalLatitude IS NOT NULL AND decimalLongitude IS NOT NULL
  AND NOT isnan(decimalLatitude) AND NOT isnan(decimalLongitude)
  AND NOT (decimalLatitude = 0 AND decimalLongitude = 0)
  AND decimalLatitude BETWEEN -90 AND 90 AND decimalLongitude BETWEEN -180 AND 180
"""

FILTER_UNCERTAINTY_SQL = """
SELECT gbifID, taxonKey, coordinateUncertaintyInMeters FROM occurrence_records
WHERE coordinateUncertaintyInMeters IS NOT NULL AND NOT isnan(coordinateUncertaintyInMeters)
  AND coordinateUncertaintyInMeters BETWEEN 1000 AND 5000
"""

DROP_NEAR_CENTROIDS_SQL = f"""
WITH p AS ({DROP_BAD_COORDINATES_SQL})
SELECT * FROM p
WHERE NOT EXISTS (
  SELECT 1 FROM admin_centroids c
  WHERE 2 * 6371000 * atan2(
          sqrt(pow(sin(radians(c.lat - p.decimalLatitude) / 2), 2)
               + cos(radians(p.decimalLatitude)) * cos(radians(c.lat))
                 * pow(sin(radians(c.lon - p.decimalLongitude) / 2), 2)),
          sqrt(1 - pow(sin(radians(c.lat - p.decimalLatitude) / 2), 2)
               - cos(radians(p.decimalLatitude)) * cos(radians(c.lat))
                 * pow(sin(radians(c.lon - p.decimalLongitude) / 2), 2))) <= 5000
)
"""
