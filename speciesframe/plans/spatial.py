"""Spatial jobs: buffers, climate and region annotation, summaries, raster cells and range areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import ranges as rg
from ..operators import spatial as sp
from ..operators import summaries as sm
from ..sources.io import append_table, write_jsonl
from ..sources.layers import climate_layer_cells as layer_cells
from ..tables import Tables
from .stages import DEFAULT_RUN_TS, SpatialStages

BUFFER_COLUMNS = ("gbifID", "accession", "decimalLatitude", "decimalLongitude", "radius_m", "ring")

RANGE_TABLE = [("accession", "string", True), ("species", "string", False), ("range_km2", "double", False),
               ("note", "string", False)]

STATS = ("mean", "sd", "median", "p5", "p95", "min", "max")

CLIMATE_MAP = f"map<string,struct<{','.join(f'{s}:double' for s in STATS)}>>"
REGION_LIST = "struct<count:bigint,values:array<string>>"
SUMMARY_TABLE = [("accession", "string", True), ("species", "string", True), ("tax_id", "bigint", True),
                 ("clim_CHELSA", CLIMATE_MAP, False),
                 ("biogeo_Ecoregion", f"struct<realm:{REGION_LIST},biome:{REGION_LIST},ecoregion:{REGION_LIST}>", False)]


def uncertainty_buffers(spark: SparkSession, tables_dir: str, min_radius_m: float = 100.0) -> DataFrame:
    """64-sided geodesic uncertainty ring of each cleaned occurrence."""
    s = SpatialStages(spark, tables_dir)
    return sp.uncertainty_buffers(s.cleaned(), min_radius_m).select(*BUFFER_COLUMNS)


def annotate_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean climate value of every raster variable under each buffer, in display units."""
    s = SpatialStages(spark, tables_dir)
    return s.climate(s.buffers())


def climate_outliers_job(spark: SparkSession, tables_dir: str, fence: float = 1.5) -> DataFrame:
    """Records whose climate lies far from that of their species' other records, for a review."""
    s = SpatialStages(spark, tables_dir)
    buffers = config.materialize(s.buffers(), "buffer_rows")
    key = ("species_key", sp.LAT, sp.LON)
    means = config.materialize(sp.climate_means(buffers, s.t.climate_cells, key, ("gbifID",)), "climate_means")
    return sp.climate_outliers(means, means.columns[len(key) + 1 :], fence)


def annotate_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realms, biomes and ecoregions each buffer touches."""
    s = SpatialStages(spark, tables_dir)
    return s.regions(s.buffers())


def merge_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate and region annotations of each cleaned occurrence in one row."""
    return SpatialStages(spark, tables_dir).annotated()


def summary_rows(annotated: DataFrame) -> DataFrame:
    """Per accession: species, tax_id, climate statistics per variable and region lists with counts."""
    ident = annotated.groupBy("accession").agg(F.min(F.struct("species", "tax_id")).alias("_id"))
    clim = sm.climate_summary(annotated, "accession").groupBy("accession").agg(
        F.map_from_entries(F.collect_list(F.struct("variable", F.struct(*STATS)))).alias("clim_CHELSA")
    )
    reg = sm.region_summary(annotated, "accession").select(
        "accession",
        F.struct(*[F.struct(F.col(f"{f}_count").alias("count"), F.col(f"{f}_values").alias("values")).alias(f)
                   for f in sm.REGION_FIELDS]).alias("biogeo_Ecoregion"),
    )
    clim, reg = clim.withColumnRenamed("accession", "_c"), reg.withColumnRenamed("accession", "_r")
    merged = ident.join(clim, F.col("accession").eqNullSafe(F.col("_c")), "left").join(reg, F.col("accession").eqNullSafe(F.col("_r")), "left")
    return merged.select(
        "accession", F.col("_id.species").alias("species"), F.col("_id.tax_id").alias("tax_id"),
        F.coalesce("clim_CHELSA", F.map_from_arrays(F.array(), F.array()).cast(CLIMATE_MAP)).alias("clim_CHELSA"), "biogeo_Ecoregion",
    )


def write_summary(spark: SparkSession, annotated: DataFrame, out: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Write the summary of annotated rows as JSON lines and append it to the spatial summary table."""
    summary_rows(annotated).write.mode("overwrite").parquet(f"{out}/summary_rows")
    summary = spark.read.parquet(f"{out}/summary_rows")
    write_jsonl(summary, f"{out}/spatial/spatial_annotations_summary")
    append_table(summary, f"{out}/tables/spatial_summary", SUMMARY_TABLE, "spatial_summary", run=run_ts)
    return summary


def run_spatial(spark: SparkSession, annotated: DataFrame, out: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    annotated.write.mode("overwrite").parquet(f"{out}/annotated_rows")
    rows = spark.read.parquet(f"{out}/annotated_rows")
    write_jsonl(rows, f"{out}/spatial/spatial_annotations")
    write_summary(spark, rows, out, run_ts)
    return rows


def merge_summaries(spark: SparkSession, tables_dir: str, output_dir: str | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """One row per accession: its climate statistics by variable and its region lists with counts."""
    out = output_dir or config.run_folder(spark, "merge_summaries")
    return write_summary(spark, config.materialize(SpatialStages(spark, tables_dir).annotated(), "annotated"), out, run_ts)


def spatial_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Annotate cleaned occurrences with climate and regions, write them and their per-accession summary."""
    out = output_dir or config.run_folder(spark, "spatial_job")
    return run_spatial(spark, SpatialStages(spark, tables_dir).annotated(), out, run_ts)


def climate_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accession and variable: mean, sd, median, p5, p95, min and max of the annotated values."""
    return sm.climate_summary(SpatialStages(spark, tables_dir).annotated(), "accession")


def region_summary_job(spark: SparkSession, tables_dir: str, group_by: str = "species") -> DataFrame:
    """Per species: distinct realms, biomes and ecoregions with counts."""
    return sm.region_summary(SpatialStages(spark, tables_dir).annotated(), group_by)


def ecoregion_species_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ecoregion: distinct accessions and annotated occurrences touching it."""
    return sm.ecoregion_counts(SpatialStages(spark, tables_dir).annotated())


def approx_species_per_ecoregion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ecoregion: approximate distinct accessions (HyperLogLog++) and exact occurrences."""
    return sm.ecoregion_counts(SpatialStages(spark, tables_dir).annotated(), approximate=True)


def approx_climate_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accession and variable: sketch-based median, p5 and p95 with exact n."""
    return sm.approx_climate_percentiles(SpatialStages(spark, tables_dir).annotated(), "accession")


def climate_layer_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate raster cells with variable and centre; nodata as null."""
    return layer_cells(Tables(spark, tables_dir).climate_cells)


def range_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Equal-area convex hull size per species of the cleaned occurrences; appended to the range table."""
    out = output_dir or config.run_folder(spark, "range_job")
    est = rg.range_estimates(SpatialStages(spark, tables_dir).cleaned())
    est.write.mode("overwrite").parquet(f"{out}/range_rows")
    rows = spark.read.parquet(f"{out}/range_rows")
    append_table(rows, f"{out}/tables/range_estimates", RANGE_TABLE, "range_estimates", run=run_ts)
    return rows


def range_hull_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corners of the convex hull behind each species' range area, for mapping and checking ranges."""
    return rg.range_hull_vertices(SpatialStages(spark, tables_dir).cleaned())


# Reference SQL (DuckDB, input tables as views). DuckDB's isnan() misses NaNs with the sign bit
# set, so NaN is spotted as a value that is neither finite nor infinite.
CLIMATE_LAYER_CELLS_SQL = """
WITH c AS (SELECT DISTINCT file_name, x0, y0, dx, dy, nodata, "row", col, value FROM climate_cells)
SELECT split_part(file_name, '_', 2) AS variable, "row", col,
       x0 + (col + 0.5) * dx AS lon, y0 - ("row" + 0.5) * dy AS lat,
       CASE WHEN value = nodata OR (NOT isfinite(value) AND NOT isinf(value)) THEN NULL ELSE value END AS value
FROM c
"""
