"""Named input tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "genome_catalog",
    "ena_lineage",
    "name_lookups",
    "gate_history",
    "occurrence_records",
    "land_polygons",
    "ecoregions",
    "admin_centroids",
    "climate_cells",
    "gtf_lines",
    "staged_gtf",
    "legacy_lines",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of ``folder``."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the named tables of one folder: ``Tables(spark, folder).occurrence_records``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
