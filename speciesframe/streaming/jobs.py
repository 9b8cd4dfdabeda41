"""Streaming jobs: cleaning the occurrence snapshot as rows arrive, and loading annotation lines.

Both read their table as a file stream and run to completion with an ``availableNow``
trigger; the checkpoint folder makes a restart resume from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.names import species_key
from ..operators.cleaning import Cleaner
from ..sources.gtf_lines import parse_lines
from ..tables import Tables, table_path
from .snapshot import SnapshotLog

STREAM_GENE_COLUMNS = ("gtf_url", "line_no", "accession", "record_type", "gene_id", "transcript_id", "gene_biotype", "tag")

UPSERT_COLUMNS = ("gbifID", "taxonKey", "lastInterpreted", "fetched_at", "decimalLatitude", "decimalLongitude",
                  "coordinateUncertaintyInMeters", "license")


def _stream(spark: SparkSession, tables_dir: str, name: str, max_files: int = 1000) -> DataFrame:
    """File stream over one table, whether it is a folder of part files or a single Parquet file.

    The path is passed as a one-character glob: a plain path makes the file source treat it as
    the partition base folder, which fails for a single file, while a glob matches either layout.
    """
    schema = Tables(spark, tables_dir).__getattr__(name).schema
    path = table_path(tables_dir, name)
    glob = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(glob)


def occurrence_snapshot_upsert(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the occurrence snapshot into a table keyed by gbifID, keeping each record's latest version.

    A merge is named by the snapshot's files and their times: other snapshots add to the table, and the
    same one merged again changes nothing.
    """
    out = output_dir or config.run_folder(spark, "occurrence_snapshot_upsert")
    snap = SnapshotLog(spark, f"{out}/snapshot")
    records = Tables(spark, tables_dir).occurrence_records
    files = records.select("_metadata.file_path", "_metadata.file_modification_time").distinct()
    name = files.agg(F.sum(F.xxhash64("file_path", "file_modification_time").cast("decimal(38,0)"))).first()[0]
    snap.merge(records, f"snapshot{name or 0}".replace("-", "m"))
    return snap.current().select(*UPSERT_COLUMNS)


def stream_clean_occurrences(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the occurrence snapshot into the keyed log, then clean the current versions.

    Late rows are merged like any other: the current version is chosen by lastInterpreted
    and fetched_at, not by arrival, so no watermark drops anything.
    """
    out = output_dir or config.run_folder(spark, "stream_clean_occurrences")
    snap = SnapshotLog(spark, f"{out}/snapshot")
    cols = ["gbifID", "taxonKey", "species", "decimalLatitude", "decimalLongitude", "coordinateUncertaintyInMeters",
            "lastInterpreted", "fetched_at"]
    q = (
        _stream(spark, tables_dir, "occurrence_records").select(*cols)
        .writeStream.foreachBatch(lambda df, batch_id: snap.merge(df, batch_id))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    t = Tables(spark, tables_dir)
    current = snap.current().withColumn("species_key", species_key(F.col("species")))
    cleaned = Cleaner(t.land_polygons, t.admin_centroids).clean(current)
    return cleaned.select("species_key", "decimalLatitude", "decimalLongitude", F.col("gbifID").cast("bigint"),
                          F.col("taxonKey").cast("bigint"), "coordinateUncertaintyInMeters")


def stream_gtf_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse annotation lines as they arrive and append gene rows; the file sink commits each batch once."""
    out = output_dir or config.run_folder(spark, "stream_gtf_load")
    genes = parse_lines(_stream(spark, tables_dir, "gtf_lines")).select(*STREAM_GENE_COLUMNS)
    q = (
        genes.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint")
        .option("path", f"{out}/tables/gene_annotations")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out}/tables/gene_annotations")
