"""Writers and readers for job outputs: JSON lines, one file set per species, appended tables."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import materialize
from ..functions.names import occurrence_file_name


# Partition column of appended tables: which append a row came with.
APPENDED_BY = "appended_by"


def write_jsonl(df: DataFrame, path: str, single_file: bool = False, skip_if_empty: bool = False) -> str | None:
    """Write JSON lines with nulls written out; one file on request, otherwise one per task."""
    if skip_if_empty and df.isEmpty():
        return None
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def read_jsonl(spark: SparkSession, path: str, schema: str, strict: bool = True) -> DataFrame:
    """Read JSON lines written by a job (one object per line) with a declared schema.

    With ``strict`` a malformed line fails the read; otherwise such lines are skipped.
    """
    mode = "FAILFAST" if strict else "DROPMALFORMED"
    return spark.read.schema(schema).option("mode", mode).json(path)


def json_lines(rows: DataFrame) -> Column:
    """Each row as one JSON object with its nulls written out."""
    return F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})


def folder_uri(spark: SparkSession, path: str) -> str:
    """The full address of a folder, which is made if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(folder)
    return store.makeQualified(folder).toUri().toString()


def write_named_files(lines: DataFrame, path: str, order: tuple[str, ...] = (), expected: DataFrame | None = None) -> None:
    """Write the ``value`` of each row as a line of the file ``file_name``, replacing an older one.

    Names in ``expected`` (a frame with the column ``file_name``) that have no rows get an empty file.
    Files whose name ends in ``.gz`` are compressed.

    Rows are shuffled by file and sorted by the ``order`` columns, and the task that has a file's rows writes
    it under a hidden name and renames it, so a reader never sees half a file. All tasks make files at the
    same time, and none passes through Spark's driver.
    """
    uri = folder_uri(lines.sparkSession, path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(uri)
        name = aside = out = None

        def publish() -> None:
            if out is not None:
                out.close()
                # A local file may have a checksum beside it that Hadoop made of the older text; an empty one is not compared.
                checksum = f"{root}/.{name}.crc"
                if isinstance(files, LocalFileSystem) and os.path.exists(checksum):
                    files.open_output_stream(checksum).close()
                files.move(aside, f"{root}/{name}")

        for batch in batches:
            rows = zip(batch["file_name"].to_pylist(), batch["value"].to_pylist(), strict=True)
            for file_name, group in groupby(rows, itemgetter(0)):
                if out is None or file_name != name:
                    publish()
                    name, aside = file_name, f"{root}/_{uuid.uuid4().hex[:12]}-{file_name}"
                    out = files.open_output_stream(aside)
                out.write(b"".join(value + b"\n" for _, value in group if value is not None))
        publish()
        yield from ()

    value = F.coalesce(F.col("value").cast("string"), F.lit("")).cast("binary").alias("value")
    rows = lines.select("file_name", value, *order)
    if expected is not None:
        rows = rows.unionByName(expected.select("file_name", F.lit(None).cast("binary").alias("value")), allowMissingColumns=True)
    files = rows.repartition("file_name").sortWithinPartitions("file_name", *order).select("file_name", "value")
    files.mapInArrow(write, "file_name string").write.format("noop").mode("overwrite").save()


def write_per_species(df: DataFrame, path: str, key: str = "species_key", expected: DataFrame | None = None) -> str:
    """Write one JSON-lines file ``occ_<key>.jsonl`` per species key, replacing an older one of that key.

    The download limit bounds the rows of a species. Keys in ``expected`` (a frame with the key column)
    that have no rows get an empty file.
    """
    name = occurrence_file_name(F.coalesce(F.col(key), F.lit(""))).alias("file_name")
    names = None if expected is None else expected.select(name)
    write_named_files(df.select(name, json_lines(df).alias("value")), path, expected=names)
    return path


def conform(df: DataFrame, schema: list[tuple[str, str, bool]], table: str) -> DataFrame:
    """Cast to ``(name, type, required)`` fields; a null in a required field fails the write."""
    cols = []
    for name, dtype, required in schema:
        c = F.col(name).cast(dtype)
        if required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{table}: required field {name} is null"))).otherwise(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def append_table(df: DataFrame, path: str, schema: list[tuple[str, str, bool]] | None = None, table: str = "table",
                 cluster_by: tuple[str, ...] = (), fmt: str = "parquet", run: str | None = None) -> str:
    """Append rows to a table folder, creating it if needed; optionally sorted within files on ``cluster_by``.

    Each append has a folder of its own under the table. Where ``run`` names it, the same run's rows are
    replaced, so a run that stopped after its append and starts again adds each row once; without a name
    every append adds to the table. :func:`read_appended` reads the table.
    """
    out = conform(df, schema, table) if schema else df
    if cluster_by:
        out = out.sortWithinPartitions(*cluster_by)
    name = re.sub(r"[^A-Za-z0-9]+", "-", run) if run else uuid.uuid4().hex
    out.write.mode("overwrite").format(fmt).save(f"{path}/{APPENDED_BY}={name}")
    return path


def read_appended(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All rows of a table that :func:`append_table` filled."""
    return spark.read.format(fmt).load(path).drop(APPENDED_BY)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """``path`` of every file of a folder whose name fits, empty ones included; none if there is no such folder.

    A task lists the folder and writes the names as rows, so they don't pass through Spark's driver. Only names
    are read: a scan of the files would leave out the empty ones.
    """
    if not table_exists(spark, path):
        return spark.createDataFrame([], "path string")
    uri = folder_uri(spark, path)

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(uri)
        for _ in batches:
            found = [f.base_name for f in files.get_file_info(FileSelector(root)) if f.is_file]
            paths = [f"{uri}/{name}" for name in found if fnmatchcase(name, pattern) and name[0] not in "._"]
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return materialize(spark.range(0, 1, 1, 1).mapInArrow(names, "path string"), "file_names")


class GateLog:
    """Append-only log of taxa already processed: an optional base table plus a folder of appended runs."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = base

    def read(self) -> DataFrame:
        parts = [self.base] if self.base is not None else []
        if table_exists(self.spark, self.path):
            parts.append(self.spark.read.parquet(self.path))
        if not parts:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)


LOG_SCHEMA = (
    "tax_id string, accession string, species string, gbif_usageKey bigint, gbif_matchType string, "
    "gbif_rank string, gbif_scientificName string, gbif_status string, gbif_confidence bigint, "
    "date_seen timestamp, status string"
)
