"""Session settings and the shared work folder.

Jobs that write side outputs (JSON lines, per-species files, appended tables) put them
under a run folder inside ``spark.checkpoint.dir``, the shared folder a cluster names
for checkpoints. On a local session with no such setting a fresh temporary folder is
used instead; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; callers building their own session may copy them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local one only when unset on local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="speciesframe-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/speciesframe/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "rows"):
    """Compute ``df`` once into a Parquet folder under the shared checkpoint folder and read it back.

    Used where one intermediate feeds several branches of a plan, so each branch reads the
    written rows instead of recomputing everything upstream, and a lost executor's share is
    read back rather than recomputed. (``Dataset.checkpoint`` would compute the rows twice:
    once to count them and once to save them.)
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
