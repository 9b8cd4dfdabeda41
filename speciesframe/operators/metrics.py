"""Per-stage counters of rows emitted, skipped and failed, gathered while a stage is written.

``DataFrame.observe`` attaches named aggregates to a plan; they are computed by the same
tasks that write the stage and arrive on the driver as one small row when the write ends,
so counting costs no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

METRICS_SCHEMA = "stage string, metric string, value bigint"


def observed(df: DataFrame, stage: str, **conditions: Column) -> tuple[DataFrame, Observation]:
    """``df`` with a ``rows`` counter and one counter per named condition, and its Observation."""
    obs = Observation(stage)
    counters = [F.count(F.lit(1)).alias("rows")] + [F.count_if(c).alias(name) for name, c in conditions.items()]
    return df.observe(obs, *counters), obs


def metric_rows(spark: SparkSession, observations: dict[str, Observation]) -> DataFrame:
    """(stage, metric, value) rows of finished observations, in the order given."""
    rows = [(stage, name, int(value or 0)) for stage, obs in observations.items() for name, value in obs.get.items()]
    return spark.createDataFrame(rows, METRICS_SCHEMA)
