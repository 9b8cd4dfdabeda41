"""Batched calls of a caller-supplied function per key, with pauses and bounded retries.

This is the one route to a live service. Keys are spread over ``partitions`` tasks and
sent in Arrow batches; each call gets up to ``max_attempts`` tries with a pause between
them. The keys of a batch that fails every time are then called one by one, and a key whose calls
all fail comes back as a row with its error instead of failing the job. Write the result before reusing it: a recomputation calls the service again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

RESULT_SCHEMA = "key string, result string, error string, attempts int"


def _call(fn: Callable[[list[str]], list[str]], keys: list, max_attempts: int, pause_s: float) -> list[tuple]:
    """A result row for each key; a batch that keeps failing is tried again key by key."""
    error = None
    for attempt in range(1, max_attempts + 1):
        try:
            results = list(fn(keys))
            if len(results) == len(keys):
                return [(k, r, None, attempt) for k, r in zip(keys, results, strict=True)]
            error = f"ValueError: expected {len(keys)} results, got {len(results)}"
        except Exception as exc:  # a failed call becomes a row, never a failed task
            error = f"{type(exc).__name__}: {exc}"
        time.sleep(pause_s)
    if len(keys) == 1:
        return [(keys[0], None, error, max_attempts)]
    return [(k, r, e, max_attempts + n) for key in keys for k, r, e, n in _call(fn, [key], max_attempts, pause_s)]


def batched_lookup(keys: DataFrame, fn: Callable[[list[str]], list[str]], key_col: str = "key", batch_size: int = 100,
                   max_attempts: int = 3, pause_s: float = 0.25, partitions: int | None = None) -> DataFrame:
    """(key, result, error, attempts) for every row of ``keys``; ``fn`` maps a list of keys to a list of results."""
    k = keys.select(keys[key_col].cast("string").alias("key"))
    if partitions:
        k = k.repartition(partitions)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["key"].astype(object).where(frame["key"].notna(), None).tolist()
            for i in range(0, len(values), batch_size):
                rows = _call(fn, values[i : i + batch_size], max_attempts, pause_s)
                yield pd.DataFrame(rows, columns=["key", "result", "error", "attempts"])
                time.sleep(pause_s)

    return k.mapInPandas(run, RESULT_SCHEMA)
