"""Draw the documents that look most like a target text, by importance resampling over hashed features.

Features are runs of words; CRC-32 puts each into a bucket. A bucket's gain says how much likelier it is in
the target than in the documents; a document's weight is the mean gain of its features, and random noise on
top of the weights makes the highest scores a draw without replacement.

The checksums of all features of many texts are taken at once. CRC-32 is linear: a byte adds a value that
depends only on the byte and its distance from the feature's end, so tables of these values are looked up
and combined by exclusive or over each feature's span. Features longer than the tables are folded block by
block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speciesframe.config import materialize
from speciesframe.llm.words import FOLD

BUCKETS = 10_000
LEAST_WORDS = 20
# Distances from a feature's end that the tables hold.
WIDTH = 64
# Features that are looked up at once.
SPANS = 1 << 17
# Bytes of text whose features are looked up together; a longer text is taken alone.
GROUP_BYTES = 1 << 20


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds at each distance from the end, flat, and what the start value adds for each length."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    at, constants = [step], [0xFFFFFFFF]
    for _ in range(WIDTH - 1):
        at.append((at[-1] >> 8) ^ step[at[-1] & 255])
    for _ in range(WIDTH):
        constants.append((constants[-1] >> 8) ^ int(step[constants[-1] & 255]))
    return np.concatenate(at), np.array(constants, np.uint32)


AT, CONSTANTS = _tables()


def _combined(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """What the bytes of every span add together; spans hold 1 to WIDTH bytes."""
    size = end - start
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) + np.repeat(start - first, size)
    distance = np.repeat(end, size) - place - 1
    return np.bitwise_xor.reduceat(AT[(distance << 8) + data[place]], first)


def span_checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for every span of one byte or more."""
    some = [_checksums(data, start[i : i + SPANS], end[i : i + SPANS]) for i in range(0, len(start), SPANS)]
    return np.concatenate([np.zeros(0, np.uint32), *some])


def _checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    # The first block takes what is over, so that all later ones are whole.
    size = (end - start - 1) % WIDTH + 1
    at = start + size
    sums = _combined(data, start, at) ^ CONSTANTS[size]
    longer = np.flatnonzero(at < end)
    while len(longer):
        before, place = sums[longer], at[longer]
        moved = np.zeros(len(longer), np.uint32)
        for i in range(4):
            moved ^= AT[((WIDTH - 1 - i) << 8) + ((before >> np.uint32(8 * i)) & 255).astype(np.int64)]
        sums[longer] = moved ^ _combined(data, place, place + WIDTH)
        at[longer] += WIDTH
        longer = longer[at[longer] < end[longer]]
    return ~sums


def _groups(texts: pd.Series) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        folded = text.encode().translate(FOLD) if text else b""
        if group and size + len(folded) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(folded)
        size += len(folded)
    if group:
        yield group


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff((data != 32).view(np.int8), prepend=0))
    return edge[::2], edge[1::2]


def features(texts: pd.Series, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of texts: how many there are, each one's number of words, and each feature's text and bucket.

    Features are all runs of 1 to ``longest`` consecutive words, joined by one space.
    """
    for group in _groups(texts):
        data = np.frombuffer(b" ".join(group) + b" ", np.uint8)
        start, end = _words(data)
        last = np.cumsum([len(t) + 1 for t in group])
        text = np.searchsorted(last, start, "right")
        words = np.bincount(text, minlength=len(group))
        if longest > 1 and len(start):
            # With one space between words, every longer feature is one span.
            data = data[(data != 32) | np.concatenate([[False], data[:-1] != 32])]
            start, end = _words(data)
        of, sums = [], []
        for n in range(1, min(longest, len(start)) + 1):
            whole = text[: len(text) - n + 1] == text[n - 1 :]
            of.append(text[n - 1 :][whole])
            sums.append(span_checksums(data, start[: len(start) - n + 1][whole], end[n - 1 :][whole]))
        empty = np.zeros(0, np.int64)
        yield len(group), words, np.concatenate([empty, *of]), np.concatenate([empty, *sums]).astype(np.int64) % buckets


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, n``: how many features of all texts fall into each bucket; buckets without any are left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, bucket in features(batch["text"], longest, buckets):
                total += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    return docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> list[int]:
    """A thousand times the log ratio of each bucket's smoothed share in the target and in the documents."""
    own, wanted = bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)
    all_buckets = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    both = all_buckets.join(own.withColumnRenamed("n", "s"), "bucket", "left").join(wanted.withColumnRenamed("n", "t"), "bucket", "left")
    both = both.select("bucket", F.coalesce("s", F.lit(0)).cast("double").alias("s"), F.coalesce("t", F.lit(0)).cast("double").alias("t"))
    # One number a bucket comes to the driver.
    rows = both.collect()
    s, t = sum(r.s for r in rows) + buckets, sum(r.t for r in rows) + buckets
    gains = [0] * buckets
    for r in rows:
        gains[r.bucket] = int(np.floor(1000 * np.log((r.t + 1) * s / ((r.s + 1) * t))))
    return gains


def document_scores(docs: DataFrame, gains: list[int], seed: int, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` for every row of ``docs``."""
    gain_of = np.array(gains, np.int64)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, counts, weights = [], [], []
            for size, n_words, text, bucket in features(batch["text"], longest, len(gain_of)):
                count = np.bincount(text, minlength=size)
                # Doubles hold these sums exactly.
                total = np.bincount(text, gain_of[bucket], size).astype(np.int64)
                words.append(n_words)
                counts.append(count)
                weights.append(total // np.maximum(count, 1))
            columns = [np.concatenate(c) if c else [] for c in (words, counts, weights)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], **dict(zip(("n_words", "n_features", "weight"), columns, strict=True))})

    ids = docs.select(F.col("doc_id").cast("string"), "text")
    weighed = ids.mapInPandas(weigh, "doc_id string, n_words long, n_features long, weight long")
    number = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id"), F.lit(""))), 256)
    number = F.conv(F.substring(number, 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((number + 0.5) / 4294967296.0)))
    return weighed.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), "n_words", "n_features", "weight", (F.col("weight") + noise).alias("score"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = LEAST_WORDS, seed: int = 2024, longest: int = 1, buckets: int = BUCKETS
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` is null where it isn't drawn.

    Of the documents of ``least_words`` words or more, ``percent`` percent are drawn, rounded down: the
    highest scores, equal ones by the lower id, rows without an id first. Null and empty texts have no features, weight 0
    and are never drawn. Repeated rows are scored and drawn one by one. Where documents or target are empty, all gains
    follow from the smoothing alone. Memory grows with the longest text.
    """
    scores = materialize(document_scores(docs, bucket_gains(docs, target, longest, buckets), seed, longest), "scores")
    able = F.col("n_words") >= least_words
    # Scores are whole numbers in a range that the logarithms bound, so this table is small at any size.
    by_score = scores.where(able).groupBy("score").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    cut = by_score.select("score", above.alias("above"), drawn.alias("drawn")).where("above < drawn").agg(F.min("score"), F.max("drawn")).first()
    columns = ["doc_id", "n_features", "weight", "score"]
    if cut[0] is None:
        return scores.select(*columns, F.lit(None).cast("long").alias("rank"))
    high = able & (F.col("score") >= cut[0])
    return _ranked(scores.where(high).select(*columns), cut[1]).unionByName(scores.where(~high).select(*columns, F.lit(None).cast("long").alias("rank")))


def _ranked(scores: DataFrame, drawn: int) -> DataFrame:
    """``scores`` with ``rank`` from 1 for the first ``drawn`` rows by falling score and rising id.

    Rows are numbered within ranges of about equal size, so no task orders them all.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    ranges = materialize(scores.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"))
    before = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    ranked = ranges.join(F.broadcast(before), "range").withColumn("rank", F.when(place <= drawn, place))
    return ranked.drop("range", "before")


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's score against the benchmark texts, and its rank among those drawn."""
    return resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
