"""Score document quality with a kernel ridge classifier over text statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of each whole text.
Every partition of labelled rows sums its part of the normal equations, the parts are added up in
a second step, and one small linear system gives the weights. Isotonic regression on rows left out
of the fit turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesframe.config import materialize
from speciesframe.llm.words import word_hashes

FEATURES = 192
BANDWIDTH = 3.0
RIDGE = 1e-2
REJECT_BELOW = 0.3
SLOTS = 8
BINS = 1000

# Kinds of bytes whose shares describe a text.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:?'()-", b"!", b"#$%&*<>@^~=+_", b"|", b"\n"]
KIND = np.full(256, len(_KINDS), np.int64)
for _i, _chars in enumerate(_KINDS):
    KIND[list(_chars)] = _i
KIND[128:] = len(_KINDS) + 1


def statistics(text: str | None) -> list[float]:
    """Shares of byte kinds, word and line lengths, and how far words and lines repeat."""
    data = (text or "").encode()
    n = max(len(data), 1)
    kinds = np.bincount(KIND[np.frombuffer(data, np.uint8)], minlength=len(_KINDS) + 2)
    words = word_hashes(data)
    lines = [x for x in data.split(b"\n") if x.strip()]
    n_words, n_lines = max(len(words), 1), max(len(lines), 1)
    pairs = words[1:] * np.uint64(31) + words[:-1]
    return [
        *np.sqrt(kinds / n).tolist(),
        np.log1p(len(words)),
        min(n / n_words, 40.0),
        np.log1p(n / n_lines),
        len(np.unique(words)) / n_words,
        len(np.unique(pairs)) / n_words,
        len(set(lines)) / n_lines,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, stats`` of every row; a null or empty text has the statistics of no words."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "stats": [statistics(t) for t in batch["text"]]})

    # Ids travel as text so that a null among them does not turn the others into floats.
    ids = docs.select(F.col("doc_id").cast("string"), "text")
    return ids.mapInPandas(measure, "doc_id string, stats array<double>").withColumn("doc_id", F.col("doc_id").cast("long"))


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return fourier(stats, self.mean, self.scale) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.knots, self.levels), 0, 1)


def fourier(stats: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(7)
    x = np.clip((stats - mean) / scale, -5, 5)
    z = np.cos(x @ rng.normal(size=(x.shape[1], FEATURES)) / BANDWIDTH + rng.uniform(0, 2 * np.pi, FEATURES))
    return np.hstack([z * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])


def isotonic(score: np.ndarray, good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Rising levels closest to ``good / count``, by pooling neighbours that are out of order.

    One row of even odds, spread over all places, keeps the levels off 0 and 1. It is added before pooling:
    afterwards it could put levels out of order again.
    """
    pools: list[list[float]] = []
    extra = 1 / max(len(count), 1)
    for g, n in zip(good, count, strict=True):
        pools.append([g + extra / 2, n + extra, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g1, n1, k1 = pools.pop()
            pools[-1] = [pools[-1][0] + g1, pools[-1][1] + n1, pools[-1][2] + k1]
    return np.concatenate([np.full(int(k), g / n) for g, n, k in pools])


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on all rows of ``doc_id, stats, label`` (0 or 1); a quarter of them calibrates the scores."""
    rows = labelled.where("label is not null").withColumn("_calibrate", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    size = len(statistics(""))
    moments = rows.select([F.col("stats")[i].alias(f"s{i}") for i in range(size)]).agg(
        *[F.avg(f"s{i}") for i in range(size)], *[F.stddev_pop(f"s{i}") for i in range(size)]
    )
    values = np.array([v or 0.0 for v in moments.first()])
    mean, scale = values[:size], np.maximum(values[size:], 1e-3)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = fourier(np.stack(batch["stats"]), mean, scale)
                total += z.T @ np.column_stack([z, batch["label"].to_numpy(float)])
        if total.any():
            yield pd.DataFrame({"slot": [TaskContext.get().partitionId() % SLOTS], "sums": [total.tobytes()]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x) for x in part["sums"])
        return pd.DataFrame({"slot": part["slot"][:1], "sums": [total.tobytes()]})

    parts = rows.where("not _calibrate").select("stats", "label").mapInPandas(partial, "slot int, sums binary")
    sums = parts.groupBy("slot").applyInPandas(add, "slot int, sums binary").collect()  # SLOTS rows at most
    total = sum((np.frombuffer(r.sums) for r in sums), np.zeros((FEATURES + 1) * (FEATURES + 2)))
    total = total.reshape(FEATURES + 1, FEATURES + 2)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])
    model = QualityModel(mean, scale, weights, np.zeros(1), np.full(1, 0.5))

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"raw": model.raw(np.stack(batch["stats"])), "label": batch["label"]})

    bins = (
        rows.where("_calibrate").select("stats", "label").mapInPandas(raw, "raw double, label int")
        .groupBy(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")) * BINS / 3).alias("bin"))
        .agg(F.avg("raw").alias("raw"), F.sum("label").alias("good"), F.count("*").alias("n"))
        .orderBy("bin").toPandas()  # BINS + 1 rows at most
    )
    if len(bins):
        model.knots, counts = bins["raw"].to_numpy(), (bins["good"].to_numpy(float), bins["n"].to_numpy(float))
        model.levels = isotonic(model.knots, *counts)
    return model


def score(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` from 0 to 1 for every row of :func:`document_statistics`."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(np.stack(batch["stats"]))})

    ids = stats.select(F.col("doc_id").cast("string"), "stats")
    return ids.mapInPandas(apply, "doc_id string, score double").withColumn("doc_id", F.col("doc_id").cast("long"))


def held_out(doc_id) -> F.Column:
    """A fifth of the ids, never used to fit."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def _scores(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    stats = materialize(document_statistics(docs), "quality-stats")
    labels = (
        spark.read.parquet(f"{tables}/labels.parquet").where("quality in (0, 1)")
        .groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")).where(~held_out("doc_id"))
    )
    return score(stats, fit(stats.join(labels, "doc_id")))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, and whether it was held out of the fit."""
    scores = _scores(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents whose score reaches the limit, with all their columns; rows without an id stay."""
    bad = _scores(spark, docs, tables).where(F.col("score") < REJECT_BELOW).select(F.col("doc_id").alias("_bad")).distinct()
    return docs.join(bad, docs["doc_id"] == bad["_bad"], "left_anti")
