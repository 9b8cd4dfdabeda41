"""Steps that near-duplicate and passage search share: word sequences, exact copies, links, groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speciesframe.config import materialize
from speciesframe.llm.words import shingles, text_hash, word_hashes

SHINGLE = 5


def word_sequences(docs: DataFrame, marks: Callable[[np.ndarray], list] | None = None, ddl: str = "array<long>") -> DataFrame:
    """``doc_id, copy, n_words, words`` and what ``marks`` makes of each text's shingles, written once.

    ``copy`` is equal for texts of equal words, ``words`` packs a 32-bit hash per word. Rows without
    an id are left out.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = word_hashes(text)
                whole = int(text_hash(words).view(np.int64))
                rows.append((doc_id, whole, len(words), words.astype("<u4").tobytes(), marks(shingles(words, SHINGLE)) if marks else None))
            yield pd.DataFrame(rows, columns=["doc_id", "copy", "n_words", "words", "marks"])

    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return materialize(ids.mapInPandas(read, f"doc_id long, copy long, n_words int, words binary, marks {ddl}"), "words")


def exact_copies(sequences: DataFrame) -> DataFrame:
    """``doc_id, first_id``: the lowest id among the documents of equal words."""
    first = sequences.groupBy("copy", "n_words").agg(F.min("doc_id").alias("first_id"))
    return materialize(sequences.select("doc_id", "copy", "n_words").join(first, ["copy", "n_words"]).select("doc_id", "first_id").distinct(), "copies")


def linked(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Each row with the one before it under the same key, and with the key's lowest: two links a row.

    The number of links grows with the rows, not with the square of a group. Structs ``one`` and
    ``other`` hold ``columns``; ``to_first`` tells the links to the key's lowest.
    """
    window = Window.partitionBy(key).orderBy(*order)
    own = F.struct(*columns)
    near = rows.select(own.alias("one"), F.lag(own).over(window).alias("before"), F.min(own).over(Window.partitionBy(key)).alias("first"))
    pairs = near.where("before is not null").select("one", F.explode(F.array_distinct(F.array("before", "first"))).alias("other"), "first")
    return pairs.where("one.doc_id <> other.doc_id").select("one", "other", (F.col("other") == F.col("first")).alias("to_first"))


def groups(links: DataFrame) -> DataFrame:
    """``doc_id, group_id``: the lowest id that links ``a, b`` lead to, for every linked document.

    Labels fall to the lowest neighbour's, then to that label's own label, until none changes.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = materialize(edges.groupBy(F.col("a").alias("doc_id")).agg(F.least("a", F.min("b")).alias("group_id")), "labels")
    total = None
    while True:
        seen = labels.agg(F.sum(F.col("group_id").cast("decimal(38,0)"))).first()[0]
        if seen == total:
            return labels
        total = seen
        near = edges.join(labels.withColumnRenamed("doc_id", "b"), "b").groupBy(F.col("a").alias("doc_id")).agg(F.min("group_id").alias("near"))
        lower = labels.join(near, "doc_id").select("doc_id", F.least("group_id", "near").alias("via"))
        jump = labels.select(F.col("doc_id").alias("via"), F.col("group_id").alias("next"))
        labels = materialize(lower.join(jump, "via", "left").select("doc_id", F.coalesce("next", "via").alias("group_id")), "labels")
