"""Group documents that differ by few edits, with order MinHash.

A sketch is the two lowest of a document's occurrence-labelled five-word shingles under one random
order, kept in text order; texts of few edits share sketches. Documents of equal words are one from
the start. Those that share a sketch are linked along the order of their next sketch, so that a
group of any size gives as many links as members, and a banded alignment confirms the links. Those to
a sketch's lowest document come first; of the others, only those that could still join two groups follow.
At last every pair that shares a sketch and still stands in two groups is compared, so that no link between
groups is lost; this step grows with the square of the unlike texts under one sketch, in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesframe.config import materialize
from speciesframe.llm.links import exact_copies, groups, linked, word_sequences
from speciesframe.llm.words import edit_distance, mix

SKETCHES = 12
SIMILARITY = 0.8
# Rows of one sketch that a cell of the last comparison takes from either side.
CELL = 250
# Each distinct word sets one of so many 64-bit words' bits.
BITS = 16
_ORDERS = np.random.default_rng(3).integers(1, 1 << 63, SKETCHES).astype(np.uint64) | np.uint64(1)


def sketches(shingle: np.ndarray) -> list[int]:
    """SKETCHES values, or none for a text of fewer than two shingles."""
    if len(shingle) < 2:
        return []
    order = np.argsort(shingle, kind="stable")
    same = np.flatnonzero(np.diff(shingle[order]) == 0) + 1
    if len(same):
        # The second and later occurrences of a shingle are labelled by their number.
        number = np.arange(len(shingle))
        start = np.ones(len(shingle), bool)
        start[same] = False
        number -= np.maximum.accumulate(np.where(start, number, 0))
        shingle = shingle.copy()
        shingle[order] = mix(shingle[order] + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    pairs = []
    for by in _ORDERS:
        rank = shingle * by
        first = int(rank.argmin())
        rank[first] = ~np.uint64(0)
        second = int(rank.argmin())
        pairs.append((min(first, second), max(first, second)))
    before, after = np.array(pairs).T
    return mix(shingle[before] * _ORDERS + mix(shingle[after] + _ORDERS)).view(np.int64).tolist()


def similar(links: DataFrame, sequences: DataFrame, similarity: float) -> DataFrame:
    """The links ``a, b`` whose word edits are at most ``1 - similarity`` of the longer text."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["words_a"], batch["words_b"], strict=True):
                a, b = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
                limit = int((1 - similarity) * max(len(a), len(b)) + 1e-9)
                common = len(np.intersect1d(a, b))
                new = max(len(np.unique(a)), len(np.unique(b))) - common  # each new word is an edit
                keep.append(new <= limit and edit_distance(a, b, limit) <= limit)
            yield batch.loc[keep, ["a", "b"]]

    words = sequences.select("doc_id", "words")
    both = links.join(words.toDF("a", "words_a"), "a").join(words.toDF("b", "words_b"), "b")
    return both.mapInPandas(align, "a long, b long")


def word_bits(texts: DataFrame) -> DataFrame:
    """``doc_id, bits``: a bit for every distinct word; a bit that another text lacks is a word that it lacks."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for words in batch["words"]:
                bits = np.zeros(BITS * 64, np.uint8)
                bits[np.frombuffer(words, "<u4") % (BITS * 64)] = 1
                rows.append(np.packbits(bits).view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": rows})

    return texts.select("doc_id", "words").mapInPandas(read, "doc_id long, bits array<long>")


def pairs_apart(entries: DataFrame, label: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: all pairs under one sketch that stand in different groups and whose words may allow a link.

    The rows of a frequent sketch are dealt into blocks, and every two blocks meet in a cell of their own.
    """
    rows = entries.select("doc_id", "n_words", "sketch").join(label, "doc_id", "left")
    rows = materialize(rows.withColumn("group_id", F.coalesce("group_id", "doc_id")), "sketches")
    sizes = rows.groupBy("sketch").agg(F.count("*").alias("n"), F.min("group_id").alias("low"), F.max("group_id").alias("high"))
    sizes = sizes.where("low < high").select("sketch", F.ceil(F.col("n") / CELL).cast("int").alias("blocks"))
    rows = materialize(rows.join(sizes, "sketch"), "mixed-sketches")
    bits = word_bits(texts.join(rows.select("doc_id").distinct(), "doc_id", "left_semi"))
    rows = rows.join(bits, "doc_id").withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)"))
    every = F.explode(F.expr("sequence(0L, blocks - 1L)"))
    one = rows.withColumn("across", every).alias("one")
    other = rows.withColumnRenamed("block", "across").withColumn("block", every).alias("other")
    longer = F.greatest("one.n_words", "other.n_words")
    lacking = [sum(F.bit_count(F.expr(f"{x}.bits[{i}] & ~{y}.bits[{i}]")) for i in range(BITS)) for x, y in (("one", "other"), ("other", "one"))]
    limit = (1 - similarity) * longer + 1e-9
    met = one.join(other, ["sketch", "block", "across"]).where("one.doc_id < other.doc_id and one.group_id <> other.group_id")
    met = met.where((longer - F.least("one.n_words", "other.n_words") <= limit) & (F.greatest(*lacking) <= limit))
    return met.select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, group_id`` for every id: the lowest id of its group, its own where it stands alone.

    Texts without words (null and empty ones too) are copies of each other. Repeated rows and ids
    count once; rows without an id are left out.
    """
    sequences = word_sequences(docs, sketches, "array<long>")
    copies = exact_copies(sequences)
    firsts = sequences.join(copies.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")
    entries = firsts.select("doc_id", "n_words", F.posexplode("marks").alias("i", "sketch"), "marks").select(
        "doc_id", "n_words", "sketch", F.expr(f"marks[(i + 1) % {SKETCHES}]").alias("next")
    )
    near = linked(entries, "sketch", ["next", "n_words", "doc_id"], ["doc_id", "n_words"])
    near = near.where(F.least("one.n_words", "other.n_words") >= similarity * F.greatest("one.n_words", "other.n_words"))
    pairs = near.groupBy(F.least("one.doc_id", "other.doc_id").alias("a"), F.greatest("one.doc_id", "other.doc_id").alias("b"))
    pairs = materialize(pairs.agg(F.max("to_first").alias("to_first")), "pairs")
    texts = sequences.dropDuplicates(["doc_id"])
    sure = materialize(similar(pairs.where("to_first").select("a", "b"), texts, similarity), "links")
    label = groups(sure)
    apart = pairs.where("not to_first").join(label.toDF("a", "group_a"), "a", "left").join(label.toDF("b", "group_b"), "b", "left")
    apart = apart.where(~F.coalesce(F.col("group_a") == F.col("group_b"), F.lit(False))).select("a", "b")
    sure = materialize(sure.union(similar(apart, texts, similarity)), "links")
    rest = materialize(similar(pairs_apart(entries, groups(sure), texts, similarity), texts, similarity), "links")
    found = groups(sure.union(rest))
    found = found.toDF("first_id", "group_id")
    of = copies.join(found, "first_id", "left").select("doc_id", F.coalesce("group_id", "first_id").alias("group_id"))
    return of.groupBy("doc_id").agg(F.min("group_id").alias("group_id"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns: the lowest id. Rows without an id stay."""
    stay = near_duplicate_groups(docs).where("doc_id = group_id").select(F.col("doc_id").alias("_stay"))
    kept = docs.join(stay, docs["doc_id"] == stay["_stay"], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
