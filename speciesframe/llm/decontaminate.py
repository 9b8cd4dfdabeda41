"""Find benchmark passages inside documents by multi-pattern search over words.

A benchmark text is cut into windows of ten consecutive words (a shorter text is one window).
The search is Wu and Manber's: a table of word pairs says how far a window's end may move
without missing an occurrence, the pairs that end a window lead to a bucket of windows, and
the words themselves are then compared. Documents stream through the tasks without a shuffle;
benchmarks of any size are searched in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesframe.llm.words import FOLD

WINDOW = 10
# Words of benchmark text that one search holds; about 100 MB a task at most.
BLOCK_WORDS = 200_000


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(FOLD).split() if text else []


class WindowSearch:
    """All windows of one length, found by shifts over pairs of words (or single words)."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict = {}
        self.ends: dict = {}

    def add(self, window: tuple[bytes, ...], item: str) -> None:
        for end in range(self.block, self.length + 1):
            key = window[end - self.block : end]
            self.shift[key] = min(self.shift.get(key, self.length), self.length - end)
        self.ends.setdefault(window[-self.block :], {}).setdefault(window, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start of each occurrence, with the items that hold the window."""
        m, free = self.length, self.length - self.block + 1
        shift, at = self.shift.get, self.length
        pairs = list(zip(words, words[1:], strict=False)) if self.block == 2 else [(w,) for w in words]
        back = self.block
        while at <= len(words):
            key = pairs[at - back]
            step = shift(key, free)
            if step:
                at += step
                continue
            if items := self.ends[key].get(tuple(words[at - m : at])):
                yield at - m, items
            at += 1


def _searches(items: list[tuple[str, str]]) -> list[WindowSearch]:
    by_length: dict[int, WindowSearch] = {}
    for item, text in items:
        words = words_of(text)
        length = min(WINDOW, len(words))
        if length:
            search = by_length.setdefault(length, WindowSearch(length))
            for i in range(len(words) - length + 1):
                search.add(tuple(words[i : i + length]), item)
    return list(by_length.values())


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size; a longer text is cut into overlapping parts."""
    block, size = [], 0
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    for item, text in rows.toLocalIterator():
        words = words_of(text)
        for i in range(0, max(len(words) - WINDOW + 1, 1), BLOCK_WORDS):
            part = words[i : i + BLOCK_WORDS + WINDOW - 1]
            if size and size + len(part) > BLOCK_WORDS:
                yield block
                block, size = [], 0
            block.append((item, b" ".join(part).decode()))
            size += len(part)
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words``, the hit word ``spans`` (start, end; apart and in order) and ``items``.

    Null and empty texts have no words and no hits; so do all texts where the benchmark is empty.
    Repeated document rows each give a row. Items without an id are left out; repeated ids count once.
    """
    spark: SparkSession = docs.sparkSession
    found = "doc_id long, text string, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    out = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for block in list(_blocks(benchmark)) or [[]]:
        # One copy per executor rather than one per task.
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            searches = _searches(shared.value)
            for batch in batches:
                counts, spans, items = [], [], []
                for text, old_spans, old_items in zip(batch["text"], batch["spans"], batch["items"], strict=True):
                    words = words_of(text)
                    hits, names = [(s["start"], s["end"]) for s in old_spans], set(old_items)
                    for one in searches:
                        for start, of in one.find(words):
                            names |= of
                            if hits and hits[-1][0] <= start <= hits[-1][1]:
                                hits[-1] = (hits[-1][0], max(hits[-1][1], start + one.length))
                            else:
                                hits.append((start, start + one.length))
                    merged: list[list[int]] = []
                    for start, end in sorted(hits):
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], end)
                        else:
                            merged.append([start, end])
                    counts.append(len(words))
                    spans.append([{"start": s, "end": e} for s, e in merged])
                    items.append(sorted(names))
                yield batch.assign(n_words=counts, spans=pd.Series(spans, batch.index, object), items=pd.Series(items, batch.index, object))

        out = out.mapInPandas(search, found)
    return out.drop("text")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats benchmark texts, and which ones."""
    found = find_passages(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark passage, with all their columns; null ids stay."""
    hit = find_passages(docs, benchmark).where(F.size("spans") > 0).select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, docs["doc_id"] == hit["_hit"], "left_anti")
