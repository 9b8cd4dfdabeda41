"""Encode texts with a byte-pair vocabulary whose words end in a mark, and decode them.

A text is split into words, and each distinct word is merged once. The symbols of many words stand in one
flat array. A round finds the neighbours of all words among the sorted keys of the merges by binary search
and joins each word's lowest-ranked pair wherever it stands. Words without a pair left leave the array.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesframe.llm.packing import byte_of_letter

# Latin, Greek and Cyrillic letters, punctuation, Hiragana and the first ideographs: their case and class
# are the same in every version of Unicode in use.
SETTLED = re.compile(r"[\x00-ԯ‐-⁞ぁ-ゖ一-龥]*")
# Characters of text that are encoded together, and characters of words that are remembered.
GROUP, REMEMBERED = 1 << 20, 1 << 21
NONE = np.iinfo(np.int64).max


def parts(text: str) -> Iterator[str]:
    """The text in parts of about GROUP characters that end before white space."""
    start = 0
    while cut := re.compile("[ \n]").search(text, start + GROUP):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class WordPairs:
    """The codec of a vocabulary file with composed lower-case text, a split pattern, bytes as letters and a word-end mark."""

    def __init__(self, path: str):
        from tokenizers import Regex, Tokenizer
        from tokenizers.pre_tokenizers import Split

        with open(path) as f:
            source = f.read()
        file = json.loads(source)
        vocabulary, end = file["model"]["vocab"], file["model"]["end_of_word_suffix"]
        pattern = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern)
        # The library itself splits texts with characters that only some versions of Unicode know.
        self.normalizer, self.split = Tokenizer.from_str(source).normalizer, Split(Regex(pattern), "removed", invert=True)
        added = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.fixed = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        self.known, self.held = dict(self.fixed), 0

        self.tokens = np.empty(max(*vocabulary.values(), *added.values()) + 1, object)
        for token, i in (vocabulary | added).items():
            self.tokens[i] = token
        letter = {b: c for c, b in byte_of_letter().items()}
        self.inner = np.array([vocabulary[letter[b]] for b in range(256)])
        self.last = np.array([vocabulary[letter[b] + end] for b in range(256)])
        merges = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in file["model"]["merges"]])
        keys = merges[:, 0] * len(self.tokens) + merges[:, 1]
        self.rank = np.argsort(keys)
        self.keys, self.merged = keys[self.rank], merges[:, 2]

    def words(self, text: str) -> list[str]:
        """The words of a text; added tokens count as words."""
        if self.added and self.added.search(text):
            pieces = self.added.split(text)
            return [w for i, piece in enumerate(pieces) for w in ([piece] if i % 2 else self._plain_words(piece))]
        return self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        if text.isascii():
            return self.pattern.findall(text.lower())
        if SETTLED.fullmatch(text):
            # Each letter is lowered apart from its neighbours, which matters for the final sigma.
            return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return [w for w, _ in self.split.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each place ``at``, or NONE."""
        key = symbols[at] * len(self.tokens) + symbols[at + 1]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[found] == key) & (word[at] == word[at + 1]), self.rank[found], NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each word; no word is empty."""
        size = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, word = self.inner[data], np.repeat(np.arange(len(words)), size)
        ends = np.cumsum(size) - 1
        symbols[ends] = self.last[data[ends]]
        rank = np.append(self._ranks(symbols, word, np.arange(len(symbols) - 1)), NONE)
        done = []
        while len(symbols):
            start = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, start), np.diff(start, append=len(word)))
            whole = lowest == NONE
            if whole.any():
                done.append((word[whole], symbols[whole]))
                symbols, word, rank, lowest = symbols[~whole], word[~whole], rank[~whole], lowest[~whole]
            hit = np.flatnonzero(rank == lowest)
            # In a run of one repeated symbol every other place begins a pair.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            stays = np.ones(len(symbols), bool)
            stays[hit + 1] = False
            symbols, word, rank = symbols[stays], word[stays], rank[stays]
            # Only pairs with a new symbol have a new rank.
            hit -= np.arange(len(hit))
            near = np.concatenate([hit[hit < len(symbols) - 1], hit[hit > 0] - 1])
            rank[near] = self._ranks(symbols, word, near)
            rank[-1:] = NONE
        order = np.argsort(np.concatenate([w for w, _ in done]), kind="stable")
        word, symbols = np.concatenate([w for w, _ in done])[order], np.concatenate([s for _, s in done])[order].astype("<u4")
        ids, edges = symbols.tobytes(), (4 * np.flatnonzero(np.diff(word, prepend=-1))).tolist()
        return [ids[i:j] for i, j in zip(edges, [*edges[1:], len(ids)], strict=True)]

    def learn(self, words: set[str]) -> None:
        if self.held > REMEMBERED:
            self.known, self.held = dict(self.fixed), 0
        new = list(words - self.known.keys())
        if new:
            self.known.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
            self.held += sum(map(len, new))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's ids as packed little-endian 32-bit numbers; a null text is an empty one."""
        out: list[list[bytes]] = []
        waiting: list[tuple[int, list[str]]] = []

        def finish() -> None:
            self.learn(set().union(*(words for _, words in waiting)))
            for i, words in waiting:
                out[i].append(b"".join(map(self.known.__getitem__, words)))
            waiting.clear()

        size = 0
        for i, text in enumerate(texts):
            out.append([])
            for part in parts(text or ""):
                waiting.append((i, self.words(part)))
                size += len(part)
                if size >= GROUP:
                    finish()
                    size = 0
        finish()
        return [b"".join(ids) for ids in out]

    def decode(self, ids: bytes) -> str:
        """The tokens, one space apart."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(2)
def codec(path: str) -> WordPairs:
    """The codec of a file, read once in a Python process."""
    return WordPairs(path)


def encode_documents(docs: DataFrame, vocabulary: str, decode: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row, by the vocabulary file of that path on every worker.

    ``ids`` are packed little-endian 32-bit numbers; with ``decode``, ``decoded`` is the text read back from them.
    Null and empty texts have no ids; repeated rows are encoded alike, rows without an id too. Other columns are not
    read. Texts of any length are encoded part by part.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(vocabulary)
        for batch in batches:
            for _, rows in batch.groupby(batch["text"].str.len().fillna(0).cumsum() // GROUP):
                ids = own.encode(rows["text"])
                out = pd.DataFrame({"doc_id": rows["doc_id"].array, "ids": ids})
                yield out.assign(decoded=list(map(own.decode, ids))) if decode else out

    coded = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(encode, "doc_id string, ids binary" + ", decoded string" * decode)
    return coded.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def decoded(ids: Column, vocabulary: str) -> Column:
    """The text that packed ids stand for; null for null."""

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else codec(vocabulary).decode(ids) for ids in column], dtype=object)

    return decode(ids)


def coded_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """The number of every document's tokens, with checksums of its ids and of the text they decode to."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary, decode=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
