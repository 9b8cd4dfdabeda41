"""Keep documents by simple counts and by the share of content lines a label model finds.

A linear-chain conditional random field labels each line content or boilerplate; Viterbi decoding
finds the likeliest labels of a whole text. The field is fitted on a bounded sample of documents
with known quality: their lines take the document's label, repeated lines count as boilerplate.
Long texts are cut into stretches of lines, of which a bounded number, drawn evenly, is used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesframe.llm.quality import KIND
from speciesframe.llm.words import shingles, word_hashes

SAMPLE_DOCS = 3000
STRETCH_LINES = 40
SAMPLE_STRETCHES = 4000
CONTENT_SHARE = 0.3
N_KINDS = int(KIND.max()) + 1
# Words end at a space or one of the five control characters for white space.
SPACES = bytes(32 if 9 <= c <= 13 else c for c in range(256))
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
CHARACTER = np.array([c not in (32, *range(9, 14)) and not 128 <= c < 192 for c in range(256)])


def line_features(lines: list[bytes]) -> np.ndarray:
    """Per line: shares of byte kinds, length, its end, and whether an earlier line is equal."""
    size = np.array([len(x) for x in lines])
    a = np.frombuffer(b"".join(lines), np.uint8)
    of = np.repeat(np.arange(len(lines)), size)
    kinds = np.bincount(of * N_KINDS + KIND[a], minlength=len(lines) * N_KINDS).reshape(-1, N_KINDS)
    seen: set[bytes] = set()
    again = [x in seen or seen.add(x) is not None for x in lines]
    ends = [x[-1:] in b".!?" for x in lines]
    return np.column_stack([np.sqrt(kinds / size[:, None]), np.log(size) / 5, again, ends, np.ones(len(lines))])


def base_counts(text: str | None) -> tuple[tuple[int, int, int, int, int], list[bytes]]:
    """Words, their characters, symbols, repeated lines and repeated words; and the lines with a word."""
    data = (text or "").encode()
    a = np.frombuffer(data, np.uint8)
    words = word_hashes(data, SPACES)
    lines = [x for x in data.split(b"\n") if x.strip()]
    n_repeat = 0
    if len(words) > 2:
        _, place, count = np.unique(shingles(words, 3), return_inverse=True, return_counts=True)
        start = count[place] > 1
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[i : i + len(start)] |= start
        n_repeat = int(covered.sum())
    return (len(words), int(CHARACTER[a].sum()), int(SYMBOL[a].sum()), len(lines) - len(set(lines)), n_repeat), lines


def fit_field(texts: list[tuple[str, int]], rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Line weights and the 2 x 2 step weights that make the given labels likeliest (gradient ascent)."""
    sequences = []
    for text, good in texts:
        lines = base_counts(text)[1]
        x = line_features(lines) if lines else np.zeros((0, N_KINDS + 4))
        for i in range(0, len(x), STRETCH_LINES):
            part = x[i : i + STRETCH_LINES]
            sequences.append((part, np.where(part[:, -3] > 0, 0, good)))
    if len(sequences) > SAMPLE_STRETCHES:
        sequences = [sequences[i] for i in np.linspace(0, len(sequences) - 1, SAMPLE_STRETCHES).astype(int)]
    if not sequences:
        return np.zeros(N_KINDS + 4), np.zeros((2, 2))
    length = max(len(y) for _, y in sequences)
    x = np.zeros((len(sequences), length, sequences[0][0].shape[1]))
    y, real = np.zeros((len(sequences), length), int), np.zeros((len(sequences), length), bool)
    for i, (xs, ys) in enumerate(sequences):
        x[i, : len(ys)], y[i, : len(ys)], real[i, : len(ys)] = xs, ys, True
    weights, steps = np.zeros(x.shape[2]), np.zeros((2, 2))
    true_steps = np.zeros((2, 2))
    np.add.at(true_steps, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)
    moved = [np.zeros_like(weights), np.zeros_like(steps)]
    for _ in range(rounds):
        gain = np.stack([np.zeros(y.shape), x @ weights], 2) * real[:, :, None]
        before, after = gain.copy(), np.zeros_like(gain)
        for t in range(1, length):
            into = np.logaddexp.reduce(before[:, t - 1, :, None] + steps, 1)
            before[:, t] = np.where(real[:, t, None], gain[:, t] + into, before[:, t - 1])
            u = length - 1 - t
            out = np.logaddexp.reduce(steps + (gain + after)[:, u + 1, None, :], 2)
            after[:, u] = np.where(real[:, u + 1, None], out, 0)
        norm = np.logaddexp.reduce(before[:, -1], 1)
        share = np.exp(before + after - norm[:, None, None])[:, :, 1] * real
        pair = before[:, :-1, :, None] + steps + (gain + after)[:, 1:, None, :] - norm[:, None, None, None]
        pair = np.exp(np.where(real[:, 1:, None, None], pair, -np.inf)).sum((0, 1))
        n = real.sum()
        slopes = [np.einsum("st,stf->f", y * real - share, x) / n - 1e-4 * weights, (true_steps - pair) / n - 1e-4 * steps]
        moved = [0.9 * m + s for m, s in zip(moved, slopes, strict=True)]
        weights, steps = weights + moved[0], steps + moved[1]
    return weights, steps


def viterbi(gain: np.ndarray, steps: np.ndarray) -> list[int]:
    """Likeliest labels, given each line's gain for label 1 and the gains of label steps."""
    (s00, s01), (s10, s11) = steps.tolist()
    zero, one, back = 0.0, 0.0, []
    for i, g in enumerate(gain.tolist()):
        if i:
            back.append((zero + s00 < one + s10, zero + s01 < one + s11))
            zero, one = max(zero + s00, one + s10), max(zero + s01, one + s11)
        one += g
    labels = [int(one >= zero)]
    for choice in reversed(back):
        labels.append(int(choice[labels[-1]]))
    return labels[::-1]


def judge_lines(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Counts, content share and verdict of every row of ``docs``.

    ``labelled`` has ``text, quality``; the SAMPLE_DOCS rows with the lowest hashes of their text fit the
    model, so the same rows are used at any partitioning. Null and empty texts have no words and fail.
    """
    sample = (
        labelled.where("text is not null and quality in (0, 1)").select("text", "quality")
        .orderBy(F.xxhash64("text"), "quality").limit(SAMPLE_DOCS).collect()
    )
    weights, steps = fit_field([(r.text, r.quality) for r in sample])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, shares = [], []
            for text in batch["text"]:
                count, lines = base_counts(text)
                share = 0.0
                if lines:
                    size = np.array([len(x) for x in lines])
                    share = float(size @ viterbi(line_features(lines) @ weights, steps) / size.sum())
                counts.append(count)
                shares.append(share)
            out = pd.DataFrame(counts, batch.index, names)
            failed = (out["n_words"] < 50) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
            share = pd.Series(shares, batch.index, float)
            yield out.assign(doc_id=batch["doc_id"], base_failed=failed, content_share=share, kept=~failed & (share >= CONTENT_SHARE))

    schema = f"doc_id string, {', '.join(f'{n} long' for n in names)}, base_failed boolean, kept boolean, content_share double"
    out = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(judge, schema)
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_line_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold enough content lines to keep, with the counts behind the verdict."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    # Choose the sample by id first, so that few texts are read and none are shuffled.
    few = labels.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "quality").limit(SAMPLE_DOCS)
    return judge_lines(docs, docs.join(F.broadcast(few), "doc_id"))
