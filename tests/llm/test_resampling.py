"""Made-up texts, odd ones included, against a plain version of the draw."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from speciesframe.llm import resampling

DOCS = "doc_id long, text string, score string, rank int"


def plain_features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]


def plain_draw(docs, target, longest, percent):
    own, wanted = Counter(), Counter()
    for _, text in docs:
        own.update(plain_features(text, longest)[1])
    for text in target:
        wanted.update(plain_features(text, longest)[1])
    s, t = own.total() + 10_000, wanted.total() + 10_000
    rows = []
    for doc_id, text in docs:
        n_words, buckets = plain_features(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for i, r in enumerate(able[: percent * len(able) // 100]):
        r[4] = i + 1
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (3, 40), (1, 100)])
def test_draw_equals_a_plain_version(spark, longest, percent):
    rng = random.Random(longest)
    word = lambda: rng.choice(["Alpha", "beta", "Übung", "x" * 64, "y" * 65, "z" * 200, "n1", "한국", "<>", "-"]) + str(rng.randrange(9))
    texts = [" ".join(word() for _ in range(rng.randrange(60))) for _ in range(200)] + [None, "", " ,\x00\n", "one", "a" * 3000 + " b", "word " * 9000]
    rows = [(i if i != 7 else None, t) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3]]
    target = [" ".join(word() for _ in range(80)), None, "", "Alpha beta"]
    docs = spark.createDataFrame([(*r, "own", 0) for r in rows], DOCS).repartition(5)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(docs, items, percent=percent, longest=longest).collect()
    assert sorted(map(tuple, got), key=repr) == plain_draw(rows, target, longest, percent)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 30, "", 0)], DOCS)
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert [r.rank for r in resampling.resample(docs, docs.limit(0), percent=100).collect()] == [1]
    assert [r.rank for r in resampling.resample(docs, docs).collect()] == [None]


def test_checksums_of_overlapping_spans():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 4000).astype(np.uint8)
    start = rng.integers(0, 3990, 400)
    end = np.minimum(start + rng.choice([1, 2, 63, 64, 65, 128, 129, 3000], 400), 4000)
    assert resampling.span_checksums(data, start, end).tolist() == [zlib.crc32(data[i:j].tobytes()) for i, j in zip(start, end, strict=True)]
