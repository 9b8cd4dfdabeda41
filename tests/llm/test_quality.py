"""Made-up texts and labels: the calibrated score never falls as the raw score rises, and tells good texts from junk."""

import random

import numpy as np

from speciesframe.llm import quality

DOCS = "doc_id long, text string, stats string"


def test_levels_rise():
    rng = np.random.default_rng(1)
    cases = [(np.array([0, 1, 90]), np.array([1, 100, 100]))]
    cases += [(rng.integers(0, n + 1), n) for n in (rng.integers(1, 50, 40) for _ in range(50))]
    for good, count in cases:
        levels = quality.isotonic(np.arange(len(good)), good.astype(float), count.astype(float))
        assert len(levels) == len(good) and (np.diff(levels) >= -1e-12).all() and 0 < levels.min() and levels.max() < 1
        assert abs((levels * count).sum() - good.sum()) < 1


def test_scores_tell_good_texts_from_junk(spark):
    rng = random.Random(3)
    good = lambda: " ".join(" ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randrange(2, 9))) for _ in range(12)).capitalize() + "." for _ in range(9))
    junk = lambda: " ".join(rng.choice(["$$$", "CLICK", "#1", "!!!", "buy"]) for _ in range(90))
    texts = [(i, good() if i % 2 else junk(), "own") for i in range(400)]
    odd = [(1000, None, "own"), (1001, "", "own"), (None, "x", "own"), (1, texts[1][1], "own"), (1002, "word " * 50_000, "own")]
    stats = quality.document_statistics(spark.createDataFrame(texts + odd, DOCS).repartition(3))
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 300)], "doc_id long, label int")
    scored = quality.score(stats, quality.fit(stats.join(labels, "doc_id"))).collect()
    assert len(scored) == len(texts) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= 0.5) == bool(r.doc_id % 2) for r in scored if r.doc_id and 300 <= r.doc_id < 400]
    assert len(right) == 100 and sum(right) >= 95
    assert quality.score(stats.limit(0), quality.fit(stats.limit(0).join(labels, "doc_id"))).count() == 0
