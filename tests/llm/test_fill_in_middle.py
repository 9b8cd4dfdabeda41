"""Made-up texts, odd ones included, against plain versions of the same steps."""

import hashlib
import random
import re

import numpy as np
import pytest

from speciesframe.llm import fill_in_middle as fim

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [
    None, "", " ", "a", "  two  words ", "no end\n", "ü é\t한 x", "holds <M> a mark", "x" * 70_000 + " y", " " * 65_536, "a " * 40_000,
    "w" * 65_535 + " z", "w" * 65_536, "same text here", "same text here", "nul\x00 and \x1c stay",
]


def plain(doc_id, text, rate=50):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    words = WORD.findall(text)
    n = len(words)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(words[:a]), "".join(words[a:b]), "".join(words[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate", [50, 100])
def test_forms_equal_a_plain_version_and_read_back(spark, rate):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice("ab <S\n") for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = [(i if i != 5 else None, t, "own", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    out = fim.fill_in_middle(docs, rate=rate).withColumn("back", fim.restored(fim.F.col("output"), fim.F.col("form")))
    got = {r.doc_id: tuple(r)[1:] for r in out.collect()}
    assert got == {i: (*plain(i, t, rate), t or "") for i, t, *_ in rows}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_every_container_selects_its_offsets():
    rng = np.random.default_rng(2)
    found, offsets = fim.Boundaries(), []
    lows = {"array": rng.choice(fim.SPAN, 900, False), "bitmap": rng.choice(fim.SPAN, 30_000, False), "runs": np.r_[0:20_000, 30_000:65_536]}
    for i, low in enumerate([*lows.values(), np.zeros(0, int)]):
        found.add(3 * i * fim.SPAN, np.sort(low))
        offsets += (np.sort(low) + 3 * i * fim.SPAN).tolist()
    assert [kind for kind, *_ in found.containers] == list(lows) and len(found) == len(offsets)
    assert [found.select(k) for k in range(0, len(offsets), 7)] == offsets[::7]


def test_characters_as_units():
    for n in (0, 5, 65_535, 65_536, 70_000):
        found = fim.character_boundaries("é" * n)
        assert len(found) == n + 1 and found.select(n) == n and found.select(n // 2) == n // 2
