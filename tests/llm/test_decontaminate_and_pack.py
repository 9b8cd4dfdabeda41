import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from speciesframe.llm import decontaminate, packing

DOCS = "doc_id long, text string, spans string"


def plain_hits(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    w, hit, names = words(text), set(), set()
    for item, t in items:
        x = words(t)
        m = min(10, len(x))
        for i in range(len(x) - m + 1 if m else 0):
            for j in range(len(w) - m + 1):
                if w[j : j + m] == x[i : i + m]:
                    hit |= set(range(j, j + m))
                    names.add(str(item))
    return len(w), len(hit), sorted(names)


@pytest.mark.parametrize("block", [200_000, 12])
def test_passages_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
    long = " ".join(f"w{i % 17}x{i % 5}" for i in range(40))
    items = [(1, long), (2, "Ünder the É"), (10, "solo"), (3, ""), (4, None), (1, "again twice")]
    docs = [
        (0, "before " + " ".join(long.split()[3:16]).upper() + " after"), (1, "under THE ünder,the é solo solo"),
        (2, None), (3, ""), (4, long + " " + long), (4, "none of it"), (None, "again-twice " * 3), (5, "x " * 5000),
    ]
    d = spark.createDataFrame([(*r, "own") for r in docs], DOCS)
    b = spark.createDataFrame([*items, (None, "x")], "item_id long, text string")
    got = sorted(
        (str(r.doc_id), r.n_words, sum(s.end - s.start for s in r.spans), r["items"])
        for r in decontaminate.find_passages(d, b).collect()
    )
    assert got == sorted((str(i), *plain_hits(t, items)) for i, t in docs)
    left = decontaminate.drop_contaminated(d, b)
    assert {r.doc_id for r in left.collect()} == {None, 2, 3, 5} and left.columns == d.columns
    assert decontaminate.find_passages(d, b.limit(0)).where(F.size("spans") > 0).count() == 0
    assert decontaminate.find_passages(d.limit(0), b).count() == 0


def test_packed_ids_give_back_every_document(spark):
    texts = [None, "", "a", "Some words, don't 12 ü\n\n  end  ", "long text of words é " * 3000, "<|endoftext|> x", "a", "한 1", " " * 1_000_000 + "a"]
    docs = spark.createDataFrame([(i if i else None, t, "own") for i, t in enumerate(texts)], DOCS).repartition(3)
    rows = packing.pack(docs, packing.default_tokenizer()).collect()
    whole = packing.TokenIds(packing.default_tokenizer()).whole
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, t in enumerate(texts):
        own = sorted(by_doc[i or None], key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == whole(t or "") + np.array([1], "<u4").tobytes()
        assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1])
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        total = sum(r.length for r in own)
        assert [r.offset for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1])
        assert total <= 2048 and total & (total - 1) == 0
    assert packing.pack(docs.limit(0), packing.default_tokenizer()).count() == 0
