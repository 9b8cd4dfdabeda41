"""Made-up texts of one template: links that only a few of many holders of a sketch have."""

import random
from itertools import combinations

import pytest

from speciesframe.llm import near_duplicates
from speciesframe.llm.links import SHINGLE
from speciesframe.llm.words import edit_distance, shingles, word_hashes


def variants(number, size=60, changed=8):
    rng, rows = random.Random(4), []
    template = [f"w{i}" for i in range(size)]
    for i in range(number):
        words = template[:]
        for k in rng.sample(range(25, size), changed):
            words[k] = f"v{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("cell", [250, 7])
def test_no_link_under_a_shared_sketch_is_lost(spark, monkeypatch, cell):
    monkeypatch.setattr(near_duplicates, "CELL", cell)
    rows = variants(80)
    words = {i: word_hashes(text) for i, text in rows}
    marks = {i: set(near_duplicates.sketches(shingles(w, SHINGLE))) for i, w in words.items()}
    group = {i: i for i in words}
    for a, b in combinations(words, 2):
        if marks[a] & marks[b] and edit_distance(words[a], words[b], 12) <= 12:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.group_id for r in found.collect()} == group
    assert 1 < len(set(group.values())) < len(group)
