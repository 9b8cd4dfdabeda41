import random

import numpy as np

from speciesframe.llm.words import edit_distance, word_hashes


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distance_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(3000):
        a = [rng.randrange(5) for _ in range(rng.randrange(30))]
        b = [x for x in a if rng.random() > 0.2] if rng.random() < 0.7 else [rng.randrange(5) for _ in range(rng.randrange(30))]
        limit = rng.randrange(12)
        want = min(plain_distance(a, b), limit + 1)
        assert edit_distance(np.array(a, np.uint64), np.array(b, np.uint64), limit) == want, (a, b, limit)


def test_words_hash_alike_wherever_they_stand():
    a, b = word_hashes("One two, THREE"), word_hashes("three...one é two")
    assert len(a) == 3 and len(b) == 4 and a[0] == b[1] and a[1] == b[3] and a[2] == b[0]
    assert len(word_hashes(None)) == len(word_hashes(" .. ")) == 0
