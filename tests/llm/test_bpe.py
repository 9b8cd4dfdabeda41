"""Made-up texts, odd ones included, against the tokenizer library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from speciesframe.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    rng = random.Random(4)
    out = [
        None, "", " \n\t", "Don't they're <|endoftext|>x<|startoftext|><|endoftext|", "ΑΣ ΑΣ! İ", "é á̧", "1234 5½ ٣", "a" * 3000,
        "Wort für Wort, слово", "日本語のテキスト", "x　y\x1cz", "".join(rng.choice("etaoinshrdlu") for _ in range(3000)),
    ]
    for top in (128, 0x530, 0x3000, 0x110000):
        points = ([rng.randrange(top) for _ in range(40)] for _ in range(100))
        out += ["".join(chr(p) for p in line if not 0xD800 <= p < 0xE000) for line in points]
    return out


@pytest.mark.parametrize("group", [1 << 20, 50])
def test_ids_and_texts_equal_the_library(spark, monkeypatch, path, group):
    monkeypatch.setattr(bpe, "GROUP", group)
    monkeypatch.setattr(bpe, "REMEMBERED", 20 * group)
    library, codec = Tokenizer.from_file(path), bpe.WordPairs(path)
    rows = texts()
    for text, ids in zip(rows, codec.encode(rows), strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_documents(spark, path):
    rows = [(1, "Some words", b"x"), (None, None, b"x"), (1, "Some words", b"x"), (2, "", b"x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary").repartition(2)
    coded = bpe.encode_documents(docs, path, decode=True).withColumn("again", bpe.decoded(F.col("ids"), path))
    some = "some</w> words</w>"
    assert sorted((r.doc_id or 0, r.decoded, r.again) for r in coded.collect()) == [(0, "", ""), (1, some, some), (1, some, some), (2, "", "")]
    assert bpe.encode_documents(docs.limit(0), path).count() == 0
