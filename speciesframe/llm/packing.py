"""Pack tokenized documents into training sequences of a fixed capacity without padding.

Harmonic packing with reciprocal classes: class k holds pieces of exactly capacity / 2**k tokens,
so a sequence of that class takes 2**k pieces. Each document is cut into whole sequences and then
into one piece for each binary digit of what is left. A task fills the sequences of each class on
its own as documents stream by; at its end the pieces of unfinished sequences, largest first, tile
further whole sequences and at most one of each smaller power of two. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 2048
END_ID = 1
# How byte-level BPE splits a text before it merges bytes; merges never cross these pieces.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The faster library can't split a text at such a run of white space.
LONG_SPACE = re.compile(r"\s{10000}")
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenIds:
    """Packed little-endian 32-bit ids of texts, as the byte-level BPE file ``path`` has them.

    Its ids are in the order of its merges, so they can serve as ranks for the faster library.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path) as f:
            self.tokenizer = Tokenizer.from_str(f.read())
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters = byte_of_letter()
        ranks = {bytes(letters[c] for c in t): i for t, i in self.tokenizer.get_vocab().items() if t not in self.special}
        self.ranked = tiktoken.Encoding(path, pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if LONG_SPACE.search(text) or any(s in text for s in self.special):
            return self.whole(text)
        return np.array(self.ranked.encode_ordinary(text), "<u4").tobytes()


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: the document, where the piece starts in it, its token ids and its place.

    ``tokenizer`` is the path of a byte-level BPE file on every worker; ``capacity`` a power of two.
    Null and empty texts are one end token; repeated rows are packed one by one. ``ids`` are
    unsigned little-endian 32-bit numbers; a sequence's pieces follow each other from offset 0.
    """
    top = capacity.bit_length() - 1

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = TokenIds(tokenizer).encode
        end = np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 36
        open_pieces: list[list[tuple]] = [[] for _ in range(top + 1)]
        columns = [c.split()[0] for c in PIECES.split(", ")]
        done: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal next_id
            offset = 0
            for p in pieces:
                done.append((*p, next_id, offset))
                offset += p[2]
            next_id += 1

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                ids = encode(text) + end
                n, start = len(ids) // 4, 0
                while start < n:
                    k = min(top, (n - start).bit_length() - 1)
                    size = 1 << k
                    open_pieces[k].append((doc_id, start, size, ids[4 * start : 4 * (start + size)], n))
                    start += size
                    if len(open_pieces[k]) << k == capacity:
                        close(open_pieces[k])
                        open_pieces[k] = []
                if len(done) >= 20_000:
                    yield pd.DataFrame(done, columns=columns).astype({"doc_id": "Int64"})
                    done.clear()
        rest = [p for of_class in reversed(open_pieces) for p in of_class]
        left = sum(p[2] for p in rest)
        sequence, room = [], 0
        for p in rest:
            room = room or min(capacity, 1 << (left.bit_length() - 1))
            sequence.append(p)
            room -= p[2]
            left -= p[2]
            if not room:
                close(sequence)
                sequence = []
        if done:
            yield pd.DataFrame(done, columns=columns).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(fill, PIECES)


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer or default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def default_tokenizer() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
