"""Rearrange texts for fill-in-the-middle training: a model sees both ends of a text and writes the middle.

The places where a text may be cut are kept as a Roaring-style set: offsets in containers of 2**16, each
an array, a bitmap or runs, with the number of offsets before every container. The k-th cut is found by a
search over the containers and a selection inside one. Only the two cut offsets leave Python; texts are
put together by built-in functions.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Boundaries:
    """An ordered set of offsets, added container by container."""

    def __init__(self) -> None:
        self.bases: list[int] = []
        self.containers: list[tuple[str, np.ndarray, np.ndarray | None]] = []
        self.before = [0]

    def __len__(self) -> int:
        return self.before[-1]

    def add(self, base: int, low: np.ndarray) -> None:
        """Add the offsets ``base + low``; ``low`` rises within 0 to SPAN - 1, and ``base`` from call to call."""
        if not len(low):
            return
        first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        if 4 * len(first) < min(2 * len(low), SPAN // 8):
            container = ("runs", low[first].astype(np.uint16), first)
        elif 2 * len(low) <= SPAN // 8:
            container = ("array", low.astype(np.uint16), None)
        else:
            bits = np.zeros(SPAN, bool)
            bits[low] = True
            words = np.packbits(bits, bitorder="little").view("<u8")
            container = ("bitmap", words, np.cumsum(np.bitwise_count(words), dtype=np.int64))
        self.bases.append(base)
        self.containers.append(container)
        self.before.append(self.before[-1] + len(low))

    def select(self, k: int) -> int:
        """The ``k``-th offset, from 0."""
        i = bisect_right(self.before, k) - 1
        k -= self.before[i]
        kind, values, counts = self.containers[i]
        if kind == "array":
            low = int(values[k])
        elif kind == "runs":
            run = int(np.searchsorted(counts, k, "right")) - 1
            low = int(values[run]) + k - int(counts[run])
        else:
            word = int(np.searchsorted(counts, k, "right"))
            k -= int(counts[word - 1]) if word else 0
            inside = np.unpackbits(values[word : word + 1].view(np.uint8), bitorder="little")
            low = 64 * word + int(np.flatnonzero(inside)[k])
        return self.bases[i] + low


def word_boundaries(text: str) -> Boundaries:
    """0 and the end of every word in code points; white space belongs to the word after it, or is the last word."""
    found = Boundaries()
    open_word = False
    for base in range(0, len(text) + 1, SPAN):
        points = np.frombuffer(text[base : base + SPAN].encode("utf-32-le", "surrogatepass"), "<u4")
        solid = ~((points == 32) | (points - np.uint32(9) < 5))
        # A word ends where white space follows it; the end of the text closes whatever is open.
        after = np.concatenate([[open_word], solid])
        ends = np.flatnonzero(after[:-1] & ~solid)
        start, end = [0] if not base else [], [len(points)] if text and len(points) < SPAN else []
        found.add(base, np.concatenate([start, ends, end]).astype(np.int64))
        open_word = after[-1]
    return found


def character_boundaries(text: str) -> Boundaries:
    """Every offset of the text."""
    found = Boundaries()
    for base in range(0, len(text) + 1, SPAN):
        found.add(base, np.arange(min(SPAN, len(text) + 1 - base)))
    return found


UNITS = {"words": word_boundaries, "characters": character_boundaries}


def _cuts(units: str):
    """``text, digest`` to the number of units and the two offsets at which the text is cut."""
    boundaries = UNITS[units]

    @F.pandas_udf("n long, first long, second long")
    def cuts(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        rows = []
        for text, digest in zip(texts, digests, strict=True):
            offsets = boundaries(text)
            one, other = (int(digest[i : i + 8], 16) % len(offsets) for i in (0, 8))
            rows.append((len(offsets) - 1, offsets.select(min(one, other)), offsets.select(max(one, other))))
        return pd.DataFrame(rows, columns=["n", "first", "second"])

    return cuts


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, units: str = "words") -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``rate`` percent of the texts are cut at two of their ``n`` + 1 unit boundaries, drawn from a hash of
    ``seed`` and the id; ``suffix_first`` percent of those take the form ``spm``, the others ``psm``. Texts
    that are empty or hold one of the marks stay ``plain``. A null text is an empty one; rows without an id
    draw alike; repeated rows are treated alike. Other columns are not read. Memory grows with the longest text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", text.alias("text"), digest.alias("digest"))
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") % 100
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (draw(2) >= rate)
    form = F.when(plain, "plain").when(draw(3) < suffix_first, "spm").otherwise("psm")
    cut = rows.select("doc_id", "text", form.alias("form"), _cuts(units)("text", "digest").alias("cut"))
    prefix = F.expr("substring(text, 1, cast(cut.first as int))")
    middle = F.expr("substring(text, cast(cut.first as int) + 1, cast(cut.second - cut.first as int))")
    suffix = F.expr("substring(text, cast(cut.second as int) + 1)")
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    is_cut = F.col("form") != "plain"
    return cut.select(
        "doc_id", "cut.n", "form", F.when(is_cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(is_cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How every document was cut, with checksums of its output and of the text read back from it."""
    out = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet"))
    checksum = lambda c: F.sha2(c.cast("binary"), 256)
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", checksum(F.col("output")).alias("output_sha256"),
        checksum(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
