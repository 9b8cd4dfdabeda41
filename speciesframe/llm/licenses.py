"""Find license notices in documents by conditional compression.

Lines with words of license language are candidates. The words that differ between a line and a notice
confirm it: a notice counts only if few differ and none of its naming words. Each line is compressed
alone and with the notice as a raw zstandard dictionary; of notices equally close in the same place, the
one that saves most is the source.
"""

from __future__ import annotations

import bisect
import difflib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual short notices, by SPDX identifier.
NOTICES = {
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "This software is released under the BSD 2-Clause License.",
    "BSD-3-Clause": "This software is released under the BSD 3-Clause License.",
    "CC0-1.0": "This work is dedicated to the public domain under CC0 1.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
}
CUE = r"licen[sc]ed?|released under|public domain|copyright|CC BY"
# Words that no notice is named by; any other word of a notice must stand in the line.
COMMON = set("a the this is of to in and under work software released licensed license source code form subject terms dedicated".split())
# A license text runs over several lines, a line rarely over this many words; longer lines are read in parts.
PART_WORDS = 60
WORD = re.compile(r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*")


def _words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def cues(notices: dict[str, str]) -> re.Pattern:
    """Words of license language, and the longest naming word of each notice that has none of them."""
    usual = re.compile(rf"\b(?:{CUE})\b", re.IGNORECASE)
    own = {max(set(_words(n)) - COMMON or _words(n), key=lambda w: (len(w), w)) for n in notices.values() if _words(n) and not usual.search(n)}
    return re.compile(rf"\b(?:{'|'.join([CUE, *map(re.escape, sorted(own))])})\b", re.IGNORECASE)


def candidates(text: str, cue: re.Pattern, span: int) -> Iterator[tuple[int, int]]:
    """Start and end of each line with a cue; of a long line, of parts that overlap.

    The ``span`` characters on either side of a cue, as far as its line goes, lie in one part.
    """
    at = 0
    for line in text.split("\n"):
        first, last = at, at + len(line)
        at, end = last + 1, -1
        for found in cue.finditer(line):
            if min(first + found.end() + span, last) <= end:
                continue
            start, end = first, last
            if len(line) > 12 * PART_WORDS:
                start, end = max(first, first + found.start() - span), min(last, first + found.end() + span + 8 * PART_WORDS)
            yield start, end


def differences(block: list[str], notice: list[str]) -> tuple[int, int, list[str]] | None:
    """Where the notice lies in the block, and the words missing (-) and added (+) there; None if it does not."""
    if not set(notice) - COMMON <= set(block):
        return None
    match = difflib.SequenceMatcher(None, block, notice, autojunk=False)
    same = [m for m in match.get_matching_blocks() if m.size]
    # Words that match far from the rest belong to other text: the longest span that fits counts.
    spans = {(a.a, b.a + b.size) for i, a in enumerate(same) for b in same[i:]}
    for start, end in sorted(spans, key=lambda s: (s[0] - s[1], s)):
        if abs(end - start - len(notice)) > len(notice) // 3:
            continue
        diff = [d[0] + d[2:] for d in difflib.ndiff(block[start:end], notice) if d[0] in "+-"]
        if len(diff) <= len(notice) // 3 and all(d[1:] in COMMON for d in diff):
            return start, end, diff
    return None


def places(block: list[str], notice: list[str]) -> Iterator[tuple[int, int, list[str]]]:
    """:func:`differences` for every place where the notice lies in the block."""
    rest = [(0, block)]
    while rest:
        start, block = rest.pop()
        found = differences(block, notice)
        if found:
            a, b, diff = found
            yield start + a, start + b, diff
            rest += [(start, block[:a]), (start + b, block[b:])]


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """``doc_id, license, line, saved, differences`` for every notice found, also for several in one line.

    ``saved`` is the share of compressed size that the notice saves. Null and empty texts give no
    rows; repeated rows give their rows again; a line that fits no notice gives none.
    """
    notices = notices or NOTICES
    cue, span = cues(notices), 2 * max(map(len, notices.values()))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard as zstd

        plain = zstd.ZstdCompressor(level=3)
        by = [
            (name, _words(text), zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(text.encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT)))
            for name, text in notices.items()
        ]

        def notices_in(text: str) -> Iterator[tuple[str, str, float, list[str]]]:
            found = []
            for start, end in candidates(text, cue, span):
                line = text[start:end]
                data, at = line.encode(), [m.span() for m in WORD.finditer(line)]
                alone, words = len(plain.compress(data)), _words(line)
                for name, notice, compressor in by:
                    for a, b, diff in places(words, notice):
                        saved = 1 - len(compressor.compress(data)) / alone
                        found.append((len(diff), -saved, start + at[a][0], start + at[b - 1][1], name, line, diff))
            # Of notices that overlap, one found twice included, the closest counts.
            kept: list[tuple] = []
            for _, less, start, end, *rest in sorted(found):
                i = bisect.bisect(kept, (start,))
                if (not i or kept[i - 1][1] <= start) and (i == len(kept) or end <= kept[i][0]):
                    kept.insert(i, (start, end, -less, *rest))
            for _, _, saved, name, line, diff in kept:
                yield name, line, saved, diff

        for batch in batches:
            rows = [(i, *found) for i, text in zip(batch["doc_id"], batch["text"], strict=True) for found in notices_in(text or "")]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "line", "saved", "differences"])

    out = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(scan, "doc_id string, license string, line string, saved double, differences array<string>")
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The license notices in all documents."""
    return find_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
