"""Species keys and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() and str.strip() see it.
WS = r"[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


# The same white space as characters: tab, line feed, vertical tab, form feed, carriage return,
# the file/group/record/unit separators, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove white space at both ends (tabs and carriage returns included).

    ``btrim`` with an explicit character set runs as a plain scan of both ends, where a
    regular expression anchored at the end would be tried at every character.
    """
    return F.btrim(col, F.lit(WS_CHARS))


def species_key(species: Column) -> Column:
    """File-safe key: first two words joined by '_', other characters as '_', runs collapsed, ends trimmed.

    A null or blank name gives ''.
    """
    words = F.split(strip_ws(F.coalesce(species, F.lit(""))), rf"{WS}+")
    two = F.array_join(F.slice(words, 1, 2), "_")
    cleaned = F.regexp_replace(F.regexp_replace(two, r"[^A-Za-z0-9_]", "_"), r"_+", "_")
    return F.regexp_replace(cleaned, r"^_+|_+$", "")


def occurrence_file_name(key: Column) -> Column:
    return F.concat(F.lit("occ_"), key, F.lit(".jsonl"))


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_key(path: Column) -> Column:
    """Text between 'occ_' and the final '.jsonl' of a path's base name; null when the name does not match."""
    m = F.regexp_extract(base_name(path), r"^occ_(.*)\.jsonl$", 1)
    return F.when(base_name(path).rlike(r"^occ_.*\.jsonl$"), m)


def species_from_file_key(key: Column) -> Column:
    """Species named by a file key: '_' as spaces, 'Unknown species' when empty."""
    return F.when(key == "", F.lit("Unknown species")).otherwise(F.translate(key, "_", " "))


def species_from_key(key: Column) -> Column:
    return F.translate(key, "_", " ")
