"""Output files of earlier runs, given as (path, line) rows under runs/window_start=…/run_ts=…/.

A file with no lines appears once with a null line. Summary files hold Python literals
(single quotes, None, True, False); other files hold JSON objects. Both are parsed with
``from_json`` after a quote-aware rewrite of the Python keywords.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import base_name, file_key, species_from_file_key

RUN_RE = r"^(.*run_ts=[^/]*)"

VALIDATED = "taxonomy/taxonomy_validated.jsonl"
TOCHECK = "taxonomy/taxonomy_tocheck.jsonl"
DEAD = "occurrences/raw/dead_records.jsonl"
SUMMARY = "spatial/spatial_annotations_summary.jsonl"

JSON_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true",
                "allowNonNumericNumbers": "true"}


def run_of(path: Column) -> Column:
    return F.regexp_extract(path, RUN_RE, 1)


def relative(path: Column) -> Column:
    return F.regexp_replace(path, RUN_RE + "/", "")


def with_run(legacy: DataFrame) -> DataFrame:
    """Lines of files inside a run folder, with ``run`` and the path relative to it (``rel``)."""
    return legacy.withColumn("run", run_of(F.col("path"))).filter(F.col("run") != "").withColumn(
        "rel", relative(F.col("path"))
    )


def stage_of(rel: Column) -> Column:
    """'raw' or 'cleaned' for an occ_*.jsonl file directly in occurrences/raw/ or occurrences/cleaned/."""
    is_occ = base_name(rel).rlike(r"^occ_.*\.jsonl$")
    return (
        F.when(is_occ & rel.rlike(r"^occurrences/raw/[^/]*$"), F.lit("raw"))
        .when(is_occ & rel.rlike(r"^occurrences/cleaned/[^/]*$"), F.lit("cleaned"))
    )


# Quoted strings of a Python literal, and what lies between them.
PIECES = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"]++|['"]"""


def python_literal_to_json(line: Column) -> Column:
    """Rewrite None, True and False outside quotes, and the ``\\xNN`` escapes inside them, to JSON."""

    def rewrite(piece: Column) -> Column:
        bare = piece
        for word, js in (("None", "null"), ("True", "true"), ("False", "false")):
            bare = F.regexp_replace(bare, rf"\b{word}\b", js)
        quoted = F.regexp_replace(piece, r"(?<!\\)((?:\\\\)*)\\x([0-9A-Fa-f]{2})", r"$1\\u00$2")
        return F.when(piece.rlike("^['\"]"), quoted).otherwise(bare)

    return F.array_join(F.transform(F.regexp_extract_all(line, F.lit(PIECES), F.lit(0)), rewrite), "")


def parse(line: Column, schema: str) -> Column:
    """A line that is JSON or a Python literal; JSON is tried first and never rewritten."""
    return F.from_json(F.when(is_json(line), line).otherwise(python_literal_to_json(line)), schema, JSON_OPTIONS)


def is_json(line: Column) -> Column:
    # Inside brackets, text after the object is an error too; on its own the parser stops before it.
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull()


def parse_json(line: Column, schema: str, strict: bool = False) -> Column:
    """A line of JSON as it stands; a malformed one is null, or with ``strict`` fails the job."""
    bad = F.raise_error(F.concat(F.lit("malformed JSON line: "), F.substring(line, 1, 200))) if strict else F.lit(None)
    return F.from_json(F.when(is_json(line), line).otherwise(bad.cast("string")), schema)


def stage_files(legacy: DataFrame) -> DataFrame:
    """One row per occ_*.jsonl file of a raw or cleaned stage: path, run, stage, file_key, species, lines, empty."""
    f = with_run(legacy).withColumn("stage", stage_of(F.col("rel"))).filter(F.col("stage").isNotNull())
    g = f.groupBy("path", "run", "stage").agg(F.count("line").alias("lines"))
    key = file_key(F.col("path"))
    return g.select(
        "path", "run", "stage", key.alias("file_key"), species_from_file_key(key).alias("species"),
        F.col("lines").cast("bigint").alias("lines"), (F.col("lines") == 0).alias("empty"),
    )


def lines_of(legacy: DataFrame, rel: str) -> DataFrame:
    """Non-null lines of one file name of every run."""
    return with_run(legacy).filter((F.col("rel") == rel) & F.col("line").isNotNull())


def occurrence_lines(legacy: DataFrame, stages: tuple[str, ...] = ("raw", "cleaned")) -> DataFrame:
    """Non-null lines of occ_*.jsonl files with run, stage and species from the file name."""
    f = with_run(legacy).withColumn("stage", stage_of(F.col("rel")))
    f = f.filter(F.col("stage").isin(*stages) & F.col("line").isNotNull())
    return f.withColumn("species", species_from_file_key(file_key(F.col("path"))))
