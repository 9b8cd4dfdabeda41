"""Re-reading earlier runs' outputs: typed occurrence rows, license mapping, retention and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rounding import half_even
from ..sources import legacy as lg
from .occurrences import GADM, OCCURRENCE_COLUMNS

STATS = ("mean", "sd", "median", "p5", "p95", "min", "max")

# Numbers are read as text and cast, so "1.5" and 1.5 give the same double.
LINE_SCHEMA = ", ".join(
    f"`{n}` {('string' if t in ('double', 'bigint') else t)}" for n, t in OCCURRENCE_COLUMNS
) + ", `licence` string, `_corrupt_record` string"


def typed_columns(parsed: str = "r") -> dict:
    """The 22 table columns of a parsed line, numbers cast from their text."""
    cols = {}
    for name, dtype in OCCURRENCE_COLUMNS:
        c = F.col(f"{parsed}.{name}")
        if dtype == "double":
            c = c.try_cast("double")
        elif dtype == "bigint":
            c = c.try_cast("decimal(38,0)").try_cast("bigint")
        cols[name] = c.alias(name)
    return cols


def resolved_license(line_col: str = "line", parsed: str = "r"):
    """The 'license' key's value when the key is present (even null), else the old 'licence' key's value."""
    has_key = F.array_contains(F.json_object_keys(F.col(line_col)), "license")
    return F.when(F.coalesce(has_key, F.lit(False)), F.col(f"{parsed}.license")).otherwise(F.col(f"{parsed}.licence"))


def parsed_occurrence_lines(legacy: DataFrame, stages=("raw", "cleaned"), strict: bool = True) -> DataFrame:
    lines = lg.occurrence_lines(legacy, stages)
    p = lines.withColumn("r", lg.parse_json(F.col("line"), LINE_SCHEMA, strict))
    if not strict:
        p = p.filter(F.col("r").isNotNull() & F.col("r._corrupt_record").isNull())
    return p


def read_species_files(legacy: DataFrame, strict: bool = True) -> DataFrame:
    """One typed row per line of old raw and cleaned occurrence files, tagged with run, stage and species."""
    p = parsed_occurrence_lines(legacy, strict=strict)
    typed = typed_columns()
    return p.select(
        "path", "run", "stage", "species", F.col("r.accession").alias("accession"), F.col("r.tax_id").alias("tax_id"),
        F.col("r.gbifID").alias("gbifID"), typed["gbif_usageKey"], typed["decimalLatitude"], typed["decimalLongitude"],
        typed["coordinateUncertaintyInMeters"], F.col("r.license").alias("license"),
    )


def normalize_license(legacy: DataFrame) -> DataFrame:
    """Per old cleaned line: path, gbifID and the resolved license."""
    p = parsed_occurrence_lines(legacy, ("cleaned",))
    return p.select("path", F.col("r.gbifID").alias("gbifID"), resolved_license().alias("license"))


def reingest_rows(legacy: DataFrame) -> DataFrame:
    """Every old cleaned line as a row of the cleaned occurrence table (22 columns), license resolved."""
    p = parsed_occurrence_lines(legacy, ("cleaned",))
    typed = typed_columns()
    out = [resolved_license().alias("license") if n == "license" else typed[n] for n, _ in OCCURRENCE_COLUMNS]
    return p.select(*out).withColumn("gadm", F.col("gadm").cast(GADM))


def cleaning_summary(legacy: DataFrame) -> DataFrame:
    """Per (run, species) of old raw and cleaned files: raw lines, cleaned lines and the percentage kept.

    Each line is parsed strictly, so a malformed line fails the job.
    """
    files = lg.stage_files(legacy)
    lines = lg.occurrence_lines(legacy).select("path", lg.parse_json(F.col("line"), "gbifID string", strict=True).alias("r"))
    counted = lines.groupBy("path").agg(F.count("r").alias("_n"))
    f = files.join(counted, "path", "left").withColumn("_n", F.coalesce(F.col("_n"), F.lit(0)))
    g = f.groupBy("run", "species").agg(
        F.sum(F.when(F.col("stage") == "raw", F.col("_n")).otherwise(0)).cast("bigint").alias("total_records"),
        F.sum(F.when(F.col("stage") == "cleaned", F.col("_n")).otherwise(0)).cast("bigint").alias("retained_records"),
    )
    pct = F.when(F.col("total_records") == 0, F.lit(0.0)).otherwise(
        half_even(F.lit(100.0) * F.col("retained_records") / F.col("total_records"), 2)
    )
    return g.select("run", "species", "total_records", "retained_records", pct.alias("percent_retained"))


SUMMARY_SCHEMA = (
    "accession string, species string, tax_id string, "
    "clim_CHELSA map<string, struct<mean:string,sd:string,median:string,p5:string,p95:string,min:string,max:string>>"
)


def legacy_summaries(legacy: DataFrame) -> DataFrame:
    """One row per (summary line, variable) of old per-accession summaries, JSON or Python-literal lines alike."""
    p = lg.lines_of(legacy, lg.SUMMARY).select("run", lg.parse(F.col("line"), SUMMARY_SCHEMA).alias("r"))
    e = p.select("run", "r.accession", "r.species", "r.tax_id", F.explode("r.clim_CHELSA").alias("variable", "s"))
    return e.select(
        "run", "accession", "species", F.col("tax_id").try_cast("decimal(38,0)").try_cast("bigint").alias("tax_id"),
        "variable", *[F.col(f"s.{k}").try_cast("double").alias(k) for k in STATS],
    )
