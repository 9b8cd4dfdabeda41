"""Occurrence selection from the snapshot: current versions, per-taxon cap, raw file layout, outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import materialize
from ..functions.names import occurrence_file_name, species_key, strip_ws

GADM = "struct<level0:struct<name:string,gid:string>,level1:struct<name:string,gid:string>,level2:struct<name:string,gid:string>,level3:struct<name:string,gid:string>>"

# The 22 columns of a raw or cleaned occurrence row, in file order.
OCCURRENCE_COLUMNS = (
    ("accession", "string"), ("tax_id", "string"), ("species", "string"), ("gbif_usageKey", "bigint"),
    ("gbif_species", "string"), ("decimalLatitude", "double"), ("decimalLongitude", "double"),
    ("coordinateUncertaintyInMeters", "double"), ("geodeticDatum", "string"), ("elevation", "double"),
    ("eventDate", "string"), ("countryCode", "string"), ("gadm", GADM), ("basisOfRecord", "string"),
    ("datasetKey", "string"), ("occurrenceID", "string"), ("gbifID", "string"), ("institutionCode", "string"),
    ("collectionCode", "string"), ("catalogNumber", "string"), ("license", "string"),
    ("iucnRedListCategory", "string"),
)
OCCURRENCE_NAMES = tuple(n for n, _ in OCCURRENCE_COLUMNS)

USABLE_BASIS = ("PRESERVED_SPECIMEN", "MATERIAL_SAMPLE")

# Snapshot columns a selection reads; long free text (remarks) is never scanned.
SNAPSHOT_COLUMNS = (
    "gbifID", "taxonKey", "speciesKey", "species", "occurrenceStatus", "hasGeospatialIssue", "basisOfRecord",
    "decimalLatitude", "decimalLongitude", "coordinateUncertaintyInMeters", "geodeticDatum", "elevation",
    "eventDate", "countryCode", "gadm", "datasetKey", "occurrenceID", "institutionCode", "collectionCode",
    "catalogNumber", "license", "iucnRedListCategory", "lastInterpreted", "fetched_at",
)

# What decides which version of a record is current and whether it is usable.
VERSION_COLUMNS = (
    "gbifID", "taxonKey", "speciesKey", "occurrenceStatus", "hasGeospatialIssue", "basisOfRecord",
    "decimalLatitude", "decimalLongitude", "lastInterpreted", "fetched_at",
)


def current_versions(records: DataFrame) -> DataFrame:
    """One row per gbifID: the latest lastInterpreted, ties by the latest fetched_at.

    ``max_by`` aggregates partially before the shuffle, so repeated versions of a record
    collapse on the map side; gbifID is near-unique, so the shuffle is balanced.
    """
    cols = records.columns
    order = F.struct(F.col("lastInterpreted"), F.col("fetched_at"))
    latest = records.groupBy("gbifID").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def is_usable() -> Column:
    """Whether a snapshot row may serve as a record of its taxon."""
    return (
        F.col("basisOfRecord").isin(*USABLE_BASIS)
        & (F.col("occurrenceStatus") == "PRESENT")
        & F.col("decimalLatitude").isNotNull()
        & F.col("decimalLongitude").isNotNull()
        & (F.col("hasGeospatialIssue") == F.lit(False))
    )


def usable_records(current: DataFrame) -> DataFrame:
    return current.filter(is_usable())


def records_by_usage_key(records: DataFrame, keys: DataFrame, limit: int = 150) -> DataFrame:
    """Usable current records matching each usage key by taxonKey or speciesKey, the ``limit`` smallest gbifIDs.

    The OR match is two equi-joins (no nested loop): one on taxonKey, one on speciesKey for
    rows whose taxonKey differs. ``row_number() <= limit`` is planned with a group limit
    before the shuffle, so a hot taxon ships at most ``limit`` rows per map partition.

    The choice is made on a few narrow columns and written; the other columns are then read for
    the chosen versions alone, so the full rows of the snapshot are never shuffled to find them.
    """
    usable = usable_records(current_versions(records.select(*VERSION_COLUMNS)))
    k = keys.select(F.col("gbif_usageKey").alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    by_taxon = usable.join(k, usable["taxonKey"] == k["_key"], "inner")
    by_species = usable.join(k, (usable["speciesKey"] == k["_key"]) & ~usable["taxonKey"].eqNullSafe(k["_key"]), "inner")
    matched = by_taxon.unionByName(by_species)
    w = Window.partitionBy("_key").orderBy(F.col("gbifID").asc())
    capped = matched.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= limit)
    version = ["gbifID", "lastInterpreted", "fetched_at"]
    chosen = materialize(capped.select("_key", *version), "chosen_records")
    needed = [c for c in SNAPSHOT_COLUMNS if c in records.columns]
    full = usable_records(records.select(*needed)).join(chosen.select(*version), version, "left_semi")
    return current_versions(full.select(*needed)).join(chosen.select("_key", "gbifID"), "gbifID")


def raw_layout(taxa: DataFrame, records: DataFrame) -> DataFrame:
    """Join taxon rows to their records and project the 22 raw-file columns."""
    t = taxa.select(
        F.col("accession").alias("_acc"), F.col("tax_id").alias("_tax"), F.col("species").alias("_sp"),
        F.col("gbif_usageKey").alias("_tkey"),
    )
    j = records.join(t, records["_key"] == t["_tkey"], "inner")
    return j.select(
        F.col("_acc").alias("accession"), F.col("_tax").cast("string").alias("tax_id"), F.col("_sp").alias("species"),
        F.col("taxonKey").cast("bigint").alias("gbif_usageKey"), F.col("species").alias("gbif_species"),
        "decimalLatitude", "decimalLongitude", "coordinateUncertaintyInMeters", "geodeticDatum", "elevation",
        "eventDate", "countryCode", F.col("gadm").cast(GADM).alias("gadm"), "basisOfRecord", "datasetKey",
        "occurrenceID", F.col("gbifID").cast("string").alias("gbifID"), "institutionCode", "collectionCode",
        "catalogNumber", "license", "iucnRedListCategory",
    )


def select_occurrences(validated: DataFrame, records: DataFrame, limit: int = 150) -> DataFrame:
    """Each validated taxon row's usable records, capped at ``limit`` per taxon, in the raw file layout."""
    taxa = validated.filter(F.col("gbif_usageKey").isNotNull())
    return raw_layout(taxa, records_by_usage_key(records, taxa, limit))


def with_species_key(df: DataFrame, source: str = "species") -> DataFrame:
    return df.withColumn("species_key", species_key(F.col(source)))


def cap_per_taxon(records: DataFrame, n: int = 150) -> DataFrame:
    """At most ``n`` current records per own taxonKey, smallest gbifID first, with their rank."""
    cur = current_versions(records.select("gbifID", "taxonKey", "lastInterpreted", "fetched_at"))
    w = Window.partitionBy("taxonKey").orderBy(F.col("gbifID").asc())
    return (
        cur.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(F.col("taxonKey").cast("bigint"), F.col("gbifID").cast("bigint"), F.col("rank").cast("int"))
    )


def occurrence_status(validated: DataFrame, records: DataFrame, output_dir: str, limit: int = 150,
                      capped: DataFrame | None = None) -> DataFrame:
    """Per validated taxon row: SUCCESS with its record count and file path, or FAILURE with an error.

    ``capped`` is the output of :func:`records_by_usage_key` when the caller already has it, so
    the occurrence snapshot is not reduced to current versions a second time.
    """
    taxa = validated.select("accession", "tax_id", "species", "gbif_usageKey")
    if capped is None:
        capped = records_by_usage_key(records, taxa.filter(F.col("gbif_usageKey").isNotNull()), limit)
    counts = capped.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    j = taxa.join(counts, taxa["gbif_usageKey"] == counts["_key"], "left")
    blank = F.col("species").isNull() | (strip_ws(F.col("species")) == "")
    failed = blank | F.col("gbif_usageKey").isNull()
    error = (
        F.when(blank, F.lit("Missing species name"))
        .when(F.col("gbif_usageKey").isNull(), F.lit("Missing backbone usage key"))
    )
    path = F.concat(F.lit(output_dir.rstrip("/") + "/"), occurrence_file_name(species_key(F.col("species"))))
    return j.select(
        "accession", "tax_id", "species", F.col("gbif_usageKey").cast("bigint"),
        F.when(~failed, path).alias("output_path"),
        F.when(failed, F.lit("FAILURE")).otherwise(F.lit("SUCCESS")).alias("status"),
        F.when(~failed, F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("n_occurrences"),
        error.alias("error"),
    )


def download_summary(status: DataFrame) -> DataFrame:
    """One row: species succeeded, species failed and occurrences written."""
    return status.agg(
        F.count_if(F.col("status") == "SUCCESS").cast("bigint").alias("species_succeeded"),
        F.count_if(F.col("status") == "FAILURE").cast("bigint").alias("species_failed"),
        F.coalesce(F.sum(F.when(F.col("status") == "SUCCESS", F.col("n_occurrences"))), F.lit(0))
        .cast("bigint").alias("occurrences_written"),
    )


def processed_taxa(log: DataFrame) -> DataFrame:
    """Every validated ``tax_id, gbif_usageKey`` of the log with its latest ``last_seen`` and, from then, accession and species."""
    name = F.struct(F.col("accession").isNull(), "accession", F.col("species").isNull(), "species")
    by_date = (
        log.filter((F.col("status") == "validated") & F.col("gbif_usageKey").isNotNull())
        .groupBy("tax_id", "gbif_usageKey", "date_seen").agg(F.min(name).alias("_name"))
    )
    last = by_date.groupBy("tax_id", "gbif_usageKey").agg(F.max(F.struct("date_seen", "_name")).alias("_last"))
    return last.select(
        "tax_id", "gbif_usageKey", F.col("_last._name.accession").alias("accession"), F.col("_last._name.species").alias("species"),
        F.col("_last.date_seen").alias("last_seen"),
    )


def changed_taxa(taxa: DataFrame, records: DataFrame) -> DataFrame:
    """``taxa`` (from :func:`processed_taxa`) whose usable records differ between ``last_seen`` and now, with the counts.

    A record's version at a time is its latest row fetched until then. ``added`` records are usable now only,
    ``withdrawn`` ones were usable then only, ``updated`` ones are usable at both times in a later version.
    All versions of the records that ever fitted a taxon are compared in one grouping by record and taxon;
    records are near-unique, so a taxon with very many of them is spread over all tasks.
    """
    records = records.select(*VERSION_COLUMNS)
    keys = taxa.select(F.col("gbif_usageKey").alias("_key")).distinct()
    once = records.filter(is_usable()).select("gbifID", F.explode(F.array_distinct(F.array("taxonKey", "speciesKey"))).alias("_key"))
    ever = once.join(keys, "_key").distinct()
    seen = taxa.select(F.struct("tax_id", "gbif_usageKey").alias("taxon"), F.col("gbif_usageKey").alias("_key"), "last_seen")
    fits = is_usable() & ((F.col("taxonKey") == F.col("_key")) | F.coalesce(F.col("speciesKey") == F.col("_key"), F.lit(False)))
    # Of rows that tie in both times, one that is usable is the greatest.
    version = F.struct("lastInterpreted", "fetched_at", F.coalesce(fits, F.lit(False)).alias("usable"))
    both = records.join(ever, "gbifID").join(seen, "_key").groupBy("gbifID", "taxon").agg(
        F.max(version).alias("now"), F.max(F.when(F.col("fetched_at") <= F.col("last_seen"), version)).alias("then")
    )
    now, then = F.col("now.usable"), F.coalesce(F.col("then.usable"), F.lit(False))
    counts = both.groupBy("taxon").agg(
        F.count_if(now & ~then).alias("added"), F.count_if(then & ~now).alias("withdrawn"),
        F.count_if(now & then & (F.col("now.lastInterpreted") > F.col("then.lastInterpreted"))).alias("updated"),
    ).filter("added + withdrawn + updated > 0")
    same = taxa["tax_id"].eqNullSafe(counts["taxon.tax_id"]) & (taxa["gbif_usageKey"] == counts["taxon.gbif_usageKey"])
    return taxa.join(counts, same).drop("taxon")
