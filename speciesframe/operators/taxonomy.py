"""Taxonomy validation: gate against the log, lineage enrichment, backbone name match, routing.

The lineage service and the name matcher are snapshot tables joined on their key, so each
step is one join instead of one request per taxon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = ("kingdom", "phylum", "class", "order", "family", "genus")

LINEAGE_SCHEMA = (
    "taxon array<struct<_scientificName:string,_rank:string,"
    "lineage:struct<taxon:array<struct<_scientificName:string,_rank:string>>>>>, _corrupt_record string"
)

GBIF_FIELDS = ("usageKey", "scientificName", "matchType", "confidence", "rank", "status")

ROUTED_COLUMNS = (
    "tax_id", "accession", "species", "scientificName", *RANKS,
    "gbif_usageKey", "gbif_scientificName", "gbif_matchType", "gbif_confidence", "gbif_rank", "gbif_status",
    "ena_error", "ena_warning", "gbif_acceptedUsageKey", "gbif_alternatives", "status",
)

LOG_COLUMNS = (
    "tax_id", "accession", "species", "gbif_usageKey", "gbif_matchType", "gbif_rank",
    "gbif_scientificName", "gbif_status", "gbif_confidence", "date_seen", "status",
)


def gate_new(rows: DataFrame, log: DataFrame, key: str = "tax_id") -> DataFrame:
    """Anti join: keep rows whose ``key`` (exact text) is not logged under any status.

    Null keys in the log block nothing and null keys on the left are kept; repeated rows on
    the left all survive. The log side is reduced to its distinct keys before the join.
    """
    seen = log.select(F.col(key).cast("string").alias("_seen")).filter(F.col("_seen").isNotNull()).distinct()
    return rows.join(seen, rows[key] == seen["_seen"], "left_anti")


def parse_lineage(lineage: DataFrame) -> DataFrame:
    """One parsed reply per tax_id: scientificName, six ranks, error and warning fields."""
    replies = lineage.dropDuplicates(["tax_id"])
    p = F.from_xml("xml", LINEAGE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                                             "ignoreSurroundingSpaces": "false"})
    parsed = replies.select(F.col("tax_id").alias("_lineage_tax_id"), F.col("xml"), p.alias("_p"))
    first = F.try_element_at("_p.taxon", F.lit(1))
    malformed = F.col("xml").isNull() | (F.trim(F.col("xml")) == "") | F.col("_p._corrupt_record").isNotNull()
    # The parser stops at the root's end; only comments and instructions may follow it.
    malformed = malformed | F.col("xml").rlike(r"</TAXON_SET\s*>\s*(?!<!--|<\?|\s)\S")
    cols = [
        F.col("_lineage_tax_id"),
        malformed.alias("_malformed"),
        first.isNull().alias("_no_taxon"),
        first["_scientificName"].alias("_sci"),
        first["lineage"].isNull().alias("_no_lineage"),
    ]
    for rank in RANKS:
        entries = F.filter(first["lineage"]["taxon"], _rank_is(rank))
        cols.append(F.try_element_at(entries, F.lit(-1))["_scientificName"].alias(f"_{rank}"))
    return parsed.select(*cols)


def _rank_is(rank: str):
    return lambda t: t["_rank"] == F.lit(rank)


def enrich_lineage(taxa: DataFrame, lineage: DataFrame) -> DataFrame:
    """Left join each taxon to its lineage reply; never drops a row, records errors instead."""
    parsed = parse_lineage(lineage)
    missing_id = F.col("tax_id").isNull() | (F.col("tax_id") == "")
    j = taxa.join(parsed, (taxa["tax_id"] == parsed["_lineage_tax_id"]) & ~missing_id, "left")
    no_reply = F.col("_lineage_tax_id").isNull()
    error = (
        F.when(missing_id, F.lit("Missing tax_id"))
        .when(no_reply, F.lit("Retry failed: no reply from the lineage service"))
        .when(F.col("_malformed"), F.lit("Retry failed: reply is not well-formed XML"))
        .when(F.col("_no_taxon"), F.lit("Missing scientificName"))
    )
    ok = error.isNull()
    out = [F.col("tax_id"), F.col("accession"), F.col("species"), F.when(ok, F.col("_sci")).alias("scientificName")]
    out += [F.when(ok, F.col(f"_{r}")).alias(r) for r in RANKS]
    out += [
        error.alias("ena_error"),
        F.when(ok & F.col("_no_lineage"), F.lit("Lineage parsing failed")).alias("ena_warning"),
    ]
    return j.select(*out)


def best_name_matches(names: DataFrame) -> DataFrame:
    """One reply per exact name: the one with the smallest usageKey, nulls last (ties broken on all fields)."""
    order = F.struct(
        F.col("usageKey").isNull().alias("k0"), F.col("usageKey").alias("k1"),
        *[F.col(c) for c in ("matchType", "confidence", "scientificName", "status", "rank", "acceptedUsageKey", "alternatives")],
    )
    best = names.groupBy("name").agg(F.min(order).alias("_m"))
    return best.select(
        F.col("name").alias("_name"),
        F.col("_m.k1").alias("gbif_usageKey"),
        F.col("_m.scientificName").alias("gbif_scientificName"),
        F.col("_m.matchType").alias("gbif_matchType"),
        F.col("_m.confidence").cast("bigint").alias("gbif_confidence"),
        F.col("_m.rank").alias("gbif_rank"),
        F.col("_m.status").alias("gbif_status"),
        F.col("_m.acceptedUsageKey").alias("_acceptedUsageKey"),
        F.col("_m.alternatives").alias("_alternatives"),
        F.lit(True).alias("_found"),
    )


def match_backbone(enriched: DataFrame, names: DataFrame) -> DataFrame:
    """Attach the backbone match of each scientificName; a looked-up name with no reply is 'NONE'."""
    best = best_name_matches(names)
    looked_up = F.col("scientificName").isNotNull() & (F.col("scientificName") != "")
    j = enriched.join(best, (enriched["scientificName"] == best["_name"]) & looked_up, "left")
    match_type = F.when(looked_up & F.col("_found").isNull(), F.lit("NONE")).otherwise(F.col("gbif_matchType"))
    return j.select(
        *[F.col(c) for c in ("tax_id", "accession", "species", "scientificName", *RANKS)],
        "gbif_usageKey", "gbif_scientificName", match_type.alias("gbif_matchType"), "gbif_confidence",
        "gbif_rank", "gbif_status", "ena_error", "ena_warning", "_acceptedUsageKey", "_alternatives",
    )


def route_names(matched: DataFrame, min_fuzzy_confidence: int = 95) -> DataFrame:
    """status 'to_check' for empty names, NONE/HIGHERRANK matches and weak FUZZY ones; else 'validated'."""
    sci = F.col("scientificName")
    mt = F.col("gbif_matchType")
    to_check = (
        sci.isNull() | (sci == "")
        | mt.isin("NONE", "HIGHERRANK")
        | ((mt == "FUZZY") & (F.coalesce(F.col("gbif_confidence"), F.lit(0)) < min_fuzzy_confidence))
    )
    to_check = F.coalesce(to_check, F.lit(False))
    return matched.select(
        *[c for c in matched.columns if not c.startswith("_")],
        F.when(to_check, F.col("_acceptedUsageKey")).cast("bigint").alias("gbif_acceptedUsageKey"),
        F.when(to_check, F.col("_alternatives")).alias("gbif_alternatives"),
        F.when(to_check, F.lit("to_check")).otherwise(F.lit("validated")).alias("status"),
    ).select(*ROUTED_COLUMNS)


def validate_taxa(taxa: DataFrame, lineage: DataFrame, names: DataFrame) -> DataFrame:
    """Lineage enrichment, backbone match and routing of (tax_id, accession, species) rows."""
    return route_names(match_backbone(enrich_lineage(taxa, lineage), names))


def gate_rows(routed: DataFrame, run_ts) -> DataFrame:
    """The log rows a run appends: one per routed row, stamped ``run_ts``."""
    ts = F.lit(run_ts).cast("timestamp") if not hasattr(run_ts, "_jc") else run_ts.cast("timestamp")
    return routed.select(
        F.col("tax_id").cast("string").alias("tax_id"),
        F.col("accession").cast("string").alias("accession"),
        F.col("species").cast("string").alias("species"),
        F.col("gbif_usageKey").cast("bigint").alias("gbif_usageKey"),
        "gbif_matchType", "gbif_rank", "gbif_scientificName", "gbif_status",
        F.col("gbif_confidence").cast("bigint").alias("gbif_confidence"),
        ts.alias("date_seen"),
        "status",
    )


def review_queue(log: DataFrame) -> DataFrame:
    """Distinct logged taxa waiting for review (status 'to_check', species present), sorted by species."""
    cols = [c for c in LOG_COLUMNS if c != "status"]
    return (
        log.filter((F.col("status") == "to_check") & F.col("species").isNotNull())
        .select(*cols)
        .distinct()
        .orderBy(F.col("species").cast("binary"))
    )


# A candidate's columns, the field of the list's elements each comes from, and its type.
CANDIDATE_FIELDS = (
    ("candidate_usageKey", "usageKey", "bigint"), ("candidate_name", "scientificName", "string"), ("candidate_rank", "rank", "string"),
    ("candidate_confidence", "confidence", "bigint"), ("candidate_matchType", "matchType", "string"),
)


def review_candidates(routed: DataFrame) -> DataFrame:
    """One row per to_check taxon row and candidate of its ``gbif_alternatives``, best first by ``position``.

    Candidates are ordered by falling confidence, then usage key, then name, missing values last. Each list
    is sorted inside its own row, so nothing is shuffled. A taxon whose list is null, empty or no JSON list
    gives one row without a candidate.
    """

    def candidate(v):
        value = {name: F.try_variant_get(v, f"$.{field}", kind) for name, field, kind in CANDIDATE_FIELDS}
        keys = [-value["candidate_confidence"], value["candidate_usageKey"], value["candidate_name"]]
        ranked = [c.alias(f"k{i}{part}") for i, k in enumerate(keys) for part, c in (("null", k.isNull()), ("value", k))]
        return F.struct(*ranked, *[c.alias(name) for name, c in value.items()])

    listed = F.expr("try_cast(try_parse_json(gbif_alternatives) as array<variant>)")
    rows = routed.filter(F.col("status") == "to_check").withColumn("_list", F.array_sort(F.transform(listed, candidate)))
    return rows.select("*", F.posexplode_outer("_list").alias("_at", "_c")).select(
        "tax_id", "accession", "species", "scientificName", "ena_error", "gbif_matchType", "gbif_acceptedUsageKey",
        (F.col("_at") + 1).cast("bigint").alias("position"), *[F.col(f"_c.{name}").alias(name) for name, _, _ in CANDIDATE_FIELDS],
    )
