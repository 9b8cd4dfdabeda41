"""Gene annotation files: URL lookup, staging decisions, loading and per-file status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.gtf import GTF_KEYS, attribute, attribute_pairs
from ..sources.gtf_lines import accession_from_url, classify_lines, parse_lines

GENE_COLUMNS = ("accession", "record_type", *GTF_KEYS)


def lookup_gtf_urls(taxa: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per taxon row, the newest annotation's accession, species and GTF URL of its catalog document.

    Documents of any status qualify when their last element has a non-empty GTF; among
    several documents of one tax_id the one with the greatest last accession wins. Taxa with
    no qualifying document are dropped; older elements are never tried.
    """
    last = F.try_element_at("annotation", F.lit(-1))
    docs = (
        catalog.filter(F.coalesce(F.size("annotation"), F.lit(0)) > 0)
        .select(F.col("tax_id").alias("_tax"), last.alias("_l"))
        .filter(F.col("_l.annotation.GTF").isNotNull() & (F.col("_l.annotation.GTF") != ""))
        .select("_tax", F.struct(F.col("_l.accession").alias("accession"), F.col("_l.species").alias("species"),
                                 F.col("_l.annotation.GTF").alias("gtf_url")).alias("_d"))
    )
    best = docs.groupBy("_tax").agg(F.max_by("_d", F.struct(F.col("_d.accession"), F.col("_d"))).alias("_d"))
    j = taxa.select("tax_id").join(best, F.col("tax_id") == F.col("_tax"))
    return j.select(F.col("_d.accession").alias("accession"), F.col("_d.species").alias("species"), "tax_id",
                    F.col("_d.gtf_url").alias("gtf_url"))


def stage_gtf(urls: DataFrame, staged: DataFrame, lines: DataFrame, staging_path: str = "staging/gtf") -> DataFrame:
    """Per lookup row: gtf_path and NO_URL, ALREADY_EXISTS, DOWNLOADED or FAILED.

    The staged listing and the set of URLs with content are reduced to distinct keys
    before the left joins, so the status of each row costs two hash lookups.
    """
    prefix = staging_path.rstrip("/") + "/"
    has_acc = F.col("accession").isNotNull() & (F.col("accession") != "")
    path = F.when(has_acc, F.concat(F.lit(prefix), F.col("accession"), F.lit(".gtf.gz")))
    u = urls.withColumn("gtf_path", path)
    listed = staged.select(F.col("gtf_path").alias("_listed")).distinct()
    fetched = lines.select(F.col("gtf_url").alias("_fetched")).distinct()
    j = u.join(listed, u["gtf_path"] == listed["_listed"], "left").join(fetched, u["gtf_url"] == fetched["_fetched"], "left")
    no_url = ~has_acc | F.col("gtf_url").isNull() | (F.col("gtf_url") == "")
    status = (
        F.when(no_url, F.lit("NO_URL"))
        .when(F.col("_listed").isNotNull(), F.lit("ALREADY_EXISTS"))
        .when(F.col("_fetched").isNotNull(), F.lit("DOWNLOADED"))
        .otherwise(F.lit("FAILED"))
    )
    return j.select("accession", "species", "tax_id", "gtf_path", "gtf_url", status.alias("status"))


def _listed_lines(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """The raw lines of the manifest's files, so that no other line is parsed."""
    return lines.join(manifest.select("gtf_url").distinct(), "gtf_url", "left_semi")


def load_genes(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Feature rows of every manifest file, with the manifest's accession; repeated manifest rows load twice."""
    parsed = parse_lines(_listed_lines(manifest, lines)).drop("accession")
    m = manifest.select(F.col("accession").alias("_acc"), F.col("gtf_url").alias("_url"))
    j = m.join(parsed, m["_url"] == parsed["gtf_url"])
    return j.select(F.col("_acc").alias("accession"), "record_type", *GTF_KEYS)


def gtf_file_status(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per manifest row: SUCCESS (rows loaded), EMPTY (readable, no row kept) or FAILED (no readable content)."""
    lines = _listed_lines(manifest, lines)
    parsed = parse_lines(lines)
    kept = parsed.groupBy(F.col("gtf_url").alias("_u1")).agg(F.count(F.lit(1)).alias("_kept"))
    present = lines.groupBy(F.col("gtf_url").alias("_u2")).agg(F.count(F.lit(1)).alias("_lines"))
    j = manifest.join(kept, manifest["gtf_url"] == kept["_u1"], "left").join(present, manifest["gtf_url"] == present["_u2"], "left")
    status = (
        F.when(F.col("_kept") > 0, F.lit("SUCCESS"))
        .when(F.col("_lines") > 0, F.lit("EMPTY"))
        .otherwise(F.lit("FAILED"))
    )
    return j.select("accession", "gtf_path", status.alias("status"))


def representative_transcripts(lines: DataFrame) -> DataFrame:
    """Per gene of each annotation file, the transcript with the longest coding sequence, ties by the lowest id.

    A transcript's length is the sum of its distinct coding spans, so repeated lines count once.
    """
    transcript = ["gtf_url", "gene_id", "transcript_id"]
    field = lambda i: F.get(F.split("_stripped", "\t"), F.lit(i))
    rows = classify_lines(lines).filter(F.col("reason").isNull() & (field(2) == "CDS") & field(3).rlike("^[0-9]+$") & field(4).rlike("^[0-9]+$"))
    rows = rows.select("gtf_url", field(3).try_cast("bigint").alias("start"), field(4).try_cast("bigint").alias("end"), attribute_pairs(field(8)).alias("_pairs"))
    rows = rows.select("gtf_url", "start", "end", *[attribute(F.col("_pairs"), k).alias(k) for k in ("gene_id", "transcript_id", "protein_id")])
    rows = rows.filter("gene_id is not null and transcript_id is not null and end >= start")
    spans = rows.groupBy(*transcript, "start", "end").agg(F.min("protein_id").alias("protein_id"))
    lengths = spans.groupBy(*transcript).agg(F.sum(F.col("end") - F.col("start") + 1).alias("cds_length"), F.min("protein_id").alias("protein_id"))
    best = F.min(F.struct(-F.col("cds_length"), "transcript_id", "protein_id", "cds_length")).alias("_best")
    genes = lengths.groupBy("gtf_url", "gene_id").agg(best, F.count("*").alias("transcripts"))
    return genes.select("gtf_url", accession_from_url(F.col("gtf_url")).alias("accession"), "gene_id", "_best.transcript_id", "_best.protein_id", "_best.cds_length", "transcripts")


def gene_biotype_counts(genes: DataFrame) -> DataFrame:
    """Per accession, record type and gene biotype: features and distinct non-null gene ids."""
    return genes.groupBy("accession", "record_type", "gene_biotype").agg(
        F.count(F.lit(1)).cast("bigint").alias("features"), F.countDistinct("gene_id").cast("bigint").alias("genes")
    )
