"""Provenance links of validated taxa: portal page, annotation file, genome browser and backbone page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import newest_annotation

# Public page prefixes the links are built on.
PORTAL_PREFIX = "https://www.ebi.ac.uk/biodiversity/data_portal/"
GBIF_PREFIX = "https://www.gbif.org/species/"


def provenance_links(taxa: DataFrame, catalog: DataFrame, portal_prefix: str = PORTAL_PREFIX,
                     gbif_prefix: str = GBIF_PREFIX) -> DataFrame:
    """One row per (taxon row, catalog document with annotations) sharing the tax_id as text."""
    t = taxa.select(F.col("tax_id").cast("string").alias("tax_id"), "accession", "gbif_usageKey")
    docs = newest_annotation(catalog).withColumnRenamed("tax_id", "_doc_tax")
    j = t.join(docs, t["tax_id"] == docs["_doc_tax"])
    acc = F.when(F.col("accession").isNull() | (F.col("accession") == ""), F.col("cat_accession")).otherwise(F.col("accession"))
    key = F.col("gbif_usageKey")
    return j.select(
        "tax_id", acc.alias("accession"),
        F.concat(F.lit(portal_prefix), F.col("tax_id")).alias("portal_url"),
        F.col("GTF"), F.col("view_in_browser").alias("Ensembl_browser"),
        F.when(key.isNotNull() & (key != 0), F.concat(F.lit(gbif_prefix), key.cast("bigint").cast("string"))).alias("gbif_url"),
    )
