"""The genome catalog: one document per taxon with a list of annotations, the last one newest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DONE = "Done"


def scan_catalog(catalog: DataFrame) -> DataFrame:
    """Finished documents as (tax_id, accession, species) of their newest annotation.

    A finished document with an empty or missing annotation list fails the job.
    """
    done = catalog.filter(F.col("annotation_complete") == DONE)
    n = F.coalesce(F.size("annotation"), F.lit(0))
    last = F.try_element_at("annotation", F.lit(-1))
    checked = F.when(n > 0, last).otherwise(
        F.raise_error(F.concat(F.lit("finished catalog document without annotations: tax_id="),
                               F.coalesce(F.col("tax_id"), F.lit("null"))))
    )
    return done.select("tax_id", checked.alias("_last")).select(
        "tax_id", F.col("_last.accession").alias("accession"), F.col("_last.species").alias("species")
    )


def limit_catalog(rows: DataFrame, page_size: int | None = 10, max_pages: int | None = 1) -> DataFrame:
    """The first ``page_size * max_pages`` rows by numeric tax_id (nulls last); all rows when max_pages <= 0 or None.

    Spark plans this as a bounded top-k (TakeOrderedAndProject), so no full sort happens.
    """
    if max_pages is None or max_pages <= 0 or page_size is None:
        return rows
    n = int(page_size) * int(max_pages)
    order = F.col("tax_id").try_cast("decimal(38,0)")
    return rows.orderBy(order.asc_nulls_last(), F.col("tax_id").asc_nulls_last()).limit(n)


def newest_annotation(catalog: DataFrame) -> DataFrame:
    """Every document with a non-empty list, any status: tax_id plus the fields of its last element."""
    last = F.try_element_at("annotation", F.lit(-1))
    return (
        catalog.filter(F.coalesce(F.size("annotation"), F.lit(0)) > 0)
        .select("tax_id", last.alias("_last"))
        .select(
            "tax_id",
            F.col("_last.accession").alias("cat_accession"),
            F.col("_last.species").alias("cat_species"),
            F.col("_last.view_in_browser").alias("view_in_browser"),
            F.col("_last.annotation.GTF").alias("GTF"),
        )
    )
