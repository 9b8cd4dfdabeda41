"""Occurrence selection and its files on small hand-written records."""

import datetime as dt
import os

from speciesframe.operators.occurrences import SNAPSHOT_COLUMNS, changed_taxa, processed_taxa, records_by_usage_key
from speciesframe.plans.occurrences import occurrences_job


def test_newest_version_decides_which_taxon_has_a_record(spark, data_root):
    schema = spark.read.parquet(os.path.join(data_root, "sf0.001", "occurrence_records.parquet")).select(*SNAPSHOT_COLUMNS).schema

    def record(gbif_id, taxon, species, day, **other):
        seen = dt.datetime(2024, 1, day)
        row = dict.fromkeys(SNAPSHOT_COLUMNS) | {
            "gbifID": gbif_id, "taxonKey": taxon, "speciesKey": species, "occurrenceStatus": "PRESENT", "hasGeospatialIssue": False,
            "basisOfRecord": "MATERIAL_SAMPLE", "decimalLatitude": 1.0, "decimalLongitude": 2.0, "lastInterpreted": seen, "fetched_at": seen,
        }
        return tuple((row | other).values())

    rows = [
        record(1, 10, 10, 1), record(1, 20, 20, 2),  # moved from taxon 10 to 20
        record(2, 10, 10, 1), record(2, 10, 10, 3, catalogNumber="new"), record(2, 10, 10, 3, catalogNumber="new"),
        record(3, 11, 10, 1),  # a subspecies of 10
        record(4, 10, 10, 1), record(4, 10, 10, 2, occurrenceStatus="ABSENT"),
        record(5, 10, None, 1),
    ]
    keys = spark.createDataFrame([(10,), (10,), (None,)], "gbif_usageKey long")
    found = records_by_usage_key(spark.createDataFrame(rows, schema), keys, limit=2)
    assert sorted((r._key, r.gbifID, r.catalogNumber) for r in found.collect()) == [(10, 2, "new"), (10, 3, None)]


def test_every_reported_file_exists(spark, data_root, scratch):
    rows = occurrences_job(spark, os.path.join(data_root, "sf0.001"), output_dir=scratch)
    status = spark.read.parquet(f"{scratch}/status").where("status = 'SUCCESS'").collect()
    assert status and all(os.path.isfile(r.output_path) for r in status)
    lines = sum(len(open(p).readlines()) for p in {r.output_path for r in status})
    assert lines == rows.where("trim(species) <> ''").count()


def test_changed_records_since_the_last_run(spark):
    """Made-up versions of records of taxon 10, last seen on day 5."""
    day = lambda n: dt.datetime(2024, 1, n)

    def row(gbif_id, interpreted, fetched, taxon=10, species=None, issue=False, lat=1.0):
        return (gbif_id, taxon, species, "PRESENT", issue, "MATERIAL_SAMPLE", lat, 2.0, day(interpreted), day(fetched))

    records = [
        row(1, 1, 1), row(1, 1, 1),  # unchanged, repeated
        row(2, 6, 7),  # added
        row(3, 1, 1), row(3, 6, 7, issue=True),  # withdrawn
        row(4, 1, 1), row(4, 6, 7),  # updated
        row(5, 1, 1), row(5, 1, 7),  # fetched again, same version
        row(6, 1, 1), row(6, 6, 7, taxon=11),  # moved to another taxon
        row(7, 1, 1, issue=True), row(7, 1, 1),  # tied rows, one usable
        row(8, 6, 7, taxon=12, species=10),  # added below the species
        row(9, 9, 4, lat=None), row(9, 2, 7),  # its latest version was never usable
        row(10, 2, 3), row(10, 1, 7, issue=True),  # a late row of an older version
    ]
    taxa = [
        ("1", 10, "B", "Old", 4, "validated"), ("1", 10, "B", "Sp b", 5, "validated"), ("1", 10, "B", None, 5, "validated"),
        ("1", 10, None, "A", 5, "validated"), (None, 10, "N", "Sp n", 9, "validated"), ("2", 11, "C", "Sp c", 5, "validated"),
        ("3", 10, "D", "d", 5, "to_check"), ("4", None, "E", "e", 5, "validated"), ("5", 99, "F", "f", 5, "validated"),
    ]
    log = spark.createDataFrame([(*t[:4], day(t[4]), t[5]) for t in taxa], "tax_id string, gbif_usageKey long, accession string, species string, date_seen timestamp, status string")
    snapshot = spark.createDataFrame(records, (
        "gbifID long, taxonKey long, speciesKey long, occurrenceStatus string, hasGeospatialIssue boolean, basisOfRecord string, "
        "decimalLatitude double, decimalLongitude double, lastInterpreted timestamp, fetched_at timestamp"
    ))
    found = changed_taxa(processed_taxa(log), snapshot).collect()
    assert {(r.tax_id, r.gbif_usageKey): (r.accession, r.species, r.added, r.withdrawn, r.updated) for r in found} == {
        ("1", 10): ("B", "Sp b", 2, 2, 1), ("2", 11): ("C", "Sp c", 1, 0, 0),
    }
