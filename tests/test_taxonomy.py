"""Gate, lineage enrichment, backbone match and routing on hand-built rows.

Taxon names, ids and lineage replies here are made up for the tests.
"""

import pytest

from speciesframe.operators.taxonomy import enrich_lineage, gate_new, gate_rows, review_candidates, review_queue, validate_taxa
from speciesframe.sources.catalog import scan_catalog

TAXA = "tax_id string, accession string, species string"
NAMES = "name string, matchType string, confidence long, scientificName string, usageKey long, status string, " \
        "rank string, acceptedUsageKey long, alternatives string"


def xml(name, ranks):
    lineage = "".join(f'<taxon scientificName="{n}" taxId="{i}" rank="{r}" hidden="false"/>'
                      for i, (r, n) in enumerate(ranks or []))
    inner = f"<lineage>{lineage}</lineage>" if ranks is not None else ""
    return f'<?xml version="1.0"?><TAXON_SET><taxon scientificName="{name}" taxId="1" rank="species">{inner}</taxon></TAXON_SET>'


def test_gate_keeps_unlogged_and_repeated_rows(spark):
    rows = spark.createDataFrame([("1", "A", "x"), ("2", "B", "y"), ("2", "B", "y"), ("3", "C", "z"), (None, "D", "w")], TAXA)
    log = spark.createDataFrame([("1", "validated"), ("1", "to_check"), (None, "to_check"), ("03", "validated")],
                                "tax_id string, status string")
    got = sorted((r.tax_id or "", r.accession) for r in gate_new(rows, log).collect())
    assert got == [("", "D"), ("2", "B"), ("2", "B"), ("3", "C")]


def test_enrich_lineage_records_errors_and_keeps_rows(spark):
    taxa = spark.createDataFrame(
        [("10", "A1", "Alpha beta"), ("11", "A2", "Gamma delta"), ("12", "A3", "Eps zeta"), ("", "A4", "Eta theta"),
         ("13", "A5", "Iota kappa"), ("14", "A6", "Mu nu")], TAXA)
    lineage = spark.createDataFrame([
        ("10", xml("Alpha beta", [("genus", "Alpha"), ("family", "Alphidae"), ("family", "Alphidae2"), ("kingdom", "K")])),
        ("10", xml("Alpha beta", [("genus", "Alpha"), ("family", "Alphidae"), ("family", "Alphidae2"), ("kingdom", "K")])),
        ("11", "<not xml"),
        ("13", '<?xml version="1.0"?><TAXON_SET></TAXON_SET>'),
        ("14", xml("Mu nu", None)),
    ], "tax_id string, xml string")
    got = {r.accession: r for r in enrich_lineage(taxa, lineage).collect()}
    assert len(got) == 6
    a = got["A1"]
    assert (a.scientificName, a.genus, a.family, a.kingdom, a.order, a.ena_error) == \
        ("Alpha beta", "Alpha", "Alphidae2", "K", None, None)
    assert got["A2"].ena_error.startswith("Retry failed") and got["A3"].ena_error.startswith("Retry failed")
    assert got["A4"].ena_error == "Missing tax_id"
    assert got["A5"].ena_error == "Missing scientificName"
    assert got["A6"].ena_error is None and got["A6"].ena_warning is not None


def test_validate_routes_by_match_type_and_confidence(spark):
    species = ["Sp exact", "Sp fuzzy high", "Sp fuzzy low", "Sp fuzzy null", "Sp higher", "Sp unknown", "Sp none"]
    taxa = spark.createDataFrame([(str(i), f"A{i}", s) for i, s in enumerate(species)], TAXA)
    lineage = spark.createDataFrame([(str(i), xml(s, [("genus", "Sp")])) for i, s in enumerate(species)], "tax_id string, xml string")
    names = spark.createDataFrame([
        ("Sp exact", "EXACT", 99, "Sp exact", 1, "ACCEPTED", "SPECIES", 5, None),
        ("Sp fuzzy high", "FUZZY", 95, "Sp fuzzy", 2, "ACCEPTED", "SPECIES", None, None),
        ("Sp fuzzy low", "FUZZY", 94, "Sp fuzzy", 3, "ACCEPTED", "SPECIES", 7, "[]"),
        ("Sp fuzzy null", "FUZZY", None, "Sp fuzzy", 4, "ACCEPTED", "SPECIES", None, None),
        ("Sp higher", "HIGHERRANK", 90, "Sp", 6, "ACCEPTED", "GENUS", None, None),
        ("Sp none", "NONE", None, None, None, None, None, None, None),
    ], NAMES)
    routed = {r.species: r for r in validate_taxa(taxa, lineage, names).collect()}
    status = {s: r.status for s, r in routed.items()}
    assert status == {"Sp exact": "validated", "Sp fuzzy high": "validated", "Sp fuzzy low": "to_check",
                      "Sp fuzzy null": "to_check", "Sp higher": "to_check", "Sp unknown": "to_check", "Sp none": "to_check"}
    assert routed["Sp unknown"].gbif_matchType == "NONE"
    # only to_check rows carry the accepted key and alternatives
    assert routed["Sp exact"].gbif_acceptedUsageKey is None and routed["Sp fuzzy low"].gbif_acceptedUsageKey == 7
    log = gate_rows(validate_taxa(taxa, lineage, names), "2024-01-02 03:04:05")
    assert log.count() == len(species) and {r.date_seen.year for r in log.collect()} == {2024}
    queue = [r.species for r in review_queue(log.unionByName(log)).collect()]
    assert queue == sorted(s for s, v in status.items() if v == "to_check")


def test_scan_catalog_takes_newest_annotation(spark):
    schema = "tax_id string, annotation_complete string, annotation array<struct<accession:string, species:string, " \
             "view_in_browser:string, annotation:struct<GTF:string>>>"
    rows = [
        ("1", "Done", [("OLD", "Old name", None, None), ("NEW", "New name", None, None)]),
        ("2", "Pending", [("X", "X", None, None)]),
        ("3", None, [("Y", "Y", None, None)]),
        ("4", "Done", [("Z", "Zed", None, None)]),
    ]
    got = sorted(tuple(r) for r in scan_catalog(spark.createDataFrame(rows, schema)).collect())
    assert got == [("1", "NEW", "New name"), ("4", "Z", "Zed")]
    empty = spark.createDataFrame([("5", "Done", [])], schema)
    with pytest.raises(Exception, match="without annotations"):
        scan_catalog(empty).collect()


def test_review_candidates_are_ordered_and_no_taxon_is_lost(spark):
    """Made-up candidate lists, broken ones included."""
    lists = {
        "ranked": '[{"usageKey": 5, "scientificName": "b", "confidence": 80}, {"usageKey": 4, "confidence": 80, "rank": "GENUS"}, {"scientificName": "z"},'
                  ' {"usageKey": 9, "scientificName": " é ", "confidence": 97, "matchType": "FUZZY"}, {"usageKey": 9, "scientificName": "a", "confidence": 97}]',
        "twice": '[{"usageKey": 1}, {"usageKey": 1}]', "null": None, "empty": "[]", "object": '{"usageKey": 1}', "broken": '[{"usageKey": 1}',
        "text": "none", "long": "[" + ",".join(f'{{"usageKey": {i}, "confidence": {i % 7}}}' for i in range(3000)) + "]",
    }
    columns = "tax_id string, accession string, species string, scientificName string, ena_error string, gbif_matchType string, " \
              "gbif_acceptedUsageKey long, gbif_alternatives string, status string"
    rows = [(k, "A", "s", "n", None, "NONE", 3, v, "to_check") for k, v in lists.items()]
    rows += [rows[1], ("fine", "A", "s", "n", None, "EXACT", None, None, "validated")]
    found = {}
    for r in review_candidates(spark.createDataFrame(rows, columns)).collect():
        found.setdefault(r.tax_id, []).append((r.position, r.candidate_usageKey, r.candidate_name, r.candidate_confidence))
    found = {k: sorted(v, key=lambda c: c[0] or 0) for k, v in found.items()}
    assert found.pop("long") == [(i + 1, k, None, k % 7) for i, k in enumerate(sorted(range(3000), key=lambda k: (-(k % 7), k)))]
    nothing = [(None, None, None, None)]
    assert found == {
        "ranked": [(1, 9, " é ", 97), (2, 9, "a", 97), (3, 4, None, 80), (4, 5, "b", 80), (5, None, "z", None)],
        "twice": [(1, 1, None, None), (1, 1, None, None), (2, 1, None, None), (2, 1, None, None)],
        "null": nothing, "empty": nothing, "object": nothing, "broken": nothing, "text": nothing,
    }
