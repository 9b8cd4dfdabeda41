"""Jobs that sum up cleaned records and annotation lines, on small made-up rows."""

from speciesframe.operators.cleaning import dataset_citations
from speciesframe.operators.genes import representative_transcripts
from speciesframe.operators.spatial import climate_outliers


def test_longest_transcript_of_each_gene(spark):
    def line(kind, start, end, gene, transcript, protein=None):
        more = f' protein_id "{protein}";' if protein else ""
        return f'1\tx\t{kind}\t{start}\t{end}\t.\t+\t0\tgene_id "{gene}"; transcript_id "{transcript}";{more}'.encode()

    url = "https://x.example/A b/GCA_1.1/geneset/1/a.gtf.gz"
    lines = [
        line("CDS", 1, 90, "g", "t1"), line("CDS", 1, 30, "g", "t2", "p2"), line("CDS", 41, 110, "g", "t2", "p1"), line("CDS", 41, 110, "g", "t2"),
        line("exon", 1, 900, "g", "t3"), line("CDS", "1x", 900, "g", "t4"), line("CDS", 9, 8, "g", "t5"),
        line("CDS", 1, 10, "h", "b"), line("CDS", 11, 20, "h", "a"), line("gene", 1, 10, "only", "t"), b"# comment",
    ]
    rows = [(u, i, x) for u in (url, "other") for i, x in enumerate(lines)]
    found = representative_transcripts(spark.createDataFrame(rows, "gtf_url string, line_no long, line binary")).collect()
    assert sorted(tuple(r) for r in found if r.gtf_url == url) == [
        (url, "GCA_1.1", "g", "t2", "p1", 100, 2), (url, "GCA_1.1", "h", "a", None, 10, 2),
    ]
    assert len(found) == 4 and {r.accession for r in found if r.gtf_url == "other"} == {None}


def test_dataset_citations(spark):
    rows = [("d", "1", "A", "cc"), ("d", "1", "B", "cc"), ("d", "2", "A", None), ("d", "3", "A", "BY"), (None, "4", "A", None)]
    found = dataset_citations(spark.createDataFrame(rows, "datasetKey string, gbifID string, species_key string, license string")).collect()
    assert {r.datasetKey: tuple(r)[1:] for r in found} == {"d": (3, 2, ["BY", "cc"], 1), None: (1, 1, [], 1)}


def test_climate_outliers(spark):
    rows = [("A_b", str(i), float(i), 0.0, m, 5.0) for i, m in enumerate([1.0, 2.0, 3.0, 4.0, 20.0, None])]
    rows += [("Flat_c", str(i), float(i), 0.0, m, None) for i, m in enumerate([7.0] * 9 + [8.0])]
    means = spark.createDataFrame(rows, "species_key string, gbifID string, decimalLatitude double, decimalLongitude double, bio4 double, bio1 double")
    found = climate_outliers(means, ["bio4", "bio1"]).collect()
    assert sorted((r.species, r.gbifID, r.variable, r.value, r.deviation) for r in found) == [
        ("A b", "4", "bio4", 20.0, 8.0), ("Flat c", "9", "bio4", 8.0, None),
    ]
