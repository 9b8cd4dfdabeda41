"""Round trips of the writers, the batched lookup, the snapshot log and annotation-line parsing."""

import datetime as dt
import gzip
import os
import time

import pytest

from speciesframe.operators.lookup import batched_lookup
from speciesframe.sources.io import GateLog, append_table, list_files, write_jsonl, write_named_files, write_per_species
from speciesframe.streaming.snapshot import SnapshotLog


def test_jsonl_round_trip_keeps_nulls(spark, scratch):
    df = spark.createDataFrame([(1, "a", None), (2, None, 2.5)], "id long, s string, v double")
    path = write_jsonl(df, f"{scratch}/out", single_file=True)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"v":null' in text and '"s":null' in text
    back = spark.read.schema(df.schema).json(path)
    assert sorted(back.collect()) == sorted(df.collect())
    assert write_jsonl(df.filter("id > 5"), f"{scratch}/empty", skip_if_empty=True) is None


def test_per_species_files_replace_only_their_species(spark, scratch):
    df = spark.createDataFrame([("a_b", 1), ("a_b", 2), ("c_d", 3)], "species_key string, n int").repartition(3)
    write_per_species(df, f"{scratch}/raw")
    expected = spark.createDataFrame([("a_b",), ("e_f",)], "species_key string")
    write_per_species(spark.createDataFrame([("a_b", 9)], "species_key string, n int"), f"{scratch}/raw", expected=expected)
    files = {f: open(f"{scratch}/raw/{f}").read() for f in os.listdir(f"{scratch}/raw") if not f.startswith(".")}
    assert files == {"occ_a_b.jsonl": '{"species_key":"a_b","n":9}\n', "occ_c_d.jsonl": '{"species_key":"c_d","n":3}\n', "occ_e_f.jsonl": ""}


def test_thousands_of_species_files_take_seconds(spark, scratch):
    df = spark.range(6000).selectExpr("concat('s_', id % 3000) species_key", "id n")
    start = time.monotonic()
    write_per_species(df, f"{scratch}/raw", expected=spark.createDataFrame([("none",)], "species_key string"))
    assert time.monotonic() - start < 60
    files = {f: open(f"{scratch}/raw/{f}").read() for f in os.listdir(f"{scratch}/raw")}
    assert len(files) == 3001 and files["occ_none.jsonl"] == ""
    assert sorted(files["occ_s_7.jsonl"].splitlines()) == ['{"species_key":"s_7","n":3007}', '{"species_key":"s_7","n":7}']


def test_named_files_keep_order_and_bytes_and_replace_checked_files(spark, scratch):
    # Made up: bytes that are no text, and an older file with the checksum that Hadoop puts beside it.
    rows = [("a.gz", 2, b"\xff\xfe"), ("a.gz", 1, b"one"), ("b c.txt", 1, b"new"), ("a.gz", 3, None)]
    fs = spark._jvm.org.apache.hadoop.fs
    old = fs.Path(f"{scratch}/out/b c.txt")
    stream = old.getFileSystem(spark._jsc.hadoopConfiguration()).create(old)
    stream.write(bytearray(b"older"))
    stream.close()
    write_named_files(spark.createDataFrame(rows, "file_name string, line_no int, value binary"), f"{scratch}/out", order=("line_no",))
    assert gzip.open(f"{scratch}/out/a.gz").read() == b"one\n\xff\xfe\n\n"
    assert [r.value for r in spark.read.text(f"{scratch}/out/b c.txt").collect()] == ["new"]


def test_append_table_checks_required_fields(spark, scratch):
    schema = [("accession", "string", True), ("range_km2", "double", False)]
    rows = spark.createDataFrame([("G1", "1.5"), ("G2", None)], "accession string, range_km2 string")
    append_table(rows, f"{scratch}/t", schema, "ranges")
    append_table(rows, f"{scratch}/t", schema, "ranges")
    assert spark.read.parquet(f"{scratch}/t").count() == 4
    bad = spark.createDataFrame([(None, "1.0")], "accession string, range_km2 string")
    with pytest.raises(Exception, match="required field accession"):
        append_table(bad, f"{scratch}/t2", schema, "ranges")


def test_gate_log_reads_base_and_appended_runs(spark, scratch):
    log = GateLog(spark, f"{scratch}/log")
    assert log.read().count() == 0
    one = log.read().limit(0).unionByName(spark.createDataFrame(
        [("1", None, None, None, None, None, None, None, None, dt.datetime(2024, 1, 1), "validated")], log.read().schema))
    log.append(one)
    log.append(one)
    assert log.read().count() == 2


def test_batched_lookup_retries_and_failure_rows(spark):
    calls = []

    # a made-up service: the first call of every batch times out, a batch with "bad" always fails
    def service(keys):
        calls.append(tuple(keys))
        if "bad" in keys:
            raise RuntimeError("rejected")
        if calls.count(tuple(keys)) == 1:
            raise TimeoutError("slow")
        return [k.upper() for k in keys]

    keys = spark.createDataFrame([(k,) for k in ["a", "b", "c", "bad", "d"]], "key string")
    rows = {r.key: r for r in batched_lookup(keys, service, batch_size=1, max_attempts=3, pause_s=0.0,
                                             partitions=1).collect()}
    assert len(rows) == 5
    assert rows["a"].result == "A" and rows["a"].attempts == 2 and rows["a"].error is None
    assert rows["bad"].result is None and rows["bad"].attempts == 3 and "rejected" in rows["bad"].error
    rows = {r.key: r for r in batched_lookup(keys, service, batch_size=5, max_attempts=2, pause_s=0.0, partitions=1).collect()}
    assert {k: r.result for k, r in rows.items()} == {"a": "A", "b": "B", "c": "C", "bad": None, "d": "D"}


def test_snapshot_log_keeps_latest_version_and_replays_cleanly(spark, scratch):
    schema = "gbifID long, taxonKey long, lastInterpreted timestamp, fetched_at timestamp, v string"
    t = dt.datetime
    b1 = spark.createDataFrame([(1, 5, t(2024, 1, 1), t(2024, 2, 1), "old"), (2, 5, t(2024, 1, 1), t(2024, 2, 1), "x")], schema)
    b2 = spark.createDataFrame([(1, 5, t(2024, 3, 1), t(2024, 3, 2), "new"), (1, 5, t(2024, 3, 1), t(2024, 3, 1), "mid")], schema)
    late = spark.createDataFrame([(2, 5, t(2023, 1, 1), t(2024, 5, 1), "stale")], schema)
    log = SnapshotLog(spark, f"{scratch}/snap")
    log.merge(b1, 0)
    log.merge(b2, 1)
    log.merge(late, 2)
    log.merge(late, 2)
    cur = {r.gbifID: r.v for r in log.current().collect()}
    assert cur == {1: "new", 2: "x"}
    assert {r.gbifID: r.v for r in log.compact(f"{scratch}/snap2").current().collect()} == cur


def test_annotation_files_are_staged_once_at_their_path(spark, scratch, data_root):
    import gzip

    from speciesframe.plans import genes

    tables = f"{data_root}/sf0.001"
    staged = genes.gtf_ingest_job(spark, tables, output_dir=scratch).collect()
    assert staged
    lines = spark.read.parquet(f"{tables}/gtf_lines.parquet")
    for r in staged:
        own = lines.where(lines.gtf_url == r.gtf_url).orderBy("line_no").collect()
        with gzip.open(f"{scratch}/{r.gtf_path}") as f:
            assert f.read() == b"".join(bytes(x.line) + b"\n" for x in own)
    assert genes.gtf_ingest_job(spark, tables, output_dir=scratch).count() == 0


def test_read_jsonl_round_trip_and_malformed_lines(spark, scratch):
    from speciesframe.sources.io import read_jsonl

    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, s string")
    write_jsonl(df, f"{scratch}/ok")
    assert sorted(read_jsonl(spark, f"{scratch}/ok", "id long, s string").collect()) == sorted(df.collect())
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part-0.json", "w") as f:
        f.write('{"id": 1, "s": "a"}\n{"id": 2, "s": \n')
    with pytest.raises(Exception):
        read_jsonl(spark, f"{scratch}/bad", "id long, s string").collect()
    assert [r.id for r in read_jsonl(spark, f"{scratch}/bad", "id long, s string", strict=False).collect()] == [1]


def test_old_lines_keep_quoted_text(spark):
    """Made-up lines: words like None inside quotes stay, JSON is never rewritten, junk is refused."""
    from speciesframe.sources import legacy

    lines = [
        ("""{'a': 'CC (None), True', 'b':                                                None}""", "CC (None), True", None),
        ('{"a": "x, True, y (None)", "b": "1"}', "x, True, y (None)", "1"),
        ("{'a': 'no\\xa0break', 'b': \"it's\"}", "no\u00a0break", "it's"),
    ]
    df = spark.createDataFrame([(x,) for x, _, _ in lines], "line string")
    got = df.select(legacy.parse(df.line, "a string, b string").alias("r")).select("r.*").collect()
    assert [tuple(r) for r in got] == [(a, b) for _, a, b in lines]
    bad = spark.createDataFrame([('{"a":"1"} junk',), ("{'a':'1'}",)], "line string")
    assert bad.select(legacy.parse_json(bad.line, "a string").alias("r")).where("r is not null").count() == 0


def test_other_snapshots_add_to_the_table(spark, scratch):
    from speciesframe.streaming.jobs import occurrence_snapshot_upsert

    row = "1 taxonKey, timestamp'2024-01-01' lastInterpreted, timestamp'2024-01-01' fetched_at, 1d decimalLatitude, 1d decimalLongitude, 1d coordinateUncertaintyInMeters, 'x' license"
    for name, first in (("one", 0), ("two", 5)):
        spark.range(first, first + 10).selectExpr("id gbifID", *row.split(", ")).write.parquet(f"{scratch}/{name}/occurrence_records.parquet")
    sizes = [occurrence_snapshot_upsert(spark, f"{scratch}/{n}", f"{scratch}/out").count() for n in ("one", "two", "one", "two")]
    assert sizes == [10, 15, 15, 15]


def test_lineage_keeps_spaces_and_refuses_text_after_the_root(spark):
    from speciesframe.operators.taxonomy import enrich_lineage

    xml = '<TAXON_SET><taxon scientificName=" Foo  bar " taxId="1"><lineage><taxon scientificName="Foo" rank="genus"/></lineage></taxon></TAXON_SET>'
    replies = spark.createDataFrame([("1", xml), ("2", xml + " junk"), ("3", xml + "<!-- ok -->\n")], "tax_id string, xml string")
    taxa = spark.createDataFrame([(str(i), "a", "s") for i in (1, 2, 3)], "tax_id string, accession string, species string")
    got = {r.tax_id: r for r in enrich_lineage(taxa, replies).collect()}
    assert got["1"].scientificName == got["3"].scientificName == " Foo  bar "
    assert got["2"].ena_error.startswith("Retry failed: ")


def test_file_names_are_listed_by_a_task(spark, tmp_path):
    for name in ("occ_a.jsonl", "occ_b.jsonl", ".occ_a.jsonl.crc", "_1-occ_c.jsonl", "other.txt"):
        (tmp_path / name).write_text("" if name == "occ_b.jsonl" else "x")
    found = list_files(spark, str(tmp_path), "occ_*.jsonl")
    assert sorted(r["path"].rsplit("/", 1)[1] for r in found.collect()) == ["occ_a.jsonl", "occ_b.jsonl"]
    assert "ExistingRDD" not in found._jdf.queryExecution().toString()
    assert list_files(spark, str(tmp_path / "none"), "*").count() == 0
