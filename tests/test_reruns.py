"""Runs that stop and start again, the audit of a run folder, and jobs driven by what earlier runs missed."""

import glob
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from speciesframe.plans import audit, cleaning, genes, reruns, spatial
from speciesframe.sources import io


def file_lines(folder, name):
    return [json.loads(x) for p in glob.glob(f"{folder}/{name}") for x in open(p)]


def test_a_stopped_run_adds_its_rows_once(spark, data_root, scratch, monkeypatch):
    tables = os.path.join(data_root, "sf0.001")
    table = f"{scratch}/tables/cleaned_occurrences"
    append = io.append_table

    def stop_after(*args, **kwargs):
        append(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(cleaning, "append_table", stop_after)
    with pytest.raises(RuntimeError):
        cleaning.cleaning_job(spark, tables, output_dir=scratch)
    monkeypatch.undo()
    rows = cleaning.cleaning_job(spark, tables, output_dir=scratch).count()
    assert rows and io.read_appended(spark, table).count() == rows
    cleaning.cleaning_job(spark, tables, output_dir=scratch, run_ts="2026-08-01 00:00:00")
    assert io.read_appended(spark, table).count() == 2 * rows


def test_a_stopped_ingest_loses_no_annotation_file(spark, data_root, scratch, monkeypatch):
    tables = os.path.join(data_root, "sf0.001")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(genes, "write_named_files", stop)
    with pytest.raises(RuntimeError):
        genes.gtf_ingest_job(spark, tables, output_dir=scratch)
    monkeypatch.undo()
    staged = {r.gtf_path for r in genes.gtf_ingest_job(spark, tables, output_dir=scratch).collect()}
    assert genes.gtf_ingest_job(spark, tables, output_dir=scratch).count() == 0
    listed = {r["gtf_path"] for r in file_lines(scratch, "gtf_manifest/*/part-*")}
    assert staged and listed == staged and all(os.path.isfile(f"{scratch}/{p}") for p in staged)


def test_every_audited_run_has_all_its_lists(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    runs = audit.audit_job(spark, tables, output_dir=scratch).collect()
    assert len(runs) == 3
    for part, rows in (("rerun_lists", audit.rerun_worklists), ("to_check_triage", audit.triage_to_check)):
        files = glob.glob(f"{scratch}/{part}/*.jsonl")
        kinds = ("missed", "download", "cleaning", "spatial") if part == "rerun_lists" else ("rerun", "taxonomic_issue")
        assert len(files) == len(runs) * len(kinds) and all(any(f.endswith(f"_{k}.jsonl") for k in kinds) for f in files)
        expected = sorted(json.dumps(r.asDict(), sort_keys=True) for r in rows(spark, tables).collect())
        assert sorted(json.dumps(x, sort_keys=True) for x in file_lines(scratch, f"{part}/*.jsonl")) == expected
    assert all(len(open(f).readlines()) == 1 for f in glob.glob(f"{scratch}/audit_summary/*.jsonl"))


def test_audit_of_a_run_from_its_files(spark, data_root, scratch):
    found = reruns.run_audit_job(spark, os.path.join(data_root, "sf0.001"), output_dir=scratch).collect()
    status = spark.read.parquet(f"{scratch}/status").collect()
    raw = {os.path.basename(r.output_path)[4:-6] for r in status if r.status == "SUCCESS"}
    cleaned = {os.path.basename(p)[4:-6] for p in glob.glob(f"{scratch}/occurrences/cleaned/occ_*.jsonl")}
    assert {r.species_key for r in found if r.raw} == raw - {""} and {r.species_key for r in found if r.cleaned} == cleaned - {""}
    assert all(r.missed == (r.download_gap or r.cleaning_gap or r.spatial_gap) and r.cleaning_gap == (r.raw and not r.cleaned) for r in found)
    summary = file_lines(scratch, "audit/audit_summary/*.jsonl")
    assert [x["rerun_occs_cleaning"] for x in summary] == [sum(r.cleaning_gap for r in found)]
    assert len(glob.glob(f"{scratch}/audit/rerun_lists/*.jsonl")) == 4


def test_missed_species_run_again_twice(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    legacy = spark.read.parquet(f"{tables}/legacy_lines.parquet")
    # Made up: one more validated line, of a species without a usage key that no stage holds.
    path = legacy.filter(F.col("path").endswith("taxonomy_validated.jsonl")).first().path
    line = '{"accession": "GCA_000000001.1", "species": "Lost genus", "tax_id": "77", "gbif_usageKey": null}'
    more = legacy.union(spark.createDataFrame([(path, line)], legacy.schema))
    for t in os.listdir(tables):
        if t != "legacy_lines.parquet":
            os.symlink(f"{tables}/{t}", f"{scratch}/{t}")
    more.write.parquet(f"{scratch}/legacy_lines.parquet")

    def state():
        sizes = [io.read_appended(spark, f"{scratch}/out/tables/{t}").count() for t in ("cleaned_occurrences", "spatial_summary")]
        return sizes, {os.path.relpath(p, scratch): open(p).read().count("\n") for p in glob.glob(f"{scratch}/out/occurrences/*/occ_*.jsonl")}

    rows = {r.species_key: r for r in reruns.missed_species_rerun_job(spark, scratch, output_dir=f"{scratch}/out").collect()}
    once = state()
    again = {r.species_key: r for r in reruns.missed_species_rerun_job(spark, scratch, output_dir=f"{scratch}/out").collect()}
    assert again == rows and state() == once
    missed = {r.species_key for r in audit.missed_species(spark, scratch).collect() if r.species_key}
    assert set(rows) <= missed and tuple(rows["Lost_genus"])[1:] == (0, 0, 0, 0, False)
    assert any(r.recovered and 0 < r.region_records <= r.retained_records <= r.total_records for r in rows.values())
    assert once[0][0] == sum(r.retained_records for r in rows.values())
