"""Jobs over the sample tables: those that SQL can state are compared with their reference SQL in DuckDB,
and every job runs over the odd-rows sample (nulls, repeated rows and repeated keys)."""

import math
import os
import shutil
import tempfile

import duckdb
import numpy as np
import pytest

from speciesframe.plans import audit, cleaning, genes, occurrences, spatial, taxonomy
from speciesframe.tables import TABLES

WITH_SQL = [
    (taxonomy.scan_catalog, taxonomy.SCAN_CATALOG_SQL),
    (taxonomy.gate_new_taxa, taxonomy.GATE_NEW_TAXA_SQL),
    (taxonomy.gate_new_accessions, taxonomy.GATE_NEW_ACCESSIONS_SQL),
    (taxonomy.species_keys, taxonomy.SPECIES_KEYS_SQL),
    (taxonomy.review_queue, taxonomy.REVIEW_QUEUE_SQL),
    (cleaning.drop_bad_coordinates, cleaning.DROP_BAD_COORDINATES_SQL),
    (cleaning.filter_uncertainty, cleaning.FILTER_UNCERTAINTY_SQL),
    (cleaning.drop_near_centroids, cleaning.DROP_NEAR_CENTROIDS_SQL),
    (occurrences.cap_per_species, occurrences.CAP_PER_SPECIES_SQL),
    (spatial.climate_layer_cells, spatial.CLIMATE_LAYER_CELLS_SQL),
    (audit.species_from_paths, audit.SPECIES_FROM_PATHS_SQL),
    (audit.list_stage_files, audit.LIST_STAGE_FILES_SQL),
    (audit.audit_stage_gaps, audit.AUDIT_STAGE_GAPS_SQL),
    (audit.missed_species, audit.MISSED_SPECIES_SQL),
    (audit.rerun_worklists, audit.RERUN_WORKLISTS_SQL),
    (audit.audit_summary, audit.AUDIT_SUMMARY_SQL),
    (audit.cleaning_summary_job, audit.CLEANING_SUMMARY_SQL),
    (audit.read_species_files, audit.READ_SPECIES_FILES_SQL),
    (genes.parse_gtf, genes.PARSE_GTF_SQL),
    (genes.gtf_skipped_lines, genes.GTF_SKIPPED_LINES_SQL),
    (genes.gene_biotype_counts, genes.GENE_BIOTYPE_COUNTS_SQL),
    (audit.triage_to_check, audit.TRIAGE_TO_CHECK_SQL),
    (audit.normalize_license, audit.NORMALIZE_LICENSE_SQL),
]

JOBS = [
    audit.read_legacy_summaries, cleaning.keep_on_land, cleaning.dedupe_occurrences,
    cleaning.cleaning_stage_counts, cleaning.cleaning_rejects, cleaning.retention_report, genes.lookup_gtf_urls,
    genes.stage_gtf, genes.gtf_file_status,
    occurrences.select_occurrences, occurrences.occurrence_status, occurrences.download_summary,
    spatial.uncertainty_buffers, spatial.merge_annotations, spatial.ecoregion_species_counts,
    taxonomy.enrich_lineage, taxonomy.route_names, taxonomy.gate_log_append, taxonomy.limit_catalog,
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def odd_runnable(data_root):
    """The odd-rows sample without finished catalog documents that lack annotations (those fail a run)."""
    src, dst = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="run-")
    for t in TABLES:
        if t != "genome_catalog":
            shutil.copy(f"{src}/{t}.parquet", f"{dst}/{t}.parquet")
    duckdb.connect().execute(
        f"COPY (SELECT * FROM read_parquet('{src}/genome_catalog.parquet') "
        f"WHERE NOT (annotation_complete IS NOT DISTINCT FROM 'Done' AND coalesce(len(annotation), 0) = 0)) "
        f"TO '{dst}/genome_catalog.parquet' (FORMAT parquet)"
    )
    return dst


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_job_matches_reference_sql(spark, data_root, odd_runnable, sample, job, sql):
    folder = odd_runnable if sample == "odd" else os.path.join(data_root, sample)
    got = job(spark, folder).collect()
    assert _rows(got) == _rows(_duck(folder).execute(sql).fetchall())


def test_finished_document_without_annotations_fails_the_run(spark, data_root):
    with pytest.raises(Exception, match="without annotations"):
        taxonomy.scan_catalog(spark, os.path.join(data_root, "odd")).collect()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_on_odd_rows(spark, odd_runnable, job):
    df = job(spark, odd_runnable)
    assert isinstance(df.collect(), list)


def test_climate_summary_matches_numpy(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    merged = spatial.merge_annotations(spark, folder).toPandas()
    summary = {(r.accession, r.variable): r for r in spatial.climate_summary_job(spark, folder).collect()}
    variables = [c for c in merged.columns if c.startswith("bio")]
    checked = 0
    for (acc, var), r in summary.items():
        vals = merged.loc[merged["accession"] == acc, var].dropna().astype(float).to_numpy()
        assert len(vals) > 0
        assert r.mean == pytest.approx(round(float(np.mean(vals)), 2), abs=0.0101)
        assert r.sd == pytest.approx(round(float(np.std(vals)), 2), abs=0.0101)
        assert r.median == pytest.approx(round(float(np.percentile(vals, 50)), 2), abs=0.0101)
        assert r.p5 == pytest.approx(round(float(np.percentile(vals, 5)), 2), abs=0.0101)
        assert (r.min, r.max) == pytest.approx((vals.min(), vals.max()), abs=0.0101)
        checked += 1
    assert checked > 0 and variables


def test_cap_per_species_is_lowest_ids(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {(r.taxonKey, r.gbifID, r.rank) for r in occurrences.cap_per_species(spark, folder, n=3).collect()}
    recs = spark.read.parquet(f"{folder}/occurrence_records.parquet").select(
        "gbifID", "taxonKey", "lastInterpreted", "fetched_at").toPandas()
    cur = recs.sort_values(["lastInterpreted", "fetched_at"]).groupby("gbifID").tail(1)
    want = set()
    for t, grp in cur.groupby("taxonKey"):
        for rank, g in enumerate(sorted(grp["gbifID"])[:3], start=1):
            want.add((int(t), int(g), rank))
    assert got == want
