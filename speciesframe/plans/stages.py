"""Building blocks shared by the jobs: each stage's rows as a DataFrame.

Stages are lazy, except that the spatial annotation writes the rows it reuses to the shared folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import materialize
from ..operators.cleaning import Cleaner
from ..operators.occurrences import select_occurrences, with_species_key
from ..operators.spatial import KEY, annotate_climate, annotate_regions, merge_annotations, uncertainty_buffers
from ..operators.taxonomy import gate_new, validate_taxa
from ..sources.catalog import limit_catalog, scan_catalog
from ..tables import Tables

DEFAULT_RUN_TS = "2026-07-01 00:00:00"


@dataclass
class CleaningParams:
    min_uncertainty: float = 1000
    max_uncertainty: float = 5000
    max_centroid_dist: float = 5000


class Stages:
    """The stage DataFrames of one window over one folder of tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, page_size: int | None = 10, max_pages: int | None = 0,
                 limit: int = 150, cleaning: CleaningParams | None = None, gate_log: DataFrame | None = None):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.page_size = page_size
        self.max_pages = max_pages
        self.limit = limit
        self.cleaning = cleaning or CleaningParams()
        self._gate_log = gate_log
        self._cleaner = None

    # taxonomy -----------------------------------------------------------------
    def catalog(self) -> DataFrame:
        return scan_catalog(self.t.genome_catalog)

    def gate_log(self) -> DataFrame:
        return self._gate_log if self._gate_log is not None else self.t.gate_history

    def gated(self) -> DataFrame:
        return gate_new(limit_catalog(self.catalog(), self.page_size, self.max_pages), self.gate_log(), "tax_id")

    def routed(self) -> DataFrame:
        return validate_taxa(self.gated(), self.t.ena_lineage, self.t.name_lookups)

    def validated(self) -> DataFrame:
        return self.routed().filter(F.col("status") == "validated")

    # occurrences ----------------------------------------------------------------
    def raw(self, validated: DataFrame | None = None) -> DataFrame:
        v = self.validated() if validated is None else validated
        return with_species_key(select_occurrences(v, self.t.occurrence_records, self.limit))

    def cleaner(self) -> Cleaner:
        if self._cleaner is None:
            p = self.cleaning
            self._cleaner = Cleaner(self.t.land_polygons, self.t.admin_centroids, p.min_uncertainty,
                                    p.max_uncertainty, p.max_centroid_dist)
        return self._cleaner

    def cleaned(self, raw: DataFrame | None = None) -> DataFrame:
        return self.cleaner().clean(self.raw() if raw is None else raw)


class SpatialStages(Stages):
    """Adds the spatial annotation stages on top of the cleaned rows."""

    CARRY = ("species", "tax_id", "occurrenceID", "gbifID")

    def buffers(self, cleaned: DataFrame | None = None) -> DataFrame:
        return uncertainty_buffers(self.cleaned() if cleaned is None else cleaned)

    def climate(self, buffers: DataFrame, key: tuple[str, ...] = KEY) -> DataFrame:
        return annotate_climate(buffers, self.t.climate_cells, key)

    def regions(self, buffers: DataFrame, key: tuple[str, ...] = KEY) -> DataFrame:
        return annotate_regions(buffers, self.t.ecoregions, key)

    def annotated(self, cleaned: DataFrame | None = None, key: tuple[str, ...] = KEY) -> DataFrame:
        """Climate and region annotations of the cleaned rows, one for each ``key``.

        The cleaned rows and their buffers feed several branches (climate, centre test, edge
        test, attributes), so both are written once to the shared folder instead of being recomputed per branch.
        """
        rows = materialize(self.cleaned() if cleaned is None else cleaned, "cleaned_rows")
        b = materialize(self.buffers(rows), "buffer_rows")
        return merge_annotations(self.climate(b, key), self.regions(b, key), rows, key)
