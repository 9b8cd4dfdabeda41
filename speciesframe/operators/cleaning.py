"""Occurrence cleaning: coordinate and uncertainty filters, land and centroid tests, one record per location.

The land test and the centroid test are equi-joins on a grid key against a small index
built from the layer (see :mod:`speciesframe.sources.layers`), followed by an exact test
written with higher-order functions. Every input row keeps its multiplicity: the index has
one row per key, so the left join never duplicates a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from ..functions.geometry import haversine_m
from ..functions.names import species_key
from ..functions.rounding import half_even
from ..sources.layers import CELL_DEG, cell_cover, cell_of, centroid_cells, inside_polygons_sql, maybe_broadcast, point_cell

LAT, LON, UNC = "decimalLatitude", "decimalLongitude", "coordinateUncertaintyInMeters"

STEPS = ("coordinates", "uncertainty", "land", "centroids")


def coordinates_ok(lat: str = LAT, lon: str = LON):
    la, lo = F.col(lat), F.col(lon)
    return (
        la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
        & ~((la == 0) & (lo == 0))
        & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
    )


def uncertainty_ok(min_uncertainty: float = 1000, max_uncertainty: float = 5000, col: str = UNC):
    u = F.col(col)
    return u.isNotNull() & ~F.isnan(u) & u.between(float(min_uncertainty), float(max_uncertainty))


def drop_bad_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows with both coordinates present, numeric, not (0, 0) and within [-90, 90] x [-180, 180]."""
    return df.filter(coordinates_ok())


def filter_uncertainty(df: DataFrame, min_uncertainty: float = 1000, max_uncertainty: float = 5000) -> DataFrame:
    """Keep rows whose uncertainty lies in [min, max] metres; null and NaN are dropped."""
    return df.filter(uncertainty_ok(min_uncertainty, max_uncertainty))


class LandIndex:
    """Cell cover of a land layer, ready to flag points strictly inside land and outside lakes."""

    def __init__(self, land: DataFrame, cell_deg: float = CELL_DEG):
        self.cell_deg = cell_deg
        self.index = maybe_broadcast(materialize(cell_cover(land, cell_deg), "land_cells").toDF("_row", "_col", "_polys"))

    def flag(self, df: DataFrame, out: str = "_on_land") -> DataFrame:
        row, col = cell_of(F.col(LAT), F.col(LON), self.cell_deg)
        j = df.withColumns({"_prow": row, "_pcol": col}).join(
            self.index, (F.col("_prow") == F.col("_row")) & (F.col("_pcol") == F.col("_col")), "left"
        )
        hits = F.expr(inside_polygons_sql("_polys", LON, LAT, self.cell_deg))
        return j.withColumn(out, F.coalesce(F.size(hits) > 0, F.lit(False))).drop("_prow", "_pcol", "_row", "_col", "_polys")


class CentroidIndex:
    """Grid index of administrative centroids, ready to flag points within ``max_dist_m`` of one."""

    def __init__(self, centroids: DataFrame, max_dist_m: float = 5000, cell_deg: float = 0.5):
        self.max_dist_m = float(max_dist_m)
        self.cell_deg = cell_deg
        idx = centroid_cells(centroids, self.max_dist_m, cell_deg)
        self.index = maybe_broadcast(idx.withColumnRenamed("cell_lat", "_clat").withColumnRenamed("cell_lon", "_clon"))

    def flag(self, df: DataFrame, out: str = "_near_centroid") -> DataFrame:
        cl, cn = point_cell(F.col(LAT), F.col(LON), self.cell_deg)
        j = df.withColumn("_plat", cl).withColumn("_plon", cn).join(
            self.index, (F.col("_plat") == F.col("_clat")) & (F.col("_plon") == F.col("_clon")), "left"
        )
        near = F.exists(
            F.coalesce(F.col("centroids"), F.array()),
            lambda c: haversine_m(F.col(LAT), F.col(LON), c["clat"], c["clon"]) <= F.lit(self.max_dist_m),
        )
        return j.withColumn(out, near).drop("_plat", "_plon", "_clat", "_clon", "centroids")


def keep_on_land(df: DataFrame, land: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Keep points strictly inside some land polygon and outside its holes; boundaries count as outside."""
    return LandIndex(land, cell_deg).flag(df).filter("_on_land").drop("_on_land")


def drop_near_centroids(df: DataFrame, centroids: DataFrame, max_dist_m: float = 5000, cell_deg: float = 0.5) -> DataFrame:
    """Drop points at haversine distance <= ``max_dist_m`` from any centroid (across 180° too)."""
    return CentroidIndex(centroids, max_dist_m, cell_deg).flag(df).filter(~F.col("_near_centroid")).drop("_near_centroid")


def gbif_number(col: str = "gbifID"):
    return F.col(col).cast("string").try_cast("decimal(38,0)")


def dedupe_locations(df: DataFrame, key: str = "species_key") -> DataFrame:
    """One row per (key, latitude, longitude): the lowest uncertainty, ties by the smallest gbifID as a number.

    ``min_by`` aggregates partially on the map side, so repeated coordinates collapse before
    the shuffle.
    """
    cols = df.columns
    order = F.struct(F.col(UNC).alias("u"), gbif_number().alias("g"))
    best = df.groupBy(key, LAT, LON).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols])


class Cleaner:
    """The cleaning rules with their parameters and layer indexes, built once per job."""

    def __init__(self, land: DataFrame, centroids: DataFrame, min_uncertainty: float = 1000,
                 max_uncertainty: float = 5000, max_centroid_dist: float = 5000, cell_deg: float = CELL_DEG):
        self.min_uncertainty = min_uncertainty
        self.max_uncertainty = max_uncertainty
        self.land = LandIndex(land, cell_deg)
        self.centroids = CentroidIndex(centroids, max_centroid_dist, cell_deg)

    def clean(self, raw: DataFrame) -> DataFrame:
        """Filters in order, then one row per (species_key, latitude, longitude)."""
        if "species_key" not in raw.columns:
            raw = raw.withColumn("species_key", species_key(F.col("species")))
        kept = filter_uncertainty(drop_bad_coordinates(raw), self.min_uncertainty, self.max_uncertainty)
        kept = self.land.flag(kept).filter("_on_land").drop("_on_land")
        kept = self.centroids.flag(kept).filter(~F.col("_near_centroid")).drop("_near_centroid")
        return dedupe_locations(kept)

    def first_failed_step(self, raw: DataFrame) -> DataFrame:
        """Every raw row with ``_step``: the first rule it fails, or null when it passes all four."""
        if "species_key" not in raw.columns:
            raw = raw.withColumn("species_key", species_key(F.col("species")))
        f = raw.withColumn("_c_ok", coordinates_ok()).withColumn(
            "_u_ok", uncertainty_ok(self.min_uncertainty, self.max_uncertainty)
        )
        f = self.land.flag(f)
        f = self.centroids.flag(f)
        step = (
            F.when(~F.col("_c_ok"), F.lit("coordinates"))
            .when(~F.col("_u_ok"), F.lit("uncertainty"))
            .when(~F.col("_on_land"), F.lit("land"))
            .when(F.col("_near_centroid"), F.lit("centroids"))
        )
        return f.withColumn("_step", step).drop("_c_ok", "_u_ok", "_on_land", "_near_centroid")

    def rejects(self, raw: DataFrame) -> DataFrame:
        """Raw rows the cleaning drops, with the first step that dropped each ('dedupe' for location losers)."""
        flagged = self.first_failed_step(raw)
        failed = flagged.filter(F.col("_step").isNotNull())
        cols = [F.col("gbifID").cast("string").alias("gbifID"), F.col("species_key"), F.col("_step").alias("step")]
        return failed.select(*cols).unionByName(self._location_losers(flagged.filter(F.col("_step").isNull())))

    @staticmethod
    def _location_losers(passed: DataFrame) -> DataFrame:
        """Rows that pass every rule but lose their location to a more precise (or smaller-id) record.

        The winning order key per location is a partially aggregated ``min``, joined back to the
        rows, so a location holding many records is never ranked inside one task. Rows equal to
        the winner in uncertainty and id are copies of it: all but one of them lose.
        """
        loc = ["species_key", LAT, LON]
        p = passed.select(*loc, F.col("gbifID").cast("string").alias("gbifID"),
                          F.struct(F.col(UNC).alias("u"), gbif_number().alias("g")).alias("_o"))
        best = p.groupBy(*loc).agg(F.min("_o").alias("_w"))
        j = p.join(best, loc)
        tie = F.col("_o.u").eqNullSafe(F.col("_w.u")) & F.col("_o.g").eqNullSafe(F.col("_w.g"))
        beaten = j.filter(~tie).select("gbifID", "species_key", F.lit("dedupe").alias("step"))
        copies = j.filter(tie).groupBy(*loc).agg(F.count(F.lit(1)).alias("_n"), F.min("gbifID").alias("gbifID"))
        extra = copies.filter(F.col("_n") > 1).select(
            "gbifID", "species_key", F.lit("dedupe").alias("step"),
            F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy"),
        ).drop("_copy")
        return beaten.unionByName(extra)

    def stage_counts(self, raw: DataFrame, cleaned: DataFrame) -> DataFrame:
        """Rows entering and leaving each step: raw, coordinates, uncertainty, land, centroids, dedupe."""
        flagged = self.first_failed_step(raw).select(F.col("_step"), F.lit(False).alias("_cleaned"))
        both = flagged.unionByName(cleaned.select(F.lit(None).cast("string").alias("_step"), F.lit(True).alias("_cleaned")))
        t = both.agg(
            F.count_if(~F.col("_cleaned")).alias("raw"),
            *[F.count_if(F.col("_step") == s).alias(s) for s in STEPS],
            F.count_if(F.col("_cleaned")).alias("dedupe_out"),
        )
        rows = []
        rows.append(F.struct(F.lit("raw").alias("step"), F.col("raw").alias("in_rows"), F.col("raw").alias("out_rows")))
        running = F.col("raw")
        for s in STEPS:
            out = running - F.col(s)
            rows.append(F.struct(F.lit(s).alias("step"), running.alias("in_rows"), out.alias("out_rows")))
            running = out
        rows.append(F.struct(F.lit("dedupe").alias("step"), running.alias("in_rows"), F.col("dedupe_out").alias("out_rows")))
        return t.select(F.inline(F.array(*rows))).select(
            "step", F.col("in_rows").cast("bigint"), F.col("out_rows").cast("bigint"),
            (F.col("in_rows") - F.col("out_rows")).cast("bigint").alias("skipped"),
        )


def dataset_citations(cleaned: DataFrame) -> DataFrame:
    """Per source dataset: distinct records and species, its licences, and records without one."""
    return cleaned.groupBy("datasetKey").agg(
        F.countDistinct("gbifID").alias("records"), F.countDistinct("species_key").alias("species"),
        F.array_sort(F.collect_set("license")).alias("licenses"),
        F.countDistinct(F.when(F.col("license").isNull(), F.col("gbifID"))).alias("without_license"),
    )


def retention_report(raw: DataFrame, cleaned: DataFrame, key: str = "species_key") -> DataFrame:
    """Per species key: raw rows, cleaned rows and the percentage kept (half-even, 2 places)."""
    r = raw.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("total_records"))
    c = cleaned.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("retained_records"))
    j = r.join(c, "_k", "full")
    total = F.coalesce(F.col("total_records"), F.lit(0)).cast("bigint")
    kept = F.coalesce(F.col("retained_records"), F.lit(0)).cast("bigint")
    pct = F.when(total == 0, F.lit(0.0)).otherwise(half_even(F.lit(100.0) * kept / total, 2))
    return j.select(
        F.translate(F.col("_k"), "_", " ").alias("species"), total.alias("total_records"),
        kept.alias("retained_records"), pct.alias("percent_retained"),
    )
