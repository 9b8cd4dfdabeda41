"""Spatial annotation: uncertainty buffers, climate zonal means and region intersection.

Both annotations are equi-joins on grid keys: raster cells are keyed by (grid, row, col) and come from
the runs of cells under each buffer; regions are keyed by 2-D grid cell and then tested exactly. Neither
layer is broadcast when it grows (the raster never is).
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from ..functions.geometry import geodesic_rings
from ..functions.rounding import half_even
from ..sources.layers import CELL_DEG, cell_cover, cell_of, inside_polygons_sql, maybe_broadcast

LAT, LON, UNC = "decimalLatitude", "decimalLongitude", "coordinateUncertaintyInMeters"
KEY = ("accession", LAT, LON)

# Rows and columns of raster cells in one tile.
TILE = 64

# Display units of the climate variables: Kelvin tenths to Celsius, precipitation tenths.
CELSIUS_TENTHS = ("bio1", "bio5", "bio6", "bio8", "bio9", "bio10", "bio11")
PRECIP_TENTHS = ("bio12", "bio13", "bio14", "bio16", "bio17", "bio18", "bio19")


def uncertainty_buffers(rows: DataFrame, min_radius_m: float = 100.0, sides: int = 64) -> DataFrame:
    """Add ``radius_m`` = max(uncertainty, min_radius_m) and its geodesic ``ring``; rows missing an input are dropped."""
    ok = (
        F.col(LAT).isNotNull() & F.col(LON).isNotNull() & F.col(UNC).isNotNull()
        & ~F.isnan(LAT) & ~F.isnan(LON) & ~F.isnan(UNC)
    )
    b = rows.filter(ok).withColumn("radius_m", F.greatest(F.col(UNC).cast("double"), F.lit(float(min_radius_m))))

    @F.arrow_udf("array<struct<x:double,y:double>>")
    def rings(lat: pa.Array, lon: pa.Array, radius: pa.Array) -> pa.Array:
        x, y = geodesic_rings(*(v.to_numpy(zero_copy_only=False) for v in (lat, lon, radius)), sides)
        points = pa.StructArray.from_arrays([pa.array(x.ravel()), pa.array(y.ravel())], ["x", "y"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * (sides + 1), pa.int32()), points)

    return b.withColumn("ring", rings(F.col(LAT).cast("double"), F.col(LON).cast("double"), "radius_m"))


def variable_units(variable: str, mean: F.Column) -> F.Column:
    """Zonal mean in display units."""
    if variable in CELSIUS_TENTHS:
        return half_even(mean * 0.1 - 273.15, 2)
    if variable in PRECIP_TENTHS:
        return half_even(mean * 0.1, 0)
    return half_even(mean, 2)


def _variable_order(v: str):
    m = re.match(r"^bio(\d+)$", v or "")
    return (0, int(m.group(1)), "") if m else (1, 0, v or "")


def raster_grids(cells: DataFrame, required_crs: str = "EPSG:4326") -> list[dict]:
    """Distinct grid metadata per raster file (one row per file, a handful per layer set)."""
    meta = cells.select("file_name", "crs", "x0", "y0", "dx", "dy", "nodata").distinct().collect()
    bad = [m["file_name"] for m in meta if m["crs"] != required_crs]
    if bad:
        raise ValueError(f"raster files not in {required_crs}: {sorted(bad)}")
    return [m.asDict() for m in meta]


def ring_edges(rings: pa.ListArray) -> tuple[np.ndarray, ...]:
    """The edges of all rings: the index of each one's ring, then its ends ``x1, y1, x2, y2``."""
    points = rings.flatten()
    x, y = (points.field(c).to_numpy(zero_copy_only=False) for c in ("x", "y"))
    ring = np.repeat(np.arange(len(rings)), rings.value_lengths().fill_null(0).to_numpy())
    start = np.flatnonzero(ring[1:] == ring[:-1])
    return ring[start], x[start], y[start], x[start + 1], y[start + 1]


def ring_runs(rings: pa.ListArray, x0: float, y0: float, dx: float, dy: float) -> tuple[np.ndarray, ...]:
    """``ring, row, first, last``: the runs of a grid's cells whose centre lies strictly inside each ring.

    A ring is filled line by line: on the latitude of a row's centres it is crossed in pairs, and the cells
    between two crossings are one run.
    """
    ring, x1, y1, x2, y2 = ring_edges(rings)
    # Every row that an edge may cross, and one more on either side.
    top = np.ceil((y0 - np.maximum(y1, y2)) / dy - 0.5).astype(np.int64) - 1
    count = np.floor((y0 - np.minimum(y1, y2)) / dy - 0.5).astype(np.int64) + 2 - top
    edge = np.repeat(np.arange(len(ring)), count)
    row = np.arange(len(edge)) - np.repeat(np.cumsum(count) - count, count) + top[edge]
    y = y0 - (row + 0.5) * dy
    crossed = (y1[edge] > y) != (y2[edge] > y)
    edge, row, y = edge[crossed], row[crossed], y[crossed]
    x = x1[edge] + (x2[edge] - x1[edge]) * (y - y1[edge]) / (y2[edge] - y1[edge])
    order = np.lexsort((x, row, ring[edge]))
    ring, row, x = ring[edge][order], row[order], x[order]
    first = np.floor((x[::2] - x0) / dx - 0.5).astype(np.int32) + 1
    last = np.ceil((x[1::2] - x0) / dx - 0.5).astype(np.int32) - 1
    some = first <= last
    return ring[::2][some], row[::2][some].astype(np.int32), first[some], last[some]


def covered_runs(buffers: DataFrame, grids: list[tuple[float, float, float, float]], key: tuple[str, ...] = KEY) -> DataFrame:
    """``key, grid, row, first, last``: the cells of each grid whose centre lies strictly inside a buffer's ring."""

    @F.arrow_udf("array<struct<grid:int,row:int,first:int,last:int>>")
    def runs(rings: pa.Array) -> pa.Array:
        parts = [ring_runs(rings, *grid) for grid in grids]
        grid = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p[0]) for p in parts])
        ring, *columns = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(ring, kind="stable")
        values = pa.StructArray.from_arrays([pa.array(c[order]) for c in (grid, *columns)], ["grid", "row", "first", "last"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(ring[order], np.arange(len(rings) + 1)), pa.int32()), values)

    return buffers.select(*key, runs("ring").alias("_runs")).select(*key, F.inline("_runs"))


def edges_touch(rings: pa.ListArray, x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray) -> np.ndarray:
    """Whether each edge meets its ring: they share a point, or the edge's first end lies inside."""
    ring, rx1, ry1, rx2, ry2 = ring_edges(rings)
    x1, y1, x2, y2 = (v[ring] for v in (x1, y1, x2, y2))

    def side(ax, ay, bx, by, px, py):
        return (bx - ax) * (py - ay) - (by - ay) * (px - ax)

    def on(cross, ax, ay, bx, by, px, py):
        return ((cross == 0) & (np.minimum(ax, bx) <= px) & (px <= np.maximum(ax, bx))
                & (np.minimum(ay, by) <= py) & (py <= np.maximum(ay, by)))

    r, e = (rx1, ry1, rx2, ry2), (x1, y1, x2, y2)
    from_r, to_r = side(*r, x1, y1), side(*r, x2, y2)
    from_e, to_e = side(*e, rx1, ry1), side(*e, rx2, ry2)
    meet = (np.sign(from_r) * np.sign(to_r) < 0) & (np.sign(from_e) * np.sign(to_e) < 0)
    meet |= on(from_r, *r, x1, y1) | on(to_r, *r, x2, y2) | on(from_e, *e, rx1, ry1) | on(to_e, *e, rx2, ry2)
    # The ray to the east of a point inside crosses the ring an odd number of times.
    crossed = ((ry1 > y1) != (ry2 > y1)) & np.where(ry2 > ry1, from_r > 0, from_r < 0)
    return (np.bincount(ring, meet, len(rings)) > 0) | (np.bincount(ring, crossed, len(rings)) % 2 == 1)


def climate_means(buffers: DataFrame, cells: DataFrame, key: tuple[str, ...] = KEY, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per buffer and variable, the mean of the stored values of cells whose centre is strictly inside the ring.

    The runs of covered cells say which tiles of the raster lie under some buffer; only the cells of those
    tiles are shuffled to the join. Buffers with no valid cell keep null values.
    """
    meta = raster_grids(cells)
    variables = sorted({m["file_name"].split("_")[1] for m in meta}, key=_variable_order)
    grids = sorted({(m["x0"], m["y0"], m["dx"], m["dy"]) for m in meta})
    grid_of_file = buffers.sparkSession.createDataFrame(
        [(m["file_name"], grids.index((m["x0"], m["y0"], m["dx"], m["dy"]))) for m in meta], "file_name string, grid int"
    )
    runs = materialize(covered_runs(buffers, grids, key), "covered_runs")
    columns = F.explode(F.expr(f"sequence(first div {TILE}, last div {TILE})")).alias("tile_col")
    tiles = runs.select("grid", F.expr(f"row div {TILE}").alias("tile_row"), columns).distinct()
    under = (
        cells.filter(~((F.col("value") == F.col("nodata")) | F.isnan("value"))).join(F.broadcast(grid_of_file), "file_name")
        .select("grid", "row", "col", F.split("file_name", "_")[1].alias("variable"), "value",
                F.expr(f"row div {TILE}").alias("tile_row"), F.expr(f"col div {TILE}").alias("tile_col"))
        .join(maybe_broadcast(tiles), ["grid", "tile_row", "tile_col"], "left_semi")
    )
    covered = runs.select(*key, "grid", "row", F.explode(F.sequence("first", "last")).alias("col"))
    means = covered.join(under, ["grid", "row", "col"]).groupBy(*key).pivot("variable", variables).agg(F.avg("value"))
    out = buffers.select(*key, *carry).join(means, list(key), "left")
    return out.select(*key, *carry, *variables)


def annotate_climate(buffers: DataFrame, cells: DataFrame, key: tuple[str, ...] = KEY, carry: tuple[str, ...] = ()) -> DataFrame:
    """The means of :func:`climate_means` in display units."""
    means = climate_means(buffers, cells, key, carry)
    variables = means.columns[len(key) + len(carry) :]
    return means.select(*key, *carry, *[variable_units(v, F.col(v)).alias(v) for v in variables])


def climate_outliers(means: DataFrame, variables: list[str], fence: float = 1.5) -> DataFrame:
    """Records of ``means`` whose value lies more than ``fence`` quartile ranges outside their species' quartiles.

    One row per record and variable; ``deviation`` is the distance from the nearer quartile in quartile ranges.
    """
    long = means.select("species_key", "gbifID", LAT, LON, F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("m"), variable_units(v, F.col(v)).alias("value")) for v in variables
    ]))).filter("m is not null")
    quartiles = long.groupBy("species_key", "variable").agg(F.percentile("m", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    q1, q3, m = F.col("q")[0], F.col("q")[1], F.col("m")
    spread = q3 - q1
    above, below = m > q3 + fence * spread + 1e-6, m < q1 - fence * spread - 1e-6
    deviation = F.when(spread >= 1e-6, F.when(above, m - q3).otherwise(m - q1) / spread)
    return long.join(quartiles, ["species_key", "variable"]).filter(above | below).select(
        F.translate("species_key", "_", " ").alias("species"), F.col("gbifID").cast("string").alias("gbifID"), LAT, LON, "variable", "value",
        deviation.alias("deviation"),
    )


def annotate_regions(buffers: DataFrame, regions: DataFrame, key: tuple[str, ...] = KEY, cell_deg: float = CELL_DEG,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Sorted distinct REALM, BIOME_NAME and ECO_NAME of the region polygons each ring touches.

    A polygon meets a ring when the ring's centre is inside it, when an edge of the polygon
    touches an edge of the ring, or when a polygon vertex lies inside the ring (polygon
    within the ring). One cell cover of the regions serves all three tests. Buffers meeting no polygon give no row.
    """
    attrs = regions.select("polygon_id", F.col("REALM").alias("_realm"), F.col("BIOME_NAME").alias("_biome"),
                           F.col("ECO_NAME").alias("_eco"))
    cover = maybe_broadcast(materialize(cell_cover(regions, cell_deg), "region_cells").toDF("_row", "_col", "_polys"))
    row, col = cell_of(F.col(LAT), F.col(LON), cell_deg)
    centre = buffers.select(*key, row.alias("_row"), col.alias("_col")).join(cover, ["_row", "_col"]).select(
        *key, F.explode(F.expr(inside_polygons_sql("_polys", LON, LAT, cell_deg))).alias("polygon_id")
    )
    # ring edges against polygon edges in the cells of the ring's bounding box
    boxes = buffers.select(*key, "ring", F.array_min("ring.x").alias("_minx"), F.array_max("ring.x").alias("_maxx"),
                           F.array_min("ring.y").alias("_miny"), F.array_max("ring.y").alias("_maxy"))
    low, high = cell_of(F.col("_miny"), F.col("_minx"), cell_deg), cell_of(F.col("_maxy"), F.col("_maxx"), cell_deg)
    cells = boxes.select("*", F.explode(F.sequence(low[0], high[0])).alias("_row")).select("*", F.explode(F.sequence(low[1], high[1])).alias("_col"))
    edges = cover.select("_row", "_col", F.inline("_polys")).select("_row", "_col", "polygon_id", F.inline("rings"))
    edges = maybe_broadcast(edges.select("_row", "_col", "polygon_id", F.inline("edges")))

    @F.arrow_udf("boolean")
    def touch(ring: pa.Array, x1: pa.Array, y1: pa.Array, x2: pa.Array, y2: pa.Array) -> pa.Array:
        return pa.array(edges_touch(ring, *(v.to_numpy(zero_copy_only=False) for v in (x1, y1, x2, y2))))

    # An edge can meet the ring, or have its first vertex inside it, only if its bounding box
    # overlaps the ring's; that cheap test is part of the join.
    near = ((F.greatest("x1", "x2") >= F.col("_minx")) & (F.least("x1", "x2") <= F.col("_maxx"))
            & (F.greatest("y1", "y2") >= F.col("_miny")) & (F.least("y1", "y2") <= F.col("_maxy")))
    hits = cells.join(edges, ["_row", "_col"]).filter(near).filter(touch("ring", "x1", "y1", "x2", "y2")).select(*key, "polygon_id")
    met = centre.unionByName(hits).distinct().join(maybe_broadcast(attrs), "polygon_id")
    out = met.groupBy(*key).agg(
        F.array_sort(F.collect_set("_realm")).alias("realm"),
        F.array_sort(F.collect_set("_biome")).alias("biome"),
        F.array_sort(F.collect_set("_eco")).alias("ecoregion"),
    )
    if carry:
        out = out.join(buffers.select(*key, *carry), list(key))
    return out.select(*key, *carry, "realm", "biome", "ecoregion")


def merge_annotations(climate: DataFrame, regions: DataFrame, rows: DataFrame, key: tuple[str, ...] = KEY) -> DataFrame:
    """Full outer join of climate and region annotations on the key, with species, tax_id and occurrenceID of the row."""
    variables = [c for c in climate.columns if c not in key]
    j = climate.join(regions, list(key), "full")
    attrs = rows.select(*key, "species", "tax_id", "occurrenceID")
    return j.join(attrs, list(key), "left").select(
        "accession", "species", "tax_id", "occurrenceID", LAT, LON, *variables, "realm", "biome", "ecoregion"
    )
