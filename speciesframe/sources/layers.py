"""Polygon, point and raster layers, and the join indexes built from them.

A layer is small next to the occurrence data and fixed in size (it does not grow with the
number of records), so each index below is built once per job and broadcast when its
measured size allows; otherwise the same equi-join runs as a shuffle join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import EARTH_RADIUS_M, left_of_sql, ring_edges_sql, touches_any_sql

# Side of the grid cells that polygons are indexed by.
CELL_DEG = 0.5

# Largest index broadcast to every task, in rows and in estimated bytes; larger ones are shuffle-joined.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def maybe_broadcast(index: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``index`` only if its measured size allows, otherwise leave it to a shuffle join.

    One aggregate over the (layer-derived) index gives its row count and the length of each
    row written as JSON, which is close to the row's in-memory size; an index row can hold a
    long list of edges, so the row count alone would not bound it.
    """
    size = index.select(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(F.to_json(F.struct(*index.columns)))).alias("b")
    ).first()
    fits = size["n"] <= max_rows and (size["b"] or 0) <= max_bytes
    return F.broadcast(index) if fits else index


def polygon_edges(layer: DataFrame, attrs: tuple[str, ...] = ()) -> DataFrame:
    """One row per polygon edge: polygon_id, ring_idx (0 = outer), x1, y1, x2, y2 plus ``attrs``."""
    rings = layer.select("polygon_id", *attrs, F.posexplode("rings").alias("ring_idx", "ring"))
    return rings.select(
        "polygon_id", *attrs, "ring_idx", F.inline(F.expr(ring_edges_sql("ring")))
    )


def cell_cover(layer: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Point-in-polygon index: ``cell_row, cell_col, polys`` for every grid cell that a polygon meets.

    Per polygon and ring a cell holds ``corner``, whether its lower left corner is inside the ring, and the
    ``edges`` that pass the cell: none for a cell in the interior. So a point tests the edges of its own cell
    only (:func:`inside_polygons_sql`), however long the coastline is. A ``cell_deg`` that is a power of two
    keeps cell borders exact.
    """
    size = F.lit(float(cell_deg))
    e = polygon_edges(layer)
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    e = e.select("*", F.explode(F.sequence(F.floor(low / size), F.floor(high / size))).alias("cell_row"))
    line = F.col("cell_row") * size

    def x_at(y: Column) -> Column:
        return F.col("x1") + (F.col("x2") - F.col("x1")) * F.try_divide(y - F.col("y1"), F.col("y2") - F.col("y1"))

    # The stretch of an edge within a row of cells, a little wider than it is.
    ends = [F.coalesce(x_at(F.greatest(low, line)), "x1"), F.coalesce(x_at(F.least(high, line + size)), "x2")]
    columns = F.sequence(F.floor((F.least(*ends) - 1e-9) / size), F.floor((F.greatest(*ends) + 1e-9) / size))
    border = e.select("polygon_id", "ring_idx", "cell_row", F.explode(columns).alias("cell_col"),
                      F.struct("x1", "y1", "x2", "y2").alias("edge"), F.lit(False).alias("corner"))

    # Where the ring crosses the lower line of a row: the last corner to the west of each crossing. A corner is
    # inside the ring between an odd crossing and the next one.
    guess = F.floor(x_at(line) / size)
    corners = F.filter(F.array(guess - 1, guess, guess + 1), lambda c: _is_west(c * size, line))
    crossings = e.filter((F.col("y1") > line) != (F.col("y2") > line)).select(
        "polygon_id", "ring_idx", "cell_row", F.coalesce(F.array_max(corners), guess - 2).alias("last")
    )
    runs = crossings.groupBy("polygon_id", "ring_idx", "cell_row").agg(F.array_sort(F.collect_list("last")).alias("ends"))
    pairs = F.expr("filter(transform(sequence(0, cast(size(ends) / 2 as int) - 1), i -> struct(ends[2 * i] + 1 as low, ends[2 * i + 1] as high)), r -> r.low <= r.high)")
    inner = runs.select("polygon_id", "ring_idx", "cell_row", F.explode(pairs).alias("run")).select(
        "polygon_id", "ring_idx", "cell_row", F.explode(F.sequence("run.low", "run.high")).alias("cell_col"),
        F.lit(None).cast(border.schema["edge"].dataType).alias("edge"), F.lit(True).alias("corner"),
    )
    rings = border.unionByName(inner).groupBy("cell_row", "cell_col", "polygon_id", "ring_idx").agg(
        F.bool_or("corner").alias("corner"), F.collect_list("edge").alias("edges")
    )
    polys = rings.groupBy("cell_row", "cell_col", "polygon_id").agg(F.collect_list(F.struct("ring_idx", "corner", "edges")).alias("rings"))
    return polys.groupBy("cell_row", "cell_col").agg(F.collect_list(F.struct("polygon_id", "rings")).alias("polys"))


def _is_west(px: Column, py: Column) -> Column:
    """Whether the point lies west of the edge ``x1, y1, x2, y2`` that crosses its latitude."""
    cross = (F.col("x2") - F.col("x1")) * (py - F.col("y1")) - (F.col("y2") - F.col("y1")) * (px - F.col("x1"))
    level = F.when(F.col("x2") != F.col("x1"), F.col("x2") > F.col("x1")).otherwise(F.col("y2") < F.col("y1"))
    return F.when(cross != 0, cross > 0).otherwise(level) == (F.col("y2") > F.col("y1"))


def cell_of(lat: Column, lon: Column, cell_deg: float = CELL_DEG) -> tuple[Column, Column]:
    """The row and column of a point's cell."""
    return F.floor(lat / cell_deg), F.floor(lon / cell_deg)


def inside_polygons_sql(polys: str, px: str, py: str, cell_deg: float = CELL_DEG) -> str:
    """SQL: array of polygon_id of ``polys`` (of the point's cell in :func:`cell_cover`) that strictly contain the point.

    From the cell's corner a path leads north to the point's latitude and east to the point; each edge on
    it changes sides. Points on an edge are outside.
    """
    x0, y0 = (f"(floor({v} / {cell_deg!r}D) * {cell_deg!r}D)" for v in (px, py))
    north = f"((e.x1 > {x0}) != (e.x2 > {x0}) AND {left_of_sql('e', x0, y0)} != {left_of_sql('e', x0, py)})"
    east = f"((e.y1 > {py}) != (e.y2 > {py}) AND {left_of_sql('e', x0, py)} != {left_of_sql('e', px, py)})"
    inside = f"aggregate(r.edges, r.corner, (acc, e) -> acc != ({north} != {east}))"
    outer = f"exists(p.rings, r -> r.ring_idx = 0 AND {inside})"
    holes = f"exists(p.rings, r -> r.ring_idx > 0 AND {inside})"
    touch = f"exists(p.rings, r -> {touches_any_sql('r.edges', px, py, 't')})"
    return f"transform(filter(coalesce({polys}, array()), p -> {outer} AND NOT {holes} AND NOT {touch}), p -> p.polygon_id)"


def centroid_cells(centroids: DataFrame, max_dist_m: float, cell_deg: float = 0.5) -> DataFrame:
    """Distance index: one row per grid cell with the centroids whose ``max_dist_m`` circle reaches it.

    Cell = (floor(lat / cell_deg), floor((lon + 180) / cell_deg) mod columns). A centroid is
    copied to every cell its circle can touch: latitude reach d/R, longitude reach
    asin(sin(d/R) / cos(lat)) at the most poleward latitude of the circle, wrapped at 180°;
    a circle over a pole takes the whole band.
    """
    ncols = int(round(360.0 / cell_deg))
    ang = max_dist_m / EARTH_RADIUS_M
    dlat = math.degrees(ang) * 1.000001 + 1e-9
    c = centroids.select(F.col("lat").cast("double").alias("clat"), F.col("lon").cast("double").alias("clon")).filter(
        F.col("clat").isNotNull() & F.col("clon").isNotNull() & ~F.isnan("clat") & ~F.isnan("clon")
    ).distinct()
    far_lat = F.least(F.abs(F.col("clat")) + dlat, F.lit(90.0))
    polar = far_lat >= 90.0
    dlon = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(ang)) / F.cos(F.radians(far_lat))))) * 1.000001 + 1e-9
    lat_cells = F.sequence(F.floor((F.col("clat") - dlat) / cell_deg), F.floor((F.col("clat") + dlat) / cell_deg))
    first_col = F.floor((F.col("clon") - dlon + 180.0) / cell_deg)
    last_col = F.floor((F.col("clon") + dlon + 180.0) / cell_deg)
    span = F.when(polar | (last_col - first_col + 1 >= ncols), F.lit(ncols)).otherwise(last_col - first_col + 1)
    start = F.when(polar | (last_col - first_col + 1 >= ncols), F.lit(0)).otherwise(first_col)
    cells = c.select(
        "clat", "clon", F.explode(lat_cells).alias("cell_lat"),
        span.cast("bigint").alias("_span"), start.cast("bigint").alias("_start"),
    ).select("clat", "clon", "cell_lat", "_start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_span") - 1)).alias("_k"))
    cells = cells.select("clat", "clon", "cell_lat", F.pmod(F.col("_start") + F.col("_k"), F.lit(ncols)).alias("cell_lon"))
    return cells.groupBy("cell_lat", "cell_lon").agg(F.collect_list(F.struct("clat", "clon")).alias("centroids"))


def point_cell(lat, lon, cell_deg: float = 0.5):
    ncols = int(round(360.0 / cell_deg))
    return (
        F.floor(lat / cell_deg).alias("cell_lat"),
        F.pmod(F.floor((lon + 180.0) / cell_deg), F.lit(ncols)).alias("cell_lon"),
    )


def climate_layer_cells(cells: DataFrame, required_crs: str = "EPSG:4326") -> DataFrame:
    """Raster cells with their variable and centre; nodata and NaN become null. Another CRS fails the job."""
    variable = F.split(F.col("file_name"), "_").getItem(1)
    value = F.when((F.col("value") == F.col("nodata")) | F.isnan("value"), F.lit(None)).otherwise(F.col("value"))
    crs_ok = F.when(F.col("crs") == required_crs, F.col("row")).otherwise(
        F.raise_error(F.concat(F.lit("raster is not in " + required_crs + ": "), F.col("file_name"), F.lit(" has "), F.coalesce(F.col("crs"), F.lit("null"))))
    )
    return cells.select(
        variable.alias("variable"),
        crs_ok.cast("int").alias("row"),
        F.col("col").cast("int").alias("col"),
        (F.col("x0") + (F.col("col") + 0.5) * F.col("dx")).alias("lon"),
        (F.col("y0") - (F.col("row") + 0.5) * F.col("dy")).alias("lat"),
        value.cast("double").alias("value"),
    )


def read_geojson_polygons(spark, path: str, id_field: str, properties: tuple[str, ...] = ()) -> DataFrame:
    """Polygon layer from GeoJSON lines (one Feature per line) in the rings layout the layer joins use.

    Polygon features give one row and MultiPolygon features one row per part:
    ``polygon_id`` (a 64-bit hash of the feature's ``id_field`` property and the part number),
    the chosen properties as text and ``rings`` (outer ring first, then holes). A line with
    another geometry type gives no row.
    """
    lines = spark.read.text(path)
    kind = F.get_json_object("value", "$.geometry.type")
    coords = F.get_json_object("value", "$.geometry.coordinates")
    ring_t = "array<array<array<double>>>"
    parts = (
        F.when(kind == "Polygon", F.array(F.from_json(coords, ring_t)))
        .when(kind == "MultiPolygon", F.from_json(coords, f"array<{ring_t}>"))
    )
    props = [F.get_json_object("value", f"$.properties.{p}").alias(p) for p in properties]
    fid = F.get_json_object("value", f"$.properties.{id_field}")
    exploded = lines.select(fid.alias("_fid"), *props, F.posexplode(parts).alias("_part", "_rings"))
    rings = F.transform("_rings", lambda r: F.transform(r, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))))
    return exploded.select(
        F.xxhash64("_fid", "_part").alias("polygon_id"), *[F.col(p) for p in properties], rings.alias("rings")
    )


def read_xyz_cells(spark, path: str, dx: float, dy: float, nodata: float, crs: str = "EPSG:4326") -> DataFrame:
    """Raster cells from XYZ text files (``x y value`` per line, cell centres) in the cell-table layout.

    Each file is one variable's grid. Its origin is the top-left corner of its cells
    (smallest x and largest y, moved out by half a cell), found by one aggregate per file;
    row and col follow from each centre. The file name stays as written, so the variable is
    its second '_'-separated token as for any raster file.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), "value")
    parts = F.split(F.trim(F.col("value")), r"[\s,;]+")
    pts = lines.select(
        "file_name", parts[0].try_cast("double").alias("x"), parts[1].try_cast("double").alias("y"),
        parts[2].try_cast("double").alias("v"),
    ).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    origin = pts.groupBy("file_name").agg(
        (F.min("x") - dx / 2).alias("x0"), (F.max("y") + dy / 2).alias("y0")
    )
    j = pts.join(origin, "file_name")
    return j.select(
        "file_name", F.lit(crs).alias("crs"), "x0", "y0", F.lit(float(dx)).alias("dx"), F.lit(float(dy)).alias("dy"),
        F.lit(float(nodata)).alias("nodata"),
        F.round((F.col("y0") - F.col("y")) / dy - 0.5).cast("int").alias("row"),
        F.round((F.col("x") - F.col("x0")) / dx - 0.5).cast("int").alias("col"),
        F.coalesce(F.col("v"), F.lit(float(nodata))).alias("value"),
    )
