"""Buffers, raster means, region hits and range hulls, each against a brute-force version."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from speciesframe.functions.geometry import equal_area_xy
from speciesframe.operators.spatial import annotate_climate, annotate_regions, covered_runs, uncertainty_buffers
from speciesframe.plans import spatial as spatial_plans

OCC_SCHEMA = "accession string, decimalLatitude double, decimalLongitude double, coordinateUncertaintyInMeters double"
CELL_SCHEMA = "file_name string, crs string, x0 double, y0 double, dx double, dy double, nodata double, " \
              "row int, col int, value double"
ECO_SCHEMA = "polygon_id long, ECO_ID long, ECO_NAME string, BIOME_NAME string, REALM string, " \
             "rings array<array<struct<x:double,y:double>>>"


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371000.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def local_ellipsoid_m(lat1, lon1, lat2, lon2):
    """Short distances on WGS84 from the radii of curvature at the mid latitude."""
    a, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)
    phi = math.radians((lat1 + lat2) / 2)
    w = 1 - e2 * math.sin(phi) ** 2
    m, n = a * (1 - e2) / w ** 1.5, a / math.sqrt(w)
    return math.hypot(m * math.radians(lat2 - lat1), n * math.cos(phi) * math.radians(lon2 - lon1))


def ring_contains_strict(ring, px, py):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0 and min(x1, x2) <= px <= max(x1, x2) \
                and min(y1, y2) <= py <= max(y1, y2):
            return False
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def segments_meet(a, b, c, d):
    def orient(p, q, r):
        v = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        return (v > 0) - (v < 0)

    def on(p, q, r):
        return min(p[0], q[0]) <= r[0] <= max(p[0], q[0]) and min(p[1], q[1]) <= r[1] <= max(p[1], q[1])

    o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
    if o1 != o2 and o3 != o4:
        return True
    return (o1 == 0 and on(a, b, c)) or (o2 == 0 and on(a, b, d)) or (o3 == 0 and on(c, d, a)) or (o4 == 0 and on(c, d, b))


def ring_contains_closed(ring, px, py):
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if segments_meet((x1, y1), (x2, y2), (px, py), (px, py)):
            return True
    return ring_contains_strict(ring, px, py)


def buffers(spark, rows):
    return uncertainty_buffers(spark.createDataFrame(rows, OCC_SCHEMA))


def test_buffer_ring_is_geodesic_circle(spark):
    rows = [("A", 10.0, 20.0, 5000.0), ("A", -60.0, 179.99, 50.0), ("A", 45.0, 0.0, None), ("A", None, 1.0, 10.0)]
    out = buffers(spark, rows).collect()
    assert len(out) == 2
    for r in out:
        ring = r.ring
        assert len(ring) == 65 and ring[0] == ring[-1]
        assert r.radius_m == max(r.coordinateUncertaintyInMeters, 100.0)
        for p in ring[:-1]:
            d = local_ellipsoid_m(r.decimalLatitude, r.decimalLongitude, p.y, p.x)
            assert abs(d - r.radius_m) / r.radius_m < 1e-4


def test_buffers_are_drawn_in_batches(spark):
    rows = spark.createDataFrame([("A", 10.0, 20.0, 5000.0)], OCC_SCHEMA)
    plan = uncertainty_buffers(rows)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "transform(" not in plan


def test_annotate_climate_matches_brute_force(spark):
    rnd = random.Random(5)
    x0, y0, dx, dy = 10.0, 20.0, 0.05, 0.05
    cells = []
    for var, nodata in (("bio1", -9999.0), ("bio12", 65535.0), ("bio3", -1.0)):
        for r in range(40):
            for c in range(40):
                v = rnd.choice([float(rnd.randint(0, 3000)), nodata, float("nan"), 0.0])
                cells.append((f"CHELSA_{var}_1981-2010_V.2.1.tif", "EPSG:4326", x0, y0, dx, dy, nodata, r, c, v))
    # a copied cell must count once
    cells.append(cells[5])
    occ = [("A", 19.0 - rnd.uniform(0, 0.8), 10.5 + rnd.uniform(0, 1.0), rnd.choice([2000.0, 5000.0, 8000.0]))
           for _ in range(25)]
    occ.append(("B", 60.0, 60.0, 1000.0))
    b = buffers(spark, occ)
    got = {(r.decimalLatitude, r.decimalLongitude): r for r in
           annotate_climate(b, spark.createDataFrame(cells, CELL_SCHEMA)).collect()}
    rings = {(r.decimalLatitude, r.decimalLongitude): [(p.x, p.y) for p in r.ring] for r in b.collect()}
    by_var = {}
    for f, _, _, _, _, _, nd, r, c, v in cells:
        by_var.setdefault(f.split("_")[1], {})[(r, c)] = None if (v == nd or math.isnan(v)) else v
    for key, ring in rings.items():
        for var, grid in by_var.items():
            vals = [v for (r, c), v in grid.items() if v is not None
                    and ring_contains_strict(ring, x0 + (c + 0.5) * dx, y0 - (r + 0.5) * dy)]
            want = None
            if vals:
                m = sum(vals) / len(vals)
                want = round(m * 0.1 - 273.15, 2) if var == "bio1" else round(m * 0.1) if var == "bio12" else round(m, 2)
            g = getattr(got[key], var)
            if want is None:
                assert g is None
            else:
                assert g == pytest.approx(want, abs=0.011 if var != "bio12" else 1.0)


def test_raster_in_other_crs_fails(spark):
    cells = [("CHELSA_bio1_x.tif", "EPSG:3857", 0.0, 0.0, 1.0, 1.0, -1.0, 0, 0, 1.0)]
    with pytest.raises(ValueError):
        annotate_climate(buffers(spark, [("A", 1.0, 1.0, 1000.0)]), spark.createDataFrame(cells, CELL_SCHEMA)).collect()


def test_annotate_regions_matches_brute_force(spark):
    polys = [
        (1, 11, "Eco one", "Biome A", "Realm X", [[(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]]),
        (2, 12, "Eco two", "Biome A", "Realm Y", [[(2.0, 0.0), (4.0, 0.0), (4.0, 2.0), (2.0, 2.0), (2.0, 0.0)]]),
        (3, 13, "Eco tiny", "Biome B", "Realm X", [[(1.0, 3.0), (1.001, 3.0), (1.001, 3.001), (1.0, 3.0)]]),
        (4, 14, "Eco holey", "Biome C", None, [[(5.0, 5.0), (9.0, 5.0), (9.0, 9.0), (5.0, 9.0), (5.0, 5.0)],
                                               [(6.0, 6.0), (8.0, 6.0), (8.0, 8.0), (6.0, 8.0), (6.0, 6.0)]]),
    ]
    rows = [(i, e, n, bm, rl, [[{"x": x, "y": y} for x, y in ring] for ring in rings])
            for i, e, n, bm, rl, rings in polys]
    rnd = random.Random(9)
    occ = [("A", rnd.uniform(-0.5, 9.5), rnd.uniform(-0.5, 9.5), rnd.choice([1000.0, 20000.0, 60000.0]))
           for _ in range(200)]
    occ += [("A", 3.0, 1.0, 1000.0), ("A", 7.0, 7.0, 1000.0), ("A", 1.0, 2.0, 500.0), ("A", 50.0, 50.0, 100.0)]
    b = buffers(spark, occ)
    got = {(r.decimalLatitude, r.decimalLongitude): (r.realm, r.biome, r.ecoregion) for r in
           annotate_regions(b, spark.createDataFrame(rows, ECO_SCHEMA)).collect()}
    want = {}
    for r in b.collect():
        ring = [(p.x, p.y) for p in r.ring]
        hit = []
        for _, _, name, biome, realm, rings in polys:
            outer, holes = rings[0], rings[1:]
            edges_meet = any(segments_meet(a, bb, c, d) for rg in rings for a, bb in zip(rg, rg[1:])
                             for c, d in zip(ring, ring[1:]))
            centre_in = ring_contains_strict(outer, r.decimalLongitude, r.decimalLatitude) and not any(
                ring_contains_closed(h, r.decimalLongitude, r.decimalLatitude) for h in holes)
            poly_in_ring = ring_contains_strict(ring, *outer[0])
            if edges_meet or centre_in or poly_in_ring:
                hit.append((realm, biome, name))
        if hit:
            want[(r.decimalLatitude, r.decimalLongitude)] = tuple(
                sorted({h[i] for h in hit if h[i] is not None}) for i in range(3))
    assert {k: tuple(list(x) for x in v) for k, v in got.items()} == {k: tuple(list(x) for x in v) for k, v in want.items()}
    assert (3.0, 1.0) in want and (50.0, 50.0) not in want


def hull_area_km2(points):
    pts = sorted(set(points))
    if len(pts) < 3:
        return 0.0

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    hull = lower[:-1] + upper[:-1]
    if len(hull) < 3:
        return 0.0
    x, y = equal_area_xy(np.array([p[0] for p in hull]), np.array([p[1] for p in hull]))
    return abs(float(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1)))) / 2e6


def range_rows(spark, pts):
    return spark.createDataFrame(
        [(k, acc, gid, y, x) for k, acc, gid, x, y in pts],
        "species_key string, accession string, gbifID long, decimalLatitude double, decimalLongitude double",
    )


def test_xyz_cells_match_the_grid(spark, scratch):
    import os

    from speciesframe.sources.layers import read_xyz_cells

    folder = os.path.join(scratch, "xyz")
    os.makedirs(folder)
    # a 3 x 4 grid of 0.5 degree cells with its top-left corner at (10, 20); one cell holds nodata
    with open(os.path.join(folder, "CHELSA_bio1_test.xyz"), "w") as f:
        for r in range(3):
            for c in range(4):
                v = -9999 if (r, c) == (1, 2) else r * 10 + c
                f.write(f"{10 + (c + 0.5) * 0.5} {20 - (r + 0.5) * 0.5} {v}\n")
    cells = read_xyz_cells(spark, folder, 0.5, 0.5, -9999.0)
    got = {(r.row, r.col): r for r in cells.collect()}
    assert len(got) == 12
    one = got[(2, 3)]
    assert (one.file_name, one.x0, one.y0, one.value, one.crs) == ("CHELSA_bio1_test.xyz", 10.0, 20.0, 23.0, "EPSG:4326")
    assert got[(1, 2)].value == -9999.0
    b = uncertainty_buffers(spark.createDataFrame([("A", 19.25, 10.25, 20000.0)], OCC_SCHEMA))
    # the 20 km circle holds only the centre of cell (1, 0), whose value 10 is shown in degrees Celsius
    out = annotate_climate(b, cells).collect()[0]
    assert out.bio1 == pytest.approx(-272.15)


def test_summary_keeps_accessions_without_annotations(spark, data_root):
    rows = spatial_plans.merge_annotations(spark, os.path.join(data_root, "sf0.001")).limit(1)
    bare = rows.withColumns({c: F.lit(None).cast(t) for c, t in rows.dtypes}).withColumn("species", F.lit("A b")).withColumn("tax_id", F.lit("7"))
    (found,) = spatial_plans.summary_rows(bare).collect()
    assert (found.accession, found.species, found.tax_id, found.clim_CHELSA) == (None, "A b", "7", {})
    assert found.biogeo_Ecoregion.asDict(True) == {k: {"count": 0, "values": []} for k in ("realm", "biome", "ecoregion")}


def test_rings_are_filled_in_batches_and_exactly(spark):
    b = buffers(spark, [("A", 10.03, 20.01, 30000.0), ("B", -60.0, 179.99, 9000.0), ("C", 10.0, 20.0, 1.0)])
    found = covered_runs(b, [(-180.0, 90.0, 0.05, 0.05), (-180.0, 90.0, 0.1, 0.07)])
    assert "runs(ring" in found._jdf.queryExecution().toString()
    cells = {(r["accession"], r["grid"], r["row"], c) for r in found.collect() for c in range(r["first"], r["last"] + 1)}
    want = set()
    for r in b.collect():
        ring = [(p["x"], p["y"]) for p in r["ring"]]
        for grid, (dx, dy) in enumerate(((0.05, 0.05), (0.1, 0.07))):
            rows = range(int((90 - r["decimalLatitude"] - 1) / dy), int((90 - r["decimalLatitude"] + 1) / dy))
            columns = range(int((r["decimalLongitude"] + 179) / dx), int((r["decimalLongitude"] + 181) / dx))
            want |= {(r["accession"], grid, i, j) for i in rows for j in columns
                     if ring_contains_strict(ring, -180 + (j + 0.5) * dx, 90 - (i + 0.5) * dy)}
    assert cells == want and len(cells) > 50
