"""Cleaning rules on hand-built rows, with the spatial tests checked against brute force."""

import math
import random

from speciesframe.operators.cleaning import (
    Cleaner, dedupe_locations, drop_bad_coordinates, drop_near_centroids, filter_uncertainty, keep_on_land,
    retention_report,
)

LAND_SCHEMA = "polygon_id long, featurecla string, scalerank int, rings array<array<struct<x:double,y:double>>>"
PTS_SCHEMA = "gbifID long, species_key string, decimalLatitude double, decimalLongitude double, " \
             "coordinateUncertaintyInMeters double"


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


# A square island with a lake, and a triangle that spans several latitude bands.
POLYGONS = [
    (1, "Land", 0, [square(0.0, 0.0, 10.0, 10.0), square(4.0, 4.0, 6.0, 6.0)]),
    (2, "Land", 0, [[(20.0, -5.0), (30.0, -5.0), (25.0, 7.5), (20.0, -5.0)]]),
]


def land(spark):
    rows = [(i, f, s, [[{"x": x, "y": y} for x, y in ring] for ring in rings]) for i, f, s, rings in POLYGONS]
    return spark.createDataFrame(rows, LAND_SCHEMA)


def on_segment(px, py, a, b):
    (x1, y1), (x2, y2) = a, b
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def ring_contains(ring, px, py):
    inside = False
    for a, b in zip(ring, ring[1:]):
        (x1, y1), (x2, y2) = a, b
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def strictly_on_land(px, py):
    for _, _, _, rings in POLYGONS:
        if any(on_segment(px, py, a, b) for ring in rings for a, b in zip(ring, ring[1:])):
            continue
        if ring_contains(rings[0], px, py) and not any(ring_contains(h, px, py) for h in rings[1:]):
            return True
    return False


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371000.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def test_coordinate_and_uncertainty_filters(spark):
    nan = float("nan")
    rows = [
        (1, "a", 10.0, 10.0, 1000.0), (2, "a", 0.0, 0.0, 2000.0), (3, "a", 0.0, 5.0, 2000.0), (4, "a", None, 5.0, 2000.0),
        (5, "a", 90.0, 180.0, 5000.0), (6, "a", 90.1, 0.0, 2000.0), (7, "a", 10.0, -180.5, 2000.0),
        (8, "a", nan, 1.0, 2000.0), (9, "a", 1.0, 1.0, 999.9), (10, "a", 1.0, 1.0, 5000.1), (11, "a", 1.0, 1.0, None),
        (12, "a", 1.0, 1.0, nan),
    ]
    df = spark.createDataFrame(rows, PTS_SCHEMA)
    assert sorted(r.gbifID for r in drop_bad_coordinates(df).collect()) == [1, 3, 5, 9, 10, 11, 12]
    assert sorted(r.gbifID for r in filter_uncertainty(df).collect()) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_keep_on_land_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-2, 32), rnd.uniform(-7, 12)) for _ in range(1500)]
    # boundaries, lake shore, vertices and a band edge are all sea
    pts += [(0.0, 5.0), (10.0, 5.0), (5.0, 4.0), (4.0, 4.0), (5.0, 5.0), (5.0, 3.999), (25.0, 7.5), (25.0, 0.0),
            (9.999, 9.999), (20.0, -5.0), (2.0, 0.5), (2.0, 1.0)]
    rows = [(i, "a", y, x, 1000.0) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, PTS_SCHEMA)
    got = sorted(r.gbifID for r in keep_on_land(df, land(spark)).collect())
    want = sorted(i for i, (x, y) in enumerate(pts) if strictly_on_land(x, y))
    assert got == want


def test_drop_near_centroids_matches_brute_force(spark):
    rnd = random.Random(3)
    cents = [(rnd.uniform(-60, 60), rnd.uniform(-179.99, 179.99)) for _ in range(40)] + [(10.0, 179.99), (80.0, 0.0)]
    pts = []
    for lat, lon in cents:
        for _ in range(15):
            dlat, dlon = rnd.uniform(-0.08, 0.08), rnd.uniform(-0.2, 0.2)
            pts.append((max(-90.0, min(90.0, lat + dlat)), ((lon + dlon + 180) % 360) - 180))
    pts += [(10.0, -179.995), (80.0, 0.12), (80.0, 3.0)]
    c = spark.createDataFrame([("X", "0", la, lo) for la, lo in cents], "iso3 string, level string, lat double, lon double")
    df = spark.createDataFrame([(i, "a", la, lo, 1000.0) for i, (la, lo) in enumerate(pts)], PTS_SCHEMA)
    got = sorted(r.gbifID for r in drop_near_centroids(df, c, 5000).collect())
    want = sorted(i for i, (la, lo) in enumerate(pts) if all(haversine(la, lo, a, b) > 5000 for a, b in cents))
    assert got == want and 0 < len(got) < len(pts)


def test_dedupe_keeps_most_precise_then_smallest_id(spark):
    rows = [
        (10, "a", 1.0, 1.0, 2000.0), (9, "a", 1.0, 1.0, 2000.0), (11, "a", 1.0, 1.0, 1500.0),
        (12, "a", 1.0, 2.0, 3000.0), (12, "a", 1.0, 2.0, 3000.0), (13, "b", 1.0, 1.0, 4000.0),
        (100, "c", 2.0, 2.0, 1000.0), (20, "c", 2.0, 2.0, 1000.0),
    ]
    out = dedupe_locations(spark.createDataFrame(rows, PTS_SCHEMA))
    got = sorted((r.species_key, r.decimalLongitude, r.gbifID) for r in out.collect())
    assert got == [("a", 1.0, 11), ("a", 2.0, 12), ("b", 1.0, 13), ("c", 2.0, 20)]


def test_cleaner_rejects_and_counts_add_up(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        x, y = rnd.choice([(rnd.uniform(0, 10), rnd.uniform(0, 10)), (rnd.uniform(40, 50), 0.0), (0.0, 0.0)])
        rows.append((i, rnd.choice(["a", "b"]), round(y, 1), round(x, 1), rnd.choice([500.0, 1000.0, 2500.0, None])))
    raw = spark.createDataFrame(rows, PTS_SCHEMA)
    cents = spark.createDataFrame([("X", "0", 5.0, 5.0)], "iso3 string, level string, lat double, lon double")
    cl = Cleaner(land(spark), cents)
    cleaned = cl.clean(raw)
    rejects = cl.rejects(raw)
    n_clean, n_rej = cleaned.count(), rejects.count()
    assert n_clean + n_rej == len(rows)
    kept = {r.gbifID for r in cleaned.collect()}
    assert kept.isdisjoint({int(r.gbifID) for r in rejects.collect()})
    counts = {r.step: (r.in_rows, r.out_rows) for r in cl.stage_counts(raw, cleaned).collect()}
    assert counts["raw"] == (400, 400) and counts["dedupe"][1] == n_clean
    # cleaning is idempotent
    again = cl.clean(cleaned.select(*raw.columns))
    assert sorted(r.gbifID for r in again.collect()) == sorted(kept)


def test_retention_report(spark):
    raw = spark.createDataFrame([("a_b",), ("a_b",), ("a_b",), ("c_d",), ("e_f",)], "species_key string")
    cleaned = spark.createDataFrame([("a_b",), ("g_h",)], "species_key string")
    got = sorted(tuple(r) for r in retention_report(raw, cleaned).collect())
    assert got == [("a b", 3, 1, 33.33), ("c d", 1, 0, 0.0), ("e f", 1, 0, 0.0), ("g h", 0, 1, 0.0)]


def test_location_losers_count_copies_of_the_winner(spark):
    cents = spark.createDataFrame([("X", "0", -50.0, -50.0)], "iso3 string, level string, lat double, lon double")
    cl = Cleaner(land(spark), cents)
    # one busy location: the winner (id 3, 1000 m) three times, a tie on uncertainty with a larger id, others worse
    rows = [(3, "a", 1.0, 1.0, 1000.0)] * 3 + [(4, "a", 1.0, 1.0, 1000.0), (1, "a", 1.0, 1.0, 2000.0),
                                               (2, "a", 1.0, 1.0, 2000.0), (2, "a", 1.0, 1.0, 2000.0)]
    rows += [(7, "a", 2.0, 2.0, 1500.0), (8, "b", 1.0, 1.0, 1500.0), (9, "b", 1.0, 1.0, 1500.0)]
    raw = spark.createDataFrame(rows, PTS_SCHEMA)
    got = sorted((r.gbifID, r.species_key, r.step) for r in cl.rejects(raw).collect())
    assert got == sorted([("3", "a", "dedupe")] * 2 + [("4", "a", "dedupe"), ("1", "a", "dedupe"), ("2", "a", "dedupe"),
                                                       ("2", "a", "dedupe"), ("9", "b", "dedupe")])
    assert sorted(r.gbifID for r in cl.clean(raw).collect()) == [3, 7, 8]


def test_geojson_polygon_layer_feeds_the_land_test(spark, scratch):
    import json

    from speciesframe.sources.layers import read_geojson_polygons

    features = [
        {"type": "Feature", "properties": {"id": 1, "featurecla": "Land"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]],
                                                         [[4, 4], [6, 4], [6, 6], [4, 6], [4, 4]]]}},
        {"type": "Feature", "properties": {"id": 2, "featurecla": "Land"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[20, 0], [22, 0], [22, 2], [20, 0]]],
                                                              [[[30, 0], [32, 0], [32, 2], [30, 2], [30, 0]]]]}},
        {"type": "Feature", "properties": {"id": 3}, "geometry": {"type": "Point", "coordinates": [1, 1]}},
    ]
    with open(f"{scratch}/land.geojsonl", "w") as f:
        f.write("\n".join(json.dumps(ft) for ft in features) + "\n")
    layer = read_geojson_polygons(spark, f"{scratch}/land.geojsonl", "id", ("featurecla",))
    got = layer.collect()
    assert len(got) == 3 and len({r.polygon_id for r in got}) == 3
    assert sorted(len(r.rings) for r in got) == [1, 1, 2]
    pts = spark.createDataFrame([(1, "a", 1.0, 1.0, 1000.0), (2, "a", 5.0, 5.0, 1000.0), (3, "a", 1.0, 31.0, 1000.0),
                                 (4, "a", 0.5, 21.5, 1000.0), (5, "a", 1.0, 25.0, 1000.0)], PTS_SCHEMA)
    assert sorted(r.gbifID for r in keep_on_land(pts, layer).collect()) == [1, 3, 4]


def test_cell_cover_on_cell_borders_and_vertices(spark):
    """Made-up polygons whose vertices and edges lie on cell borders, points on the same lattice."""
    rnd = random.Random(11)
    polys = []
    for i in range(12):
        cx, cy = rnd.randrange(-8, 8) / 4, rnd.randrange(-8, 8) / 4
        ring = [(cx + round(rnd.uniform(0.5, 2) * x * 4) / 4, cy + round(rnd.uniform(0.5, 2) * y * 4) / 4)
                for x, y in ((1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1))]
        hole = [(cx, cy), (cx + 0.25, cy), (cx + 0.25, cy + 0.25), (cx, cy)]
        polys.append((i, [[*ring, ring[0]], hole] if i % 2 else [[*ring, ring[0]]]))
    layer = spark.createDataFrame(
        [(i, [[{"x": x, "y": y} for x, y in r] for r in rings]) for i, rings in polys],
        "polygon_id long, rings array<array<struct<x:double,y:double>>>",
    )
    points = [(x / 8, y / 8) for x in range(-34, 35) for y in range(-34, 35)]

    def side(ring, px, py):
        """1 inside, 0 on the ring, -1 outside."""
        inside = False
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return 0
            if (y1 > py) != (y2 > py) and (cross > 0) == (y2 > y1):
                inside = not inside
        return 1 if inside else -1

    want = [i for i, p in enumerate(points) if any(side(r[0], *p) > 0 and all(side(h, *p) < 0 for h in r[1:]) for _, r in polys)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "gbifID long, decimalLongitude double, decimalLatitude double")
    for cell_deg in (0.5, 0.25, 2.0):
        assert sorted(r.gbifID for r in keep_on_land(df, layer, cell_deg).collect()) == want
