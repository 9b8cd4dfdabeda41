"""Planar and geodesic geometry, as Spark SQL expressions or on numpy arrays.

Polygons are ``rings array<array<struct<x,y>>>`` in degrees (x = longitude); the first ring
is the outer boundary and later rings are holes. Edges are ``struct<x1,y1,x2,y2>``.
The expressions are built-in ones (higher-order functions included), so they run in the JVM
next to the scan and join that feed them. Geodesic rings and the equal-area projection take
whole Arrow batches as numpy arrays.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# WGS84 ellipsoid
WGS84_A = 6_378_137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,000 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def ring_edges_sql(ring: str) -> str:
    """SQL for the edges of a closed ring (array of points, last equal to first)."""
    return (
        f"transform(sequence(1, greatest(size({ring}) - 1, 0)), i -> named_struct("
        f"'x1', element_at({ring}, i).x, 'y1', element_at({ring}, i).y, "
        f"'x2', element_at({ring}, i + 1).x, 'y2', element_at({ring}, i + 1).y))"
    )


def cross_sql(e: str, px: str, py: str) -> str:
    """Orientation of point (px, py) against directed edge e: > 0 left, 0 on the line, < 0 right."""
    return f"(({e}.x2 - {e}.x1) * ({py} - {e}.y1) - ({e}.y2 - {e}.y1) * ({px} - {e}.x1))"


def left_of_sql(e: str, px: str, py: str) -> str:
    """Whether the point lies left of directed edge e; one on its line counts as slightly north, and less so east, of itself."""
    cross = cross_sql(e, px, py)
    return f"(CASE WHEN {cross} != 0 THEN {cross} > 0 WHEN {e}.x2 != {e}.x1 THEN {e}.x2 > {e}.x1 ELSE {e}.y2 < {e}.y1 END)"


def on_edge_sql(e: str, px: str, py: str) -> str:
    return (
        f"({cross_sql(e, px, py)} = 0 AND {px} BETWEEN least({e}.x1, {e}.x2) AND greatest({e}.x1, {e}.x2)"
        f" AND {py} BETWEEN least({e}.y1, {e}.y2) AND greatest({e}.y1, {e}.y2))"
    )


def crosses_ray_sql(e: str, px: str, py: str) -> str:
    """Does the eastward ray from (px, py) cross edge e? Half-open in y, exact orientation test."""
    return (
        f"((({e}.y1 > {py}) != ({e}.y2 > {py})) AND "
        f"(CASE WHEN {e}.y2 > {e}.y1 THEN {cross_sql(e, px, py)} > 0 ELSE {cross_sql(e, px, py)} < 0 END))"
    )


def parity_sql(edges: str, px: str, py: str, var: str = "e") -> str:
    """True when an odd number of ``edges`` cross the eastward ray from the point."""
    return f"aggregate({edges}, false, (acc_{var}, {var}) -> acc_{var} != {crosses_ray_sql(var, px, py)})"


def touches_any_sql(edges: str, px: str, py: str, var: str = "t") -> str:
    return f"exists({edges}, {var} -> {on_edge_sql(var, px, py)})"


def strictly_inside_ring_sql(ring: str, px: str, py: str, var: str = "e") -> str:
    """Point strictly inside a closed ring (boundary excluded)."""
    edges = ring_edges_sql(ring)
    return f"({parity_sql(edges, px, py, var)} AND NOT {touches_any_sql(edges, px, py, var + 't')})"


# ---------------------------------------------------------------------------
# Geodesic circle (Vincenty's direct formula on WGS84)
# ---------------------------------------------------------------------------

def geodesic_rings(lat, lon, radius, sides: int = 64, iterations: int = 8):
    """Longitudes and latitudes, one row a ring, of ``sides`` vertices at geodesic distance ``radius`` metres from each (lat, lon).

    Vertex k lies at azimuth 90° + k·360°/sides, clockwise from north, by Vincenty's direct
    formula on WGS84 with a fixed number of iterations; the first vertex is repeated at the
    end and longitudes are not wrapped. The arguments are numpy arrays.
    """
    import numpy as np

    f, b = WGS84_F, WGS84_B
    azimuth = np.radians(90 + np.arange(sides) * (360.0 / sides))
    north, east = np.cos(azimuth), np.sin(azimuth)
    tan_u = (1 - f) * np.tan(np.radians(lat))[:, None]
    cos_u = 1 / np.sqrt(1 + tan_u * tan_u)
    sin_u = tan_u * cos_u
    start, sin_alpha = np.arctan2(tan_u, north), cos_u * east
    cos2_alpha = 1 - sin_alpha * sin_alpha
    u2 = cos2_alpha * ((WGS84_A * WGS84_A - b * b) / (b * b))
    first = radius[:, None] / (b * (1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))))
    by = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    sigma = first
    for _ in range(iterations):
        c, sin_s, cos_s = np.cos(2 * start + sigma), np.sin(sigma), np.cos(sigma)
        inner = cos_s * (-1 + 2 * c * c) - by / 6 * c * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * c * c)
        sigma = first + by * sin_s * (c + by / 4 * inner)
    c, sin_s, cos_s = np.cos(2 * start + sigma), np.sin(sigma), np.cos(sigma)
    cc = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
    turn = np.arctan2(sin_s * east, cos_u * cos_s - sin_u * sin_s * north)
    turn -= (1 - cc) * f * sin_alpha * (sigma + cc * sin_s * (c + cc * cos_s * (-1 + 2 * c * c)))
    x = np.degrees(np.radians(lon)[:, None] + turn)
    y = np.degrees(np.arctan2(
        sin_u * cos_s + cos_u * sin_s * north, (1 - f) * np.hypot(sin_alpha, sin_u * sin_s - cos_u * cos_s * north)
    ))
    return np.hstack([x, x[:, :1]]), np.hstack([y, y[:, :1]])


# ---------------------------------------------------------------------------
# Equal-area projection (cylindrical, standard parallel 30°, WGS84)
# ---------------------------------------------------------------------------

E2 = WGS84_F * (2 - WGS84_F)
E = math.sqrt(E2)
K0 = math.cos(math.radians(30)) / math.sqrt(1 - E2 * math.sin(math.radians(30)) ** 2)


def _q(sin_phi):
    import numpy as np

    return (1 - E2) * (sin_phi / (1 - E2 * sin_phi**2) - np.log((1 - E * sin_phi) / (1 + E * sin_phi)) / (2 * E))


def equal_area_xy(lon_deg, lat_deg):
    """Project numpy arrays of degrees to cylindrical equal-area metres (standard parallel 30°)."""
    import numpy as np

    x = WGS84_A * K0 * np.radians(lon_deg)
    y = WGS84_A * _q(np.sin(np.radians(lat_deg))) / (2 * K0)
    return x, y
