"""Scalar column functions against plain-Python versions of the same rules."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from speciesframe.functions.geometry import haversine_m
from speciesframe.functions.names import file_key, species_from_file_key, species_key
from speciesframe.functions.rounding import half_even


def py_species_key(name):
    words = (name or "").split()
    key = re.sub(r"[^A-Za-z0-9_]", "_", "_".join(words[:2]))
    return re.sub(r"_+", "_", key).strip("_")


def py_haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371000.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


NAMES = [
    "Panthera leo", "  Panthera   leo  persica ", "Homo sapiens\tneanderthalensis", "Quercus x-robur",
    "Abies (alba) var.", "single", "", None, "__a__ b__", "Ursus arctos", "épée été", "a b c",
]


def test_species_key_matches_python(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "name string")
    got = {r.name: r.k for r in df.select("name", species_key(F.col("name")).alias("k")).collect()}
    assert got == {n: py_species_key(n) for n in NAMES}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab _-.\t Zé1", max_size=12), min_size=1, max_size=8))
def test_species_key_property(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.k for r in df.select(species_key(F.col("name")).alias("k")).collect()]
    assert got == [py_species_key(n) for n in names]


def test_file_key_and_species(spark):
    paths = ["gs://b/run_ts=1/occurrences/raw/occ_Panthera_leo.jsonl", "x/occ_.jsonl", "x/other.json",
             "occ_a_b.jsonl.jsonl"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    rows = df.select(file_key(F.col("p")).alias("k")).withColumn("s", species_from_file_key(F.col("k"))).collect()
    assert [(r.k, r.s) for r in rows] == [
        ("Panthera_leo", "Panthera leo"), ("", "Unknown species"), (None, None), ("a_b.jsonl", "a b.jsonl"),
    ]


def test_haversine_matches_python(spark):
    pts = [(0.0, 0.0, 0.0, 1.0), (51.5, -0.12, 48.85, 2.35), (-33.9, 151.2, 40.7, -74.0), (10.0, 179.9, 10.0, -179.9),
           (90.0, 0.0, -90.0, 0.0), (1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r.m for r in df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).collect()]
    for g, p in zip(got, pts):
        assert math.isclose(g, py_haversine(*p), rel_tol=1e-12, abs_tol=1e-6)


def test_half_even_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (None,), (float("nan"),)], "v double")
    got = [r.r for r in df.select(half_even(F.col("v"), 2).alias("r")).collect()]
    assert got[:3] == [0.12, 0.14, 2.5] and got[3] is None and math.isnan(got[4])
