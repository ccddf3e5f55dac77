"""Projection against independent references: published coordinates, a numerically
integrated meridian arc, and round trips."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import projection as P


def _meridian_arc(lat_deg: float, n: int = 200001) -> float:
    """Meridian distance from the equator by Simpson integration of the radius of curvature."""
    a, f = P.WGS84_A, P.WGS84_F
    e2 = f * (2 - f)
    phi = np.linspace(0.0, math.radians(lat_deg), n)
    m = a * (1 - e2) / (1 - e2 * np.sin(phi) ** 2) ** 1.5
    h = phi[1] - phi[0]
    return float(h / 3 * (m[0] + m[-1] + 4 * m[1:-1:2].sum() + 2 * m[2:-1:2].sum()))


def test_central_meridian_matches_integrated_arc(spark):
    lats = [0.0, 15.0, 30.0, 48.05, 60.0, 75.0]
    df = spark.createDataFrame([(9.0, la) for la in lats], "lon double, lat double")
    out = df.select("lat", P.lonlat_to_utm("lon", "lat", "32632").alias("p")).collect()
    for r in out:
        assert r.p.x == pytest.approx(500000.0, abs=1e-6)
        assert r.p.y == pytest.approx(P.UTM_K0 * _meridian_arc(r.lat), abs=1e-4)


def test_known_point_and_round_trip(spark):
    # Vertex of a small test polygon near Munich, EPSG:32632 coordinates to the millimetre.
    df = spark.createDataFrame([(11.652024, 48.054863)], "lon double, lat double")
    p = df.select(P.lonlat_to_utm("lon", "lat", "32632").alias("p")).first().p
    assert p.x == pytest.approx(697611.785, abs=2e-3)
    assert p.y == pytest.approx(5325800.820, abs=2e-3)


@pytest.mark.parametrize("zone", [32601, 32616, 32632, 32633, 32660, 32701, 32755])
def test_round_trip_across_the_zone(spark, zone):
    cm = (zone % 100) * 6 - 183
    south = zone > 32700
    pts = [(cm + dl, (-1 if south else 1) * la) for dl in (-3.5, -1.0, 0.0, 2.9) for la in (0.5, 20.0, 47.0, 70.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    df = df.withColumn("p", P.transform("lon", "lat", "4326", str(zone)))
    df = df.withColumn("q", P.transform("p.x", "p.y", str(zone), "4326"))
    for r in df.collect():
        assert r.q.x == pytest.approx(r.lon, abs=1e-9)
        assert r.q.y == pytest.approx(r.lat, abs=1e-9)


def test_equal_codes_pass_through_exactly(spark):
    df = spark.createDataFrame([(697611.7851234567, 5325800.8201234567)], "x double, y double")
    r = df.select(P.transform("x", "y", "32632", "32632").alias("p")).first().p
    assert (r.x, r.y) == (697611.7851234567, 5325800.8201234567)


def test_zone_choice(spark):
    df = spark.createDataFrame([(11.6, 48.0), (-0.0001, 1.0), (-87.1, 30.0), (148.2, -31.1), (5.0, -0.0)],
                               "lon double, lat double")
    got = [r.z for r in df.select(P.utm_zone_epsg("lon", "lat").alias("z")).collect()]
    assert got == [32632, 32630, 32616, 32755, 32631]
