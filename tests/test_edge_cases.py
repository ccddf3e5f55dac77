"""Inputs at the edge of what the jobs accept; all rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.operators import areas, cube, requests
from tessera.streaming.catalog import SceneCatalog

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def features(spark, rows):
    return spark.createDataFrame(
        [(i, 0, epsg, [[[{"x": float(x), "y": float(y)} for x, y in ring]]], None, None) for i, epsg, ring in rows],
        f"aoi_id long, feature_id int, epsg int, geom {GEOM}, label string, created_at timestamp_ntz")


def square(x, y, size):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


@pytest.mark.parametrize("approx", [False, True])
def test_stretch_keeps_nulls(spark, approx):
    wide = spark.createDataFrame([(1, float(i), None if i == 5 else float(i), 7.0) for i in range(50)], "step int, a double, b double, c double")
    out = cube.robust_stretch(wide, ["step"], bands=("a", "b", "c"), approx=approx).toPandas()
    assert out["green"].isna().sum() == 1 and out["red"].notna().all()


def test_area_without_extent_has_a_pixel_size(spark):
    flat = [(11.5, 48.1), (11.6, 48.1), (11.5, 48.1)]
    a = areas.areas(features(spark, [(1, 4326, flat), (2, 4326, square(11.5, 48.1, 0.001))]))
    out = {r.aoi_id: r.res for r in areas.with_resolution(a.withColumn("m_", F.lit(10.0)), "m_").collect()}
    assert out[1] == pytest.approx(out[2], rel=1e-3)
    assert 8e-5 < out[1] < 1e-4  # ten metres north, in degrees


def test_centroid_of_a_small_area_far_from_the_origin(spark):
    x, y = 690_000.123, 5_334_000.456
    row = areas.centroid(features(spark, [(1, 32632, square(x, y, 0.5))])).first()
    assert row.area_m2 == pytest.approx(0.25, rel=1e-7)
    assert (row.cx, row.cy) == pytest.approx((x + 0.25, y + 0.25), abs=1e-6)


def test_areas_in_other_projections_are_listed_not_placed(spark):
    f = features(spark, [(1, 3857, square(1_280_000, 6_130_000, 100)), (2, 32632, square(690_000, 5_334_000, 100))])
    assert [r.aoi_id for r in areas.areas(f).collect()] == [2]
    assert [tuple(r) for r in areas.unsupported_areas(f).collect()] == [(1, 3857)]


def test_areas_in_other_projections_keep_their_box_and_stop_requests(spark):
    f = features(spark, [(1, 3857, square(1_280_000, 6_130_000, 100)), (2, 32632, square(690_000, 5_334_000, 100))])
    assert {(r.aoi_id, r.epsg, r.xmin) for r in areas.bounds(f).collect()} == {(1, 3857, 1_280_000.0), (2, 32632, 690_000.0)}
    assert {r.aoi_id for r in areas.dissolve(f).collect()} == {1, 2}
    wanted = spark.createDataFrame([(i, i, "c", ["red"], None, None, 10.0, True, None) for i in (1, 2, 3)],
                                   "request_id long, aoi_id long, collection string, bands array<string>, start_date date, end_date date, resolution_m double, clip boolean, max_cloud_cover double")
    assert {r.request_id: r.error for r in requests.validate(wanted, f).collect()} == {1: "unsupported_crs", 2: None, 3: "no_aoi"}


def test_a_reopened_catalog_goes_by_its_own_buckets(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/scene_items.parquet")
    SceneCatalog(spark, str(tmp_path / "c"), 16).upsert(feed)
    again = SceneCatalog(spark, str(tmp_path / "c"), 4)
    again.upsert(feed)
    assert again.read().count() == feed.select("scene_id").distinct().count()


def test_feed_may_be_a_folder_of_files(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/scene_items.parquet")
    feed.repartition(3).write.parquet(str(tmp_path / "scene_items.parquet"))
    assert jobs.scene_feed_stream_latest(spark, str(tmp_path)).count() == feed.select("scene_id").distinct().count()
    one = jobs.scene_feed_stream_latest(spark, sf0001)
    assert one.count() == feed.select("scene_id").distinct().count()
