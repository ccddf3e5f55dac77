"""Cubes with their values, against the wide cubes, numpy and each other."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.functions import projection
from tessera.operators import cube, grid, raster

KEY = ["request_id", "time", "band", "ix", "iy"]


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def values(spark, root):
    return jobs.cube_create_stac_values(spark, root).cache()


def long_form(wide, *keys):
    bands = [c for c, kind in wide.dtypes if kind == "double" and c not in ("x", "y")]
    pairs = F.explode(F.array(*[F.struct(F.lit(b).alias("band"), F.col(b).alias("value")) for b in bands]))
    return wide.select(*keys, "ix", "iy", "x", "y", pairs.alias("p")).select(*keys, "p.band", "ix", "iy", "x", "y", "p.value")


def test_values_are_those_of_the_wide_cube(spark, root, values):
    wide = long_form(jobs.cube_create_stac(spark, root), "request_id", "time")
    assert rows(wide.where("value is not null")) == rows(values.where("value is not null").select(*wide.columns))
    steps = ["request_id", "time", "ix", "iy"]
    assert rows(wide.select(*steps).distinct()) == rows(values.select(*steps).distinct())
    assert values.groupBy(*KEY).count().where("count > 1").count() == 0


def test_scene_steps_are_those_of_the_wide_cube(spark, root):
    wide = long_form(jobs.cube_create_images(spark, root), "request_id", "time", "scene_id").where("value is not null")
    found = jobs.cube_create_images_values(spark, root).cache()
    assert rows(wide) == rows(found.where("value is not null").select(*wide.columns))
    assert found.where("not inside and value is not null").count() == 0


def test_small_blocks_change_nothing(spark, root, values, monkeypatch):
    monkeypatch.setattr(grid, "BLOCK_CELLS", 60)
    assert rows(jobs.cube_create_stac_values(spark, root)) == rows(values)


def test_median_over_time(spark, root, values):
    want = {}
    for r in values.collect():
        want.setdefault((r.request_id, r.band, r.ix, r.iy), []).append(r.value)
    want = {k: (float(np.median(x)) if (x := [y for y in v if y is not None]) else None, len(x)) for k, v in want.items()}
    found = jobs.cube_median_composite(spark, root).collect()
    assert {(r.request_id, r.band, r.ix, r.iy): (r.value, r.n_valid) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("x0", [445_000.0, 300_000.0])
def test_warped_tiles_lose_no_cell(spark, x0):
    """A made-up tile 110 km wide, across the zone's central meridian or beside it."""
    size, res, degrees = 110, 1000.0, 0.01
    tile = spark.createDataFrame([("s", "b", 32632, x0, 5_400_000.0, res, size, size, None, [1] * size**2)],
                                 "scene_id string, band string, proj_epsg int, x0 double, y0 double, res double, width int, height int, nodata double, samples array<int>")
    lonlat = spark.range(600, 1100).select(F.col("id").alias("ix")).crossJoin(spark.range(4700, 4900).select(F.col("id").alias("iy")))
    at = raster.P.with_transform(lonlat, (F.col("ix") + 0.5) * degrees, (F.col("iy") + 0.5) * degrees, F.lit(4326), F.lit(32632), out="p")
    edge = size * res
    inside = at.where((F.col("p_x") >= x0) & (F.col("p_x") < x0 + edge) & (F.col("p_y") <= 5_400_000) & (F.col("p_y") > 5_400_000 - edge))
    assert rows(raster.reproject(tile, degrees).select("ix", "iy")) == rows(inside.select("ix", "iy"))


def test_mosaics_are_fused_samples(spark, root):
    found = jobs.cube_mosaic_request(spark, root)
    assert rows(found) == rows(cube.mosaic_request(jobs.pixels_sample(spark, root)).select(*found.columns))


@pytest.mark.parametrize("job", ["cube_median_composite", "cube_fill_gaps", "cube_mosaic_request", "cube_create_stac_values", "cube_create_images_values"])
def test_cells_are_neither_sorted_nor_grouped(spark, job):
    plan = getattr(jobs, job)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    steps = [line.lstrip(" :+-") for line in plan.splitlines()]
    assert not [s for s in steps if s.startswith(("Aggregate", "Window", "Sort")) and "ix#" in s]


@pytest.mark.parametrize("source, target", [(4326, 32632), (32632, 4326), (32632, 32633), (32733, 32632), (32632, 32632)])
def test_arrays_are_projected_as_columns_are(spark, source, target):
    x, y = ([9.5, 11.0], [48.0, 47.2]) if source == 4326 else ([450_000.0, 710_000.0], [5_300_000.0, 5_212_345.0])
    points = spark.createDataFrame(list(zip(x, y, strict=True)), "x double, y double")
    want = raster.P.with_transform(points, "x", "y", F.lit(source), F.lit(target), out="p").select("p_x", "p_y").collect()
    assert np.allclose(np.transpose(projection.transform_points(np.array(x), np.array(y), source, target)), want, rtol=0, atol=1e-6)
