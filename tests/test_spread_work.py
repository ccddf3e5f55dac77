"""Few rows that grow into many are worked on by many tasks, and long columns stay where they are."""

from pyspark.sql import functions as F

from tessera.operators import cube, grid, raster, search
from tessera.plans import monthly

#: A square of one degree, and one of a kilometre.
SQUARE = "array(array(array({})))".format(", ".join(f"named_struct('x', {x}D, 'y', {y}D)" for x, y in ((9, 48), (10, 48), (10, 49), (9, 49), (9, 48))))
FIELD = "array(array(array({})))".format(", ".join(f"named_struct('x', {x}D, 'y', {y}D)" for x, y in ((5e5, 5e6), (501e3, 5e6), (501e3, 5001e3), (5e5, 5001e3), (5e5, 5e6))))


def areas(spark, geom, epsg):
    return spark.range(20).selectExpr("concat('a', id) aoi_id", "1L feature_id", f"{epsg} epsg", f"{geom} geom")


def test_grids_are_made_by_many_tasks(spark, monkeypatch):
    made = []
    monkeypatch.setattr(grid, "materialize", lambda df: made.append(df) or df)
    requests = spark.range(20).selectExpr("concat('r', id) request_id", "concat('a', id) aoi_id", "100D resolution_m", "true clip")
    assert grid.request_grids(requests, areas(spark, FIELD, 32632)).count() == 20
    assert made[0].rdd.getNumPartitions() == 8


def test_tiles_are_fused_by_many_tasks(spark, monkeypatch):
    scenes = spark.range(20).selectExpr("id", "concat('s', id) scene_id", "concat('c', id % 2) collection", "timestamp_ntz'2024-01-01' + make_dt_interval(id) datetime")
    tiles = scenes.selectExpr("scene_id", "'B02' band", "32632 + cast(id % 2 as int) proj_epsg", "5e5D + 5000 * id x0", "5e6D + 5000 * id y0", "10D res", "2 width", "2 height", "0D nodata", "array(1, 2, 3, 0) samples")
    fused = cube.pivot_bands(tiles, scenes)
    assert fused.rdd.getNumPartitions() == 8
    assert {r.B02 for r in fused.collect()} == {1, 2, 3, None}
    monkeypatch.setattr(cube, "TASK_SAMPLES", 4)
    assert cube.pivot_bands(tiles, scenes).rdd.getNumPartitions() == 20


def few_tiles(spark):
    """A scene a day, each with a clear class tile and one of values, read as one partition."""
    scenes = spark.range(20).selectExpr("concat('s', id) scene_id", "'c' collection", "timestamp_ntz'2024-01-01' + make_dt_interval(id) datetime")
    tiles = spark.range(40).coalesce(1).selectExpr(
        "concat('s', id div 2) scene_id", "if(id % 2 = 0, 'SCL', 'B02') band", "32632 proj_epsg", "5e5D + 5120 * (id div 4) x0", "5e6D y0", "10D res",
        "2 width", "2 height", "0D nodata", "if(id % 2 = 0, array(4, 4, 4, 8), array(id, 7, 0, 9)) samples")
    return tiles.localCheckpoint(), scenes.localCheckpoint()


def test_tiles_are_warped_by_many_tasks(spark, monkeypatch):
    tiles, _ = few_tiles(spark)
    warped = raster.reproject(tiles)
    assert warped.rdd.getNumPartitions() == 8 and warped.select("scene_id").distinct().count() == 20
    monkeypatch.setattr(raster, "TASK_SAMPLES", 10)
    assert raster.reproject(tiles).rdd.getNumPartitions() == 16


def test_monthly_maps_are_made_by_many_tasks(spark, capsys):
    tiles, scenes = few_tiles(spark)
    found = monthly.monthly_composite(tiles, scenes)
    assert found.rdd.getNumPartitions() == 8
    # Two scenes share each place: the mean of two values, one of two equal ones, and nothing where both are hidden or have no data.
    rows = found.where("gx = 50000").orderBy("gy").collect()
    assert [(r.gy, r.value, r.n_clear) for r in rows] == [(499999, 2.0, 2)] and found.count() == 20
    found.explain("formatted")
    assert not [part for part in capsys.readouterr().out.split("\n\n") if "Exchange" in part and "gx#" in part]


def test_outlines_of_areas_do_not_travel_with_matches(spark, capsys):
    scenes = spark.range(3).selectExpr("concat('s', id) scene_id", f"{SQUARE} footprint")
    matches = spark.range(20).selectExpr("'r' request_id", "concat('a', id) aoi_id", "concat('s', id % 4) scene_id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = search.refine_polygon(matches, areas(spark, SQUARE, 4326), scenes)
        found.explain("formatted")
        assert found.select(F.count("*")).first()[0] == 15
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = [part for part in capsys.readouterr().out.split("\n\n") if "Exchange" in part and "hashpartitioning(scene_id" in part]
    assert moved and not any("a_edges" in part for part in moved)


def test_percentiles_travel_with_tiles(spark, capsys):
    scenes = spark.range(3).selectExpr("concat('s', id) scene_id", "concat('c', id) collection", "timestamp_ntz'2024-01-01' + make_dt_interval(id) datetime")
    tiles = scenes.crossJoin(spark.range(2, 5).selectExpr("concat('B0', id) band", "id")).selectExpr(
        "scene_id", "band", "32630 + day(datetime) proj_epsg", "0D x0", "20D y0", "10D res", "2 width", "2 height", "0D nodata", "array(id, 10 * id, 100 * id, 0) samples")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = cube.stretch_tiles(tiles, scenes)
        got.explain("formatted")
        moved = [part for part in capsys.readouterr().out.split("\n\n") if "Exchange" in part and "gx#" in part]
        assert not moved
        want = cube.robust_stretch(cube.pivot_bands(tiles, scenes), cube.STEP)
        assert got.columns == want.columns and got.count() == 12
        assert got.exceptAll(want).isEmpty() and got.where("red = 1").count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
