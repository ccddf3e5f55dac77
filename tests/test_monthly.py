"""Monthly products against SQL over the raw tables, and against single cells in Python."""

import os
from collections import Counter

import duckdb
import pytest

from tessera import jobs
from tessera.operators import cube
from tessera.plans import monthly
from tessera.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("block", [256, 7])
def test_composite_equals_its_sql(spark, root, monkeypatch, block):
    monkeypatch.setattr(cube, "BLOCK", block)
    con = duckdb.connect()
    for name in ("scene_items", "scene_tiles"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    want = con.execute(monthly.MONTHLY_COMPOSITE_SQL).fetchall()
    found = jobs.catalog_monthly_composite(spark, root).collect()
    assert want and Counter(map(tuple, found)) == Counter(want)


def crossed(ring, x, y):
    """Whether a ray from (x, y) crosses the ring an odd number of times."""
    hits = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1], strict=True):
        side = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        hits += (y1 > y) != (y2 > y) and side * (1 if y2 > y1 else -1) > 0
    return hits % 2 == 1


@pytest.mark.parametrize("block", [256, 7])
def test_land_cover_counts_single_cells(spark, root, monkeypatch, block):
    """Two made-up triangles that overlap around a tile, and one where no tile is."""
    monkeypatch.setattr(cube, "BLOCK", block)
    t = Tables(spark, root)
    tiles = t.tiles().where("band = 'SCL'").select("scene_id", "proj_epsg", "x0", "y0", "res", "width", "nodata", "samples").collect()
    dates = {r.scene_id: r.datetime for r in t.scenes().select("scene_id", "datetime").collect() if r.datetime}
    tile = next(r for r in tiles if r.scene_id in dates)
    epsg, x0, y0 = tile.proj_epsg, tile.x0, tile.y0
    rings = {1: [(x0 - 90.0, y0 - 400.0), (x0 + 500.0, y0 - 170.0), (x0 + 33.0, y0 + 75.0)],
             2: [(x0 + 100.0, y0 - 300.0), (x0 + 300.0, y0 - 300.0), (x0 + 200.0, y0 - 10.0)],
             3: [(x0 + 9e5, y0), (x0 + 9e5 + 100, y0), (x0 + 9e5, y0 + 100)]}
    regions = spark.createDataFrame([(k, epsg, [[[{"x": x, "y": y} for x, y in ring]]]) for k, ring in rings.items()],
                                    "region int, proj_epsg int, geom array<array<array<struct<x:double,y:double>>>>")

    newest = {}
    own = [r for r in tiles if r.proj_epsg == epsg and r.scene_id in dates]
    for r in sorted(sorted(own, key=lambda r: r.scene_id, reverse=True), key=lambda r: dates[r.scene_id]):
        for i, v in enumerate(r.samples):
            if v is not None and v != r.nodata:
                at = r.x0 / 20 + i % r.width, r.y0 / 20 - i // r.width - 1
                newest[dates[r.scene_id].date().replace(day=1), *at] = v
    months = {dates[r.scene_id].date().replace(day=1) for r in own}
    want = {}
    for region, ring in rings.items():
        low, high = ([int(f(p[k] for p in ring) // 20) for k in (0, 1)] for f in (min, max))
        cells = [(x, y) for x in range(low[0], high[0] + 1) for y in range(low[1], high[1] + 1) if crossed(ring, (x + 0.5) * 20, (y + 0.5) * 20)]
        for month in months:
            classes = Counter(newest[month, *c] for c in cells if (month, *c) in newest)
            want[region, month] = len(cells), classes.total(), dict(classes)
    found = monthly.land_cover(regions, t.tiles(), t.scenes()).collect()
    assert {(r.region, r.month): (r.n_cells, r.n_seen, r.class_cells) for r in found} == want and len(found) == len(want)
    assert any(n for _, n, _ in want.values())
