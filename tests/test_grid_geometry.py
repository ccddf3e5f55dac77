"""Grids, masks and areas against brute force: every cell tested against every edge."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from tessera.operators import areas as A
from tessera.operators import grid as Gd
from tessera.sources.tables import Tables

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def _inside(rings_by_feature, x, y):
    """The exact crossing rule, per feature even-odd, any feature."""
    for rings in rings_by_feature:
        n = 0
        for ring in rings:
            k = len(ring)
            for i in range(k):
                x1, y1 = ring[i]
                x2, y2 = ring[(i + 1) % k]
                if (y1 > y) != (y2 > y):
                    if ((x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)) * np.sign(y2 - y1) > 0:
                        n += 1
        if n % 2 == 1:
            return True
    return False


def _brute_mask(feature_rows, res, ix_min, ix_max, iy_min, iy_max):
    rings = [[[(v["x"], v["y"]) for v in ring] for ring in g[0]] for g in feature_rows]
    out = {}
    for iy in range(iy_min, iy_max + 1):
        for ix in range(ix_min, ix_max + 1):
            out[(ix, iy)] = _inside(rings, (ix + 0.5) * res, (iy + 0.5) * res)
    return out


def test_mask_matches_brute_force_on_tables(spark, sf001):
    t = Tables(spark, sf001)
    feats = t.features().toPandas()
    grids = Gd.request_grids(t.requests(), t.raw("aoi_features"))
    g = grids.select("request_id", "aoi_id", "res", "ix_min", "ix_max", "iy_min", "iy_max").toPandas()
    mask = Gd.mask_polygon(grids).toPandas()
    got = {(r.request_id, r.ix, r.iy): r.inside for r in mask.itertuples()}
    want = {}
    for r in g.itertuples():
        rows = list(feats[feats.aoi_id == r.aoi_id].sort_values("feature_id").geom)
        for (ix, iy), inside in _brute_mask(rows, r.res, r.ix_min, r.ix_max, r.iy_min, r.iy_max).items():
            want[(r.request_id, ix, iy)] = inside
    assert got == want


def _features(spark, shapes, epsg=32632):
    rows = [Row(aoi_id=a, feature_id=f, epsg=epsg,
                geom=[[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]])
            for a, f, rings in shapes]
    return spark.createDataFrame(rows, f"aoi_id long, feature_id int, epsg int, geom {GEOM}")


def _requests(spark, ids, res=10.0, clip=True):
    return spark.createDataFrame(
        [(i, i, "c", None, None, None, res, clip, None) for i in ids],
        "request_id long, aoi_id long, collection string, bands array<string>, start_date date, "
        "end_date date, resolution_m double, clip boolean, max_cloud_cover double")


ODD_SHAPES = [
    # concave L
    (1, 0, [[(690000, 5320000), (690300, 5320000), (690300, 5320090), (690090, 5320090),
             (690090, 5320300), (690000, 5320300)]]),
    # square with a hole, ring left open
    (2, 0, [[(690000, 5320000), (690240, 5320000), (690240, 5320240), (690000, 5320240)],
            [(690080, 5320080), (690080, 5320160), (690160, 5320160), (690160, 5320080)]]),
    # two overlapping squares
    (3, 0, [[(690000, 5320000), (690160, 5320000), (690160, 5320160), (690000, 5320160), (690000, 5320000)]]),
    (3, 1, [[(690100, 5320100), (690280, 5320100), (690280, 5320220), (690100, 5320220), (690100, 5320100)]]),
    # edges through cell centres: vertical edge at x = 5 (mod 10), horizontal edge on a centre line
    (4, 0, [[(690005, 5320005), (690055, 5320005), (690055, 5320045), (690005, 5320045)]]),
    # degenerate three-vertex ring
    (5, 0, [[(690000, 5320000), (690100, 5320100), (690000, 5320000)]]),
    # tilted quadrilateral
    (6, 0, [[(690000, 5320106), (690033, 5320000), (690272, 5320072), (690240, 5320173)]]),
]


@pytest.mark.parametrize("res", [10.0, 20.0, 7.0])
def test_mask_matches_brute_force_on_odd_shapes(spark, res):
    f = _features(spark, ODD_SHAPES)
    grids = Gd.request_grids(_requests(spark, [1, 2, 3, 4, 5, 6], res), f)
    mask = Gd.mask_polygon(grids).toPandas()
    got = {(r.request_id, r.ix, r.iy): r.inside for r in mask.itertuples()}
    g = grids.select("request_id", "ix_min", "ix_max", "iy_min", "iy_max").toPandas()
    want = {}
    for r in g.itertuples():
        rows = [[rings] for a, _, rings in ODD_SHAPES if a == r.request_id]
        rows = [[[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in fr[0]]] for fr in rows]
        for (ix, iy), inside in _brute_mask(rows, res, r.ix_min, r.ix_max, r.iy_min, r.iy_max).items():
            want[(r.request_id, ix, iy)] = inside
    assert got == want


def test_clip_crops_to_inside_rectangle_and_keeps_grid_without_clip(spark):
    f = _features(spark, ODD_SHAPES)
    for clip in (True, False):
        grids = Gd.request_grids(_requests(spark, [1, 6], 20.0, clip), f)
        cells = Gd.clip(grids).toPandas()
        stats = Gd.clip_stats(grids).toPandas().set_index("request_id")
        for rid, c in cells.groupby("request_id"):
            s = stats.loc[rid]
            if clip:
                assert c.ix.nunique() == s.width and c.iy.nunique() == s.height
                ins = c[c.inside]
                assert ins.ix.min() == c.ix.min() and ins.ix.max() == c.ix.max()
                assert ins.iy.min() == c.iy.min() and ins.iy.max() == c.iy.max()
            else:
                assert len(c) == s.n_cells
            assert c.inside.sum() == s.n_inside


def test_union_area_and_centroid_count_overlaps_once(spark):
    f = _features(spark, ODD_SHAPES)
    c = A.centroid(f).toPandas().set_index("aoi_id")
    # two squares 160x160 and 180x120 overlapping in 60x60
    area = 160 * 160 + 180 * 120 - 60 * 60
    mx = (160 * 160 * 80 + 180 * 120 * 190 - 60 * 60 * 130) / area
    my = (160 * 160 * 80 + 180 * 120 * 160 - 60 * 60 * 130) / area
    assert c.loc[3].area_m2 == pytest.approx(area, rel=1e-9)
    assert c.loc[3].cx == pytest.approx(690000 + mx, rel=1e-12)
    assert c.loc[3].cy == pytest.approx(5320000 + my, rel=1e-12)
    # the hole subtracts
    assert c.loc[2].area_m2 == pytest.approx(240 * 240 - 80 * 80, rel=1e-9)
    # the L shape
    assert c.loc[1].area_m2 == pytest.approx(300 * 90 + 90 * 210, rel=1e-9)


def test_resolution_is_exact_in_own_zone_and_converted_elsewhere(spark, sf001):
    t = Tables(spark, sf001)
    r = Gd.resolution(t.requests(), t.raw("aoi_features")).toPandas()
    req = t.requests().select("request_id", "resolution_m").toPandas()
    m = r.merge(req, on="request_id")
    utm = m[m.epsg != 4326]
    assert (utm.res == utm.resolution_m).mean() > 0.9
    deg = m[m.epsg == 4326]
    # a metre of latitude is about 1/111 km of a degree
    assert ((deg.res / deg.resolution_m) * 111000).between(0.98, 1.02).all()


def test_row_runs_cover_each_cell_once_with_the_span_flag(spark):
    """Runs against a per-cell test: no gaps, no repeats, the same inside flag."""
    from pyspark.sql import functions as F

    from tessera.functions import geometry as G

    cases = [
        ([], 0, 5),                              # no spans: one outside run
        ([(2, 4)], 0, 5),                        # one span in the middle
        ([(0, 6)], 0, 5),                        # span covering the whole window
        ([(-3, 1), (4, 9)], 0, 5),               # spans reaching past both ends
        ([(1, 2), (3, 4), (5, 6)], 0, 5),        # alternating single cells
        ([(2, 3)], 2, 2),                        # one-cell window, inside
        ([(7, 9)], 0, 5),                        # span entirely right of the window
        ([(-4, -1), (1, 3)], -2, 4),             # negative indices
    ]
    rows = [Row(case=i, spans=[Row(lo=lo, hi=hi) for lo, hi in s], lo=lo, hi=hi)
            for i, (s, lo, hi) in enumerate(cases)]
    df = spark.createDataFrame(rows, "case int, spans array<struct<lo:bigint,hi:bigint>>, lo bigint, hi bigint")
    runs = df.select("case", "spans", F.explode(G.row_runs(F.col("spans"), F.col("lo"), F.col("hi"))).alias("r"))
    cells = runs.select("case", "spans", F.explode(F.sequence("r.a", "r.b")).alias("ix"), F.col("r.inside").alias("inside"))
    checked = cells.select("case", "ix", "inside", G.in_spans(F.col("spans"), F.col("ix")).alias("brute"))
    got = {}
    for r in checked.collect():
        assert r["inside"] == r["brute"], (r["case"], r["ix"])
        got.setdefault(r["case"], []).append(r["ix"])
    for i, (_, lo, hi) in enumerate(cases):
        assert sorted(got[i]) == list(range(lo, hi + 1)), i
