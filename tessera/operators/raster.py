"""Raster tiles: pixel explode, crop, nearest-neighbour resampling and warping.

A tile is one band of one scene: ``samples`` row-major from the top-left corner
``(x0, y0)`` in ``proj_epsg`` with square pixels of size ``res``.  Sample (row, col)
has centre ``(x0 + (col + 0.5) * res, y0 - (row + 0.5) * res)``; a sample equal to
``nodata`` is null (a null ``nodata`` masks nothing).

Nearest-neighbour sampling of a target cell reads column ``floor((x - x0) / res)``
and row ``floor((y0 - y) / res)`` at the cell centre taken into the tile's CRS.  Only
target cells whose index range meets the tile are exploded, so the work is
proportional to the output, and every step is a narrow transformation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import projection as P
from tessera.operators import areas as A
from tessera.operators import search as S
from tessera.session import spread

#: Samples of tiles that a task warps.
TASK_SAMPLES = 1 << 21


def masked(sample, nodata) -> F.Column:
    """A raw sample as a double, null where it equals the tile's nodata value."""
    s = sample.cast("double")
    return F.when(nodata.isNotNull() & (s == nodata), F.lit(None).cast("double")).otherwise(s)


def deal(rows: DataFrame, tiles: DataFrame, *keys: str, most: int) -> DataFrame:
    """Rows made from tiles, dealt by ``keys`` to so many tasks that each has about ``most`` samples or fewer."""
    samples = tiles.agg(F.sum(F.col("width").cast("long") * F.col("height"))).first()[0] or 0
    return spread(rows, *keys, tasks=samples // most)


def tile_pixels(tiles: DataFrame) -> DataFrame:
    """One row per tile sample with its centre coordinates and masked value."""
    p = tiles.select("scene_id", "band", "proj_epsg", "x0", "y0", "res", "width", "nodata",
                     F.posexplode("samples").alias("pos", "sample"))
    row = (F.col("pos") / F.col("width")).cast("int")
    col = (F.col("pos") % F.col("width")).cast("int")
    return p.select(
        "scene_id", "band", "proj_epsg", row.alias("row"), col.alias("col"),
        (F.col("x0") + (col + 0.5) * F.col("res")).alias("x"),
        (F.col("y0") - (row + 0.5) * F.col("res")).alias("y"),
        masked(F.col("sample"), F.col("nodata")).alias("value"))


def tile_extent_in(target_epsg: str) -> F.Column:
    """A box, in ``target_epsg`` (SQL), that holds all of the tile.

    An edge bends between its ends, at most by about as much as its middle lies beside
    the straight line; the box of corners and middles is widened by that.
    """
    x0, y0 = "x0", "y0"
    x1, y1 = "(x0 + width * res)", "(y0 - height * res)"
    xm, ym = f"(({x0} + {x1}) / 2)", f"(({y0} + {y1}) / 2)"
    v = P.fresh("v")
    pts = ", ".join(P.sql_transform(px, py, "proj_epsg", target_epsg)
                    for px, py in [(x0, y0), (x1, y0), (x0, y1), (x1, y1), (xm, y0), (xm, y1), (x0, ym), (x1, ym)])

    def bend(p: str, axis: str) -> str:
        # Places of each edge's middle and of its two ends.
        return "greatest(" + ", ".join(f"abs({p}[{m}].{axis} - ({p}[{a}].{axis} + {p}[{b}].{axis}) / 2)"
                                       for m, a, b in ((4, 0, 1), (5, 2, 3), (6, 0, 2), (7, 1, 3))) + ")"

    return F.expr(P.sql_let(f"array({pts})", lambda p: (
        f"named_struct('xmin', array_min(transform({p}, {v} -> {v}.x)) - {bend(p, 'x')}, "
        f"'ymin', array_min(transform({p}, {v} -> {v}.y)) - {bend(p, 'y')}, "
        f"'xmax', array_max(transform({p}, {v} -> {v}.x)) + {bend(p, 'x')}, "
        f"'ymax', array_max(transform({p}, {v} -> {v}.y)) + {bend(p, 'y')})")))


def span(lo: str, hi: str) -> F.Column:
    """``lo..hi`` as an array, or null (no rows once exploded) where ``lo > hi``.

    Empty windows are dropped by the explode rather than by a filter: a filter
    would be pushed below the projections and inline the tile extent several times.
    """
    return F.when(F.col(lo) <= F.col(hi), F.sequence(F.col(lo), F.col(hi)))


def sample_to_grid(pairs: DataFrame, g_epsg: str = "g_epsg", g_res: str = "g_res",
                   window=("wx_min", "wx_max", "wy_min", "wy_max"), extent: str | None = None) -> DataFrame:
    """Nearest-neighbour samples of tiles onto target grids.

    ``pairs`` holds one row per (target grid, tile) with the grid's CRS, pixel size
    and index window, and the tile columns.  Returns the pair rows (without the
    samples) plus ``ix, iy, value`` for every window cell whose centre, taken to the
    tile's CRS, lies in the tile.  ``extent`` names a column already holding the
    tile's box in the grid's CRS, if the caller has one.
    """
    ge, gr = F.col(g_epsg), F.col(g_res)
    wx0, wx1, wy0, wy1 = (F.col(c) for c in window)
    same = ge == F.col("proj_epsg")
    x0, y0, tr = F.col("x0"), F.col("y0"), F.col("res")
    native = F.struct(x0.alias("xmin"), (y0 - F.col("height") * tr).alias("ymin"),
                      (x0 + F.col("width") * tr).alias("xmax"), y0.alias("ymax"))
    ext = F.when(same, native).otherwise(F.col(extent) if extent else tile_extent_in(g_epsg))
    p = pairs.withColumn("_ext", ext)
    p = p.withColumns({
        "_ix0": F.greatest(wx0, F.ceil(F.col("_ext.xmin") / gr - 0.5) - 1),
        "_ix1": F.least(wx1, F.floor(F.col("_ext.xmax") / gr - 0.5) + 1),
        "_iy0": F.greatest(wy0, F.ceil(F.col("_ext.ymin") / gr - 0.5) - 1),
        "_iy1": F.least(wy1, F.floor(F.col("_ext.ymax") / gr - 0.5) + 1),
    })
    p = p.withColumn("iy", F.explode(span("_iy0", "_iy1")))
    p = p.withColumn("ix", F.explode(span("_ix0", "_ix1")))
    xc, yc = (F.col("ix") + 0.5) * gr, (F.col("iy") + 0.5) * gr
    p = P.with_transform(p, xc, yc, ge, F.col("proj_epsg"), out="_t")
    col = F.floor((F.col("_t_x") - x0) / tr)
    row = F.floor((y0 - F.col("_t_y")) / tr)
    p = p.withColumns({"_col": col, "_row": row})
    # Cells whose point falls outside the tile yield no row.  The test is an
    # explode of a zero- or one-element array rather than a filter: a filter would
    # be pushed below the projection stages and inline them several times over.
    inside = ((F.col("_col") >= 0) & (F.col("_col") < F.col("width"))
              & (F.col("_row") >= 0) & (F.col("_row") < F.col("height")))
    value = masked(F.get(F.col("samples"), (F.col("_row") * F.col("width") + F.col("_col")).cast("int")),
                   F.col("nodata"))
    hit = F.when(inside, F.array(value)).otherwise(F.array().cast("array<double>"))
    keep = [c for c in p.columns if c not in ("_ext", "_ix0", "_ix1", "_iy0", "_iy1", "_t_x", "_t_y",
                                              "_col", "_row", "samples")]
    return p.select(*keep, F.explode(hit).alias("value"))


def _tile_cols():
    return ["scene_id", "band", "proj_epsg", "x0", "y0", "res", "width", "height", "nodata", "samples"]


def resample(tiles: DataFrame, target: float = 20.0) -> DataFrame:
    """Every tile on the grid of ``target``-sized cells of its own CRS."""
    t = tiles.select(*_tile_cols())
    x0, y0, r = F.col("x0"), F.col("y0"), F.col("res")
    t = t.withColumns({
        "g_epsg": F.col("proj_epsg"), "g_res": F.lit(float(target)),
        "wx_min": F.floor(x0 / target) - 1, "wx_max": F.ceil((x0 + F.col("width") * r) / target) + 1,
        "wy_min": F.floor((y0 - F.col("height") * r) / target) - 1, "wy_max": F.ceil(y0 / target) + 1,
    })
    s = sample_to_grid(t)
    return s.select("scene_id", "band", "ix", "iy", "value")


def reproject(tiles: DataFrame, degrees: float = 0.0001) -> DataFrame:
    """Every tile warped by nearest neighbour onto a lon/lat grid of ``degrees`` cells.

    Tiles are dealt to many tasks first: their few bytes grow into many cells.
    """
    t = deal(tiles.select(*_tile_cols()), tiles, "scene_id", "band", most=TASK_SAMPLES).withColumns({"g_epsg": F.lit(P.LONLAT), "g_res": F.lit(float(degrees))})
    t = t.withColumn("_ll", tile_extent_in(str(P.LONLAT)))
    t = t.withColumns({
        "wx_min": F.floor(F.col("_ll.xmin") / degrees) - 1, "wx_max": F.ceil(F.col("_ll.xmax") / degrees) + 1,
        "wy_min": F.floor(F.col("_ll.ymin") / degrees) - 1, "wy_max": F.ceil(F.col("_ll.ymax") / degrees) + 1,
    })
    s = sample_to_grid(t, extent="_ll")
    return s.select("scene_id", "band", "ix", "iy", "value")


def crop_bbox(features: DataFrame, tiles: DataFrame, cell_m: float = 1000.0) -> DataFrame:
    """Samples of each tile whose centre lies in an area's closed box, same CRS only.

    Areas and tiles are paired by an equi-join on (CRS, metre cell) with the box
    test as residual, so no CRS-wide nested loop is formed.
    """
    b = A.bounds(features).select("aoi_id", F.col("epsg").alias("proj_epsg"),
                                  F.struct("xmin", "ymin", "xmax", "ymax").alias("box"))
    t = tiles.select(*_tile_cols())
    r = F.col("res")
    t = t.withColumn("bbox", F.struct(
        F.col("x0").alias("xmin"), (F.col("y0") - F.col("height") * r).alias("ymin"),
        (F.col("x0") + F.col("width") * r).alias("xmax"), F.col("y0").alias("ymax")))
    j = S.box_join(b, t, keys=("proj_epsg",), cell_deg=cell_m)
    x0, y0 = F.col("x0"), F.col("y0")
    j = j.withColumns({
        "_c0": F.greatest(F.lit(0), F.ceil((F.col("box.xmin") - x0) / r - 0.5) - 1),
        "_c1": F.least(F.col("width") - 1, F.floor((F.col("box.xmax") - x0) / r - 0.5) + 1),
        "_r0": F.greatest(F.lit(0), F.ceil((y0 - F.col("box.ymax")) / r - 0.5) - 1),
        "_r1": F.least(F.col("height") - 1, F.floor((y0 - F.col("box.ymin")) / r - 0.5) + 1),
    }).filter((F.col("_c0") <= F.col("_c1")) & (F.col("_r0") <= F.col("_r1")))
    j = j.withColumn("row", F.explode(F.sequence(F.col("_r0").cast("int"), F.col("_r1").cast("int"))))
    j = j.withColumn("col", F.explode(F.sequence(F.col("_c0").cast("int"), F.col("_c1").cast("int"))))
    cx = x0 + (F.col("col") + 0.5) * r
    cy = y0 - (F.col("row") + 0.5) * r
    j = j.filter((cx >= F.col("box.xmin")) & (cx <= F.col("box.xmax"))
                 & (cy >= F.col("box.ymin")) & (cy <= F.col("box.ymax")))
    value = masked(F.get(F.col("samples"), F.col("row") * F.col("width") + F.col("col")), F.col("nodata"))
    return j.select("aoi_id", "scene_id", "band", "row", "col", value.alias("value"))
