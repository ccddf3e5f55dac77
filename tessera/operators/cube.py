"""Cube assembly: fusing scenes, band pivots, time axes, previews and tags.

Fusing ("mosaic") keeps, per output cell and time step, the non-null value of the
least scene_id.  It is written as ``min_by(value, order if value is not null)``.  Where the
winner's name isn't needed, the order is a number, which lets Spark aggregate by hashing;
a text makes it sort.  Pivoting bands happens in the same aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.raster import deal, masked

FILL_MASK = "FILL_MASK"
RGB = ("B04", "B03", "B02")
#: Cells on a side of the blocks in which tiles of one time meet, and what a time step and a block are known by.
BLOCK = 256
STEP = ["collection", "datetime", "proj_epsg"]
LAYER = [*STEP, "bx", "by"]
#: Samples fused in a task, whose cells then fit in its memory.
TASK_SAMPLES = 1 << 21


def _winner(value="value", scene="scene_id", when=None):
    v = F.col(value)
    cond = v.isNotNull() if when is None else (v.isNotNull() & when)
    key = F.when(cond, F.col(scene))
    return F.min_by(v, key), F.min(key)


def mosaic(pixels: DataFrame, keys) -> DataFrame:
    """Fuse candidate rows per ``keys``: first valid (least scene_id) value wins."""
    value, scene = _winner()
    return pixels.groupBy(*keys).agg(value.alias("value"), scene.alias("scene_id"),
                                     F.count(F.lit(1)).alias("n_scenes"),
                                     F.count("value").alias("n_valid"))


def mosaic_request(pixels: DataFrame) -> DataFrame:
    """Per (request, time, band, cell): the fused value, its scene and the candidate count."""
    m = mosaic(pixels, ["request_id", "time", "band", "ix", "iy"])
    return m.select("request_id", "time", "band", "ix", "iy", "value", "scene_id", "n_scenes")


def tile_pieces(tiles: DataFrame, *keep: str) -> DataFrame:
    """Tiles cut along the blocks (``bx``, ``by``) of their CRS-wide cell grid.

    A piece has the samples of its block's rows, ``height`` of them below grid row ``top``, and
    all columns of the tile from ``left`` on.  ``keep`` are further columns.
    """
    left, top = (F.round(F.col(c) / F.col("res")).cast("long") for c in ("x0", "y0"))
    t = tiles.select(*keep, left.alias("left"), top.alias("top"), "width", "height", "nodata", "samples")
    first, last = (F.floor(c / BLOCK) for c in (F.col("top") - F.col("height"), F.col("top") - 1))
    t = t.withColumn("by", F.explode(F.sequence(first, last)))
    above = F.greatest(F.lit(0), F.col("top") - (F.col("by") + 1) * BLOCK)
    rows = F.least(F.col("height"), F.col("top") - F.col("by") * BLOCK) - above
    own = F.slice("samples", (above * F.col("width") + 1).cast("int"), (rows * F.col("width")).cast("int"))
    t = t.withColumns({"samples": own, "top": F.col("top") - above, "height": rows})
    return t.withColumn("bx", F.explode(F.sequence(F.floor(F.col("left") / BLOCK), F.floor((F.col("left") + F.col("width") - 1) / BLOCK))))


def piece_cells(pieces: DataFrame) -> DataFrame:
    """Every sample of the pieces with its cell: ``gx = x0/res + col``, ``gy = y0/res - row - 1``."""
    p = pieces.select("*", F.posexplode("samples").alias("pos", "sample"))
    row = (F.col("pos") / F.col("width")).cast("long")
    p = p.withColumns({"gx": F.col("left") + F.col("pos") % F.col("width"), "gy": F.col("top") - row - 1})
    return p.filter(F.floor(F.col("gx") / BLOCK) == F.col("bx")).withColumn("value", masked(F.col("sample"), F.col("nodata")))


def tile_cells(tiles: DataFrame, scenes: DataFrame, steps: DataFrame | None = None) -> DataFrame:
    """Every tile sample on its CRS-wide cell grid, as in ``piece_cells``.

    Tiles are dealt by time and block before their samples become rows, so tiles that
    overlap meet in one task and no pixel is shuffled.  ``rank`` orders the scenes of one
    time by scene_id.  Scenes without a datetime are dropped.  ``steps`` holds further
    columns for each time step (``STEP``), which tiles take along.
    """
    of_time = Window.partitionBy("collection", "datetime").orderBy("scene_id")
    s = scenes.filter(F.col("datetime").isNotNull()).select("scene_id", "collection", "datetime")
    t = tiles.join(s.withColumn("rank", F.row_number().over(of_time)), "scene_id")
    more = [c for c in steps.columns if c not in STEP] if steps is not None else []
    if more:
        t = t.join(steps, STEP, "left")
    pieces = tile_pieces(t, "scene_id", "rank", *STEP, "band", "res", *more)
    return piece_cells(deal(pieces, tiles, *LAYER, most=TASK_SAMPLES)).select(*LAYER, "band", "res", "gx", "gy", "scene_id", "rank", "value", *more)


def mosaic_tiles(tiles: DataFrame, scenes: DataFrame) -> DataFrame:
    """Scenes of one collection sharing a datetime fused per band on each CRS grid."""
    m = mosaic(tile_cells(tiles, scenes), [*LAYER, "band", "res", "gx", "gy"])
    return m.select("collection", "datetime", "proj_epsg", "band", "res", "gx", "gy",
                    "value", "scene_id", "n_valid")


def pivot_bands(tiles: DataFrame, scenes: DataFrame, bands=("B02", "B03", "B04"), res: float = 10.0,
                steps: DataFrame | None = None) -> DataFrame:
    """Fused layers of the given bands at one pixel size, one column per band, and the other columns of ``steps``."""
    g = tile_cells(tiles.filter((F.col("res") == res) & F.col("band").isin(list(bands))), scenes, steps)
    more = [c for c in steps.columns if c not in STEP] if steps is not None else []
    fused = g.groupBy(*LAYER, "gx", "gy", *more).agg(*[_winner(scene="rank", when=F.col("band") == b)[0].alias(b) for b in bands])
    return fused.drop("bx", "by")


def unpivot_bands(wide: DataFrame, keys, bands=RGB) -> DataFrame:
    """Chosen band columns stacked back into ``band, band_pos, value`` rows; nulls kept."""
    items = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(i).alias("band_pos"),
                               F.col(b).cast("double").alias("value")) for i, b in enumerate(bands)])
    return wide.select(*keys, F.inline(items))


def step_percentiles(wide: DataFrame, step_keys, bands=RGB, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """The 2nd and 98th percentiles of each step, ``p2`` and ``p98``.

    They are taken over all non-null values of ``bands`` together, exactly (linear
    interpolation at ``q * (n - 1)``) or approximately.
    """
    long = wide.select(*step_keys, F.explode(F.array(*[F.col(b).cast("double") for b in bands])).alias("v"))
    long = long.filter(F.col("v").isNotNull())
    qs = F.array(F.lit(0.02), F.lit(0.98))
    q = F.percentile_approx("v", qs, accuracy) if approx else F.percentile("v", qs)
    return long.groupBy(*step_keys).agg(q.alias("q")).select(
        *step_keys, F.col("q")[0].cast("double").alias("p2"), F.col("q")[1].cast("double").alias("p98"))


def stretch(wide: DataFrame, bands=RGB, names=("red", "green", "blue")) -> DataFrame:
    """Values mapped to [0, 1] between each row's ``p2`` and ``p98``; nulls where these are equal."""
    span = F.col("p98") - F.col("p2")

    def mapped(c):
        v = F.col(c).cast("double")
        return F.when((span > 0) & v.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), (v - F.col("p2")) / span)))

    rest = [c for c in wide.columns if c not in (*bands, "p2", "p98")]
    return wide.select(*rest, *[mapped(b).alias(n) for b, n in zip(bands, names)])


def robust_stretch(wide: DataFrame, step_keys, bands=RGB, approx: bool = False,
                   accuracy: int = 10000, names=("red", "green", "blue")) -> DataFrame:
    """RGB preview: per step, values mapped to [0, 1] between the joint 2nd and 98th percentiles."""
    stats = step_percentiles(wide, step_keys, bands, approx, accuracy)
    return stretch(wide.join(stats, list(step_keys), "left"), bands, names)


def stretch_tiles(tiles: DataFrame, scenes: DataFrame, approx: bool = False) -> DataFrame:
    """The robust stretch of fused tiles, whose percentiles travel with tiles and not with pixels."""
    stats = step_percentiles(pivot_bands(tiles, scenes), STEP, approx=approx)
    return stretch(pivot_bands(tiles, scenes, steps=stats))


AXIS_NAMES = (("latitude", "longitude"), ("lat", "lon"), ("Y", "X"), ("y", "x"))


def normalize_dims(cube: DataFrame, bands) -> DataFrame:
    """Axis columns renamed to ``y``/``x`` and ordered ``time, y, x``, then bands.

    Column names are matched exactly, so ``Y``/``X`` differ from ``y``/``x``.  A cube
    without a time column gets a null ``time``.
    """
    cols = cube.columns
    for ny, nx in AXIS_NAMES:
        if ny in cols and nx in cols:
            y, x = F.col(f"`{ny}`"), F.col(f"`{nx}`")
            break
    else:
        raise ValueError(f"no y/x axis columns in {cols}")
    time = F.col("time") if "time" in cols else F.lit(None).cast("timestamp_ntz")
    return cube.select(time.alias("time"), y.alias("y"), x.alias("x"), *[F.col(b) for b in bands])


def drop_fill_mask(tiles: DataFrame) -> DataFrame:
    """Rasters without the helper band FILL_MASK; it is never applied as a mask."""
    return tiles.filter(F.col("band") != F.lit(FILL_MASK))


def tag_metadata(requests: DataFrame, features: DataFrame, data_source: str) -> DataFrame:
    """Exactly three tags per request: ``crs`` (EPSG:code), ``data_source``, ``collection``."""
    epsg = features.groupBy("aoi_id").agg(F.min("epsg").alias("epsg"))
    return requests.join(epsg, "aoi_id").select(
        "request_id", F.concat(F.lit("EPSG:"), F.col("epsg").cast("string")).alias("crs"),
        F.lit(data_source).alias("data_source"), "collection")


def clear_metadata(df: DataFrame) -> DataFrame:
    """The same columns with all field metadata removed."""
    return df.select(*[F.col(f"`{c}`").alias(c, metadata={}) for c in df.columns])


# ---------------------------------------------------------------- time axes

def steps(matches: DataFrame) -> DataFrame:
    """Distinct time steps of each request: scenes sharing a datetime fuse."""
    return matches.groupBy("request_id", F.col("datetime").alias("time")).agg(
        F.count_distinct("scene_id").alias("n_scenes"))


def sort_time(matches: DataFrame) -> DataFrame:
    """Each match with its 1-based step: the dense rank of its datetime in the request."""
    w = Window.partitionBy("request_id").orderBy("datetime")
    return matches.select("request_id", "scene_id", F.col("datetime").alias("time"),
                          F.dense_rank().over(w).cast("int").alias("step"))


def time_slice(matches: DataFrame, i: int = 0) -> DataFrame:
    """The i-th (0-based) distinct time step of each request, labelled by its date."""
    s = steps(matches)
    w = Window.partitionBy("request_id").orderBy("time")
    s = s.withColumn("_k", F.row_number().over(w) - 1).filter(F.col("_k") == i)
    return s.select("request_id", "time", F.date_format("time", "yyyy-MM-dd").alias("label"), "n_scenes")


def stack_time(matches: DataFrame) -> DataFrame:
    """Image-path axis: one step per scene, dated to midnight, never fused."""
    t = F.date_trunc("day", F.col("datetime")).cast("timestamp_ntz")
    m = matches.withColumn("time", t)
    w = Window.partitionBy("request_id").orderBy("time", "scene_id")
    return m.select("request_id", "scene_id", "time", F.row_number().over(w).cast("int").alias("step"))


def shape(matches: DataFrame, grids: DataFrame) -> DataFrame:
    """Time steps, height and width per request with a match and a kept cell.

    The kept cells are the grid window (a full rectangle), so its extent is the
    count of distinct rows and columns.
    """
    n_t = matches.groupBy("request_id").agg(F.count_distinct("datetime").alias("n_times"))
    hw = grids.filter(F.col("wx_min").isNotNull()).select(
        "request_id", (F.col("wy_max") - F.col("wy_min") + 1).cast("long").alias("height"),
        (F.col("wx_max") - F.col("wx_min") + 1).cast("long").alias("width"))
    return n_t.join(hw, "request_id").select("request_id", "n_times", "height", "width")
