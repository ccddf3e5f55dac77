"""Output pixel grids, polygon masks and clipping for every request.

A request's grid has square pixels of size ``res`` in its area's CRS, with edges on
multiples of ``res`` counted from the CRS origin:
``ix`` runs from ``floor(xmin/res)`` to ``ceil(xmax/res) - 1`` (likewise ``iy``) and
cell (ix, iy) has centre ``((ix + 0.5) * res, (iy + 0.5) * res)``.

``request_grids`` computes, in one row per request, the grid ranges, the inside
spans of every grid row and the rectangle of inside cells.  Cells are exploded only
by the jobs that return cells, so a mask costs O(edges) per grid row, and no job
here shuffles anything but the request-to-area join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators import areas as A
from tessera.session import materialize, spread

#: Cells of a block of grid rows, unless a single row has more.
BLOCK_CELLS = 1 << 14


def request_areas(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Requests (one per request_id) joined to their area rows; unmatched drop out."""
    a = A.areas(features)
    return requests.join(a, "aoi_id", "inner")


def resolution(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Each request's pixel size in its area's CRS units (``request_id, epsg, res``)."""
    ra = request_areas(requests.filter(F.col("resolution_m").isNotNull()), features)
    ra = A.with_resolution(ra, "resolution_m")
    return ra.select("request_id", "epsg", "res")


def request_grids(requests: DataFrame, features: DataFrame) -> DataFrame:
    """One row per request with a resolution and an area, carrying its whole grid.

    Columns: request ids and options, ``epsg``, ``res``, grid ranges
    ``ix_min..iy_max``, ``edges`` (area edges in its CRS), ``rows`` (inside spans
    of every grid row), ``n_inside``, the inside rectangle ``kx_min..ky_max`` (null
    when nothing is inside) and the kept window ``wx_min..wy_max``: the inside
    rectangle when clipping (clip true or null), else the whole grid.

    The table is small (one row per request) and read by several branches of a
    cube plan, so it is materialized once to the checkpoint folder.
    Each row fans out into its request's cells downstream, so a written table with
    fewer partitions than the cores is read back hash partitioned on ``request_id``.
    """
    ra = spread(request_areas(requests.filter(F.col("resolution_m").isNotNull()), features), "request_id")
    ra = A.with_resolution(ra, "resolution_m")
    ra = ra.withColumn("own", F.expr(G.sql_bbox(A._all_geoms())))
    res = F.col("res")
    ra = ra.withColumns({
        "ix_min": F.floor(F.col("own.xmin") / res),
        "ix_max": F.ceil(F.col("own.xmax") / res) - 1,
        "iy_min": F.floor(F.col("own.ymin") / res),
        "iy_max": F.ceil(F.col("own.ymax") / res) - 1,
        "edges": F.expr(A._edges("feats")),
    })
    ra = ra.withColumn("rows", G.grid_row_spans("edges", "res", "ix_min", "ix_max", "iy_min", "iy_max"))
    filled = F.filter("rows", lambda r: F.size(r["spans"]) > 0)
    ra = ra.withColumn("filled", filled)
    has = F.size("filled") > 0
    ra = ra.withColumns({
        "n_inside": F.aggregate("filled", F.lit(0).cast("long"), lambda acc, r: acc + G.span_count(r["spans"])),
        "kx_min": F.when(has, F.array_min(F.transform("filled", lambda r: r["spans"][0]["lo"]))),
        "kx_max": F.when(has, F.array_max(F.transform("filled", lambda r: F.element_at(r["spans"], -1)["hi"])) - 1),
        "ky_min": F.when(has, F.col("filled")[0]["iy"]),
        "ky_max": F.when(has, F.element_at("filled", -1)["iy"]),
        "clip": F.coalesce(F.col("clip"), F.lit(True)),
    }).drop("filled", "own")
    clip = F.col("clip")
    ra = ra.withColumns({
        "wx_min": F.when(clip, F.col("kx_min")).otherwise(F.col("ix_min")),
        "wx_max": F.when(clip, F.col("kx_max")).otherwise(F.col("ix_max")),
        "wy_min": F.when(clip, F.col("ky_min")).otherwise(F.col("iy_min")),
        "wy_max": F.when(clip, F.col("ky_max")).otherwise(F.col("iy_max")),
    }).drop("feats")
    return materialize(ra).repartition("request_id")


def grid_build(grids: DataFrame) -> DataFrame:
    return grids.select("request_id", "epsg", "res", "ix_min", "ix_max", "iy_min", "iy_max")


def block_rows(grids: DataFrame) -> DataFrame:
    """Grids with ``block_height``, their rows per block, and ``n_blocks``; those without kept cells go."""
    g = grids.filter(F.col("wx_min").isNotNull())
    height = F.greatest(F.lit(1), F.floor(F.lit(BLOCK_CELLS) / (F.col("wx_max") - F.col("wx_min") + 1)))
    return g.withColumn("block_height", height).withColumn(
        "n_blocks", F.floor((F.col("wy_max") - F.col("wy_min")) / height) + 1)


def block_span() -> dict[str, F.Column]:
    """First and last grid row of a block, as columns ``by_min`` and ``by_max``."""
    low = F.col("wy_min") + F.col("block") * F.col("block_height")
    return {"by_min": low, "by_max": F.least(F.col("wy_max"), low + F.col("block_height") - 1)}


def blocks(grids: DataFrame) -> DataFrame:
    """Grids cut into blocks of kept rows: ``block``, its first and last row, and ``rows`` of its own."""
    b = block_rows(grids).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    b = b.withColumns(block_span())
    own = F.slice("rows", (F.col("by_min") - F.col("iy_min") + 1).cast("int"), (F.col("by_max") - F.col("by_min") + 1).cast("int"))
    return b.withColumn("rows", own)


def window_blocks(grids: DataFrame, keep=("request_id",)) -> DataFrame:
    """One row per request and block of kept grid rows, dealt to the tasks by block.

    Cells are only made from here on, so a large area keeps many tasks busy.
    """
    return blocks(grids).select(*keep, "block", "res", "wx_min", "wx_max", "rows").repartition("request_id", "block")


def window_runs(grids: DataFrame, keep=("request_id",)) -> DataFrame:
    """One row per run of kept cells of a grid row that are all inside or all outside.

    Columns: the ``keep`` columns, ``res``, ``iy`` and the run's ``a, b`` (closed
    column range) and ``inside``.  Exploding ``a..b`` gives the cells with their
    flag, without testing each cell against the row's spans.
    """
    r = window_blocks(grids, keep).select(*keep, "res", "wx_min", "wx_max", F.inline("rows"))
    runs = G.row_runs(F.col("spans"), F.col("wx_min").cast("long"), F.col("wx_max").cast("long"))
    return r.select(*keep, "res", "iy", F.inline(runs))


def window_cells(grids: DataFrame, keep=("request_id",)) -> DataFrame:
    """One row per kept cell: ``ix, iy, inside`` (and the ``keep`` columns, ``res``)."""
    c = window_runs(grids, keep)
    return c.select(*keep, "res", "iy", F.explode(F.sequence("a", "b")).alias("ix"), "inside")


def mask_polygon(grids: DataFrame) -> DataFrame:
    """Every cell of each request's full grid, with its centre and inside flag."""
    full = grids.withColumns({"wx_min": F.col("ix_min"), "wx_max": F.col("ix_max"),
                              "wy_min": F.col("iy_min"), "wy_max": F.col("iy_max")})
    c = window_cells(full)
    return c.select("request_id", "ix", "iy",
                    ((F.col("ix") + 0.5) * F.col("res")).alias("x"),
                    ((F.col("iy") + 0.5) * F.col("res")).alias("y"), "inside")


def clip(grids: DataFrame) -> DataFrame:
    """Kept cells: the inside rectangle when clipping, else the whole grid."""
    return window_cells(grids).select("request_id", "ix", "iy", "inside")


def clip_stats(grids: DataFrame) -> DataFrame:
    """Grid size, inside cells and cropped width and height per request."""
    w = F.coalesce(F.col("kx_max") - F.col("kx_min") + 1, F.lit(0))
    h = F.coalesce(F.col("ky_max") - F.col("ky_min") + 1, F.lit(0))
    n = (F.col("ix_max") - F.col("ix_min") + 1) * (F.col("iy_max") - F.col("iy_min") + 1)
    return grids.select("request_id", n.cast("long").alias("n_cells"), "n_inside",
                        w.cast("long").alias("width"), h.cast("long").alias("height"))
