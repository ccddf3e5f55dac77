"""Monthly products of all that a catalog covers: cloud-free maps, and land cover of regions.

Both work on whole CRS-wide grids.  Tiles are cut along the blocks of these grids before
their samples become rows, so pieces of tiles are shuffled, never pixels, and a region of any
size is spread over as many tasks as it has blocks and months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators import cube as C
from tessera.operators.raster import deal, masked
from tessera.plans.blocks import UNCLEAR
from tessera.session import materialize


def _dated(scenes: DataFrame) -> DataFrame:
    """Scenes that have a datetime, with the first day of its month."""
    return scenes.filter(F.col("datetime").isNotNull()).select(
        "scene_id", "collection", "datetime", F.trunc("datetime", "month").alias("month"))


#: Columns of a scene's class tile, as its other tiles take them along.
CLASS_TILE = {c: f"c_{c}" for c in ("x0", "y0", "res", "width", "height", "nodata", "samples")}


def with_classes(tiles: DataFrame, classes: str = "SCL") -> DataFrame:
    """Tiles with their scene's class tile in columns ``c_*``.

    Scenes without a class tile give nothing, and the class tiles themselves go.
    """
    c = tiles.filter(F.col("band") == classes).select("scene_id", *[F.col(a).alias(b) for a, b in CLASS_TILE.items()])
    return tiles.filter(F.col("band") != classes).join(c, "scene_id")


def is_clear(hidden: tuple[int, ...] = UNCLEAR) -> F.Column:
    """Whether a cell's class isn't hidden, by the class pixel that holds its centre; null without a class."""
    row = F.round(F.col("y0") / F.col("res")).cast("long") - F.col("gy") - 1
    x = F.col("x0") + (F.col("gx") - F.col("left") + 0.5) * F.col("res")
    y = F.col("y0") - (row + 0.5) * F.col("res")
    col, row = F.floor((x - F.col("c_x0")) / F.col("c_res")), F.floor((F.col("c_y0") - y) / F.col("c_res"))
    held = (col >= 0) & (col < F.col("c_width")) & (row >= 0) & (row < F.col("c_height"))
    found = F.when(held, masked(F.get("c_samples", (row * F.col("c_width") + col).cast("int")), F.col("c_nodata")))
    return ~found.isin(*hidden)


def monthly_composite(tiles: DataFrame, scenes: DataFrame) -> DataFrame:
    """The median clear value of every band and cell in each month, and how many values it is taken from.

    Scenes of one collection and time count once in a cell, by the least scene_id that is clear there.
    The middle values are found by sorting, which can go to disk however many cells a task has.
    """
    of_time = Window.partitionBy("collection", "datetime").orderBy("scene_id")
    s = _dated(scenes).withColumn("rank", F.row_number().over(of_time))
    # The pixel size is a text among the keys: windows don't take rows dealt by a double as they are.
    layer = ["collection", "month", "proj_epsg", "band", "size"]
    t = with_classes(tiles).join(s, "scene_id").withColumn("size", F.col("res").cast("string"))
    pieces = C.tile_pieces(t, *layer, "datetime", "rank", "x0", "y0", "res", *CLASS_TILE.values())
    pieces = deal(pieces, tiles, *layer, "bx", "by", most=C.TASK_SAMPLES)
    cell = ["gx", "gy", "bx", "by", *layer]
    seen = C.piece_cells(pieces).filter(F.col("value").isNotNull() & is_clear())
    once = seen.groupBy(*cell, "datetime").agg(F.min_by("value", "rank").alias("value"))
    of_cell = Window.partitionBy(*cell)
    placed = once.withColumn("place", F.row_number().over(of_cell.orderBy("value"))).withColumn("n_clear", F.count("*").over(of_cell))
    middle = placed.filter(F.abs(2 * F.col("place") - F.col("n_clear") - 1) <= 1)
    return middle.groupBy(*cell).agg(F.avg("value").alias("value"), F.first("n_clear").alias("n_clear")).select(
        *layer[:-1], F.col("size").cast("double").alias("res"), "gx", "gy", "value", "n_clear")


def region_rows(regions: DataFrame, res: float) -> DataFrame:
    """The inside spans of each region's grid rows, one row for each block of them (``by``).

    Work and size go with a region's height, not with its area.
    """
    r = regions.select("region", "proj_epsg", G.bbox("geom").alias("box"), G.feature_edges("geom", "0").alias("edges"))
    low, high = F.floor(F.col("box.ymin") / res), F.ceil(F.col("box.ymax") / res) - 1
    # A number of partitions is named since so few bytes would else end in one task.
    tasks = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    r = r.withColumn("by", F.explode(F.sequence(F.floor(low / C.BLOCK), F.floor(high / C.BLOCK)))).repartition(tasks, "region", "by")
    r = r.withColumns({"res": F.lit(res), "ix_min": F.floor(F.col("box.xmin") / res), "ix_max": F.ceil(F.col("box.xmax") / res) - 1,
                       "first": F.col("by") * C.BLOCK, "last": (F.col("by") + 1) * C.BLOCK - 1})
    spans = G.grid_row_spans("edges", "res", "ix_min", "ix_max", "first", "last")
    return materialize(r.select("region", "proj_epsg", "by", spans.alias("rows")))


def land_cover(regions: DataFrame, tiles: DataFrame, scenes: DataFrame, classes: str = "SCL", res: float = 20.0) -> DataFrame:
    """Cells of each region, those seen in each month, and how many fell into each class.

    ``regions`` has region, proj_epsg and geom, in that CRS.  A cell's class is that of the
    month's newest scene which has one there.  Every month in which the region's CRS has a
    class tile gives a row.
    """
    held = tiles.filter((F.col("band") == classes) & (F.col("res") == res))
    newest = Window.partitionBy("proj_epsg", "month").orderBy(F.desc("datetime"), "scene_id")
    dates = held.select("scene_id", "proj_epsg").join(_dated(scenes), "scene_id").select(
        "scene_id", "proj_epsg", "month", F.row_number().over(newest).alias("rank"))
    rows = region_rows(regions, res)

    pieces = C.tile_pieces(held.join(dates.drop("proj_epsg"), "scene_id"), "proj_epsg", "month", "rank")
    bottom = F.col("top") - F.col("height")
    own = F.slice("rows", (bottom - F.col("by") * C.BLOCK + 1).cast("int"), F.col("height").cast("int"))
    pieces = pieces.join(rows, ["proj_epsg", "by"]).withColumn("rows", own).repartition("region", "month", "bx", "by")
    spans = F.get("rows", (F.col("gy") - bottom).cast("int"))["spans"]
    inside = C.piece_cells(pieces).filter(F.col("value").isNotNull() & G.in_spans(spans, F.col("gx")))
    cell = inside.groupBy("region", "month", "bx", "by", "gx", "gy").agg(F.min_by("value", "rank").cast("int").alias("class"))
    found = cell.groupBy("region", "month", "class").agg(F.count("*").alias("n")).groupBy("region", "month").agg(
        F.sum("n").alias("n_seen"), F.map_from_entries(F.collect_list(F.struct("class", "n"))).alias("class_cells"))

    inner = F.aggregate("rows", F.lit(0).cast("long"), lambda n, r: n + G.span_count(r["spans"]))
    every = rows.groupBy("region", "proj_epsg").agg(F.sum(inner).alias("n_cells"))
    every = every.join(dates.select("proj_epsg", "month").distinct(), "proj_epsg")
    return every.join(found, ["region", "month"], "left").select(
        "region", "proj_epsg", "month", "n_cells", F.coalesce("n_seen", F.lit(0)).cast("long").alias("n_seen"),
        F.coalesce("class_cells", F.create_map().cast("map<int,bigint>")).alias("class_cells"))


#: DuckDB: every sample with its scene's class at its centre, fused by time, then the median by month.
MONTHLY_COMPOSITE_SQL = """
WITH scn AS (SELECT DISTINCT scene_id, collection, datetime FROM scene_items WHERE datetime IS NOT NULL),
px AS (SELECT scene_id, band, proj_epsg, res, x0, y0, width, nodata, unnest(samples) AS v, generate_subscripts(samples, 1) - 1 AS i
       FROM scene_tiles WHERE band <> 'SCL'),
placed AS (SELECT *, x0 + (i % width + 0.5) * res AS x, y0 - (i // width + 0.5) * res AS y FROM px WHERE v IS NOT NULL AND v IS DISTINCT FROM nodata),
classed AS (SELECT p.*, c.nodata AS none, CASE WHEN x >= c.x0 AND x < c.x0 + c.width * c.res AND y <= c.y0 AND y > c.y0 - c.height * c.res
                   THEN c.samples[CAST(floor((c.y0 - y) / c.res) * c.width + floor((x - c.x0) / c.res) AS INTEGER) + 1] END AS class
            FROM placed p JOIN scene_tiles c ON c.scene_id = p.scene_id AND c.band = 'SCL'),
once AS (SELECT collection, datetime, proj_epsg, band, res, CAST(floor(x / res) AS BIGINT) AS gx, CAST(floor(y / res) AS BIGINT) AS gy, v
         FROM classed JOIN scn USING (scene_id)
         WHERE class IS NOT NULL AND class IS DISTINCT FROM none AND class NOT IN (0, 3, 8, 9, 10)
         QUALIFY row_number() OVER (PARTITION BY collection, datetime, proj_epsg, band, res, gx, gy ORDER BY scene_id) = 1)
SELECT collection, CAST(date_trunc('month', datetime) AS DATE) AS month, proj_epsg, band, res, gx, gy,
       CAST(median(v) AS DOUBLE) AS value, count(*) AS n_clear
FROM once GROUP BY ALL"""
