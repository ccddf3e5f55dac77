"""Catalog dumps of STAC JSON as scene rows.

A file holds a single item (a GeoJSON Feature) or an item collection (a
FeatureCollection).  Both are read with one declared schema, so no pass over the
files is needed to infer it.  A file that doesn't parse, or is neither, gives no rows
and is listed with its path and reason; so is an item without an id, a box or a polygon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.geojson import CORRUPT, polygon_parts

#: An item as files declare it; coordinates differ in depth by type and are kept as text.
ITEM = ("type{0}string, id{0}string, collection{0}string, bbox{0}array<double>, geometry{0}struct<type:string, coordinates:string>, "
        "properties{0}map<string,string>, assets{0}map<string,struct<href:string,type:string>>")
FILE_SCHEMA = f"{ITEM.format(' ')}, features array<struct<{ITEM.format(':')}>>, {CORRUPT} string"
#: Properties that become columns of their own.
DATETIME, UPDATED = "datetime", "updated"


def utc(text: Column) -> Column:
    """An RFC 3339 time as a timestamp without zone, in UTC."""
    return F.convert_timezone(None, F.lit("UTC"), F.try_to_timestamp(text).cast("timestamp_ntz"))


def read_items(spark: SparkSession, folder: str, glob: str = "*.json") -> tuple[DataFrame, DataFrame]:
    """``(items, quarantine)`` from the files under ``folder``, its subfolders included.

    items: scene_id, collection, datetime, bbox, footprint, properties, assets, updated_at,
    one row per item.  quarantine: path, scene_id (null for a whole file) and reason.
    """
    raw = (spark.read.schema(FILE_SCHEMA).option("multiLine", "true").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).option("pathGlobFilter", glob)
           .option("recursiveFileLookup", "true").json(folder).select("*", F.col("_metadata.file_path").alias("path")))
    kind = F.coalesce("type", F.lit(""))
    reason = (F.when(F.col(CORRUPT).isNotNull(), F.lit("unparsable JSON"))
              .when(~kind.isin("Feature", "FeatureCollection"), F.lit("neither an item nor an item collection")))
    files = raw.withColumn("reason", reason)
    fields = ["id", "collection", "bbox", "geometry", "properties", "assets"]
    own = F.array(F.struct("type", *fields))
    items = files.filter(F.col("reason").isNull()).select(
        "path", F.explode(F.when(kind == "Feature", own).otherwise(F.col("features"))).alias("item")).select("path", "item.*")
    items = items.withColumn("footprint", polygon_parts(F.col("geometry")))
    box = F.col("bbox")
    items = items.withColumn("reason", F.when(F.col("id").isNull(), F.lit("no id"))
                             .when(F.coalesce(F.size(box), F.lit(0)) != 4, F.lit("no box of four numbers"))
                             .when(F.col("footprint").isNull(), F.lit("no polygon")))
    rows = items.filter(F.col("reason").isNull()).select(
        F.col("id").alias("scene_id"), "collection", utc(F.col("properties")[DATETIME]).alias("datetime"),
        F.struct(*[box[i].alias(name) for i, name in enumerate(("xmin", "ymin", "xmax", "ymax"))]).alias("bbox"),
        "footprint", F.map_filter("properties", lambda k, v: ~k.isin(DATETIME, UPDATED)).alias("properties"), "assets",
        utc(F.col("properties")[UPDATED]).alias("updated_at"))
    bad = files.filter(F.col("reason").isNotNull()).select("path", F.lit(None).cast("string").alias("scene_id"), "reason")
    return rows, bad.unionByName(items.filter(F.col("reason").isNotNull()).select("path", F.col("id").alias("scene_id"), "reason"))


def catalog_scan(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """The items under ``folder``; what could not be read is written as a table to ``quarantine``."""
    items, bad = read_items(spark, folder)
    bad.write.parquet(quarantine)
    return items
