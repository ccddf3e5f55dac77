"""Folders of GeoJSON feature collections as area rows.

Each file is one area: ``{aoi_id}.geojson`` holding a FeatureCollection whose
features are that area's features in order.  The CRS comes from the collection's
named ``crs`` member (``EPSG::code`` forms, or CRS84 for lon/lat); without one,
GeoJSON's default, lon/lat, applies.  Polygon and MultiPolygon geometries are
read; coordinates keep the file's order of parts, rings and vertices.

Files are read with a declared schema in permissive mode: a file that does not
parse, is not a FeatureCollection or is not named by an area id goes to the
quarantine with its path and reason, as does a feature whose geometry is not a
polygon, so one bad file never fails the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.projection import LONLAT

CORRUPT = "_corrupt_record"

#: Declared schema of a feature collection; coordinates are kept as JSON text and
#: parsed per geometry type.
COLLECTION_SCHEMA = (
    "type string, crs struct<type:string, properties:struct<name:string>>, "
    "features array<struct<type:string, geometry:struct<type:string, coordinates:string>>>, "
    f"{CORRUPT} string"
)

_RING = "array<array<double>>"


def _epsg(name) -> F.Column:
    """EPSG code of a CRS name; CRS84 and a missing CRS are lon/lat."""
    code = F.regexp_extract(name, r"EPSG:(?:[0-9.]*:)?([0-9]+)$", 1)
    return (F.when(name.isNull(), F.lit(LONLAT))
            .when(name.rlike(r"CRS84$"), F.lit(LONLAT))
            .when(code != "", code.cast("int")))


def _vertices(ring) -> F.Column:
    return F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def polygon_parts(geometry) -> F.Column:
    """Geometry as parts of rings of vertices; null for other geometry types."""
    coords = geometry["coordinates"]
    polygon = F.from_json(coords, f"array<{_RING}>")
    multi = F.from_json(coords, f"array<array<{_RING}>>")
    as_part = lambda rings: F.transform(rings, _vertices)
    return (F.when(geometry["type"] == "Polygon", F.array(as_part(polygon)))
            .when(geometry["type"] == "MultiPolygon", F.transform(multi, as_part)))


def read_collections(spark: SparkSession, folder: str, glob: str = "*.geojson") -> DataFrame:
    """Raw collections, one row per file, with ``path`` and the corrupt-record column."""
    return (spark.read.schema(COLLECTION_SCHEMA).option("multiLine", "true").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).option("pathGlobFilter", glob)
            .json(folder).select("*", F.col("_metadata.file_path").alias("path")))


def read_areas(spark: SparkSession, folder: str, glob: str = "*.geojson") -> tuple[DataFrame, DataFrame]:
    """``(areas, quarantine)`` from a folder of feature collections.

    areas: ``aoi_id, feature_id, epsg, geom`` (feature_id is the 0-based position
    in the file); quarantine: ``path, feature_id, reason`` (feature_id null for a
    whole file).
    """
    raw = read_collections(spark, folder, glob)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    aoi = F.regexp_extract(name, r"^(-?[0-9]+)\.[^.]+$", 1)
    files = raw.select("path", aoi.alias("aoi"), F.col(CORRUPT).alias("corrupt"), "type",
                       _epsg(F.col("crs.properties.name")).alias("epsg"), "features")
    file_reason = (F.when(F.col("corrupt").isNotNull(), F.lit("unparsable JSON"))
                   .when(F.col("type").isNull() | (F.col("type") != "FeatureCollection"),
                         F.lit("not a FeatureCollection"))
                   .when(F.col("aoi") == "", F.lit("file name is not an area id"))
                   .when(F.col("epsg").isNull(), F.lit("unknown CRS")))
    files = files.withColumn("reason", file_reason)
    bad_files = files.filter(F.col("reason").isNotNull()).select(
        "path", F.lit(None).cast("int").alias("feature_id"), "reason")
    feats = (files.filter(F.col("reason").isNull())
             .select("path", F.col("aoi").cast("bigint").alias("aoi_id"), "epsg",
                     F.posexplode(F.coalesce("features", F.array())).alias("feature_id", "f"))
             .withColumn("geom", polygon_parts(F.col("f.geometry"))))
    bad_feats = feats.filter(F.col("geom").isNull()).select(
        "path", F.col("feature_id").cast("int"),
        F.concat(F.lit("unsupported geometry "), F.coalesce(F.col("f.geometry.type"), F.lit("null")))
        .alias("reason"))
    areas = feats.filter(F.col("geom").isNotNull()).select(
        "aoi_id", F.col("feature_id").cast("int"), "epsg", "geom")
    return areas, bad_files.unionByName(bad_feats)
