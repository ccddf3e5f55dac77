"""Areas of interest: assembly, bounds, reprojection, UTM zones and centroids.

An area is every ``aoi_features`` row sharing an ``aoi_id``; its region is the union
of its features.  ``areas()`` gathers each area's features into one row with one
aggregate, and every other area job works on that row without further shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions import projection as P
from tessera.functions.projection import fresh, sql_let

GEOM_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def all_areas(features: DataFrame) -> DataFrame:
    """One row per area, in whatever CRS: ``aoi_id, epsg, n_features, feats``.

    ``feats`` is ``array<struct<feature_id, epsg, geom>>`` in feature order; exact
    repeated feature rows count once.  All features of an area share its CRS.
    """
    feats = F.array_sort(F.collect_set(F.struct("feature_id", "epsg", "geom")))
    return (features.groupBy("aoi_id").agg(feats.alias("feats"))
            .select("aoi_id", F.col("feats")[0]["epsg"].alias("epsg"),
                    F.size("feats").alias("n_features"), "feats"))


def areas(features: DataFrame) -> DataFrame:
    """``all_areas`` without those in a CRS that can't be projected; ``unsupported_areas`` lists them."""
    return all_areas(features.where(P.is_supported("epsg")))


def dissolve(features: DataFrame) -> DataFrame:
    """One multi-part geometry per area, parts in feature order, attributes dropped."""
    a = all_areas(features)
    return a.select("aoi_id", "epsg", "n_features",
                    F.flatten(F.transform("feats", lambda f: f["geom"])).alias("geom"))


def _all_geoms(col: str = "feats") -> str:
    q = fresh("q")
    return f"flatten(transform({col}, {q} -> {q}.geom))"


def _feats_to(epsg: str, col: str = "feats") -> str:
    """SQL: the area's features (struct feature_id, geom) with vertices taken to ``epsg``."""
    q = fresh("q")
    return (f"transform({col}, {q} -> named_struct('feature_id', {q}.feature_id, "
            f"'geom', {P.sql_transform_geom(f'{q}.geom', f'{q}.epsg', epsg)}))")


def _edges(col: str) -> str:
    """SQL: all edges of an array of (feature_id, geom) structs."""
    q = fresh("q")
    return f"flatten(transform({col}, {q} -> {G.sql_feature_edges(f'{q}.geom', f'{q}.feature_id')}))"


def bounds(features: DataFrame) -> DataFrame:
    """Bounding box of each area in its own CRS, over every vertex of every ring."""
    a = all_areas(features)
    return a.select("aoi_id", "epsg", F.expr(G.sql_bbox(_all_geoms())).alias("b")).select(
        "aoi_id", "epsg", "b.*")


def with_lonlat_box(a: DataFrame) -> DataFrame:
    """Adds ``lonlat`` (features in 4326, struct feature_id/geom) and ``box`` (lon/lat bounds)."""
    a = a.withColumn("lonlat", F.expr(_feats_to(str(P.LONLAT))))
    return a.withColumn("box", F.expr(G.sql_bbox(_all_geoms("lonlat"))))


def bounds_lonlat(features: DataFrame) -> DataFrame:
    """Lon/lat bounding box of each area, the box catalog search uses."""
    a = with_lonlat_box(areas(features))
    return a.select("aoi_id", "box.*")


def unsupported_areas(features: DataFrame) -> DataFrame:
    """Areas stored in a CRS other than lon/lat and the UTM zones, which no job can place."""
    return features.where(~F.coalesce(P.is_supported("epsg"), F.lit(False))).select("aoi_id", "epsg").distinct()


def with_zone(a: DataFrame) -> DataFrame:
    """Adds ``zone``: the lowest-coded UTM zone meeting the area's lon/lat box."""
    if "box" not in a.columns:
        a = with_lonlat_box(a)
    return a.withColumn("zone", P.utm_zone_epsg(F.col("box.xmin"), F.col("box.ymax")))


def reproject(features: DataFrame, target_epsg: int = P.LONLAT) -> DataFrame:
    """Every distinct feature row with its vertices moved to ``target_epsg``.

    Rows already in the target CRS are returned exactly; order is kept.
    """
    f = features.dropDuplicates(["aoi_id", "feature_id"])
    return f.select("aoi_id", "feature_id", F.lit(target_epsg).cast("int").alias("epsg"),
                    P.transform_geom("geom", "epsg", str(target_epsg)).alias("geom"))


def to_utm(features: DataFrame) -> DataFrame:
    """Each area's features projected into the area's UTM zone."""
    a = with_zone(areas(features))
    e = a.select("aoi_id", "zone", F.explode("feats").alias("f"))
    return e.select("aoi_id", F.col("f.feature_id").alias("feature_id"), F.col("zone").alias("epsg"),
                    P.transform_geom("f.geom", "f.epsg", "zone").alias("geom"))


def _sql_moments(feats_utm: str) -> str:
    """SQL: struct(a, mx, my) of the union of features already in a metric CRS."""
    def body(u):
        single = G.sql_shoelace_moments(f"{u}[0].geom")
        return (f"CASE WHEN size({u}) = 1 THEN {single} "
                f"ELSE {G.sql_union_moments(_edges(u))} END")
    return sql_let(feats_utm, body)


def with_moments(a: DataFrame) -> DataFrame:
    """Adds ``zone`` and ``m`` = struct(a, mx, my): region area and first moments in the zone."""
    a = with_zone(a)
    return a.withColumn("m", F.expr(_sql_moments(_feats_to("zone"))))


def centroid(features: DataFrame) -> DataFrame:
    """Area-weighted centroid and area of each area's region, in its UTM zone.

    Holes subtract and overlapping features count once; zero-area regions give a
    null centroid.
    """
    a = with_moments(areas(features))
    area = F.col("m.a")
    return a.select(
        "aoi_id", F.col("zone").alias("epsg"), area.alias("area_m2"),
        F.when(area != 0, F.col("m.mx") / area).alias("cx"),
        F.when(area != 0, F.col("m.my") / area).alias("cy"))


def with_resolution(a: DataFrame, meters: str) -> DataFrame:
    """Adds ``res``: a pixel size of ``meters`` (column name) in the area's CRS units.

    When the area is stored in its own UTM zone the size is ``meters`` exactly.
    Otherwise the centroid in the zone and the point ``meters`` north of it are
    taken to the area's CRS, and ``res`` is their planar distance, used for both
    axes.  An area without extent has no centroid; the centre of its box stands in.
    """
    a = with_moments(a)
    box_centre = P.sql_transform("((box.xmin + box.xmax) / 2)", "((box.ymin + box.ymax) / 2)", str(P.LONLAT), "zone")
    a = a.withColumn("_centre", F.expr(
        f"CASE WHEN m.a = 0 THEN {box_centre} ELSE named_struct('x', m.mx / m.a, 'y', m.my / m.a) END"))
    cx, cy = "_centre.x", "_centre.y"
    p0 = P.sql_transform(cx, cy, "zone", "epsg")
    p1 = P.sql_transform(cx, f"({cy} + {meters})", "zone", "epsg")
    dist = sql_let(p0, lambda u: sql_let(p1, lambda v: f"hypot({v}.x - {u}.x, {v}.y - {u}.y)"))
    return a.withColumn("res", F.expr(f"CASE WHEN epsg = zone THEN CAST({meters} AS DOUBLE) ELSE {dist} END")) \
        .drop("m", "_centre")


def from_vertices(vertices: DataFrame) -> DataFrame:
    """Area features from vertex rows ``(aoi_id, feature_id, epsg, ring, seq, x, y)``.

    Rings are ordered by ``ring`` and vertices by ``seq``; each feature has one part.
    """
    rings = (vertices.groupBy("aoi_id", "feature_id", "epsg", "ring")
             .agg(F.array_sort(F.collect_list(F.struct("seq", "x", "y"))).alias("vs")))
    rings = rings.withColumn("vs", F.transform("vs", lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"))))
    feats = (rings.groupBy("aoi_id", "feature_id", "epsg")
             .agg(F.array_sort(F.collect_list(F.struct("ring", "vs"))).alias("rs")))
    return feats.select("aoi_id", "feature_id", "epsg",
                        F.array(F.transform("rs", lambda r: r["vs"])).alias("geom"))


def to_vertices(features: DataFrame) -> DataFrame:
    """The inverse of ``from_vertices``: one row per vertex of every distinct feature."""
    f = features.dropDuplicates(["aoi_id", "feature_id"])
    r = f.select("aoi_id", "feature_id", "epsg", F.posexplode(F.col("geom")[0]).alias("ring", "vs"))
    return r.select("aoi_id", "feature_id", "epsg", "ring",
                    F.posexplode("vs").alias("seq", "v")).select(
        "aoi_id", "feature_id", "epsg", "ring", "seq", F.col("v.x").alias("x"), F.col("v.y").alias("y"))
