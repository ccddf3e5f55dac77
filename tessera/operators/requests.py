"""Cube request validation and per-request batch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import projection as P

REQUEST_COLUMNS = ["request_id", "aoi_id", "collection", "bands", "start_date", "end_date",
                   "resolution_m", "clip", "max_cloud_cover"]


def validate(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Requests with defaults filled and the first error that stops them, if any.

    ``clip`` defaults to true.  ``error`` is ``no_aoi`` when no feature row has the
    request's aoi_id, else ``no_collection`` when collection is null, else
    ``no_resolution`` when resolution_m is null, else ``unsupported_crs`` when the area is
    stored in a CRS that can't be projected.  Collection text is not checked
    against the catalog here; unknown ids simply match nothing later.
    """
    placed = F.coalesce(P.is_supported("epsg"), F.lit(False))
    ids = features.groupBy("aoi_id").agg(F.bool_and(placed).alias("_placed")).withColumn("_has_area", F.lit(True))
    r = requests.join(ids, "aoi_id", "left")
    error = (F.when(F.col("_has_area").isNull(), F.lit("no_aoi"))
             .when(F.col("collection").isNull(), F.lit("no_collection"))
             .when(F.col("resolution_m").isNull(), F.lit("no_resolution"))
             .when(~F.col("_placed"), F.lit("unsupported_crs")))
    r = r.withColumn("clip", F.coalesce(F.col("clip"), F.lit(True))).withColumn("error", error)
    return r.select(*REQUEST_COLUMNS, "error")


def write_quarantine(validated: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write invalid requests with their error to a Parquet table; return the valid ones.

    In strict mode any invalid request fails the job instead.
    """
    bad = validated.filter(F.col("error").isNotNull())
    if strict and bad.limit(1).count() > 0:
        raise ValueError("invalid requests in the batch; see the error column")
    bad.write.parquet(path)
    return validated.filter(F.col("error").isNull())


def batch_report(requests: DataFrame, features: DataFrame, matches: DataFrame) -> DataFrame:
    """One line per request: validation error, matched scenes, distinct times, first and last."""
    v = validate(requests, features).select("request_id", "error")
    agg = matches.groupBy("request_id").agg(
        F.count_distinct("scene_id").alias("n_scenes"), F.count_distinct("datetime").alias("n_times"),
        F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time"))
    j = v.join(agg, "request_id", "left")
    return j.select("request_id", "error",
                    F.coalesce("n_scenes", F.lit(0)).cast("long").alias("n_scenes"),
                    F.coalesce("n_times", F.lit(0)).cast("long").alias("n_times"),
                    "first_time", "last_time")
