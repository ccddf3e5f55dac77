"""Standing orders: the newest matching scene of every request, kept up to date by the scene feed.

The table holds a folder for each batch of the feed, with a row for every request that the
batch may have changed; a request's row in the latest batch counts.  Only these requests are
searched again, those that an arriving version matches or that the version before it matched.

A batch's rows are written before its versions enter the catalog.  A batch that is run again
after a crash therefore starts from the same catalog, and replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.search import search
from tessera.session import materialize
from tessera.streaming.catalog import SceneCatalog, merge

NEWEST = ["scene_id", "datetime", "cloud_cover", "updated_at"]


def refresh(catalog: SceneCatalog, requests: DataFrame, features: DataFrame, batch: DataFrame, batch_id: int, folder: str) -> None:
    """Bring the table in ``folder`` up to date with a batch of scene versions, then the catalog."""
    arrived, current = batch.select("scene_id").distinct(), catalog.read()
    if current is None:
        latest = either = materialize(merge(None, batch))
    else:
        old = current.join(arrived, "scene_id", "left_semi")
        new = materialize(merge(old, batch))
        either = new.unionByName(old)
        latest = current.join(arrived, "scene_id", "left_anti").unionByName(new)
    changed = materialize(search(requests, features, either).select("request_id").distinct())
    found = search(requests.join(changed, "request_id", "left_semi"), features, latest, scene_cols=("datetime", "cloud_cover", "updated_at"))
    newest = found.groupBy("request_id").agg(
        F.max(F.struct("datetime", "scene_id", "cloud_cover", "updated_at")).alias("newest"), F.count("*").alias("n_scenes"))
    rows = changed.join(newest, "request_id", "left").select("request_id", *[f"newest.{c}" for c in NEWEST], "n_scenes")
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    catalog.upsert(batch)


def newest_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request that has a match: its newest scene and the number of its matches."""
    row = F.max_by(F.struct(*NEWEST, "n_scenes"), "batch").alias("row")
    kept = spark.read.parquet(folder).groupBy("request_id").agg(row).select("request_id", "row.*")
    return kept.filter(F.col("scene_id").isNotNull())
