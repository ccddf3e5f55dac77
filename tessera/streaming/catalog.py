"""The scene catalog as a table keyed by scene_id, with an idempotent upsert.

The catalog lives under one folder as numbered snapshots, each split into hash
buckets of scene_id::

    {path}/version=N/buckets=COUNT/bucket=B/part-*.parquet

An upsert merges a feed of scene versions into only the buckets the feed touches
and writes them as the next snapshot; every other bucket is read from the newest
snapshot that holds it.  A reader therefore sees, per bucket, the latest version,
and partition pruning keeps old snapshots out of the scan.  Nothing is rewritten in
place, so a job that dies half-way leaves the previous snapshot intact, and an
interrupted upsert can simply be run again.

Merge rule: per scene_id the row with the greatest ``updated_at`` wins (equal
``updated_at`` means an identical copy); the set of ``updated_at`` values seen is
kept, so ``n_versions`` counts distinct versions.  Merging a feed twice, or any
older versions, changes nothing.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parse
from tessera.session import scratch_folder

#: Declared schema of a published scene version, as the feed delivers it.
SCENE_ITEM_SCHEMA = (
    "scene_id string, collection string, datetime timestamp_ntz, grid_code string, "
    "bbox struct<xmin:double,ymin:double,xmax:double,ymax:double>, "
    "footprint array<array<array<struct<x:double,y:double>>>>, "
    "properties map<string,string>, assets map<string,struct<href:string,type:string>>, "
    "updated_at timestamp_ntz"
)

ITEM_COLUMNS = ["scene_id", "collection", "datetime", "grid_code", "bbox", "footprint",
                "properties", "assets", "updated_at"]

DEFAULT_BUCKETS = 64

_SNAPSHOT = re.compile(r"/version=(\d+)/buckets=(\d+)/bucket=(\d+)/")


def bucket_of(scene_id, n_buckets: int):
    """The hash bucket of a scene_id: stable across runs and engines' partitioning."""
    return F.pmod(F.xxhash64(scene_id), F.lit(n_buckets)).cast("int")


def merge(current: DataFrame | None, feed: DataFrame) -> DataFrame:
    """One row per scene_id from stored rows and new versions: the newest wins.

    ``current`` has ``ITEM_COLUMNS`` plus ``versions`` (sorted distinct updated_at);
    ``feed`` has ``ITEM_COLUMNS``.  A single aggregate on scene_id, partially
    combined before the shuffle.
    """
    rows = feed.select(*ITEM_COLUMNS, F.array(F.col("updated_at")).alias("versions"))
    if current is not None:
        rows = current.select(*ITEM_COLUMNS, "versions").unionByName(rows)
    others = [c for c in ITEM_COLUMNS if c != "scene_id"]
    g = rows.groupBy("scene_id").agg(
        F.max_by(F.struct(*others), F.col("updated_at")).alias("v"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"))
    return g.select("scene_id", *[F.col(f"v.{c}").alias(c) for c in others], "versions")


def catalog_view(catalog: DataFrame) -> DataFrame:
    """The columns users query: newest version, parsed cloud cover, version count."""
    return catalog.select("scene_id", "collection", "datetime", "updated_at",
                          parse.cloud_cover("properties").alias("cloud_cover"),
                          F.size("versions").cast("long").alias("n_versions"))


class SceneCatalog:
    """A scene catalog table in a folder on shared storage.

    ``path`` must be reachable by every executor (the cluster's shared file system
    or object store).  ``n_buckets`` is fixed when the table is first written; the table's
    folders name it, and a table opened again goes by them.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.n_buckets = n_buckets

    def _latest_by_bucket(self) -> dict[int, int]:
        """Newest snapshot number per bucket, from the table's file listing."""
        try:
            files = self.spark.read.parquet(self.path).inputFiles()
        except AnalysisException:
            return {}
        except Exception as e:
            if "FileNotFoundException" in str(e) or "does not exist" in str(e):
                return {}
            raise
        latest: dict[int, int] = {}
        for f in files:
            m = _SNAPSHOT.search(f)
            if m:
                v, self.n_buckets, b = map(int, m.groups())
                latest[b] = max(v, latest.get(b, -1))
        return latest

    def read(self) -> DataFrame | None:
        """The current catalog (stored columns plus ``versions``), or None when empty."""
        latest = self._latest_by_bucket()
        if not latest:
            return None
        df = self.spark.read.parquet(self.path)
        keep = F.lit(False)
        for b, v in latest.items():
            keep = keep | ((F.col("bucket") == b) & (F.col("version") == v))
        return df.filter(keep).drop("bucket", "buckets", "version")

    def upsert(self, feed: DataFrame) -> int:
        """Merge ``feed`` (scene versions) into the catalog; returns the snapshot written.

        Only buckets that hold a scene of the feed are read, merged and written.
        """
        latest = self._latest_by_bucket()
        version = max(latest.values(), default=-1) + 1
        feed = feed.select(*ITEM_COLUMNS).withColumn("bucket", bucket_of(F.col("scene_id"), self.n_buckets))
        current = self.read()
        if current is not None:
            current = current.withColumn("bucket", bucket_of(F.col("scene_id"), self.n_buckets))
            touched = feed.select("bucket").distinct()
            current = current.join(touched, "bucket", "left_semi")
        merged = merge(current.drop("bucket") if current is not None else None, feed.drop("bucket"))
        merged = merged.withColumn("bucket", bucket_of(F.col("scene_id"), self.n_buckets))
        (merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.path}/version={version}/buckets={self.n_buckets}"))
        return version

    def view(self) -> DataFrame:
        """``catalog_view`` of the current catalog."""
        current = self.read()
        if current is None:
            raise ValueError(f"catalog at {self.path} is empty")
        return catalog_view(current)


def fresh_catalog_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for a catalog under the session's shared checkpoint folder."""
    return scratch_folder(spark, name)


def ingest(catalog: SceneCatalog, feed: DataFrame, collections: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate a feed: bad versions go to the quarantine table, good ones into the catalog.

    Returns the quarantine rows of this feed (``scene_id, updated_at, reason``),
    read back from the table written.  Reasons are those of ``scene_quarantine``.
    """
    from tessera.operators.files import scene_quarantine

    bad = scene_quarantine(feed, collections)
    bad.write.mode("append").parquet(quarantine_path)
    written = catalog.spark.read.parquet(quarantine_path)
    good = feed.join(written.select("scene_id", "updated_at").distinct(), ["scene_id", "updated_at"], "left_anti")
    catalog.upsert(good)
    return written.distinct()
