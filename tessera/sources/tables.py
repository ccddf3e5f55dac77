"""Access to the service's Parquet tables, and their one-row-per-key views.

Every table lives at ``{root}/{name}.parquet``.  Readers never name a folder of
their own; callers pass the root.  The "clean" views encode what the feeds promise:
scene versions are keyed by (scene_id, updated_at), area features by
(aoi_id, feature_id) and requests by request_id, with repeats being exact copies.
Each reduction is a single hash aggregate with map-side partial aggregation, so
copies are dropped before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCENE_ITEMS = "scene_items"
SCENE_TILES = "scene_tiles"
AOI_FEATURES = "aoi_features"
CUBE_REQUESTS = "cube_requests"
CATALOG_COLLECTIONS = "catalog_collections"
BAND_SPECS = "band_specs"
FILE_LISTING = "file_listing"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def latest_scenes(items: DataFrame) -> DataFrame:
    """One row per scene_id: the version with the greatest ``updated_at``.

    Each column is an aggregate of its own, so those a job doesn't use are neither read
    nor shuffled.  Rows with equal scene_id and updated_at are copies, so all columns
    come from one version.
    """
    cols = [c for c in items.columns if c != "scene_id"]
    return items.groupBy("scene_id").agg(*[F.max_by(c, "updated_at").alias(c) for c in cols])


def distinct_features(features: DataFrame) -> DataFrame:
    """One row per (aoi_id, feature_id); repeated rows are copies."""
    return features.dropDuplicates(["aoi_id", "feature_id"])


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; repeated rows are copies."""
    return requests.dropDuplicates(["request_id"])


class Tables:
    """The service tables under one root folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read(self.spark, self.root, name)

    def scenes(self) -> DataFrame:
        return latest_scenes(self.raw(SCENE_ITEMS))

    def tiles(self) -> DataFrame:
        return self.raw(SCENE_TILES)

    def features(self) -> DataFrame:
        return distinct_features(self.raw(AOI_FEATURES))

    def requests(self) -> DataFrame:
        return distinct_requests(self.raw(CUBE_REQUESTS))

    def collections(self) -> DataFrame:
        return self.raw(CATALOG_COLLECTIONS)

    def band_specs(self) -> DataFrame:
        return self.raw(BAND_SPECS)

    def files(self) -> DataFrame:
        return self.raw(FILE_LISTING)
