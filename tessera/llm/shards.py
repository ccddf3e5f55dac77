"""A shuffled copy of a corpus in shards, made in two passes over memory-sized buckets.

The first pass scatters records by seeded hashes into buckets that fit in memory; the
second reads each bucket, shuffles it by Fisher-Yates and writes it. A record's shard
depends on its key and the number of shards alone: the shard with the highest seeded
hash gets it, so one more shard takes records only into itself. Null keys share a shard.
Buckets are put in a fixed order before they are shuffled, so a task that runs again
after an executor is lost writes the same rows in the same places.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shard_of(key: str, shards: int, seed: int = 0) -> Column:
    """The number of the shard whose hash with the key is highest."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(k), F.col(key)).alias("h"), F.lit(k).alias("shard")) for k in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def shuffle_bucket(seed: int):
    """A function that puts one bucket's rows in random order and numbers them."""

    def shuffle(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("_order", "ascending"), ("_size", "ascending")])
        shard, bucket = rows["shard"][0].as_py(), rows["_bucket"][0].as_py()
        order = np.arange(len(rows))
        np.random.default_rng([seed, shard, bucket]).shuffle(order)  # Fisher-Yates
        return rows.take(pa.array(order)).append_column("_slot", pa.array(np.arange(len(rows))))

    return shuffle


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 0, key: str = "doc_id",
                 text: str = "text", bucket_bytes: int = 16 << 20) -> DataFrame:
    """Write docs to path in shuffled shards and return what was written.

    Adds shard and slot, the place within the shard, gapless from 0. Within a shard, files
    are read in the order of slot. The number of buckets follows the bytes of text.
    Columns named like an added one are replaced.
    """
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    record = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    scattered = docs.withColumns({
        "shard": shard_of(key, shards, seed), "_order": record, "_size": size,
        "_bucket": F.pmod(F.xxhash64(F.lit(seed + 1), record), F.lit(buckets)).cast("int")})
    schema = T.StructType([*scattered.schema.fields, T.StructField("_slot", T.LongType())])
    mixed = scattered.groupBy("shard", "_bucket").applyInArrow(shuffle_bucket(seed), schema)
    mixed.drop("_order", "_size").write.parquet(path)

    written = docs.sparkSession.read.parquet(path)
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = written.groupBy("shard", "_bucket").agg(F.count("*").alias("_rows"))
    ahead = ahead.withColumn("_ahead", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    # A bucket is one short row here, so the texts stay where they are.
    placed = written.join(F.broadcast(ahead), ["shard", "_bucket"])
    return placed.withColumn("slot", F.col("_slot") + F.col("_ahead")).drop("_bucket", "_slot", "_ahead")
