"""Streaming ingest of the scene feed into the scene catalog.

Published scene versions arrive as Parquet files in a folder, late and in any
order.  Each micro-batch is merged into a ``SceneCatalog`` with ``foreachBatch``;
the merge keeps the newest version per scene_id and ignores older or repeated
ones, so the result depends neither on batch sizes nor on arrival order.

Restarts: the stream's checkpoint records which files each batch consumed.  A
batch that was running when the job died is replayed on restart; because the
merge is idempotent, replaying it neither loses nor repeats a version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.catalog import SCENE_ITEM_SCHEMA, SceneCatalog


def start(spark: SparkSession, feed_path: str, catalog: SceneCatalog, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True,
          file_glob: str | None = None, on_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the ingest stream from the folder ``feed_path`` into ``catalog``.

    ``file_glob`` restricts the files read to names matching it.  ``checkpoint``
    must be on shared storage.  With ``available_now`` the stream processes
    everything present and stops; otherwise it runs until stopped.  ``on_batch`` takes each
    batch and its number in place of the plain upsert, and must bear being run again.
    """
    reader = spark.readStream.schema(SCENE_ITEM_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(feed_path)

    def merge_batch(batch, batch_id):
        if on_batch:
            on_batch(batch, batch_id)
        else:
            catalog.upsert(batch)

    writer = (feed.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint).queryName(f"scene_feed_{abs(hash(checkpoint))}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(spark: SparkSession, feed_path: str, catalog: SceneCatalog, checkpoint: str,
               max_files_per_trigger: int | None = None, file_glob: str | None = None,
               on_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Process every file now in the folder ``feed_path`` and return when done."""
    q = start(spark, feed_path, catalog, checkpoint, max_files_per_trigger, available_now=True,
              file_glob=file_glob, on_batch=on_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
