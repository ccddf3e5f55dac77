"""The newest scene of each request, streamed in several batches, against SQL over the whole table."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.operators.search import REQUEST_LATEST_SCENE_SQL


@pytest.mark.parametrize("scale, seed", [("sf0.001", 1), ("odd", 2)])
def test_arrival_order_changes_nothing(spark, tmp_path, scale, seed):
    root, feed = os.path.join(os.environ["TEST_DATA_DIR"], scale), str(tmp_path / "feed")
    spark.read.parquet(f"{root}/scene_items.parquet").repartition(3, F.rand(seed)).write.parquet(feed)
    con = duckdb.connect()
    for name in ("scene_items", "cube_requests", "aoi_features"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    found = jobs.request_latest_scene_stream(spark, root, feed, files_per_batch=1)
    want = con.execute(REQUEST_LATEST_SCENE_SQL)
    assert found.columns == [c[0] for c in want.description]
    want = want.fetchall()
    assert want and Counter(map(tuple, found.collect())) == Counter(want)
