"""Scene catalog upserts and the streaming feed against a pandas brute force."""

import datetime as dt
import math
import os
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tessera.streaming import scene_feed
from tessera.streaming.catalog import SCENE_ITEM_SCHEMA, SceneCatalog


def _cloud(props):
    t = (dict(props or []).get("eo:cloud_cover") or "").strip()
    try:
        v = float(t)
    except ValueError:
        return None
    if not math.isfinite(v) or "n" in t.lower() or "e" in t.lower():
        return None
    return v


def _brute(items: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for sid, g in items.groupby("scene_id"):
        top = g.sort_values("updated_at").iloc[-1]
        rows.append((sid, top.collection, top["datetime"], top.updated_at, _cloud(top.properties),
                     g.updated_at.nunique()))
    return pd.DataFrame(rows, columns=["scene_id", "collection", "datetime", "updated_at", "cloud_cover",
                                       "n_versions"])


def _canon(df):
    df = df.astype(object).where(df.notna(), None)
    return sorted(tuple(r) for r in df.itertuples(index=False))


def _item(sid, updated, cloud, day=3):
    # Made-up catalog versions for the test.
    return {"scene_id": sid, "collection": "optical-l2a", "datetime": dt.datetime(2024, 1, day, 10, 0),
            "grid_code": "32UPU", "bbox": {"xmin": 0.0, "ymin": 0.0, "xmax": 1.0, "ymax": 1.0},
            "footprint": [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}]]],
            "properties": {"eo:cloud_cover": cloud}, "assets": {"B02": {"href": "u", "type": "image/tiff"}},
            "updated_at": dt.datetime(2024, 1, 5, updated, 0)}


def test_upsert_keeps_newest_and_is_idempotent(spark, tmp_path):
    cat = SceneCatalog(spark, str(tmp_path / "cat"), n_buckets=4)
    first = [_item("a", 3, "10"), _item("a", 3, "10"), _item("b", 1, " 12.5"), _item("c", 2, "n/a")]
    cat.upsert(spark.createDataFrame(first, SCENE_ITEM_SCHEMA))
    newer_older = [_item("a", 5, "20"), _item("b", 0, "99"), _item("d", 1, "NaN")]
    cat.upsert(spark.createDataFrame(newer_older, SCENE_ITEM_SCHEMA))
    got = cat.view().toPandas()
    want = _brute(pd.DataFrame(first + newer_older))
    assert _canon(got) == _canon(want)
    assert dict(zip(got.scene_id, got.cloud_cover))["b"] == 12.5
    cat.upsert(spark.createDataFrame(first + newer_older, SCENE_ITEM_SCHEMA))
    assert _canon(cat.view().toPandas()) == _canon(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_in_pieces_and_restart_equals_batch(spark, tmp_path, scale):
    src = os.path.join(os.environ["TEST_DATA_DIR"], scale, "scene_items.parquet")
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(5).shuffle(order)
    pieces = [order[i::6] for i in range(6)]
    feed = tmp_path / "feed"
    feed.mkdir()
    for k, idx in enumerate(pieces[:3]):
        pq.write_table(table.take(idx), feed / f"part-{k}.parquet")
    cat = SceneCatalog(spark, str(tmp_path / "cat"), n_buckets=8)
    ckpt = str(tmp_path / "ckpt")
    scene_feed.run_to_end(spark, str(feed), cat, ckpt, max_files_per_trigger=1)
    for k, idx in enumerate(pieces[3:], start=3):
        pq.write_table(table.take(idx), feed / f"part-{k}.parquet")
    scene_feed.run_to_end(spark, str(feed), cat, ckpt, max_files_per_trigger=2)
    got = cat.view().toPandas()
    want = _brute(table.to_pandas())
    assert _canon(got) == _canon(want)
