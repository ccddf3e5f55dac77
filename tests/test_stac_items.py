"""Catalog dumps read as scene rows; all items are made up for the tests."""

import datetime as dt
import json

from tessera.sources import stac_items

RING = [[11.5, 48.1], [11.6, 48.1], [11.6, 48.2], [11.5, 48.1]]


def item(name, **changes):
    return {
        "type": "Feature", "id": name, "collection": "c", "bbox": [11.5, 48.1, 11.6, 48.2],
        "geometry": {"type": "Polygon", "coordinates": [RING]},
        "properties": {"datetime": "2024-01-05T10:20:30.123456Z", "updated": "2024-01-06T01:00:00+02:00", "eo:cloud_cover": 12.5, "note": None},
        "assets": {"B02": {"href": "https://example.com/a.tif?x=1", "type": "image/tiff"}}} | changes


def test_items_and_collections_are_read_and_bad_files_listed(spark, tmp_path):
    folder = tmp_path / "dump"
    (folder / "2024").mkdir(parents=True)
    several = {"type": "MultiPolygon", "coordinates": [[RING], [RING, RING]]}
    files = {
        "one.json": item("a"),
        "2024/many.json": {"type": "FeatureCollection", "features": [item("b", geometry=several), item("c", properties={"datetime": None}), item(None), item("d", bbox=[1.0]), item("e", geometry={"type": "Point", "coordinates": [1, 2]})]},
        "none.json": {"type": "FeatureCollection", "features": []},
        "other.json": {"type": "Catalog", "id": "x"},
    }
    for name, content in files.items():
        (folder / name).write_text(json.dumps(content, indent=1))
    (folder / "cut.json").write_text(json.dumps(item("f"))[:-40])
    found = {r.scene_id: r for r in stac_items.catalog_scan(spark, str(folder), str(tmp_path / "bad")).collect()}
    assert set(found) == {"a", "b", "c"}
    a = found["a"]
    assert (a.datetime, a.updated_at) == (dt.datetime(2024, 1, 5, 10, 20, 30, 123456), dt.datetime(2024, 1, 5, 23))
    assert a.properties == {"eo:cloud_cover": "12.5", "note": None} and a.bbox.xmax == 11.6
    assert a.assets["B02"].href.endswith("?x=1") and [[tuple(v) for v in r] for r in a.footprint[0]] == [[tuple(v) for v in RING]]
    assert [len(part) for part in found["b"].footprint] == [1, 2]
    assert found["c"].datetime is None and found["c"].updated_at is None
    bad = {(r.path.rsplit("/", 1)[1], r.scene_id, r.reason) for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert bad == {("cut.json", None, "unparsable JSON"), ("other.json", None, "neither an item nor an item collection"),
                   ("many.json", None, "no id"), ("many.json", "d", "no box of four numbers"), ("many.json", "e", "no polygon")}
