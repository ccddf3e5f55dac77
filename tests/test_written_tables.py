"""Tables and files that jobs write besides what they return, read back."""

import json

import pytest
from pyspark.sql import functions as F

from tessera import jobs


def rows(df):
    return sorted(map(str, df.collect()))


def test_invalid_requests_are_set_aside(spark, sf001, tmp_path):
    checked = jobs.requests_validate(spark, sf001, str(tmp_path / "bad"))
    assert rows(spark.read.parquet(str(tmp_path / "bad"))) == rows(checked.where("error is not null")) != []
    with pytest.raises(ValueError, match="invalid requests"):
        jobs.requests_validate(spark, sf001, str(tmp_path / "strict"), strict=True)


def test_manifest_is_a_table(spark, sf001, tmp_path):
    found = jobs.manifest_status(spark, sf001, str(tmp_path / "m"))
    assert rows(spark.read.parquet(str(tmp_path / "m"))) == rows(found)
    listed = {r.path: r.length for r in spark.read.parquet(f"{sf001}/file_listing.parquet").collect()}
    for r in found.collect():
        want = "done" if listed.get(r.path) else "partial" if r.path in listed or r.path + ".part" in listed else "missing"
        assert (r.status, r.n_bytes) == (want, listed.get(r.path))


def test_each_area_has_a_file(spark, sf0001, tmp_path):
    texts = {r.aoi_id: r.geojson for r in jobs.aoi_to_geojson(spark, sf0001, str(tmp_path / "areas")).collect()}
    files = {int(p.parent.name.split("=")[1]): p.read_text() for p in (tmp_path / "areas").glob("aoi_id=*/part-*")}
    assert {k: json.loads(v) for k, v in files.items()} == {k: json.loads(v) for k, v in texts.items()}


def test_tags_are_all_that_is_left(spark, sf0001):
    tagged = jobs.cube_tag_metadata(spark, sf0001)
    assert tagged.columns == ["request_id", "crs", "data_source", "collection"] and not any(f.metadata for f in tagged.schema)
    noted = tagged.select(F.col("crs").alias("crs", metadata={"note": "made up"}))
    assert not any(f.metadata for f in jobs.C.clear_metadata(noted).schema)
