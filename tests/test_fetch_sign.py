"""Fetching manifest files (skips, failures, no partial files) and URL signing against hashlib."""

import datetime as dt
import hashlib
import io
import os

from pyspark.sql import functions as F

from tessera.sources import fetch


def test_fetch_copies_skips_and_fails_without_partial_files(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    (src / "a.tif").write_bytes(b"A" * 3000)
    (src / "b.tif").write_bytes(b"B" * 10)
    out = tmp_path / "out"
    (out / "downloads").mkdir(parents=True)
    (out / "downloads" / "b.tif").write_bytes(b"old")
    rows = [(f"file://{src}/a.tif", "downloads/a.tif"), (f"file://{src}/b.tif", "downloads/b.tif"),
            (f"file://{src}/missing.tif", "downloads/c.tif"), (None, "downloads/d.tif"),
            (f"file://{src}/a.tif", "downloads/a.tif")]
    manifest = spark.createDataFrame(rows, "href string, path string")
    got = {r.path: (r.status, r.bytes) for r in fetch.fetch(manifest, str(out), max_workers=3).collect()}
    assert got == {"downloads/a.tif": ("done", 3000), "downloads/b.tif": ("skipped", 3),
                   "downloads/c.tif": ("failed", None), "downloads/d.tif": ("failed", None)}
    assert (out / "downloads" / "a.tif").read_bytes() == b"A" * 3000
    assert sorted(os.listdir(out / "downloads")) == ["a.tif", "b.tif"]
    again = {r.path: r.status for r in fetch.fetch(manifest, str(out), max_workers=2).collect()}
    assert again["downloads/a.tif"] == "skipped"


class _Reply(io.BytesIO):
    def __init__(self, status, body=b"x"):
        super().__init__(body)
        self.status = status

    def __enter__(self):
        return self

    def __exit__(self, *a):
        return False


def test_non_200_reply_fails_and_leaves_nothing(tmp_path, monkeypatch):
    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda url, timeout: _Reply(203, b"partial"))
    target = tmp_path / "x.tif"
    assert fetch.fetch_one("https://example.invalid/x.tif", str(target)) == ("failed", None, "HTTP 203")
    assert os.listdir(tmp_path) == []
    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda url, timeout: _Reply(200, b"whole"))
    assert fetch.fetch_one("https://example.invalid/x.tif", str(target)) == ("done", 5, None)
    assert target.read_bytes() == b"whole"


def test_sign_matches_hashlib(spark):
    key = "test-only-key"  # made up for the test
    rows = [("s1", "B02", "https://store.example.invalid/a/B02.tif?sig=old&x=1"),
            ("s2", "B03", "https://store.example.invalid/b/B03.tif"), ("s3", "B04", None)]
    assets = spark.createDataFrame(rows, "scene_id string, band string, href string")
    expiry = F.lit(dt.datetime(2024, 3, 1, 12, 0, 0)).cast("timestamp_ntz")
    got = {r.scene_id: (r.href, r.expires_at) for r in fetch.sign(assets, key, expiry).collect()}
    se = "2024-03-01T12:00:00Z"
    for sid, _, href in rows[:2]:
        base = href.split("?")[0]
        inner = hashlib.sha256(f"{key}:{base}:{se}".encode()).hexdigest()
        sig = hashlib.sha256(f"{key}:{inner}".encode()).hexdigest()
        assert got[sid] == (f"{base}?se={se}&sig={sig}", se)
    assert got["s3"][0] is None
