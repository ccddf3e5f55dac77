"""Importance resampling against plain Python, on small texts made up for the test."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tessera.llm import resampling

SCHEMA = "doc_id long, text string, rank string"


def made_up():
    rng = random.Random(5)
    words = ["Red", "grün", "blue7", "x", "the", "Éa", "日本", "of"]
    texts = [None, "", "...", "one", *(rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60))]
    return [*((i, t, "clash") for i, t in enumerate(texts)), (9, texts[9], None), (None, texts[10], None)]


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (2, 50)])
def test_draw(spark, longest, buckets):
    rows, items = made_up(), [(1, "the blue7, the red", None), (2, None, None), (3, "of", None)]
    bucket = lambda x: crc32(x.encode()) % buckets
    s, t = (Counter(bucket(f) for r in table for f in features(r[1], longest)[1]) for table in (rows, items))
    gain = lambda k: math.floor(1000 * math.log((t[k] + 1) * (s.total() + buckets) / ((s[k] + 1) * (t.total() + buckets))))
    want = []
    for key, text, _ in rows:
        words, found = features(text, longest)
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        want.append((key, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    ranks = Counter((*r, i + 1 if i < len(order) * 30 // 100 else None) for i, r in enumerate(order)) + Counter((*r, None) for r in want if r[1] < 20)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    out = resampling.resample(docs, spark.createDataFrame(items, SCHEMA), 30, 20, longest, buckets, 7)
    assert Counter(map(tuple, out.collect())) == ranks


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(empty, empty).count() == 0


def test_places_are_gapless(spark):
    rows = spark.range(0, 5000, numPartitions=7).selectExpr("id", "id % 3 as third")
    out = resampling.numbered(rows, rows["third"].desc(), rows["id"]).collect()
    assert [r.place for r in sorted(out, key=lambda r: (-r.third, r.id))] == list(range(1, 5001))
