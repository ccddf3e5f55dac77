"""Importance resampling: documents drawn so that they resemble a target collection.

A text's features are its runs of words, hashed into buckets. A bucket's gain is the
logarithm of how much more frequent it is in the target than in the corpus, and a text's
weight is the sum of its features' gains. Gumbel noise, which depends on the id and a seed
alone, turns the ranking by weight into a draw without replacement.

A batch's texts are joined with a separator, so that one pass of a regular expression finds
the words of all of them; runs that reach from one text into the next are left out by
looking up where texts begin.

Null texts have no words. Repeated rows are drawn one by one. A null id counts as empty
where noise is made. The memory of a task follows its longest text.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import pieces
from tessera.session import scratch_folder

#: Words of lower-cased UTF-8; what stands between them is ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 10_000
PIECE = 1 << 20


def features(texts: list[str | None], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of each run of up to longest words, and each text's number of words."""
    encoded = [(text or "").encode().lower() for text in texts]
    begins = np.cumsum([0, *(len(x) + 1 for x in encoded)])
    joined = b"\n".join(encoded)
    found = [(match.start(), match.group()) for match in WORD.finditer(joined)]
    words = [word for _, word in found]
    owner = np.searchsorted(begins, np.fromiter((at for at, _ in found), np.int64, len(found)), "right") - 1
    hashed, owners = [], []
    for size in range(1, longest + 1):
        runs = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)) if size > 1 else words
        first, last = owner[: len(owner) - size + 1], owner[size - 1 :]
        code = np.fromiter(map(crc32, runs), np.int64, len(last)) % buckets
        hashed.append(code[first == last])
        owners.append(first[first == last])
    return np.concatenate(hashed), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in pieces(batches, "text", PIECE):
            total += np.bincount(features(batch["text"].to_pylist(), longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "times"])

    summed = docs.select("text").mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[summed["bucket"].to_numpy()] = summed["times"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target over corpus frequency, with one added to each count."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(size)) / ((corpus + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight, the sum of the features' gains, of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def add_up(batches):
        for batch in pieces(batches, "text", PIECE):
            bucket, owner, words = features(batch["text"].to_pylist(), longest, len(shared.value))
            weight = np.bincount(owner, shared.value[bucket], len(batch)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words), pa.array(np.bincount(owner, minlength=len(batch))), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(add_up, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(key: str, seed: int) -> Column:
    """Thousandths of a standard Gumbel variate that depends on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """rows with place, 1 for the first in order, 2 for the next and so on.

    Rows are sorted in ranges and written; only the number of rows in each range, one
    number for each task, is needed to tell where a range's numbers begin.
    """
    path = scratch_folder(rows.sparkSession, "sorted")
    rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    written = rows.sparkSession.read.parquet(path)
    part = F.shiftright("_at", 33)
    sizes = sorted(tuple(r) for r in written.groupBy(part.alias("part")).count().collect())
    ahead, total = [], 0
    for number, size in sizes:
        # What to add to a row's number within its range.
        ahead.append((number, total + 1 - (number << 33)))
        total += size
    starts = rows.sparkSession.createDataFrame(ahead, "_part long, _ahead long")
    return written.join(F.broadcast(starts), part == F.col("_part")).withColumn("place", F.col("_at") + F.col("_ahead")).drop("_at", "_part", "_ahead")


def resample(docs: DataFrame, target: DataFrame, percent: float = 10, least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every text of docs.

    percent of the texts with least_words words or more are drawn, the highest scores
    first and smaller ids first among equal ones. rank is null for what isn't drawn.
    """
    gains = bucket_gains(*(bucket_counts(x, longest, buckets) for x in (docs, target)))
    scored = weigh(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
    fit = F.col("n_words") >= least_words
    placed = numbered(scored, F.when(fit, 0).otherwise(1), F.desc("score"), F.asc_nulls_last("doc_id"))
    drawn = int(percent * placed.where(fit).count() // 100)
    return placed.withColumn("rank", F.when(fit & (F.col("place") <= drawn), F.col("place"))).drop("place")
