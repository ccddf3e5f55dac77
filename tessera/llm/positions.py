"""A positional inverted index of a corpus, and exact search for phrases in it.

The index is a table with a row for each group of texts: the hashes of their words, in
order, and for each word the places where it stands. A phrase is looked up in each row by
itself, rarest word first: the word's places, less its offset in the phrase, are where the
phrase may start, and each further word strikes out those it doesn't confirm. Phrases are
sent to the tasks in blocks of bounded size, however many there are.

Texts that are null or have no words are indexed with no places. A text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import find_words, hash_words, pieces, texts_of
from tessera.session import scratch_folder

#: ASCII characters other than letters and digits.
MARKS = bytes(x for x in range(128) if not chr(x).isalnum())
#: Words indexed in a row, and phrases searched for at once.
GROUP = 1 << 18
BLOCK = 1 << 18
#: Rows of the index in a row group of its files.
ROWS = 8
INDEX = "part long, terms array<long>, ends array<int>, places array<int>, doc_ids array<long>, words array<int>"


def _index(batches) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId() << 32
    for batch in pieces(batches):
        data, offsets = texts_of(batch["text"])
        starts, ends, words = find_words(data, offsets, MARKS)
        hashes = hash_words(data, starts, ends, lower=True).view(np.int64)
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(words, words[low] + GROUP, "right")) - 1)
            high = min(high, len(batch))
            sizes = np.diff(words[low : high + 1])
            own = hashes[words[low] : words[high]]
            # A free place between texts keeps phrases within them.
            places = np.arange(len(own)) + np.repeat(np.arange(high - low), sizes)
            order = np.argsort(own, kind="stable")
            terms, first = np.unique(own[order], return_index=True)
            row = {"part": [part], "terms": [terms], "ends": [np.append(first, len(own)).astype(np.int32)], "places": [places[order].astype(np.int32)],
                   "doc_ids": [batch["doc_id"][low:high].to_pylist()], "words": [sizes.astype(np.int32)]}
            kinds = [pa.int64(), *map(pa.list_, (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row.values(), kinds, strict=True)], list(row))
            part, low = part + 1, high


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Index the columns doc_id and text of docs, as a table at path, and return it."""
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index, INDEX)
    # A row holds some megabytes, and a scan decodes up to 4,096 rows of a row group at once.
    rows.write.option("parquet.block.row.count.limit", ROWS).parquet(path)
    return docs.sparkSession.read.parquet(path)


def phrases_of(items: DataFrame, size: int) -> DataFrame:
    """Every run of size words of each item, as hashes; a shorter item is one run."""

    def cut(batches):
        for batch in batches:
            data, offsets = texts_of(batch["text"])
            starts, ends, words = find_words(data, offsets, MARKS)
            hashes = hash_words(data, starts, ends, lower=True).view(np.int64)
            found = [(item, hashes[i : min(i + size, high)]) for item, low, high in zip(batch["item"].to_pylist(), words[:-1], words[1:], strict=True)
                     for i in range(low, max(low + 1, high - size + 1)) if high > low]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.list_(pa.int64()))], ["item", "terms"])

    return items.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(cut, "item string, terms array<long>")


class Phrases:
    """A block of phrases, as numbers of their different words."""

    def __init__(self, rows: list):
        self.items = [row["item"] for row in rows]
        self.sizes = np.array([len(row["terms"]) for row in rows])
        self.terms, numbers = np.unique(np.concatenate([row["terms"] for row in rows]), return_inverse=True)
        self.words = np.full((len(rows), self.sizes.max()), -1)
        self.words[np.arange(self.words.shape[1]) < self.sizes[:, None]] = numbers


class Postings:
    """One row of the index."""

    def __init__(self, terms: np.ndarray, ends: np.ndarray, places: np.ndarray):
        self.terms, self.ends, self.places = terms, ends.astype(np.int64), places.astype(np.int64)
        self.keys = np.repeat(np.arange(len(terms)), np.diff(ends)) << 32 | self.places

    def candidates(self, phrases: Phrases) -> tuple[np.ndarray, ...]:
        """Phrases whose words all occur, their words here with the rarest first, and offsets."""
        at = np.minimum(np.searchsorted(self.terms, phrases.terms), len(self.terms) - 1)
        counts = np.where(self.terms[at] == phrases.terms, np.diff(self.ends)[at], 0)
        often = np.where(phrases.words < 0, np.iinfo(np.int64).max, counts[phrases.words])
        which = np.flatnonzero(often.min(1) > 0)
        order = np.argsort(often[which], 1, kind="stable")
        return which, np.take_along_axis(at[phrases.words[which]], order, 1), order

    def starts(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of each word, with the number of the word in the list."""
        count = self.ends[words + 1] - self.ends[words]
        of = np.repeat(np.arange(len(words)), count)
        return of, self.places[self.ends[words][of] + np.arange(count.sum()) - (np.cumsum(count) - count)[of]]

    def exact(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase number, first and last place of each occurrence."""
        which, words, offsets = self.candidates(phrases)
        of, start = self.starts(words[:, 0])
        start = start - offsets[of, 0]
        for step in range(1, words.shape[1]):
            key = words[of, step] << 32 | np.maximum(start + offsets[of, step], 0)
            held = self.keys[np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)] == key
            held &= start + offsets[of, step] >= 0
            held |= step >= phrases.sizes[which[of]]
            of, start = of[held], start[held]
        return which[of], start, start + phrases.sizes[which[of]] - 1

    def near(self, phrases: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for stretches that hold all words in any order, with up to slop others."""
        which, words, _ = self.candidates(phrases)
        of, rare = self.starts(words[:, 0])
        out = []
        for back in range(phrases.words.shape[1] + slop):
            span = phrases.sizes[which[of]] + slop
            low = np.maximum(rare - back, 0)
            last, held = rare.copy(), back < span
            for step in range(1, words.shape[1]):
                real = step < phrases.sizes[which[of]]
                key = words[of, step] << 32 | low
                found = self.keys[np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)]
                held = held & (~real | (found >= key) & (found < key + span))
                last = np.where(real & held, np.maximum(last, found & 0xFFFFFFFF), last)
            # A stretch starts with one of its words, else the next one is the same.
            out.append((which[of[held]], low[held], last[held]))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _search(batches, block, slop: int | None):
    phrases = block.value
    for batch in batches:
        for row in range(len(batch)):
            terms, ends, places, words = (batch[n][row].values.to_numpy() for n in ("terms", "ends", "places", "words"))
            if not len(terms):
                continue
            postings = Postings(terms, ends, places)
            which, low, high = postings.exact(phrases) if slop is None else postings.near(phrases, slop)
            first = np.concatenate([[0], np.cumsum(words + 1)])
            text = np.searchsorted(first, low, "right") - 1
            inside = high < first[text + 1] - 1
            which, low, high, text = which[inside], low[inside], high[inside], text[inside]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(text), batch["part"][row].as_py())), pa.array(text), pa.array([phrases.items[i] for i in which], pa.string()),
                 pa.array(low - first[text]), pa.array(high - first[text] + 1)], ["part", "text", "item", "start", "end"])


def search(index: DataFrame, phrases: DataFrame, slop: int | None = None) -> DataFrame:
    """Where phrases occur: part and text (a text of the index), item, start and end in words.

    With slop, finds stretches that hold all words of a phrase in any order, with up to
    slop others among them.
    """
    out, rows, spark = None, phrases.toLocalIterator(), index.sparkSession
    while held := list(islice(rows, BLOCK)):
        block = spark.sparkContext.broadcast(Phrases(held))
        found = index.mapInArrow(lambda b, block=block: _search(b, block, slop), "part long, text long, item string, start long, end long")
        out = found if out is None else out.unionByName(found)
    return spark.createDataFrame([], "part long, text long, item string, start long, end long") if out is None else out


def overlap(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """A row for each text of docs: doc_id, n_words, n_hit and the items that it shares.

    A word is hit if it lies in a run of size words that an item also has; an item of
    fewer words counts as one run. Case and ASCII punctuation don't matter. Rows with
    equal or null ids stay separate rows.
    """
    index = build_index(docs, scratch_folder(docs.sparkSession, "positions"))
    hits = search(index, phrases_of(items, size))
    hit = F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1))))
    found = hits.groupBy("part", "text").agg(F.size(hit).cast("long").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    texts = index.select("part", F.posexplode(F.arrays_zip("doc_ids", "words")).alias("text", "of"))
    texts = texts.select("part", F.col("text").cast("long"), F.col("of.doc_ids").alias("doc_id"), F.col("of.words").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return texts.join(found, ["part", "text"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))


def without_overlap(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """docs without the texts that share a run of size words with an item."""
    named = docs.withColumn("_text", F.xxhash64("text"))
    found = overlap(named.select(F.col("_text").alias("doc_id"), "text"), items, size)
    return named.join(found.where("n_hit > 0").select(F.col("doc_id").alias("_text")).distinct(), "_text", "left_anti").drop("_text")
