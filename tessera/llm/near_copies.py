"""Groups of near copies, by an exact join in the metric space of Jaccard distance.

A text is the set of its word shingles. All sets that share one of their rarest shingles
belong to the region of one pivot, the least of them; two sets within the threshold
always share such a shingle, so no link is lost between regions. Sets whose sizes differ
too much for a link don't meet, nor do sets that share only late shingles.

Sharing a shingle is no more than a hint, so regions are sifted first, by sketches that
count each set's shingles in a few buckets. Sketches lie no farther apart than their sets
do, so a set whose sketch is far from all others has no link, and its text stays where it
is. What is left of a region is split again around pivots of its own: each set goes to the
nearest pivot, and also to every other that is farther by no more than twice the threshold
distance, since the triangle inequality rules out links beyond that. Small or undivided
regions are compared exactly.

Equal sets count as one. Texts without words are linked with nothing. Shingles are known
by 56-bit hashes and their length. Rarity is judged by length, which needs no counts: it
decides how much is compared, never what is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.words import find_words, hash_runs, hash_words, mix, pieces, texts_of
from tessera.session import scratch_folder

#: Regions up to this many sets are compared without being split again.
LEAF = 64
PIVOTS = 8
#: Bits of the filter that keeps texts in place which no region asks for: 8 MB at every size of the corpus.
FILTER_BITS = 1 << 26
#: The fewest buckets of a sketch, one byte each; larger sets have up to eight shingles in each.
SKETCH = 64


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted ids of its shingles, the longest first.

    A text of fewer words than width has them all as its one shingle.
    """
    data, offsets = texts_of(column)
    starts, ends, words = find_words(data, offsets)
    hashes = hash_words(data, starts, ends, lower=True)
    total = np.concatenate([[0], np.cumsum(ends - starts)])
    for low, high in zip(words[:-1], words[1:], strict=True):
        size = min(width, high - low)
        if not size:
            yield np.zeros(0, np.uint64)
            continue
        runs = hash_runs(hashes[low:high], size)
        length = total[low + size : high + 1] - total[low : high - size + 1]
        yield np.unique((255 - np.minimum(length, 255)).astype(np.uint64) << np.uint64(56) | runs >> np.uint64(8))


def region_keys(ids: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, with one in common for any two sets that link; even for late shingles.

    Sets within the threshold share one of so many first shingles, in any fixed order.
    Take the first that two linked sets share. What the smaller set has before it is
    missing in the larger, so there can't be much of it: the shingle is an early one
    there. Sizes fall into classes so wide that linked sets lie in one class or in two
    neighbours. A set has a key for each rare shingle in its own class, and for each early
    one in the next class too, where larger partners are.
    """
    n = len(ids)
    rare, at = ids[: n - -(-percent * n // 100) + 1], np.arange(n - -(-percent * n // 100) + 1)
    early = 100 * (n - at) >= percent * (n + at)
    # A little wider than needed, so that rounding can't part sizes at the very limit.
    level = math.floor(math.log(n) / math.log(100 / percent * (1 + 1e-6)))
    keys = [mix(x + np.uint64(2 * k + 1)) for x, k in ((rare, level), (rare[early], level + 1))]
    return np.concatenate([keys[0] & ~np.uint64(1) | early.astype(np.uint64), keys[1] | np.uint64(1)]).view(np.int64)


def sketch(ids: np.ndarray) -> bytes:
    """How many shingles fall into each bucket; adding a sketch's halves gives that of half as many."""
    buckets = max(SKETCH, 1 << (-(-len(ids) // 8) - 1).bit_length())
    counts = np.bincount((ids % np.uint64(buckets)).astype(np.int64), minlength=buckets)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _described(batches, width: int, percent: int):
    """Number of shingles, id of the set, its keys and its sketch, for each text."""
    for batch in batches:
        seen: set[int] = set()
        for part in pieces([batch]):
            sizes, nodes, keys, sketches = [], [], [], []
            for ids in shingle_sets(part["text"], width):
                node = int(mix(np.array([mix(ids).sum(dtype=np.uint64) + np.uint64(len(ids))], np.uint64)).view(np.int64)[0]) if len(ids) else None
                new = node is not None and node not in seen  # copies side by side need keys once
                sizes.append(len(ids))
                nodes.append(node)
                keys.append(region_keys(ids, percent) if new else np.zeros(0, np.int64))
                sketches.append(sketch(ids) if new else None)
                seen.add(node)
            ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["copy"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys))), pa.array(sketches, pa.binary())],
                ["doc_id", "copy", "n_shingles", "node", "keys", "sketch"])


def sift_region(percent: int):
    """A function that returns the sets of a region whose sketch is near that of another."""

    def sift(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("n_shingles")
        sizes, sketches = rows["n_shingles"].to_numpy(), rows["sketch"].to_pylist()
        buckets, near = np.array([len(x) for x in sketches]), np.zeros(len(sizes), bool)
        for level in np.unique(buckets):
            # Linked sets have as many buckets, or the larger one twice as many.
            own = np.flatnonzero((buckets == level) | (buckets == 2 * level))
            counts = np.stack([np.frombuffer(sketches[i], np.uint8).reshape(-1, level).sum(0, dtype=np.int16) for i in own])
            held, first_level = sizes[own], buckets[own] == level
            low, high = np.searchsorted(held, -(-percent * held // 100)), np.searchsorted(held, 100 * held // percent, "right")
            for at in range(len(own)):
                if near[own[at]]:
                    continue
                some = slice(low[at], high[at])
                apart = np.abs(counts[some] - counts[at]).sum(1)
                close = (100 + percent) * apart <= (100 - percent) * (held[some] + held[at])
                close &= first_level[some] | first_level[at]
                close[at - low[at]] = False
                near[own[some][close]] = True
                near[own[at]] = close.any()
        return rows.select(["pivot", "node", "copy"]).filter(pa.array(near))

    return sift


class Region:
    """Sets of one region, as one array of shingle numbers with the set that holds each."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.concatenate([[0], np.cumsum(self.sizes)])
        names, self.shingles = np.unique(np.concatenate(sets), return_inverse=True)
        self.mark = np.zeros(len(names), bool)
        self.percent = percent
        self.root = np.arange(len(sets))

    def distances(self, center: int, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Jaccard distance of each member to the centre, and whether they link."""
        own = self.shingles[self.ends[center] : self.ends[center + 1]]
        self.mark[own] = True
        sizes = self.sizes[members]
        if len(members) == len(self.sizes):
            held = self.mark[self.shingles]
        else:
            first = np.repeat(self.ends[members] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
            held = self.mark[self.shingles[first + np.arange(sizes.sum())]]
        shared = np.add.reduceat(held, np.concatenate([[0], np.cumsum(sizes)[:-1]]), dtype=np.int64)
        self.mark[own] = False
        union = sizes + len(own) - shared
        return 1 - shared / union, 100 * shared >= self.percent * union

    def unite(self, center: int, linked: np.ndarray) -> None:
        roots = np.unique(np.append(self.root[linked], self.root[center]))
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]

    def join(self, members: np.ndarray) -> None:
        """Unite all linked members, splitting them by pivots while that helps."""
        if len(members) > LEAF:
            step = len(members) // PIVOTS
            found = [self.distances(int(p), members) for p in members[::step][:PIVOTS]]
            for pivot, (_, linked) in zip(members[::step], found, strict=False):
                self.unite(int(pivot), members[linked])
            away = np.stack([d for d, _ in found])
            near = away <= away.min(0) + 2 * (1 - self.percent / 100) + 1e-9
            cells = [members[x] for x in near]
            if sum(len(c) ** 2 for c in cells) < len(members) ** 2 / 2:
                for cell in cells:
                    self.join(cell)
                return
        self.compare(members)

    def compare(self, members: np.ndarray) -> None:
        """Compare members until the rest are all in one component.

        A member that has been compared with all others needs no more comparison, nor do
        two members that are united already.
        """
        while len(members) > 1:
            roots, counts = np.unique(self.root[members], return_counts=True)
            if len(roots) == 1:
                return
            # One of the smallest component: the largest is never worked through.
            center = members[np.argmax(self.root[members] == roots[np.argmin(counts)])]
            others = members[self.root[members] != self.root[center]]
            # Sets can't share more than the smaller has, nor unite to fewer than the larger.
            size, sizes = self.sizes[center], self.sizes[others]
            others = others[100 * np.minimum(size, sizes) >= self.percent * np.maximum(size, sizes)]
            if not len(others):
                members = members[members != center]
                continue
            _, linked = self.distances(int(center), others)
            self.unite(int(center), others[linked])
            members = members[members != center]


def link_region(width: int, percent: int):
    """A function that returns the links found among the texts of one region."""

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        nodes = rows["node"].to_numpy()
        region = Region(list(shingle_sets(rows["text"], width)), percent)
        region.join(np.arange(len(nodes)))
        other = region.root != np.arange(len(nodes))
        return pa.table({"a": nodes[other], "b": nodes[region.root[other]]})

    return link


def likely_in(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose column is among the keys, and a few others, without a shuffle of rows.

    A bitmap marks the hash of each key. The fuller it gets, the more other rows pass, so a
    join has to follow; it never drops a row that the join would keep.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    bucket, bit = F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit")
    # Single bits are shuffled, not a bitmap from every task.
    marks = keys.select(bucket, bit).repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("long")
    placed = rows.withColumns({"_bucket": bucket, "_bit": bit}).join(F.broadcast(marks), "_bucket")
    return placed.where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).select(rows.columns)


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id, the least id reachable by links, for each row.

    Also the text's MD5 digest as copy, and group, equal for all rows of one component.

    Two texts link if their shingle sets share percent of their union or more. Rows with
    equal ids stay separate rows. A null id is never the least, unless all are null.
    """
    source, folder = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), F.md5(text).alias("copy")), scratch_folder(docs.sparkSession, "shingles")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    described = written(source.mapInArrow(
        lambda b: _described(b, width, percent), "doc_id long, copy string, n_shingles long, node long, keys array<long>, sketch binary"), "sets")
    # The lowest bit of a key tells an early shingle; a region needs one.
    held, alike = described.select("node", F.explode("keys").alias("key")), Window.partitionBy(F.shiftright("key", 1))
    met = held.select("node", F.min("node").over(alike).alias("pivot"), F.max("node").over(alike).alias("last"), F.max(F.col("key").bitwiseAND(1)).over(alike).alias("early"))
    members = met.where("early = 1 and pivot < last").select("pivot", "node").distinct()
    sets = described.where("sketch is not null").groupBy("node").agg(F.min(F.struct("copy", "n_shingles", "sketch")).alias("set")).select("node", "set.*")
    sifted = members.join(sets, "node").groupBy("pivot").applyInArrow(sift_region(percent), "pivot long, node long, copy string")
    regions = written(sifted, "regions")
    texts = regions.join(likely_in(source.select("copy", "text"), regions, "copy"), "copy").dropDuplicates(["pivot", "node"])
    links = texts.select("pivot", "node", "text").groupBy("pivot").applyInArrow(link_region(width, percent), "a long, b long")

    roots = components(links)
    placed = described.select("doc_id", "copy", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), "copy", F.col("root").alias("group"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """docs with one row of each group of near copies, that of the least id.

    Texts without words aren't near copies, but rows that repeat both id and text go.
    """
    groups = near_copies(docs, width, percent)
    least = F.min(F.struct("doc_id", "copy")).alias("kept")
    kept = groups.where("group is not null").groupBy("group").agg(least).select("kept.*")
    kept = kept.unionByName(groups.where("group is null").select("doc_id", "copy").distinct())
    id_or_none, digest = F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.coalesce("copy", F.lit("-"))
    keys = kept.select(F.concat_ws(" ", id_or_none, digest).alias("_key"))
    keyed = docs.withColumn("_key", F.concat_ws(" ", id_or_none, F.coalesce(F.md5("text"), F.lit("-"))))
    return keyed.join(keys, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
