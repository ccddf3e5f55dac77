"""Passages that occur more than once in a corpus, wherever they stand.

A window is a fixed number of consecutive units, words or bytes, of one text. The least
hash among a window's short runs is its key, so equal windows have equal keys and meet
in one task, however the texts around them differ. Neighbouring windows with one key
make a segment. Only segments whose key occurs again are looked at, and equal segments
send their text once. A task works through its keys in parts of bounded size with the
search it is given, which says what in each segment is covered by repeated windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import byte_values, find_words, hash_runs, hash_words, mix, pieces, powers, texts_of, window_minima

#: Windows keyed at once.
BLOCK = 1 << 17


@dataclass(frozen=True)
class Unit:
    """What texts are measured in, how many units a key is made from, and bytes of distinct segments searched at once."""

    words: bool
    run: int
    part: int


WORDS = Unit(True, 4, 1 << 20)
BYTES = Unit(False, 16, 1 << 18)


def units_of(data: np.ndarray, offsets: np.ndarray, unit: Unit) -> tuple[Callable, np.ndarray]:
    """A function that hashes a range of units, and the unit offsets of the texts."""
    if not unit.words:
        return (lambda low, high: byte_values(False)[data[low:high]]), offsets
    starts, ends, words = find_words(data, offsets)
    hashes = hash_words(data, starts, ends)
    return (lambda low, high: hashes[low:high]), words


def segments(column: pa.Array, unit: Unit, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays of text number, first unit, number of units, key, content hash, and whether it may repeat itself."""
    hashes, ends = units_of(*texts_of(column), unit)
    long = np.flatnonzero(np.diff(ends) >= width)
    for low in range(0, max(0, int(ends[-1]) - width + 1), BLOCK):
        high = min(low + BLOCK, int(ends[-1]) - width + 1)
        own = hashes(low, high + width - 1)
        grams, reach = hash_runs(own, unit.run), width - unit.run
        keys = window_minima(grams, reach + 1)
        inside = np.zeros(high - low + 1, np.int64)
        near = long[(ends[long + 1] - width >= low) & (ends[long] < high)]
        np.add.at(inside, np.maximum(ends[near] - low, 0), 1)
        np.add.at(inside, np.minimum(ends[near + 1] - width + 1 - low, high - low), -1)
        inside = np.cumsum(inside[:-1]) > 0
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (keys[1:] != keys[:-1])
        new[np.maximum(ends[near] - low, 0)] = True
        first = np.flatnonzero(new)
        if not len(first):
            continue
        stop = np.append(first[1:], high - low)
        text = np.searchsorted(ends, first + low, "right") - 1
        stop = np.minimum(stop, ends[text + 1] - width + 1 - low) + width - 1
        # Windows of one segment can only be equal if its key stands at both their ends.
        last = stop - width
        left = np.concatenate([[0], np.cumsum(grams[: high - low] == keys)])
        right = np.concatenate([[0], np.cumsum(grams[reach:] == keys)])
        again = (left[last] > left[first]) & (right[last + 1] > right[first + 1])
        up, down = powers(len(own), 2)
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(own * up[: len(own)], out=sums[1:])
        content = mix((sums[stop] - sums[first]) * down[first] + (stop - first).astype(np.uint64))
        yield text, first + low - ends[text], stop - first, keys[first].view(np.int64), content.view(np.int64), again


def _keyed(batches, unit: Unit, width: int):
    names = ["row", "at", "units", "key", "content", "again"]
    for batch in pieces(batches):
        for text, *rest in segments(batch["text"], unit, width):
            rows = batch["row"].take(pa.array(text))
            yield pa.RecordBatch.from_arrays([rows, *map(pa.array, rest)], names)


def _sliced(batches, unit: Unit):
    """The text of each wanted segment."""
    for batch in pieces(batches):
        data, offsets = texts_of(batch["text"])
        wanted = batch["wanted"]
        text = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy(zero_copy_only=False))
        parts = wanted.flatten().flatten()
        at, units = parts[0].to_numpy(), parts[1].to_numpy()
        if unit.words:
            starts, ends, words = find_words(data, offsets)
            low, high = starts[words[text] + at], ends[words[text] + at + units - 1]
        else:
            low, high = offsets[text] + at, offsets[text] + at + units
        blob = data.tobytes()
        for begin in range(0, len(low), 10_000):
            some = slice(begin, begin + 10_000)
            body = pa.array([blob[a:b] for a, b in zip(low[some].tolist(), high[some].tolist(), strict=True)], pa.binary())
            names = ["row", "at", "units", "key", "content"]
            yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(text[some])), *[x[some] for x in parts], body], [*names, "body"])


def _parts_of(batches, most: int) -> Iterator[pa.Table]:
    """Tables of whole keys, in order, each with about most bytes of text or fewer."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        key = batch["key"].to_numpy()
        ends = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
        lengths = np.concatenate([[0], np.cumsum(pc.binary_length(batch["body"]).fill_null(0).to_numpy(), dtype=np.int64)])
        if held and len(key) and held[-1]["key"][-1].as_py() != key[0] and size >= most:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        begin = 0
        for end in ends[:-1]:
            if size + lengths[end] - lengths[begin] >= most:
                yield pa.Table.from_batches([*held, batch.slice(begin, end - begin)])
                held, size, begin = [], 0, end
        held.append(batch.slice(begin))
        size += lengths[-1] - lengths[begin]
    if held:
        yield pa.Table.from_batches(held)


def runs_of(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _searched(batches, unit: Unit, width: int, search: Callable):
    """Repeated spans of every segment, as places in its own text."""
    for part in _parts_of(batches, unit.part):
        part = part.combine_chunks()
        content, key = part["content"].to_numpy(), part["key"].to_numpy()
        first = np.flatnonzero(part["body"].is_valid().to_numpy())
        # Equal segments follow the one that has the text.
        owner = np.searchsorted(first, np.arange(len(content)), "right") - 1
        assert (content == content[first][owner]).all() and (key == key[first][owner]).all()
        copies = np.bincount(owner, minlength=len(first))
        starts, ends, which = search(part["body"].chunk(0).take(pa.array(first)), copies, width)
        # Each segment takes the spans of its owner.
        at = np.searchsorted(which, np.arange(len(first) + 1))
        count = np.diff(at)[owner]
        segment = np.repeat(np.arange(len(owner)), count)
        span = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + at[owner[segment]]
        base = part["at"].to_numpy()[segment]
        yield pa.RecordBatch.from_arrays([part["row"].chunk(0).take(pa.array(segment)), pa.array(base + starts[span]), pa.array(base + ends[span])], ["row", "start", "end"])


def repeated_spans(docs: DataFrame, unit: Unit, width: int, search: Callable, text: str = "text") -> DataFrame:
    """docs with spans, an array of (start, end) in units that repeated windows cover.

    search(bodies, copies, width) gets the distinct segments of some keys, and how often
    each occurs; it returns starts, ends and segment numbers of spans, by segment. Rows
    are told apart by all their columns, so repeated rows have equal spans and count as
    repeats of each other. The spans may touch or overlap; null means there are none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    named = docs.withColumn("_row", F.unhex(F.md5(F.concat_ws("\x1f", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), whole))))
    source = named.select(F.col("_row").alias("row"), whole.alias("text"))
    keyed = source.mapInArrow(lambda b: _keyed(b, unit, width), "row binary, at long, units long, key long, content long, again boolean")
    by_key, equal = Window.partitionBy("key"), Window.partitionBy("key", "content").orderBy("row", "at")
    met = keyed.withColumn("_n", F.count("*").over(by_key)).withColumn("_k", F.row_number().over(equal)).where("_n > 1 or again").drop("_n", "again")
    place = F.struct("at", "units", "key", "content")
    wanted = met.where("_k = 1").groupBy("row").agg(F.collect_set(place).alias("wanted"))
    bodies = source.join(wanted, "row").mapInArrow(lambda b: _sliced(b, unit), "row binary, at long, units long, key long, content long, body binary")
    others = met.where("_k > 1").drop("_k").withColumn("body", F.lit(None).cast("binary"))
    dealt = bodies.unionByName(others).repartition("key").sortWithinPartitions("key", "content", F.col("body").desc_nulls_last())
    found = dealt.mapInArrow(lambda b: _searched(b, unit, width, search), "row binary, start long, end long")
    spans = found.groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return named.join(spans, "_row", "left").drop("_row")
