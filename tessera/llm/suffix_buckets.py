"""Repeated byte strings, by refining buckets of suffixes.

Suffixes start in buckets of equal q-grams. A bucket is refined by the buckets that its
suffixes have a few bytes later: two suffixes that agree on h bytes, and on h bytes at an
offset of d, agree on h + d. The refined buckets serve the next step, so the depth about
doubles each time, until it is the window's width. A suffix alone in its bucket repeats
nothing and drops out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.repeats import BYTES, repeated_spans, runs_of
from tessera.llm.words import byte_values, hash_runs, pieces, texts_of

GRAM = 32
#: Strings hashed at once.
BLOCK = 1 << 16


def depths(width: int) -> list[int]:
    """The depths of the buckets, from a q-gram to the whole width."""
    out = [width]
    while out[-1] > GRAM:
        out.append(-(-out[-1] // 2))
    return out[::-1]


def numbered(names: np.ndarray) -> np.ndarray:
    """The rank of each name among the distinct ones, in half the memory that np.unique takes."""
    order = np.argsort(names).astype(np.int32)
    ranks = names[order]
    ranks = np.cumsum(np.concatenate([[False], ranks[1:] != ranks[:-1]]), dtype=np.int32)[: len(names)]
    out = np.empty(len(names), np.int32)
    out[order] = ranks
    return out


def gram_names(data: np.ndarray, depth: int) -> np.ndarray:
    """The hash of every string of depth bytes, worked out block by block."""
    values, out = byte_values(False), np.empty(max(0, len(data) - depth + 1), np.uint64)
    for low in range(0, len(out), BLOCK):
        own = hash_runs(values[data[low : low + BLOCK + depth - 1]], depth)
        out[low : low + len(own)] = own
    return out


def repeated_strings(bodies: pa.Array, copies: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each body that repeated strings of width bytes cover."""
    data, offsets = texts_of(bodies)
    owner = np.repeat(np.arange(len(copies), dtype=np.int32), np.diff(offsets))
    left = offsets[1:].astype(np.int32)[owner] - np.arange(len(data), dtype=np.int32)
    depth, *deeper = depths(width)
    alive = np.flatnonzero(left >= depth).astype(np.int32)
    names = gram_names(data, depth)[alive]
    bucket = np.full(len(data), -1, np.int32)
    while True:
        found = numbered(names)
        del names
        again = (np.bincount(found, copies[owner[alive]]) > 1)[found]
        bucket[:] = -1
        alive = alive[again]
        bucket[alive] = found[again]
        del found, again
        if not deeper:
            break
        step = deeper[0] - depth
        depth = deeper.pop(0)
        alive = alive[left[alive] >= depth]
        alive = alive[bucket[alive + step] >= 0]
        names = bucket[alive] * np.int64(len(data))
        names += bucket[alive + step]
    edge = np.zeros(len(data) + 1, np.int32)
    edge[alive] += 1
    edge[alive + width] -= 1
    covered = np.cumsum(edge)[:-1] > 0
    # Bodies follow each other without a gap, so runs are cut where one ends.
    starts, ends = runs_of(covered)
    cuts = offsets[1:-1][covered[offsets[1:-1]] & covered[offsets[1:-1] - 1]] if len(offsets) > 2 else np.zeros(0, np.int64)
    starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    which = owner[starts]
    return starts - offsets[which], ends - offsets[which], which


def _cut(batches):
    for batch in pieces(batches):
        data, offsets = texts_of(batch["text"])
        sizes, removed, runs, kept = np.diff(offsets), [], [], []
        for spans, low, high in zip(batch["spans"].to_pylist(), offsets[:-1], offsets[1:], strict=True):
            edge = np.zeros(high - low + 1, np.int64)
            for span in spans or ():
                edge[span["start"]] += 1
                edge[span["end"]] -= 1
            covered = np.cumsum(edge)[:-1] > 0
            removed.append(int(covered.sum()))
            runs.append(len(runs_of(covered)[0]))
            kept.append(data[low:high][~covered].tobytes())
        names = [*batch.schema.names[:-1], "n_bytes", "n_removed", "n_spans", "kept"]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sizes), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], names)


def remove_repeated_strings(docs: DataFrame, width: int = 400) -> DataFrame:
    """doc_id and text of docs, with the bytes that are left in kept.

    Goes: each byte of a string of width bytes that also starts anywhere else, in any text
    or the same. n_bytes, n_removed and n_spans, the runs removed, count what happened.
    What is left may cut a character in two. A null text counts as empty.
    """
    found = repeated_spans(docs.select("doc_id", "text"), BYTES, width, repeated_strings)
    return found.select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, text string, n_bytes long, n_removed long, n_spans long, kept binary")
