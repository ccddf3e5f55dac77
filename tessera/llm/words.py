"""Words of UTF-8 texts as numpy arrays: where they lie, whose they are, 64-bit hashes.

Every separator is an ASCII character, so words can be found in the raw bytes. A hash
is a sum of random byte values times powers of an odd number, modulo 2**64, then mixed;
a word's hash doesn't depend on where the word stands. Two different words share a hash
with a chance of about 2**-64.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes hashed at once, which bounds the memory of a very long text.
BLOCK = 1 << 21
STEP = np.uint64(0x9E3779B97F4A7C15)


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the n + 1 offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(ends, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize)
    offsets = offsets.astype(np.int64)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches, text: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut between rows so that each has about size bytes of text, or of a list's numbers, or fewer."""
    for batch in batches:
        column = batch[text]
        if pa.types.is_list(column.type):
            offsets = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)]) * (column.type.value_type.bit_width // 8)
        else:
            _, offsets = texts_of(column)
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high


@functools.cache
def letters(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


@functools.cache
def byte_values(lower: bool) -> np.ndarray:
    """A random odd number for each byte value; with lower, A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * STEP) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


@functools.lru_cache(maxsize=4)
def _powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    base = (0xD1342543DE82EF95 + 2 * seed) % 2**64 | 1
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    return _powers(max(1 << 16, 1 << (size - 1).bit_length() if size > 1 else 1), seed)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the n + 1 word offsets of the texts."""
    inside = letters(separators)[data]
    edge = offsets[:-1][np.diff(offsets) > 0]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[edge] = False
    after[edge[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """The hash of each word; the words must be in order."""
    out = np.empty(len(starts), np.uint64)
    values, at = byte_values(lower), 0
    while at < len(starts):
        till = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK)))
        low, high = int(starts[at]), int(ends[till - 1])
        up, down = powers(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[: high - low], out=sums[1:])
        first = starts[at:till] - low
        out[at:till] = (sums[ends[at:till] - low] - sums[first]) * down[first]
        at = till
    return mix(out)


def hash_runs(hashes: np.ndarray, width: int, seed: int = 1) -> np.ndarray:
    """The hash of every run of width consecutive hashes, len(hashes) - width + 1 in all."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(hashes), seed)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[width:] - sums[:n]) * down[:n])


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least hash of each window of width hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    blocks = np.full((-(-len(hashes) // width), width), np.iinfo(np.uint64).max)
    blocks.ravel()[: len(hashes)] = hashes
    till = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[:n], till[width - 1 : width - 1 + n])
