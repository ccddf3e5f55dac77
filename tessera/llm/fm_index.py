"""Repeated passages of words, by matching statistics from compressed full-text indexes.

Each shard holds the segments of some keys as one sequence of word numbers. Its index is
the Burrows-Wheeler transform in a wavelet tree of packed bits. Segments are streamed
against it all at once, each extended word by word to the left while what has been read
occurs twice or more; the stretches that reach the window's width are reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.repeats import WORDS, repeated_spans
from tessera.llm.words import find_words, hash_words, pieces, texts_of

#: Windows of a segment that are matched one after the other; those of other stretches are matched meanwhile.
STRETCH = 128


class WaveletTree:
    """Counts of a symbol before a place, from one row of bits per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = max(1, int(size - 1).bit_length())
        self.bits, self.ones, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.append(bit, np.zeros(64 - len(bit) % 64, bool)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where a place arrives among its symbol's own; the symbol's start plus its count."""
        for level, bits, ones, zeros in zip(reversed(range(self.levels)), self.bits, self.ones, self.zeros, strict=True):
            word, rest = place >> 6, (place & 63).astype(np.uint64)
            before = ones[word] + np.bitwise_count(bits[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            place = np.where(symbol >> level & 1, zeros + before, place - before)
        return place


def sort_suffixes(codes: np.ndarray) -> np.ndarray:
    """The suffixes in order; those alike so far are sorted by what follows, twice as far each time."""
    rank, span = codes.astype(np.int64), 1
    n = len(codes)
    open_ = np.arange(n)
    order = np.argsort(rank, kind="stable")
    while True:
        # A suffix's rank is the place where its group begins.
        ranked = rank[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        begin = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank = np.empty(n, np.int64)
        rank[order] = begin
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            return order
        group = order[open_]
        later = np.where(group + span < n, rank[np.minimum(group + span, n - 1)] + 1, 0)
        again = np.argsort(begin[open_] * (n + 1) + later)
        order[open_] = group[again]
        wide = np.zeros(n, np.int64)
        wide[order[open_]] = later[again]
        rank = rank * (n + 1) + wide
        span *= 2


class Index:
    """An FM-index over segments of words, each counted as often as it occurs."""

    def __init__(self, words: np.ndarray, ends: np.ndarray, copies: np.ndarray):
        """ends are the n + 1 offsets of the segments; a different stop follows each."""
        names, numbers = np.unique(words, return_inverse=True)
        stops = len(copies)
        owner = np.repeat(np.arange(stops), np.diff(ends))
        self.starts = ends[:-1] + np.arange(stops)
        self.stops = ends[1:] + np.arange(stops)
        self.text = np.zeros(len(words) + stops, np.int64)
        place = np.arange(len(words)) + owner
        self.text[place] = numbers + 1
        codes = np.empty(len(self.text), np.int64)
        codes[place], codes[self.stops] = numbers + stops, np.arange(stops)
        order = sort_suffixes(codes)
        weight = np.zeros(len(codes), np.int64)
        weight[place] = copies[owner]
        self.weight = np.concatenate([[0], np.cumsum(weight[order])])
        transform = self.text[order - 1]
        self.tree = WaveletTree(transform, len(names) + 1)
        # Suffixes start with stops, then with words in order of their number.
        counts = np.bincount(self.text, minlength=len(names) + 1)
        self.first = np.cumsum(counts) - counts
        self.shift = self.first - self.tree.follow(np.arange(len(names) + 1), np.zeros(len(names) + 1, np.int64))

    def extend(self, low: np.ndarray, high: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes that have word before those from low to high, and how often they occur."""
        both = self.tree.follow(np.concatenate([word, word]), np.concatenate([low, high])) + np.tile(self.shift[word], 2)
        low, high = both[: len(word)], both[len(word) :]
        return low, high, self.weight[high] - self.weight[low]


def repeated_stretches(index: Index, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, in the index's text, of stretches of width words or more that occur again.

    Together they cover each repeated window. Where a word stops a match short of the
    width, short stretches right of it are tried first: one that occurs once rules out
    every window that holds it.
    """
    windows = np.maximum(index.stops - index.starts - width + 1, 0)
    count = -(-windows // STRETCH)
    owner = np.repeat(np.arange(len(count)), count)
    begin = index.starts[owner] + (np.arange(len(owner)) - (np.cumsum(count) - count)[owner]) * STRETCH
    end = np.minimum(begin + STRETCH + width - 1, index.stops[owner])  # of what is being matched
    found: list[tuple[np.ndarray, np.ndarray]] = []
    at, low, high = end.copy(), np.zeros(len(end), np.int64), np.full(len(end), len(index.text))
    upper, barrier, tried = end.copy(), np.full(len(end), -1), np.zeros(len(end), np.int64)
    while len(begin):
        below, above, times = index.extend(low, high, index.text[at - 1])
        more = times > 1
        at = at - more
        low, high = np.where(more, below, low), np.where(more, above, high)
        trying = barrier >= 0
        whole = more & ~trying & (at == begin)
        short = ~more & ~trying & (end - at < width)
        stopped = ~more & ~trying & ~short
        report = (whole | stopped) & (end - at >= width)
        found.append((at[report], end[report]))
        passed = more & trying & (at <= barrier)
        alone = ~more & trying
        # The next match ends where a window free of the lone stretch can end.
        upper = np.where(stopped, np.minimum(end - 1, at - 1 + width), np.where(short | alone, end - 1, upper))
        barrier = np.where(short, at - 1, np.where(alone, -1, barrier))
        tried = np.where(short, 2, np.where(passed, tried * 3, tried))
        probe = (short | passed) & (barrier + tried < upper)
        barrier = np.where((short | passed) & ~probe, -1, barrier)
        fresh = short | passed | stopped | alone
        end = np.where(fresh, np.where(probe, barrier + tried, upper), end)
        at = np.where(fresh, end, at)
        low, high = np.where(fresh, 0, low), np.where(fresh, len(index.text), high)
        going = ~whole & (upper - begin >= width)
        if not going.all():
            begin, end, at, low, high, upper, barrier, tried = (x[going] for x in (begin, end, at, low, high, upper, barrier, tried))
    return np.concatenate([a for a, _ in found] or [begin]), np.concatenate([b for _, b in found] or [begin])


def repeated_words(bodies: pa.Array, copies: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each body, in words, that repeated windows cover."""
    data, offsets = texts_of(bodies)
    starts, ends, words = find_words(data, offsets)
    index = Index(hash_words(data, starts, ends), words, copies)
    low, high = repeated_stretches(index, width)
    order = np.argsort(low)
    low, high = low[order], high[order]
    which = np.searchsorted(index.starts, low, "right") - 1
    return low - index.starts[which], high - index.starts[which], which


def _cut(batches):
    for batch in pieces(batches):
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            words = (text or "").encode().split()
            sizes.append(len(words))
            if spans:
                edge = np.zeros(len(words) + 1, np.int64)
                for span in spans:
                    edge[span["start"]] += 1
                    edge[span["end"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode())
        names = ["doc_id", "text", "n_words", "n_removed", "kept"]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names)


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """doc_id and text of docs, with the words that are left, joined by spaces, in kept.

    Goes: each word of a run of width words that also starts anywhere else, in any text or
    the same. n_words and n_removed count what happened. A null text has no words.
    """
    found = repeated_spans(docs.select("doc_id", "text"), WORDS, width, repeated_words)
    return found.select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long, kept string")
