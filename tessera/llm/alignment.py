"""Alignment of two tokenizers on the same texts, and how their vocabularies correspond.

Both tokenizers cut a text's bytes; where both cut, the text can be divided. Each text is
divided at the shared cut nearest its middle, found by bisection among the other's cuts,
and both halves are divided again in the same way. What has no shared cut left is a group:
the fewest tokens of either side that stand for the same bytes. All intervals of a batch
are divided side by side.

Two tokens are linked where their bytes overlap. How often a pair is linked in the whole
corpus tells which tokens stand for each other. Counts of frequent pairs, a fixed number,
are sent to every task; those of the others are joined to the texts that hold them.

Texts that are null or empty have no tokens, nor have texts that the second tokenizer
doesn't give back byte by byte. Repeated rows and null ids stay separate rows.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.bpe import encoding
from tessera.llm.words import pieces
from tessera.session import scratch_folder

#: Pairs whose counts every task gets.
KNOWN = 1 << 17
#: Bytes of text aligned at once.
PIECE = 1 << 20
#: A pair of tokens is one number: the first one's times this, plus the second one's.
SIDE = 1 << 30
INTS = T.ArrayType(T.IntegerType(), False)
COLUMNS = ("a_ids", "b_ids", "a_ends", "b_ends")


@functools.cache
def piece_model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A SentencePiece model and the bytes that each of its tokens stands for."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return model, [bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in names]


@functools.cache
def token_sizes(ranks: str, model: str) -> tuple[np.ndarray, np.ndarray]:
    """The number of bytes of each token of either vocabulary."""
    codec = encoding(ranks)
    first = np.zeros(codec.max_token_value + 1, np.int64)
    for token in codec.token_byte_values():
        first[codec.encode_single_token(token)] = len(token)
    return first, np.array([len(x) for x in piece_model(model)[1]])


def shared_cuts(a: np.ndarray, b: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Places in a of the ends that also stand in b.

    a and b are the ends of all tokens, ascending; texts are the n + 1 offsets of the
    texts in a. A text's last end is always shared.
    """
    low, high = texts[:-1], texts[1:] - 1
    low, high = low[high >= low], high[high >= low]
    found, tried = [high], np.zeros(len(low), np.int64)
    while len(low):
        more = tried < high - low  # an interval without a shared cut is a group
        low, high, tried = low[more], high[more], tried[more]
        # The middle first, then the places beside it, by distance.
        at = low + (high - low - 1) // 2 + np.where(tried & 1, tried + 1, -tried) // 2
        cut = b[np.searchsorted(b, a[at])] == a[at]
        found.append(at[cut])
        low, high = np.concatenate([low[cut], at[cut] + 1, low[~cut]]), np.concatenate([at[cut], high[cut], high[~cut]])
        tried = np.concatenate([np.zeros(2 * int(cut.sum()), np.int64), tried[~cut] + 1])
    return np.sort(np.concatenate(found))


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.astype(np.int32)))


def _align(batches, ranks: str, model: str, text: str):
    codec, (pieces_, names), sizes = encoding(ranks), piece_model(model), token_sizes(ranks, model)
    for batch in pieces(batches, text, PIECE):
        sides: tuple[list, list] = [], []
        for value in batch[text].to_pylist():
            first, second = [], []
            if value:
                second = pieces_.encode(value)
                if b"".join(map(names.__getitem__, second)) == b" " + value.encode():
                    first = codec.encode_ordinary(" " + value)
                else:
                    second = []
            for side, ids in zip(sides, (first, second), strict=True):
                side.append(np.array(ids, np.int64))
        texts = [np.cumsum([0, *map(len, side)]) for side in sides]
        ids = [np.concatenate([*side, np.zeros(0, np.int64)]) for side in sides]
        a, b = (np.cumsum(size[x]) for size, x in zip(sizes, ids, strict=True))
        cut = shared_cuts(a, b, texts[0])
        groups = np.searchsorted(cut, texts[0])
        of = np.repeat(np.arange(len(batch)), np.diff(groups))
        ends = [cut + 1 - texts[0][of], np.searchsorted(b, a[cut]) + 1 - texts[1][of]]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *map(_lists, ids, texts), *(_lists(x, groups) for x in ends)], [*batch.schema.names, *COLUMNS])


def align(docs: DataFrame, ranks: str, model: str, text: str = "text") -> DataFrame:
    """docs with the tokens of both tokenizers, and how many of each have passed after each group.

    ranks is a rank file of byte-level BPE, which gets each text after a space; model is a
    SentencePiece model, which adds that space itself. Group k holds a_ids from
    a_ends[k - 1] to a_ends[k], and b_ids likewise. Columns named like an added one are
    replaced.
    """
    docs = docs.drop(*COLUMNS)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(name, INTS) for name in COLUMNS)])
    return docs.mapInArrow(lambda batches: _align(batches, ranks, model, text), schema)


def _ids(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a list column, and the n + 1 offsets of its rows."""
    column = batch[name]
    return column.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])


@functools.cache
def _numbers(size: int) -> list[str]:
    """Each number with a comma, a bar and a semicolon after it."""
    return [f"{i}{mark}" for i in range(size) for mark in ",|;"]


def written_groups(batch: pa.RecordBatch) -> list[str]:
    """The groups of each text, such as 5,7|9;8|3,4: the first tokenizer's ids before the bar."""
    (a, a_texts), (b, b_texts), (a_ends, groups), (b_ends, _) = (_ids(batch, name) for name in COLUMNS)
    of = np.repeat(np.arange(len(batch)), np.diff(groups))
    a_ends, b_ends = a_ends + a_texts[of], b_ends + b_texts[of]
    codes = np.empty(len(a) + len(b), np.int64)
    # A group's second ids stand after all first ids up to the group's end.
    codes[np.arange(len(a)) + np.concatenate([[0], b_ends])[np.searchsorted(a_ends, np.arange(len(a)), "right")]] = 3 * a
    codes[np.arange(len(b)) + np.append(a_ends, 0)[np.searchsorted(b_ends, np.arange(len(b)), "right")]] = 3 * b
    codes[a_ends + np.concatenate([[0], b_ends[:-1]])[: len(a_ends)] - 1] += 1
    codes[a_ends + b_ends - 1] += 2
    table, ends = _numbers(int(max(a.max(initial=0), b.max(initial=0))) + 1), a_texts + b_texts
    return ["".join(map(table.__getitem__, codes[low:high].tolist()))[:-1] for low, high in zip(ends[:-1], ends[1:], strict=True)]


def text_links(batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, pair and times of all pairs linked in each text."""
    (a, a_texts), (b, _) = (_ids(batch, name) for name in COLUMNS[:2])
    a_ends, b_ends = np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b])
    # Each stretch between two neighbouring cuts of either side is one overlap.
    cuts = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")  # which merges sorted runs
    cuts = cuts[np.append(cuts[1:] != cuts[:-1], True)[: len(cuts)]]
    first = np.searchsorted(a_ends, cuts)
    pair = a[first] * SIDE + b[np.searchsorted(b_ends, cuts)]
    text = np.searchsorted(a_texts, first, "right") - 1
    order = np.lexsort((pair, text))
    text, pair = text[order], pair[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])])[: len(pair)])
    return text[new], pair[new], np.diff(np.append(new, len(pair)))


def _describe(batches, ranks: str, model: str):
    sizes, row = token_sizes(ranks, model), TaskContext.get().partitionId() << 32
    for batch in batches:
        text, pair, times = text_links(batch, sizes)
        links = pa.StructArray.from_arrays([pa.array(pair), pa.array(times)], ["pair", "times"])
        ends = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32))
        digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in written_groups(batch)]
        counts = [batch[name].value_lengths().cast(pa.int64()) for name in COLUMNS[:3]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(row, row + len(batch))), batch["doc_id"], *counts, pa.array(digests, pa.string()), pa.ListArray.from_arrays(ends, links)],
            ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
        row += len(batch)


def linked_tokens(links: DataFrame) -> DataFrame:
    """pair, times and best of all pairs, from rows with an array links of pair and times.

    best tells if no other pair with the same second token is more frequent.
    """
    totals = links.select(F.inline("links")).groupBy("pair").agg(F.sum("times").alias("times"))
    second = F.col("pair") % SIDE
    most = totals.groupBy(second.alias("second")).agg(F.max("times").alias("most"))
    return totals.withColumn("second", second).join(most, "second").select("pair", "times", (F.col("times") == F.col("most")).alias("best"))


def _weigh(batches, shared):
    pairs, times, best = shared.value
    for batch in batches:
        links = batch["links"].flatten()
        pair, held = links.field("pair").to_numpy(), links.field("times").to_numpy()
        ends = np.concatenate([[0], np.cumsum(batch["links"].value_lengths().to_numpy())])
        at = np.searchsorted(pairs, pair)
        known = pairs[at] == pair
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends])
        sums = total(held), total(held * best[at] * known), total(held * times[at] * known)
        rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~known)])[ends].astype(np.int32)), links.filter(pa.array(~known)))
        yield pa.RecordBatch.from_arrays([*(batch[x] for x in batch.schema.names[:-1]), *map(pa.array, sums), rare], [*batch.schema.names[:-1], "n_links", "n_best", "count_sum", "rare"])


def link_report(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """A row for each text of docs: its tokens, groups and links, and how usual the links are.

    n_best counts the links whose pair is the most frequent one of its second token in the
    corpus, ties included; count_sum adds up the frequencies of all links' pairs.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "alignment")
    link = "array<struct<pair:long,times:long>>"
    columns = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
    # One after the other in the same worker, so that only what describes the tokens leaves it.
    described = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda b: _describe(_align(b, ranks, model, "text"), ranks, model), f"{columns}, links {link}")
    described.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    linked_tokens(texts).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    frequent = pairs.orderBy(F.desc("times"), "pair").limit(KNOWN).toArrow().sort_by("pair")
    # The last entry stands after all pairs, so that each has a place in the table.
    shared = spark.sparkContext.broadcast(tuple(np.append(frequent[x].to_numpy(), last) for x, last in (("pair", SIDE * SIDE), ("times", 0), ("best", 0))))
    weighed = texts.mapInArrow(lambda b: _weigh(b, shared), f"{columns}, n_links long, n_best long, count_sum long, rare {link}")
    rare = weighed.select("row", F.inline("rare").alias("pair", "held")).join(pairs, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("held")).otherwise(0)).alias("more_best"), F.sum(F.col("held") * F.col("times")).alias("more"))
    none = F.lit(0)
    return weighed.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", none)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", none)).alias("count_sum"), "groups_sha256")
