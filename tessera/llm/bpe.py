"""Byte-level BPE of whole texts, long ones in overlapping chunks, and back.

Long texts are cut into chunks that many tasks can work on. Neighbouring chunks overlap,
and each looks there for the first place where pre-tokens must begin anew whatever came
before: a space or line end after a letter, digit or ASCII punctuation mark. Both find
the same place, so the text is stitched there. Where an overlap has no such place, the
chunks are joined before they are encoded. The ids are those of the whole text.

A null text counts as empty and has no ids. Copies of a long text are encoded once.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import pieces

#: How texts are split before pairs are merged, for the published 50k vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ANEW = regex.compile(r"(?<=[\p{L}\p{N}!-/:-@\[-`{-~])[ \n]")
IDS = T.ArrayType(T.IntegerType(), False)
#: Bytes of text, or of ids, that a task works on at once.
PIECE = 2 << 20


@functools.cache
def encoding(ranks: str, split: str = SPLIT) -> tiktoken.Encoding:
    """The encoding of a rank file; each worker process reads it once."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=split, mergeable_ranks=merges, special_tokens={})


def _add_ids(batches, ranks: str, split: str, text: str, ids: str):
    codec = encoding(ranks, split)
    for batch in pieces(batches, text, PIECE):
        found = [np.array(codec.encode_ordinary(x.as_py() or ""), np.int32) for x in batch[text]]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        flat = pa.array(np.concatenate([*found, np.zeros(0, np.int32)]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), flat)], [*batch.schema.names, ids])


def _encode_rows(docs: DataFrame, ranks: str, split: str, text: str, ids: str) -> DataFrame:
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, IDS)])
    return docs.mapInArrow(lambda batches: _add_ids(batches, ranks, split, text, ids), schema)


def _chunks(batches, size: int, overlap: int):
    """The chunks of each text; those after the first also see the character before them."""
    for batch in batches:
        for digest, text in zip(batch["digest"].to_pylist(), batch["whole"].to_pylist(), strict=True):
            for chunk, low in enumerate(range(0, len(text), size)):
                seen = text[max(low - 1, 0) : low + size + overlap]
                yield pa.RecordBatch.from_pylist([{"digest": digest, "chunk": chunk, "seen": seen}], pa.schema([("digest", pa.string()), ("chunk", pa.int32()), ("seen", pa.string())]))


def _own_parts(batches, size: int, overlap: int):
    """Give each chunk the text from its own first fresh start to that of the next."""

    def start(text: str, at: int) -> int | None:
        found = ANEW.search(text, at, at + overlap)
        return found.start() if found else None

    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            seen, lead = row.pop("seen"), row["chunk"] > 0
            own = start(seen, 1) if lead else 0
            after = start(seen, size + lead) if len(seen) > size + lead else len(seen)
            row["joined"] = own is None
            row["part"] = seen[int(lead) if own is None else own : size + lead if after is None else after]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("digest", pa.string()), ("chunk", pa.int32()), ("joined", pa.bool_()), ("part", pa.string())]))


def encode(docs: DataFrame, ranks: str, split: str = SPLIT, text: str = "text", ids: str = "ids",
           size: int = 1 << 15, overlap: int = 1 << 10) -> DataFrame:
    """docs with the ids of each text; a column named like ids is replaced.

    ranks is the path of a rank file on every machine. Texts over size characters are
    encoded in chunks of that size, which share overlap characters with the next.
    """
    docs = docs.drop(ids)
    is_long = F.coalesce(F.char_length(text) > size, F.lit(False))
    short = _encode_rows(docs.where(~is_long), ranks, split, text, ids)

    long = docs.where(is_long).select(F.struct("*").alias("row"), F.sha2(text, 256).alias("digest"))
    whole = long.groupBy("digest").agg(F.first(F.col("row")[text]).alias("whole"))
    chunks = whole.mapInArrow(lambda b: _chunks(b, size, overlap), "digest string, chunk int, seen string").repartition("digest", "chunk")
    parts = chunks.mapInArrow(lambda b: _own_parts(b, size, overlap), "digest string, chunk int, joined boolean, part string")
    order = Window.partitionBy("digest").orderBy("chunk")
    parts = parts.withColumn("piece", F.sum(F.when(F.col("joined"), 0).otherwise(1)).over(order))
    pieces = parts.groupBy("digest", "piece").agg(F.array_sort(F.collect_list(F.struct("chunk", "part"))).alias("parts"))
    pieces = pieces.select("digest", "piece", F.concat_ws("", F.col("parts.part")).alias("part"))
    encoded = _encode_rows(pieces, ranks, split, "part", "ids").select("digest", "piece", "ids")
    stitched = encoded.groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("all"))
    return short.unionByName(long.join(stitched, "digest").select("row.*", F.flatten(F.col("all.ids")).alias(ids)))


def _add_bytes(batches, ranks: str, split: str, ids: str, out: str):
    codec = encoding(ranks, split)
    for batch in pieces(batches, ids, PIECE):
        texts = [codec.decode_bytes(x.as_py() or []) for x in batch[ids]]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, out])


def decode(encoded: DataFrame, ranks: str, split: str = SPLIT, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """encoded with the bytes that its ids stand for, joined; null ids give no bytes."""
    encoded = encoded.drop(out)
    schema = T.StructType([*encoded.schema.fields, T.StructField(out, T.BinaryType())])
    return encoded.mapInArrow(lambda batches: _add_bytes(batches, ranks, split, ids, out), schema)


def digests(encoded: DataFrame, ranks: str, split: str = SPLIT) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids as little-endian 32-bit numbers and of the decoded bytes."""

    def hashed(batches):
        for batch in pieces(batches, "ids", PIECE):
            found = [hashlib.sha256(np.asarray(x.values if x.is_valid else [], "<u4").tobytes()).hexdigest() for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_tokens"], pa.array(found, pa.string()), batch["decoded_sha256"]],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    decoded = decode(encoded, ranks, split)
    counted = decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
    return counted.mapInArrow(hashed, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
