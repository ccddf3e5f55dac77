"""Log-likelihoods of whole texts under word counts and under a recurrent model.

Both learn from all texts of the training part. Counts of rare words are joined to the
texts that hold them; only a fixed number of frequent words is sent to every task. The
recurrent model knows the most frequent words by themselves and the others by their
shape, whose share it then divides by the words' counts. It is trained in rounds: each
task learns from its own texts, starting from the same weights, and the weights are
averaged by how much each task has read.

Null texts count as empty: they still have the token that ends a text. A null id counts
as an empty one when texts are dealt to the training part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import gru
from tessera.llm.words import find_words, hash_words, pieces, texts_of
from tessera.session import scratch_folder

#: Frequent words whose counts every task gets, and those the model knows by themselves.
KNOWN = 1 << 17
NETWORK = 31 * gru.MEMBERS
SHAPES = 8
STOP = np.int64(0x5D0C)  # stands for the hash of the token that ends a text
SLOT = np.uint64(44)


def shaped_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shape of each word, and the word offsets of the texts.

    A shape tells if the word is long, ends with a mark and has an accent. Case doesn't matter.
    """
    data, offsets = texts_of(column)
    starts, ends, words = find_words(data, offsets)
    hashes = hash_words(data, starts, ends, lower=True).view(np.int64)
    if not len(starts):
        return hashes, np.zeros(0, np.int64), words
    accent = np.maximum.reduceat(data, starts) >= 128  # what stands between words is ASCII
    shape = (ends - starts > 8) + 2 * (data[ends - 1] < 48) + 4 * accent
    return hashes, shape, words


def _count(batches):
    for batch in pieces(batches):
        hashes, shape, _ = shaped_words(batch["text"])
        words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(words, STOP)), pa.array(np.append(shape[first], SHAPES).astype(np.int32)), pa.array(np.append(counts, len(batch)))], ["word", "shape", "times"])


class Vocabulary:
    """The frequent words, in a table with one slot for each; others are looked up by a join."""

    def __init__(self, words: np.ndarray, times: np.ndarray, shape: np.ndarray, totals: dict[int, tuple[int, int]]):
        """totals has the sum of counts and the number of words of each shape."""
        slots = words.view(np.uint64) >> SLOT
        _, first = np.unique(slots, return_index=True)  # of several words, the most frequent
        first.sort()
        self.words, self.times = words[first], times[first]
        self.slot = np.full(1 << 20, -1, np.int32)
        self.slot[slots[first]] = np.arange(len(first))
        self.full = min(NETWORK, len(first)) // gru.MEMBERS * gru.MEMBERS
        own, own_shape = self.times[: self.full], shape[first][: self.full]
        self.counts = np.concatenate([own, np.zeros(SHAPES + 1)]).astype(float)
        self.share = np.zeros(self.full + SHAPES + 1)  # log10 of what a shape's words divide
        for kind in range(SHAPES):
            times_, words_ = totals.get(kind, (0, 0))
            rest = times_ - own[own_shape == kind].sum()
            self.counts[self.full + kind] = rest
            self.share[self.full + kind] = np.log10(rest + words_ - (own_shape == kind).sum() + 1)
        self.counts[-1] = totals.get(SHAPES, (0, 0))[0]
        self.stop = self.full + SHAPES

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each frequent word, and -1 for others."""
        at = self.slot[hashes.view(np.uint64) >> SLOT]
        return np.where((at >= 0) & (self.words[at] == hashes), at, -1) if len(self.words) else np.full(len(hashes), -1)

    def tokens(self, found: np.ndarray, shape: np.ndarray) -> np.ndarray:
        return np.where((found >= 0) & (found < self.full), found, self.full + shape)


def _train(batches, shared):
    vocabulary, model = shared.value
    trainer = gru.Trainer(model)
    for batch in pieces(batches):
        hashes, shape, words = shaped_words(batch["text"])
        trainer.learn(gru.Lanes(vocabulary.tokens(vocabulary.find(hashes), shape), words, vocabulary.stop, gru.SECTION))
    if trainer.tokens:
        flat = np.concatenate([trainer.model[k].ravel() for k in sorted(model)]).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([flat]), pa.array([trainer.tokens])], ["weights", "tokens"])


def train(docs: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """A model that has read each text once, a share of them in each round.

    The more tasks learn side by side, the more often their weights are averaged.
    """
    spark, model = docs.sparkSession, gru.new_model(vocabulary.counts, vocabulary.full)
    rounds = 1 + docs.rdd.getNumPartitions().bit_length()
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds))
    for number in range(rounds):
        shared = spark.sparkContext.broadcast((vocabulary, model))
        trained = docs.where(share == number).select("text").mapInArrow(lambda b, shared=shared: _train(b, shared), "weights array<double>, tokens long")
        each = trained.select("tokens", F.posexplode("weights").alias("at", "weight")).groupBy("at")
        mean = each.agg((F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")).alias("weight")).toArrow().sort_by("at")["weight"].to_numpy()
        low = 0
        for name in sorted(model) if len(mean) else ():
            model[name] = mean[low : low + model[name].size].reshape(model[name].shape).astype(np.float32)
            low += model[name].size
    return model


def _score(batches, shared, unit: float):
    (vocabulary, model), row = shared.value, TaskContext.get().partitionId() << 32
    stops = np.log10(vocabulary.counts[-1] + 1)
    for batch in pieces(batches):
        hashes, shape, words = shaped_words(batch["text"])
        found, texts = vocabulary.find(hashes), len(batch)
        tokens = vocabulary.tokens(found, shape)
        of, known = np.repeat(np.arange(texts), np.diff(words)), found >= 0
        logs = np.where(known, np.log10(vocabulary.times[found] + 1.0), 0.0) if len(vocabulary.words) else np.zeros(len(found))
        total = lambda x: np.bincount(of, x, minlength=texts)
        size = np.diff(words) + 1
        base = total(logs) + stops - size * unit
        own = gru.score(model, gru.Lanes(tokens, words, vocabulary.stop), texts) / np.log(10)
        own += total(np.where(tokens >= vocabulary.full, logs, 0) - vocabulary.share[tokens])
        rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(total(~known))]).astype(np.int32)), pa.array(hashes[~known]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(row, row + texts)), batch["doc_id"], batch["held_out"], pa.array(size), pa.array((total(known) + (vocabulary.counts[-1] > 0)).astype(np.int64)), pa.array(base), pa.array(own), rare],
            ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])
        row += texts


def log_likelihoods(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """For each text of docs, the log10 probability under either model, as a row.

    base_score is that of word counts with one added, score that of the recurrent model.
    A text is held out of training if the CRC-32 of its id, modulo folds, is held_out.
    """
    spark = docs.sparkSession
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
    docs = docs.select(F.col("doc_id").cast("long"), "text", (fold == held_out).alias("held_out"))
    training, folder = docs.where(~F.col("held_out")), scratch_folder(spark, "likelihood")

    counted = training.select("text").mapInArrow(_count, "word long, shape int, times long")
    counted.groupBy("word").agg(F.min("shape").alias("shape"), F.sum("times").alias("times")).where("times > 0").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    totals = {r["shape"]: (r["times"], r["words"]) for r in counts.groupBy("shape").agg(F.sum("times").alias("times"), F.count("*").alias("words")).collect()}
    frequent = counts.where(F.col("shape") < SHAPES).orderBy(F.desc("times"), "word").limit(KNOWN).toArrow()
    vocabulary = Vocabulary(*[frequent[c].to_numpy() for c in ("word", "times", "shape")], totals)
    tokens, words = sum(t for t, _ in totals.values()), sum(w for _, w in totals.values())

    shared = spark.sparkContext.broadcast((vocabulary, train(training, vocabulary)))
    unit = float(np.log10(tokens + words + 1))
    scored = docs.mapInArrow(lambda b: _score(b, shared, unit), "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>")
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("shape") < SHAPES), "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("times") + 1)).alias("logs"), F.count("*").alias("more"))
    none = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base_score") + none).alias("base_score"), (F.col("score") + none).alias("score"))
