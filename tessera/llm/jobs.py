"""Batch jobs over a folder that holds the tables documents, pages and benchmark.

Each takes the session and the folder, works on every whole text and returns a row for
each document, or for each finding. Digests stand for long texts and lists of ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import alignment, boilerplate, bpe, fm_index, licenses, likelihood, main_text, near_copies, positions, quality, resampling, shards, suffix_buckets
from tessera.session import scratch_folder


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    table = spark.read.parquet(f"{folder}/documents.parquet")
    return table.select(*(columns or ("doc_id", "text")))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, ratios and broken rules of each text, and whether it is kept.

    A text also fails if it has under 50 words, or if over half of them lie in repeated
    runs of three.
    """
    judged = quality.judge(documents(spark, folder)).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("kept"))


def boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every text without the lines that ten sources or more share."""
    return boilerplate.remove_shared_lines(documents(spark, folder, "doc_id", "text", "source"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all texts, with their likeness to the template."""
    return licenses.scan(documents(spark, folder))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document in a shuffled copy of the corpus.

    grown_shard is the document's shard if there were nine instead of eight.
    """
    written = shards.write_shards(documents(spark, folder), scratch_folder(spark, "shards"))
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", shards.shard_of("doc_id", 9).alias("grown_shard"))


def token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of each text's token ids, and the digest of the text decoded from them."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(documents(spark, folder), ranks).select("doc_id", "ids")
    return bpe.digests(encoded, ranks)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document under links of 90 % of shared three-word shingles."""
    return near_copies.near_copies(documents(spark, folder), width=3, percent=90)


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without strings of 400 bytes that occur again."""
    cut = suffix_buckets.remove_repeated_strings(documents(spark, folder), 400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without runs of 35 words that occur again."""
    cut = fm_index.remove_repeated_passages(documents(spark, folder), 35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each text also stands in the benchmark, by runs of ten words."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = positions.overlap(documents(spark, folder), items, 10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each text under word counts and under a recurrent model."""
    return likelihood.log_likelihoods(documents(spark, folder))


def tokenizer_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in each text, and how usual their pairs are."""
    where = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.link_report(documents(spark, folder), os.path.join(where, "byte_bpe_50k.tiktoken"), os.path.join(where, "piece_bpe_32k.model"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, and its number of characters."""
    found = main_text.extract(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn to resemble the benchmark's words."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    drawn = resampling.resample(documents(spark, folder), items, percent=10, least_words=20, longest=1, buckets=10_000, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
