"""From raw documents to token ids: filtered, cleaned, deduplicated, decontaminated.

Each stage takes the session, the documents that the stage before kept, and the folder of
the tables. It is written as Parquet before the next one reads it, so a lost executor
costs no more than one stage. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import boilerplate, bpe, near_copies, positions, quality
from tessera.session import scratch_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break none of the quality rules; a null text goes, it has no words."""
    return quality.keep_passing(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten sources or more share."""
    cut = boilerplate.remove_shared_lines(docs.select(F.struct("*").alias("_row"), "text", "source"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*[new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_copies.one_of_each(docs, width=5, percent=80)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with the benchmark."""
    return positions.without_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the token ids of their texts, in ids."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_text),
    ("boilerplate", remove_boilerplate),
    ("near copies", keep_one_of_near_copies),
    ("benchmark text", remove_benchmark_text),
    ("token ids", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the table documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
