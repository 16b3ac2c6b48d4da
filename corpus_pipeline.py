"""Corpus pipeline: from raw documents to encoded, clean and distinct training text.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read
again as the next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import bpe, decontaminate, line_dedup, near_dedup, quality
from courtline.llm.corpus import bound_arrow_batches, free_name, scan
from courtline.session import checkpoint_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    bound_arrow_batches(spark)
    return quality.without_poor(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of passages, and drop documents of which nothing is left.

    ``n_chars`` follows the text.
    """
    removed = free_name(docs, "lines_removed")
    cut = line_dedup.drop_repeats(docs, removed=removed).where(
        f"{removed} = 0 or trim(text) != ''").drop(removed)
    return cut.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    bound_arrow_batches(spark)
    return near_dedup.without_near_copies(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.without_items(docs, scan(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and the text decoded from them."""
    bound_arrow_batches(spark)
    return bpe.encode_and_decode(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", cut_repeated_passages),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_test_items),
    ("encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``.

    Stage outputs go to a new folder under the shared checkpoint folder.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = scan(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
