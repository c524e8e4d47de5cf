"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage before
it kept; its result is written as Parquet and read again, so a lost executor never costs more
than the stage it worked on.  The stages but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitboss.llm import contamination, exact, language, packing, simhash
from pitboss.llm.jobs import table, vocabulary
from pitboss.session import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without a language, learned from the documents that name one."""
    return language.drop_unknown(docs, language.identify(docs, language.learn_languages(docs)))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact.keep_one(docs, exact.copy_groups(docs))


def distinct_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return simhash.keep_one(docs, simhash.near_copies(docs, shingle=4, radius=4))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return contamination.drop_contaminated(docs, contamination.find_passages(docs, table(spark, data_dir, "benchmark"), window=10))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the remaining documents in training sequences of 2,048 ids."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"), end_id=0, capacity=2048)


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_content),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        folder = fresh_dir(spark, "stage")
        stage(spark, docs, data_dir).write.mode("overwrite").parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
