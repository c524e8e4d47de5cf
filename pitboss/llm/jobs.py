"""Each corpus operator applied to the tables of one data folder.

A job takes ``(spark, data_dir)``; the folder holds ``documents.parquet`` and, where a job
needs them, ``labels.parquet`` and ``benchmark.parquet``.  Jobs that tokenize take the folder
of vocabulary files from the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.llm import contamination, exact, language, minhash, packing, personal, quality, simhash, substrings, token_files, toxicity
from pitboss.session import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold, the same in every run: the checksum of its id modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of identical texts and whether it stays."""
    groups = exact.copy_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint of four-word shingles and its group within 4 bits."""
    return simhash.near_copies(table(spark, data_dir, "documents"), shingle=4, radius=4)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of texts that share four fifths of their word pairs."""
    return minhash.similar_documents(table(spark, data_dir, "documents"), shingle=2, percent=80)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in training sequences of 2,048 ids."""
    return packing.pack(table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), end_id=0, capacity=2048)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    found = language.identify(docs, language.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to binary files and read back where each document lies."""
    folder = fresh_dir(spark, "tokens")
    token_files.write_token_files(table(spark, data_dir, "documents"), folder, vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, folder)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words inside ten-word passages of benchmark items."""
    found = contamination.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number and places of personal data in its text."""
    found = personal.find_personal_data(table(spark, data_dir, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal.written_out(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        personal.written_out(F.col("spans")).alias("spans"),
    )


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    """Scores with the document's fold and the label they predict."""
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(fold(5) != 0))
    return _predicted(toxicity.score_toxicity(docs, model), 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learned from four fifths of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    weights = quality.learn_quality(docs, labels.where(fold(5) != 0))
    return _predicted(quality.score_quality(docs, weights), 0.3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of fifty words that an earlier one holds."""
    kept = substrings.remove_repeats(table(spark, data_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
