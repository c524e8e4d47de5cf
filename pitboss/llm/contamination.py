"""Benchmark passages in documents, found by winnowing.

Texts become words, each run of ``GRAM`` words a hash, and of every ``SPAN`` neighbouring
hashes the smallest is kept.  Any passage of ``GRAM + SPAN - 1`` words shared by a document
and an item therefore leaves a common fingerprint, wherever it stands.  Fingerprints of
documents are joined with those of the benchmark; the documents that hit are then read
again and every window around the hits is compared in full.  All steps are DataFrame
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboss.llm.batches import drop_rows
from pitboss.session import fresh_dir

GRAM = 6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z in lower case."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS, -1), "")


def over_runs(values: Column, length: int, combine) -> Column:
    """``combine`` applied to each run of ``length`` neighbouring values; empty if there are fewer."""
    firsts = F.slice(values, 1, F.greatest(F.size(values) - (length - 1), F.lit(0)))
    if length == 1:
        return F.transform(firsts, lambda x: combine(x))
    return F.transform(firsts, lambda x, i: combine(x, *(F.get(values, i + n) for n in range(1, length))))


def _hashed(rows: DataFrame, *keep: str) -> DataFrame:
    """The words' hashes as ``hashes``; a column of its own, since runs refer to it many times."""
    return rows.select(*keep, F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))


def _fingerprints(rows: DataFrame, key: str, window: int, short: list[int]) -> DataFrame:
    """Distinct ``key``, ``mark``: winnowed hashes, and those of all runs as long as a short item."""
    grams = _hashed(rows, key).select(key, "hashes", over_runs(F.col("hashes"), min(GRAM, window), F.xxhash64).alias("grams"))
    span = window - min(GRAM, window) + 1
    marks = [over_runs(F.col("grams"), span, F.least if span > 1 else (lambda x: x))]
    marks += [over_runs(F.col("hashes"), n, lambda *h, n=n: F.xxhash64(F.lit(n), *h)) for n in short]
    return grams.select(key, F.explode(F.array_distinct(F.concat(*marks))).alias("mark"))


def _windows(rows: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """Every run of each length: ``key``, ``at``, ``length`` and a 128-bit hash, ``window`` and ``check``."""
    hashes = F.col("hashes")
    runs = [
        over_runs(hashes, n, lambda *h, n=n: F.struct(F.lit(n).alias("length"), F.xxhash64(*h).alias("window"), F.xxhash64(F.lit(n), *h[::-1]).alias("check")))
        for n in lengths
    ]
    # Runs of each length are numbered from 0, by their place in the text.
    each = [_hashed(rows, key).select(key, F.posexplode(run).alias("at", "run")).select(key, "at", "run.*") for run in runs]
    return reduce(DataFrame.unionAll, each)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document, the words inside passages of ``benchmark`` and the items they are from.

    A passage is any ``window`` consecutive words of an item (``item_id``, ``text``), or all
    words of an item that has fewer.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any passage) and ``items`` (ids as strings, sorted).  Null texts have no words.  Rows that
    repeat a ``doc_id``, or have none, share their hits.  Without benchmark items nothing is hit.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")

    # The windows of the benchmark; the lengths of its short items are below ``window``.
    n_words = F.size(words_of(F.col("text")))
    sized = items.withColumn("size", F.least(n_words, F.lit(window))).where("size > 0")
    lengths = sorted(r[0] for r in sized.select("size").distinct().collect())
    if not lengths:
        found = spark.createDataFrame([], "id long, n_hit int, items array<string>")
        return _with_hits(docs, found)
    short = [n for n in lengths if n < window]
    tables = [_windows(sized.where(F.col("size") == n), "item", [n]) for n in lengths]
    passages = reduce(DataFrame.unionAll, tables).select("item", "length", "window", "check").distinct()
    marks = [_fingerprints(sized.where(F.col("size") == n), "item", window, [n] if n < window else []) for n in lengths]
    marks = reduce(DataFrame.unionAll, marks).select("mark").distinct()

    # Documents with a fingerprint of the benchmark, then all their windows.
    hit = _fingerprints(docs, "doc_id", window, short).join(marks, "mark").select(F.col("doc_id").alias("id")).distinct()
    folder = fresh_dir(spark, "fingerprint-hits")
    hit.write.mode("overwrite").parquet(folder)
    suspects = docs.join(spark.read.parquet(folder), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    occurrences = _windows(suspects, "doc_id", lengths).join(passages, ["length", "window", "check"])
    covered = F.transform(F.collect_set(F.struct("at", "length")), lambda o: F.sequence(o["at"], o["at"] + o["length"] - 1))
    found = occurrences.groupBy(F.col("doc_id").alias("id")).agg(
        F.size(F.array_distinct(F.flatten(covered))).alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items")
    )
    return _with_hits(docs, found)


def _with_hits(docs: DataFrame, found: DataFrame) -> DataFrame:
    counted = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a word that :func:`find_passages` hit."""
    return drop_rows(docs, passages.where("n_hit > 0").select("doc_id"))
