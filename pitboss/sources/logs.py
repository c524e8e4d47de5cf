"""Recorded logs in, typed DataFrames out.

Every reader passes the declared schema of ``pitboss.model``: nothing is
inferred, and a column missing from a file reads as null instead of failing
deep inside a job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.model import DEFAULT_TABLE, LOG_SCHEMAS


def read_log(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one log (``dealt_cards``, ``wagers``, ...) from ``path`` with its schema."""
    return spark.read.schema(LOG_SCHEMAS[name]).format(fmt).load(path)


def stream_log(
    spark: SparkSession,
    name: str,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read one log as a stream of arriving files in ``folder``.

    ``file_glob`` restricts the files taken (for a folder holding several
    logs); ``max_files_per_trigger`` bounds the input of one micro-batch by number,
    ``max_bytes_per_trigger`` by size.  One of the two can be set.
    A file is never split, so one above the size is a batch of its own.
    """
    reader = spark.readStream.schema(LOG_SCHEMAS[name]).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.load(folder)


def with_default_table(cards: DataFrame, column: str = "table_id") -> DataFrame:
    """Cards that name no table belong to the default table; adds the column if absent."""
    if column not in cards.columns:
        return cards.withColumn(column, F.lit(DEFAULT_TABLE).cast("long"))
    return cards.withColumn(column, F.coalesce(F.col(column), F.lit(DEFAULT_TABLE).cast("long")))


def card_scan(dealt_cards: DataFrame) -> DataFrame:
    """One row per card (a repeated delivery once): table_id, seq and face as given."""
    return dealt_cards.select("table_id", "seq", "face").dropDuplicates(["seq"])


def usable_bets(wagers: DataFrame) -> Column:
    """Bets the detector can use: a carded player and a recorded stake."""
    return F.col("player_id").isNotNull() & F.col("amount").isNotNull()


def bet_scan(wagers: DataFrame) -> DataFrame:
    """One row per wager_id with player and amount present; zero amounts stay."""
    return (
        wagers.where(usable_bets(wagers))
        .select("wager_id", "table_id", "seq", "player_id", "amount")
        .dropDuplicates(["wager_id"])
    )


def union_bets(frames: dict[str, DataFrame]) -> DataFrame:
    """Merge bet feeds, keeping every row (duplicates too), tagged with their source."""
    tagged = [
        df.select(F.lit(src).alias("source"), "wager_id", "table_id", "seq", "player_id", "amount")
        for src, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, tagged)
