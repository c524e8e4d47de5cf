"""Helpers of the operators that read texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.session import fresh_dir, ship_package

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BLOCK_ROWS = 512
MEMO_SIZE = 400_000
# Keys of a few numbers each, so a few tens of MB.
BROADCAST_ROWS = 1_000_000

# What this worker keeps between tasks, and the operator it keeps it for.
kept: dict[str, object] = {}


def texts_of(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``text`` (null read as empty) and the named columns, nothing else."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *others)


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` that do not agree with a row of ``dropped`` in all of its columns.

    The dropped keys are written and counted first.  Up to ``BROADCAST_ROWS`` of them are sent
    to the texts; beyond that both sides are shuffled.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "dropped")
    dropped.distinct().write.mode("overwrite").parquet(folder)
    keys = spark.read.parquet(folder)
    named = keys.toDF(*(f"_dropped_{c}" for c in keys.columns))
    same = reduce(and_, (docs[c].eqNullSafe(named[f"_dropped_{c}"]) for c in keys.columns))
    return docs.join(F.broadcast(named) if keys.count() <= BROADCAST_ROWS else named, same, "left_anti")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into blocks of a few hundred rows, so that Python objects of few texts exist at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def begin(owner: str) -> None:
    """Let go of what this worker keeps for another operator than ``owner``."""
    if kept.get("owner") != owner:
        kept.clear()
        kept["owner"] = owner


def map_blocks(frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to every block of rows; its columns go by the order of ``schema``.

    Unless the session sets the size of Arrow batches, it is set to that of a block: texts
    can be long, and whole batches are held outside the heap.
    """
    spark, owner = frame.sparkSession, function.__module__
    ship_package(spark)
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, str(BLOCK_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin(owner)
        return map(function, blocks(batches))

    return frame.mapInArrow(run, schema)


class Memo(dict):
    """A dictionary that computes missing values and starts anew when it is full."""

    def __init__(self, compute: Callable, size: int = MEMO_SIZE):
        super().__init__()
        self.compute, self.size = compute, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def map_sorted(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to all rows of each partition, as one stream of small batches in the order of ``frame``."""
    spark = frame.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, str(BLOCK_ROWS))
    return frame.mapInArrow(function, schema)


def written(frame: DataFrame, folder: str) -> DataFrame:
    """The table written to ``folder`` and read again, so that lost executors cost no more than this step."""
    frame.write.mode("overwrite").parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def sent_if_small(table: DataFrame) -> DataFrame:
    """A written table, marked to be broadcast if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
