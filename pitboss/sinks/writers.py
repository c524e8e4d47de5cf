"""Table and text writers that can be run again after a failure."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.session import path_exists


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write ``df`` as a table at ``path``, replacing what a previous attempt wrote.

    With ``partition_by`` and dynamic partition overwrite, a rerun replaces
    only the partitions it writes.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_lines(df: DataFrame, line_col: str, path: str) -> None:
    """Write one text line per row from ``line_col``, replacing earlier output."""
    df.select(line_col).write.mode("overwrite").text(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table at ``path`` and return it read back.

    Later consumers read the written files instead of recomputing the plan, and
    the lineage is cut, so a lost executor costs no recomputation upstream.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def merge_rows(rows: DataFrame, path: str, identity: list[str], partition: str | None = None) -> DataFrame:
    """Add to the table at ``path`` those ``rows``, one per ``identity``, that it does not hold; returns the table.

    Nothing stored is ever written again.  Of an interrupted merge, all or some of the new rows
    are there; running it again adds the others.  A stored row and a repeated delivery of it share
    the ``partition`` (a date), so only the dates of ``rows`` are searched.
    """
    spark, new = rows.sparkSession, rows
    if path_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path)
        if partition:
            dates = [r[0] for r in rows.select(partition).distinct().collect()]  # one for each day
            stored = stored.where(F.col(partition).isin(dates) | F.col(partition).isNull())
        held = stored.select(*(F.col(c).alias(f"_stored_{c}") for c in identity))
        new = rows.join(held, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in identity)), "left_anti")
    writer = new.write.mode("append")
    (writer.partitionBy(partition) if partition else writer).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
