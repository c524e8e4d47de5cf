"""Keyed running aggregates over an ordered log, at any key skew.

A running sum per key is a window ``partitionBy(key).orderBy(...)`` with an
unbounded-preceding frame.  Spark evaluates such a window in one task per
key, so a key holding a third of all rows would run on one executor.  When a
key is larger than ``Tuning.rows_per_task`` the functions here switch to a
two-pass prefix sum:

1. cut the order column of the hot keys into ranges (``Split``), leave every
   other key in range 0, and run the window inside each ``(key, range)``;
2. total each ``(key, range)`` with a partially aggregated ``groupBy``, take an
   exclusive running sum of those totals per key (a table of at most
   ``rows / rows_per_task`` rows per key) and add it back with an equi-join on
   ``(key, range)``.

The per-range results are checkpointed to the session's shared checkpoint
folder before they are totalled, so the totals and the final rows read one
written copy instead of recomputing the upstream stages, and a lost executor
costs no recomputation past the checkpoint.  Offsets exist only for ranges
after a key's first, and only hot keys have such ranges, so the offsets table
grows with the hot keys and not with the number of keys; it is counted and
broadcast when under ``BROADCAST_ROWS``, and the rows are not shuffled again.  The result equals the plain window exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboss.session import work_root

RANGE_COL = "_range"
# Per-range tables (offsets, carried values) with at most this many rows are
# broadcast; their row count is checked first.
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Split:
    """Cuts the order column of hot keys into ranges of ``width`` values.

    ``hot`` lists the hot values of the ``keys`` columns; a row of any other key
    is in range 0.  Without ``hot`` every row is cut (a stage without keys).
    """

    column: str
    width: int
    keys: tuple[str, ...] = ()
    hot: DataFrame | None = None


# The densest stretch of a hot key is measured on a grid of this many cells
# over the order column's range.
DENSITY_CELLS = 1024


def plan_splits(
    stages: dict[str, tuple[DataFrame, list[str], str]], rows_per_task: int
) -> dict[str, Split | None]:
    """Decide which ordered stages need range splitting, for which keys, and how wide the ranges are.

    ``stages`` maps a stage name to ``(frame, key columns, order column)``.
    A stage is split when some key has more than ``rows_per_task`` rows (one
    small aggregate job for all stages), and only those hot keys are cut; there
    are at most ``rows / rows_per_task`` of them.  The range width is then set
    from the hot keys' densest stretch: their rows are counted on a grid of
    ``DENSITY_CELLS`` cells over the order column, and the width gives the
    busiest cell about ``rows_per_task`` rows per range (a second small job,
    run only when some key is hot).  Busy hours of a table therefore do not
    overfill a range.  Returns ``None`` for stages that fit in one task per key.
    """
    parts = []
    for name, (df, keys, order) in stages.items():
        stats = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.min(order).alias("lo"), F.max(order).alias("hi")
        )
        parts.append(stats.where(F.col("n") > F.lit(rows_per_task)).withColumn("stage", F.lit(name)))
    hot = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).persist()
    try:
        spans = hot.groupBy("stage").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect()
        if not spans:
            return {name: None for name in stages}
        hot_keys = checkpointed(hot.drop("n", "lo", "hi"))
    finally:
        hot.unpersist()
    splits: dict[str, Split | None] = {name: None for name in stages}
    densest = []
    for name, lo, hi in spans:
        df, keys, order = stages[name]
        cell = max((hi - lo + 1) // DENSITY_CELLS, 1)
        own = hot_keys.where(F.col("stage") == name).select(*keys) if keys else None
        splits[name] = Split(order, cell, tuple(keys), own)
        rows = df if own is None else df.join(F.broadcast(own), keys, "left_semi")
        per_cell = rows.groupBy(*keys, F.expr(f"(`{order}` - ({lo})) div {cell}").alias("_cell")).count()
        densest.append(per_cell.agg(F.max("count").alias("n")).select(F.lit(name).alias("stage"), "n"))
    for name, n in reduce(DataFrame.unionByName, densest).collect():
        width = max(splits[name].width * rows_per_task // max(n or 0, 1), 1)
        splits[name] = replace(splits[name], width=width)
    return splits


def with_range(df: DataFrame, split: Split | None) -> DataFrame:
    """Add the range column of a split (nothing when there is no split)."""
    if split is None:
        return df
    ranges = F.expr(f"`{split.column}` div {int(split.width)}")
    if split.hot is None:
        return df.withColumn(RANGE_COL, ranges)
    marked = df.join(F.broadcast(split.hot.withColumn("_hot", F.lit(True))), list(split.keys), "left")
    return marked.select(*df.columns, F.when(F.col("_hot"), ranges).otherwise(0).alias(RANGE_COL))


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (eagerly) into the session's shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def exclusive_offsets(totals: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """Per ``(key, range)``: the sum of each total over the key's earlier ranges.

    ``totals`` has one row per ``(key, range)``; ``columns`` maps an output
    name to a total column.  Only ranges after a key's first are returned (a
    first range has nothing before it), so the table is as small as the
    number of extra ranges of split keys.
    """
    prior = Window.partitionBy(*keys).orderBy(RANGE_COL).rowsBetween(Window.unboundedPreceding, -1)
    first = next(iter(columns))
    return totals.select(
        *keys, RANGE_COL, *[F.sum(t).over(prior).alias(o) for o, t in columns.items()]
    ).where(F.col(first).isNotNull())


def attach_per_range(rows: DataFrame, per_range: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a per-range table (see ``exclusive_offsets``) onto rows by ``(key, range)``."""
    return _attach(rows, per_range, [*keys, RANGE_COL])


def attach_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], split: Split | None) -> DataFrame:
    """Left-join a table with one row per key onto rows.

    With a split, the table is first spread over the ranges that the rows have
    and then joined by ``(key, range)``.  A join by key alone would bring all
    ranges of a hot key back into one task when the table is too large to
    broadcast.
    """
    if split is None:
        return rows.join(per_key, keys, "left")
    part = [*keys, RANGE_COL]
    return rows.join(rows.select(*part).distinct().join(per_key, keys), part, "left")


def _attach(rows: DataFrame, per_range: DataFrame, part: list[str]) -> DataFrame:
    """Left-join a per-range table onto the rows.

    The per-range table only holds ranges after a key's first, so it is small
    wherever few keys are split; it is written once, counted, and broadcast
    when the count is under ``BROADCAST_ROWS``, so the rows keep their
    partitioning and are not shuffled again.  Otherwise it is a plain join.
    """
    per_range = checkpointed(per_range)
    small = per_range.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(per_range) if small else per_range, part, "left")


def _partition(keys: list[str], split: Split | None) -> list[str]:
    return [*keys, RANGE_COL] if split is not None else list(keys)


def _frame(keys: list[str], order: list[Column | str], split: Split | None):
    return (
        Window.partitionBy(*_partition(keys, split))
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def drop_adjacent_copies(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    identity: list[str],
    split: Split | None,
) -> DataFrame:
    """Drop repeated deliveries of a row, using the window order of the stage.

    Copies share their identity columns, hence their key, range and position
    in the order, so after sorting they sit next to each other; a copy is a row
    whose identity equals that of the row before it.  This reuses the sort the
    running window needs instead of a separate shuffle for de-duplication.
    ``identity`` must include a column that is never null.
    """
    w = Window.partitionBy(*_partition(keys, split)).orderBy(*order)
    same = reduce(
        lambda a, b: a & b, [F.lag(F.col(c)).over(w).eqNullSafe(F.col(c)) for c in identity]
    )
    return df.withColumn("_copy", same).where(~F.col("_copy")).drop("_copy")


def running_sums(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    sums: dict[str, Column],
    split: Split | None,
    input_is_cheap: bool = False,
) -> DataFrame:
    """Add an inclusive running sum of each expression per key, in ``order``.

    With a split, ``df`` must carry the range column (``with_range``) and the
    range must be non-decreasing along ``order``.  Key columns must not be null.
    ``input_is_cheap`` says ``df`` is read from a checkpoint through narrow
    steps only (no shuffle), so the range totals are taken from ``df`` itself
    instead of checkpointing the windowed rows first.
    """
    frame = _frame(keys, order, split)
    local = df.select("*", *[F.sum(e).over(frame).alias(n) for n, e in sums.items()])
    if split is None:
        return local
    part = _partition(keys, split)
    source = df if input_is_cheap else local
    if not input_is_cheap:
        local = checkpointed(local)
        source = local
    totals = source.groupBy(*part).agg(*[F.sum(e).alias(f"_t_{n}") for n, e in sums.items()])
    prior = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first = next(iter(sums))
    offsets = totals.select(
        *part, *[F.sum(f"_t_{n}").over(prior).alias(f"_o_{n}") for n in sums]
    ).where(F.col(f"_o_{first}").isNotNull())
    joined = _attach(local, offsets, part)
    return joined.select(
        *[c for c in local.columns if c not in sums],
        *[(F.col(n) + F.coalesce(F.col(f"_o_{n}"), F.lit(0))).alias(n) for n in sums],
    )


def carry_last(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str,
    split: Split | None,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` per key up to and including each row.

    This is the backward as-of join of a tagged union: rows of one side carry
    a value, rows of the other carry null and pick up the latest value before
    them.  With a split, the last value of each range is carried into later
    ranges through a small table joined back on ``(key, range)``.
    """
    frame = _frame(keys, [F.col(c) for c in order], split)
    local = df.withColumn(out, F.last(F.col(value), ignorenulls=True).over(frame))
    if split is None:
        return local
    part = _partition(keys, split)
    local = checkpointed(local)
    tagged = F.when(
        F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    )
    lasts = local.groupBy(*part).agg(F.max(tagged).alias("_last"))
    prior = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = lasts.select(
        *part, F.last(F.col("_last._v"), ignorenulls=True).over(prior).alias("_carry")
    ).where(F.col("_carry").isNotNull())
    joined = _attach(local, carried, part)
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_carry")


def running_least(df: DataFrame, keys: list[str], order: list[str], value: str, out: str, split: Split | None) -> DataFrame:
    """Add ``out``: the least ``value`` per key up to and including each row, in ``order``.

    With a split, the least value of a key's earlier ranges is joined back on ``(key, range)``.
    """
    local = df.withColumn(out, F.min(value).over(_frame(keys, order, split)))
    if split is None:
        return local
    part = _partition(keys, split)
    local = checkpointed(local)
    lows = local.groupBy(*part).agg(F.min(value).alias("_low"))
    prior = Window.partitionBy(*keys).orderBy(RANGE_COL).rowsBetween(Window.unboundedPreceding, -1)
    carried = lows.select(*part, F.min("_low").over(prior).alias("_carry")).where(F.col("_carry").isNotNull())
    return _attach(local, carried, part).withColumn(out, F.least(out, "_carry")).drop("_carry")


def previous_value(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str,
    split: Split | None,
) -> DataFrame:
    """Add ``out``: ``value`` of the row before, per key in ``order`` (null for a key's
    first row).  With a split, the first row of a range takes the last value of
    the previous non-empty range.  ``value`` must not be null."""
    w = Window.partitionBy(*_partition(keys, split)).orderBy(*[F.col(c) for c in order])
    local = df.withColumn(out, F.lag(F.col(value)).over(w))
    if split is None:
        return local
    part = _partition(keys, split)
    local = checkpointed(local)
    lasts = local.groupBy(*part).agg(
        F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_last")
    )
    prior = Window.partitionBy(*keys).orderBy(RANGE_COL)
    carried = lasts.select(*part, F.lag(F.col("_last._v")).over(prior).alias("_prev")).where(
        F.col("_prev").isNotNull()
    )
    joined = _attach(local, carried, part)
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_prev"))).drop("_prev")
