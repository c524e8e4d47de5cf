"""Stakes and the suspicion rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_div(numerator: str, denominator: str) -> Column:
    """Integer division truncated toward zero (Spark's ``div``), exact for 64-bit values.

    Both arguments are SQL expressions over column names, such as
    ``"total_bet"`` or ``"min_bet * running_count"``.
    """
    return F.expr(f"({numerator}) div ({denominator})")


def stake(count: str, unit: str | int, step: int) -> Column:
    """The stake of a counting player at a running count.

    ``unit`` while the count is below ``step``, else ``unit * count / step``
    truncated toward zero: twice the count for unit 10 and step 5.  ``count``
    and ``unit`` are column names or SQL expressions; integer arithmetic only.
    """
    u = str(unit)
    return F.when(
        F.expr(f"({count}) < {int(step)}"), F.expr(f"CAST({u} AS BIGINT)")
    ).otherwise(truncated_div(f"CAST({u} AS BIGINT) * ({count})", str(int(step))))


def is_suspicious(count: Column, mean: Column, amount: Column, pivot: int, margin: int) -> Column:
    """A low bet at a low count or a high bet at a high count, by at least ``margin``.

    At a count of exactly ``pivot`` no bet is suspicious; a gap of exactly
    ``margin`` is suspicious.
    """
    low = (count < F.lit(pivot)) & ((mean - amount) >= F.lit(margin))
    high = (count > F.lit(pivot)) & ((amount - mean) >= F.lit(margin))
    return F.coalesce(low | high, F.lit(False))
