"""Text lines in the detector's printed form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitboss.model import ALERT_LINE_CLOSE, ALERT_LINE_OPEN, COUNT_LINE_PREFIX


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_line(running_count: Column | str) -> Column:
    """``Count: <n>``, plain decimal with a leading minus for negatives."""
    return F.concat(F.lit(COUNT_LINE_PREFIX), _col(running_count).cast("string"))


def bet_line(player_id: Column | str, amount: Column | str) -> Column:
    """``Player <id> bets <amount>``."""
    return F.concat(
        F.lit("Player "), _col(player_id).cast("string"), F.lit(" bets "), _col(amount).cast("string")
    )


def alert_line(player_id: Column | str) -> Column:
    """Ten exclamation marks, ``Player <id> IS CHEATING``, six exclamation marks."""
    return F.concat(F.lit(ALERT_LINE_OPEN), _col(player_id).cast("string"), F.lit(ALERT_LINE_CLOSE))
