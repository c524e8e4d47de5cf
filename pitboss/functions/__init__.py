"""Column expressions used throughout the library; all run inside the JVM."""

from pitboss.functions.cards import cleaned_face, face_is_canonical, hi_lo_weight
from pitboss.functions.betting import is_suspicious, stake, truncated_div
from pitboss.functions.lines import alert_line, bet_line, count_line
from pitboss.functions.time import utc_date

__all__ = [
    "alert_line",
    "bet_line",
    "cleaned_face",
    "count_line",
    "face_is_canonical",
    "hi_lo_weight",
    "is_suspicious",
    "stake",
    "truncated_div",
    "utc_date",
]
