"""Card faces: high-low weights, canonical check and a cleaning rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitboss.model import CANONICAL_FACES, HIGH_FACES, LOW_FACES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hi_lo_weight(face: Column | str) -> Column:
    """+1 for 2-6, -1 for 10, J, Q, K, A, 0 for anything else (exact text, null too)."""
    f = _col(face)
    return (
        F.when(f.isin(*LOW_FACES), F.lit(1))
        .when(f.isin(*HIGH_FACES), F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def face_is_canonical(face: Column | str) -> Column:
    """True exactly when the face is one of the thirteen canonical texts; false for null."""
    return F.coalesce(_col(face).isin(*CANONICAL_FACES), F.lit(False))


# Full-width forms (U+FF01..U+FF5E) map onto printable ASCII by a fixed
# offset; the ideographic space maps onto a plain space.
_FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
_ASCII = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)) + " "


def cleaned_face(face: Column | str) -> Column:
    """Face text after mapping full-width characters to ASCII, trimming white space
    and upper-casing.  Used to report what a scanner meant, never in the count."""
    f = F.translate(_col(face), _FULL_WIDTH, _ASCII)
    return F.upper(F.regexp_replace(f, r"^\s+|\s+$", ""))
