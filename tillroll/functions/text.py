"""Text and number expressions used when raw feed text enters the warehouse.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import NA


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Upper-cased text, or the unknown placeholder when NULL."""
    return F.coalesce(F.upper(_col(c)), F.lit(NA))


upper_or_na = clean


def composite_key(*cols: Column | str) -> Column:
    """Ids joined by '_' with NULL as empty text: (1, NULL, 3) gives '1__3'."""
    return F.concat_ws("_", *[F.coalesce(_col(c), F.lit("")) for c in cols])


def money(c: Column | str) -> Column:
    """Decimal-comma text as decimal(10,2); halves round away from zero, NULL stays NULL.

    A value that does not convert fails the query (ANSI cast), as a bad price must
    stop a load rather than vanish.
    """
    return F.translate(_col(c), ",", ".").cast("decimal(10,2)")


def try_money(c: Column | str) -> Column:
    """As money(), but NULL for text that does not convert (used by checks)."""
    return F.translate(_col(c), ",", ".").try_cast("decimal(10,2)")


def nth_word(c: Column | str, n: int) -> Column:
    """Word n (1-based) of text split on single spaces; '' when missing, NULL for NULL."""
    return F.split_part(_col(c), F.lit(" "), F.lit(n))


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, treating NULL as equal to NULL."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond
