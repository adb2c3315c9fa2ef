"""Row-level compliance measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` when the denominator is positive, else null.

    Rates above 100 are kept. A zero or negative denominator gives null, never
    an error or infinity.
    """
    num, den = _col(numerator), _col(denominator)
    return F.when((den > 0) & num.isNotNull(), num / den * 100.0)


def composite_score(*scores: Column | str) -> Column:
    """Mean of the scores, null if any of them is null."""
    cols = [_col(s) for s in scores]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total / float(len(cols))


def month_floor(date: Column | str) -> Column:
    """First day of the calendar month, as a date (``trunc``, not ``date_trunc``)."""
    return F.trunc(_col(date), "month")
