"""Parsing of free text fields as they arrive in uploaded CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The leading year-month-day of a date text; month and day may be unpadded.
DATE_PREFIX_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"

# Field values that mean "missing" after trimming.
MISSING_TEXT = ("", "NA")

# White space trimmed from both ends of a field: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_field(c: Column | str) -> Column:
    """Trim leading and trailing white space; empty or exactly ``NA`` becomes null.

    ``btrim`` over a character set (not a regular expression) keeps this cheap
    where the optimizer inlines it into several later expressions.
    """
    trimmed = F.btrim(_col(c), F.lit(WHITE_SPACE))
    return F.when(trimmed.isin(*MISSING_TEXT), F.lit(None).cast("string")).otherwise(trimmed)


def to_number(c: Column | str) -> Column:
    """Double value of a cleaned field, or null when the text is not a decimal number.

    ``85%``, ``1,5``, ``0x1A``, ``NaN`` and ``n/a`` give null; ``1e2`` gives 100.
    The pattern check runs first, so the cast never fails under ANSI mode.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.cast("double"))


def is_bad_number(cleaned: Column | str) -> Column:
    """True when a cleaned field holds text that is not a number (null stays false)."""
    c = _col(cleaned)
    return F.coalesce(c.isNotNull() & ~c.rlike(NUMBER_PATTERN), F.lit(False))


def parse_ymd_date(c: Column | str) -> Column:
    """Calendar date from the leading ``yyyy-m-d`` of a cleaned field.

    Later text is ignored; day-first text, junk and impossible dates give null.
    """
    prefix = F.regexp_extract(_col(c), DATE_PREFIX_PATTERN, 0)
    return F.try_to_date(F.when(prefix != "", prefix), "yyyy-M-d")
