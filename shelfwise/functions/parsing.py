"""Column functions that read raw text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation. Bad text never
raises: it becomes NULL, and the rules decide what a NULL means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.schemas import TRUE_TOKENS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Decimal numbers, with an exponent or not, and NaN; Spark's own cast also reads 12d, 0x1p3 and inf.
NUMBER_TEXT = r"\A\s*(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\s*\z"


def parse_number(c: str | Column) -> Column:
    """Decimal text to double; edge spaces ignored, ``NaN`` kept as NaN, anything else or too large is NULL."""
    value = _col(c).try_cast("double")
    return F.when(_col(c).cast("string").rlike(NUMBER_TEXT) & (F.abs(value) != float("inf")), value)


def parse_whole_number(c: str | Column) -> Column:
    """Whole-number text to int; edge spaces ignored, anything else NULL."""
    return _col(c).try_cast("int")


# Exact layout of an ISO calendar date; the native date cast then rejects impossible days such as 2024-02-30.
ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; blank, junk and impossible days (2024-02-30) are NULL.

    Equivalent to ``try_to_date(c, 'yyyy-MM-dd')`` but uses Spark's native date cast behind a strict pattern
    check, which is cheaper per row than the formatter.
    """
    col = _col(c)
    return F.when(col.rlike(ISO_DATE_TEXT), col.try_cast("date"))


def parse_flag(c: str | Column) -> Column:
    """Free-text flag: one of the true tokens after trim and lower-case is TRUE, other text FALSE, NULL stays NULL."""
    col = _col(c)
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.lower(F.trim(col)).isin(*TRUE_TOKENS)
    )


def parse_flag_or_false(c: str | Column) -> Column:
    """Like ``parse_flag`` but a missing value is FALSE too."""
    return F.coalesce(parse_flag(c), F.lit(False))


def strip_edges(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included (``trim`` only drops spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c: str | Column) -> Column:
    col = _col(c)
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def is_blank(c: str | Column) -> Column:
    """TRUE for NULL, empty or all-space text."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == "")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio that is NULL on a zero or NULL divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(later, earlier)
