"""Parsing of ``YYYYWW`` period text.

Sales weeks arrive as six characters: a four-digit ISO year and a two-digit week
with its leading zero.  Anything else (null, short, padded, non-digit) is not a
period, and these helpers return null or false for it instead of failing, so a
single bad row can never stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonwise.functions._cols import ColumnOrName, as_col


def is_six_digits(yearweek: ColumnOrName) -> Column:
    """True when the text is exactly six ASCII digits; false for null and anything else."""
    c = as_col(yearweek)
    return F.coalesce((F.length(c) == 6) & c.rlike("^[0-9]{6}$"), F.lit(False))


def year_number(yearweek: ColumnOrName) -> Column:
    """Digits 1-4 as an int, or null when the text is not a period."""
    c = as_col(yearweek)
    return F.when(is_six_digits(c), F.substring(c, 1, 4).try_cast("int"))


def week_number(yearweek: ColumnOrName) -> Column:
    """Digits 5-6 as an int, or null when the text is not a period."""
    c = as_col(yearweek)
    return F.when(is_six_digits(c), F.substring(c, 5, 2).try_cast("int"))


def week_text(yearweek: ColumnOrName) -> Column:
    """Characters 5-6 as text with the leading zero kept, or null when not a period."""
    c = as_col(yearweek)
    return F.when(is_six_digits(c), F.substring(c, 5, 2))


def period_number(yearweek: ColumnOrName) -> Column:
    """The whole period as an int (``201401``), used to order a weekly series."""
    c = as_col(yearweek)
    return F.when(is_six_digits(c), c.try_cast("int"))
