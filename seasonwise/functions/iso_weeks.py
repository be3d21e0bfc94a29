"""ISO weeks written ``YYYYWW`` as numbers that count on over year ends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonwise.functions._cols import ColumnOrName, as_col
from seasonwise.functions.yearweek import week_number, year_number

# A Monday; week numbers count from it.
_MONDAY = "1970-01-05"


def _first_monday(year: Column) -> Column:
    """The Monday of week 01, which is the week of 4 January."""
    fourth = F.make_date(year, F.lit(1), F.lit(4))
    return F.date_sub(fourth, F.weekday(fourth))


def iso_week_number(yearweek: ColumnOrName) -> Column:
    """Weeks since the first full one of 1970; null for text that is no ISO week, such as week 53 of a shorter year."""
    year, week = year_number(yearweek), week_number(yearweek)
    monday = F.date_add(_first_monday(year), (week - 1) * 7)
    exists = (year >= 1) & (week >= 1) & (week <= 53) & (monday < _first_monday(year + 1))
    return F.when(exists, F.floor(F.datediff(monday, F.lit(_MONDAY).cast("date")) / 7).cast("int"))


def iso_week_text(number: ColumnOrName) -> Column:
    """The ``YYYYWW`` text of a number from :func:`iso_week_number`."""
    monday = F.date_add(F.lit(_MONDAY).cast("date"), as_col(number) * 7)
    # A week belongs to the year of its Thursday.
    return F.format_string("%04d%02d", F.year(F.date_add(monday, 3)), F.weekofyear(monday))
