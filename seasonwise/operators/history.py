"""What was known when, and what is missing: versions of weekly figures and gaps in series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonwise.functions import is_six_digits, week_number, year_number
from seasonwise.operators.quality import SELLOUT_KEY
from seasonwise.operators.series import DEFAULT_KEYS


def _all_known(columns: Sequence[str]) -> Column:
    keep = F.lit(True)
    for c in columns:
        keep = keep & F.col(c).isNotNull()
    return keep


def value_history(
    df: DataFrame, keys: Sequence[str] = SELLOUT_KEY, value: str = "qty", loaded: str = "loaded_at"
) -> DataFrame:
    """Every value a key has had, with ``valid_from`` and ``valid_to`` (null for the current one).

    Of rows loaded at the same time the greatest value counts, nulls lowest.  A value equal to the one
    before continues that version; one that returns after another is a version of its own.  Rows
    with a null key are left out.  One shuffle and one sort serve all steps.
    """
    greatest_first = Window.partitionBy(*keys).orderBy(loaded, F.col(value).desc_nulls_last())
    again = (F.row_number().over(greatest_first) > 1) & F.col(loaded).eqNullSafe(F.lag(loaded).over(greatest_first))
    loads = df.where(_all_known(keys)).select(*keys, loaded, value, again.alias("_again")).where("not _again").drop("_again")
    in_order = Window.partitionBy(*keys).orderBy(loaded)
    marked = loads.select(
        "*", F.row_number().over(in_order).alias("_no"), F.lag(value).over(in_order).alias("_before")
    )
    versions = marked.where((F.col("_no") == 1) | ~F.col(value).eqNullSafe(F.col("_before")))
    return versions.select(
        *keys, value, F.col(loaded).alias("valid_from"), F.lead(loaded).over(in_order).alias("valid_to")
    )


def missing_weeks(
    sales: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, period: str = "yearweek", year_weeks: int = 52
) -> DataFrame:
    """Runs of weeks without any row between the first and the last week of a series.

    Every year has weeks 01 to ``year_weeks``; rows of other weeks and malformed periods count for
    nothing.  Returns the keys, ``first_missing``, ``last_missing`` and ``n_weeks``.
    """
    valid = _all_known(keys) & is_six_digits(period) & week_number(period).between(1, year_weeks)
    number = year_number(period) * year_weeks + week_number(period) - 1
    # A series has one row per week from here on, however often its rows repeat.
    reported = sales.where(valid).select(*keys, number.alias("_at")).distinct()
    after = F.lead("_at").over(Window.partitionBy(*keys).orderBy("_at"))
    gaps = reported.withColumn("_next", after).where(F.col("_next") - F.col("_at") > 1)

    def text(at: Column) -> Column:
        return F.format_string("%04d%02d", F.floor(at / year_weeks), at % year_weeks + 1)

    return gaps.select(
        *keys,
        text(F.col("_at") + 1).alias("first_missing"),
        text(F.col("_next") - 1).alias("last_missing"),
        (F.col("_next") - F.col("_at") - 1).cast("long").alias("n_weeks"),
    )
