"""Row filters and the quantity ceiling for weekly sales.

Filters keep rows unchanged (repeats included) and compare text exactly: case
and spaces matter and a null never matches.  Period tests treat anything but
six ASCII digits as not a week, so malformed rows are dropped, never fatal.
Simple column comparisons reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonwise.functions import cap_at, compose_key, is_six_digits, week_number, year_number

# Products the seasonality jobs and their cleaning steps use by default.
DEFAULT_PRODUCTS = ("PRODUCT1", "PRODUCT2")

# Quantity ceiling applied before smoothing.
DEFAULT_CAP = 700000.0


def guard_periods(df: DataFrame, period: str = "yearweek", on_invalid: str = "drop") -> DataFrame:
    """Handle rows whose period is not six ASCII digits: ``'drop'`` them or ``'error'`` out.

    With ``'error'`` the job fails on the first malformed period, as a strict
    loader would; the check sits inside a filter so column pruning keeps it.
    """
    if on_invalid == "drop":
        return df.where(is_six_digits(period))
    if on_invalid == "error":
        message = F.concat(F.lit("malformed period: "), F.coalesce(F.col(period), F.lit("NULL")))
        check = F.when(~is_six_digits(period), F.raise_error(message)).otherwise(F.lit(True))
        return df.where(check.cast("boolean"))
    raise ValueError("on_invalid must be 'drop' or 'error'")


def filter_valid_weeks(
    df: DataFrame, max_week: int = 52, period: str = "yearweek", on_invalid: str = "drop"
) -> DataFrame:
    """Keep rows whose period is six digits with a week of at most ``max_week``.

    Week 00 passes (there is no lower bound); week 53 and impossible weeks do
    not.  Malformed periods are dropped, or fail the job with ``on_invalid='error'``.
    """
    return guard_periods(df, period, on_invalid).where(week_number(period) <= F.lit(max_week))


def filter_since_year(
    df: DataFrame, min_year: int = 2016, excluded_week: int = 53, period: str = "yearweek"
) -> DataFrame:
    """Keep six-digit periods from ``min_year`` on whose week is not ``excluded_week``.

    Only week 53 is excluded, so week 00 and week 54 pass this filter.
    """
    # Six digits compare as text as they do as numbers, and the scan can skip files by a text range.
    return df.where(
        (F.col(period) >= F.lit(f"{min_year:04d}"))
        & is_six_digits(period)
        & (year_number(period) >= F.lit(min_year))
        & (week_number(period) != F.lit(excluded_week))
    )


def filter_products(df: DataFrame, products: Iterable[str] = DEFAULT_PRODUCTS, column: str = "product") -> DataFrame:
    """Keep rows whose product equals one of ``products`` exactly."""
    values = sorted(set(products))
    return df.where(F.col(column).isin(values))


def filter_scope(
    df: DataFrame,
    region: str = "A01",
    products: Iterable[str] = DEFAULT_PRODUCTS,
    region_column: str = "regionid",
    product_column: str = "product",
) -> DataFrame:
    """Keep rows of one store and a product list."""
    return filter_products(df.where(F.col(region_column) == F.lit(region)), products, product_column)


def lookup_point(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Rows whose columns equal all of ``values`` exactly, e.g. one store, product and week."""
    cond = F.lit(True)
    for column, value in values.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def cap_quantity(df: DataFrame, cap: float = DEFAULT_CAP, column: str = "qty") -> DataFrame:
    """Turn ``column`` into a double capped at ``cap``; every other column unchanged.

    Capping is idempotent and leaves negatives, zero, NaN and null alone.
    """
    return df.withColumn(column, cap_at(F.col(column).cast("double"), cap))


def cap_quantity_audit(
    df: DataFrame,
    cap: float = DEFAULT_CAP,
    keys: Sequence[str] = ("regionid", "product"),
    period: str = "yearweek",
    column: str = "qty",
) -> DataFrame:
    """Each row's key, period, original and capped quantity (``keycol, yearweek, org_qty, new_qty``)."""
    original = F.col(column).cast("double")
    return df.select(
        compose_key(*keys).alias("keycol"),
        F.col(period),
        original.alias("org_qty"),
        cap_at(original, cap).alias("new_qty"),
    )
