"""Row validation, de-duplication and latest-load-wins selection for sell-out loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonwise.sources.storage import read_written

from seasonwise.functions import is_six_digits, week_number

# Reasons a raw row cannot feed the seasonality jobs, in the order they are tested.
NULL_PRODUCT = "null_product"
BAD_YEARWEEK = "bad_yearweek"
NULL_QTY = "null_qty"

# Natural key of a weekly sell-out row.
SELLOUT_KEY = ("regionid", "product", "yearweek")

# Tie-break order of restated rows: latest load, then larger quantity, then larger group.
LATEST_ORDER = ("loaded_at", "qty", "productgroup")


def rejection_reason(
    product: str = "product", period: str = "yearweek", value: str = "qty", max_week: int = 53
) -> Column:
    """The first failing check of a row, or null when it passes.

    ``null_product`` when the product is null; ``bad_yearweek`` when the period
    is not exactly six ASCII digits or its week is above ``max_week`` (weeks 00
    and 53 pass); ``null_qty`` when the quantity is null.
    """
    return (
        F.when(F.col(product).isNull(), F.lit(NULL_PRODUCT))
        .when(~is_six_digits(period) | (week_number(period) > F.lit(max_week)), F.lit(BAD_YEARWEEK))
        .when(F.col(value).isNull(), F.lit(NULL_QTY))
    )


def malformed_series(df: DataFrame, keys: Sequence[str] = ("regionid", "product"), period: str = "yearweek") -> DataFrame:
    """Series with rows whose period is not six digits: ``bad_rows`` and the first time one was loaded.

    A null key is a series of its own.
    """
    bad = df.where(~is_six_digits(period))
    return bad.groupBy(*keys).agg(F.count(F.lit(1)).alias("bad_rows"), F.min("loaded_at").alias("first_loaded_at"))


def require_periods(df: DataFrame, period: str = "yearweek") -> DataFrame:
    """``df`` itself, after a check of every row; raises ``ValueError`` if any period is not six digits.

    The check runs at once and reads the period column alone, so a strict job fails before it writes
    anything.
    """
    bad = df.where(~is_six_digits(period)).agg(F.count(F.lit(1)).alias("rows"), F.min(period).alias("example")).first()
    if bad["rows"]:
        raise ValueError(f"{bad['rows']} rows with a malformed {period}, such as {bad['example']!r}")
    return df


def validate_rows(df: DataFrame, reason: str = "reason") -> DataFrame:
    """Every input row with its rejection reason (null for valid rows)."""
    return df.withColumn(reason, rejection_reason())


def split_valid(validated: DataFrame, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(valid rows without the reason column, rejected rows with it); together every row once."""
    valid = validated.where(F.col(reason).isNull()).drop(reason)
    rejected = validated.where(F.col(reason).isNotNull())
    return valid, rejected


CLEAN = "clean"
QUARANTINE = "quarantine"


def with_status(validated: DataFrame, reason: str = "reason") -> DataFrame:
    """Add ``status``: ``clean`` for rows without a reason, ``quarantine`` for the rest."""
    status = F.when(F.col(reason).isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    return validated.withColumn("status", status)


def write_validated(df: DataFrame, path: str, mode: str = "overwrite", reason: str = "reason") -> None:
    """Validate ``df`` and write it once, partitioned into ``status=clean`` and ``status=quarantine``.

    One scan and one write serve both tables: clean rows land under
    ``path/status=clean`` (without the reason), rejected rows under
    ``path/status=quarantine`` with their reason.
    """
    with_status(validate_rows(df, reason), reason).write.mode(mode).partitionBy("status").parquet(path)


# Columns of validated weekly rows, for a table that has none yet.
VALIDATED_SCHEMA = (
    "regionid string, productgroup string, product string, yearweek string, qty decimal(38,10), "
    "loaded_at timestamp_ntz, reason string, status string"
)


def read_validated(spark, path: str, status: str, reason: str = "reason") -> DataFrame:
    """The clean or the quarantined rows written by :func:`write_validated`; either may be empty."""
    rows = read_written(spark, path, VALIDATED_SCHEMA).where(F.col("status") == status).drop("status")
    return rows.drop(reason) if status == CLEAN else rows


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row, comparing all columns (null equals null).

    A hash aggregate on all columns: copies collapse in each task before the
    shuffle, so a row repeated a billion times moves once per task.
    """
    return df.distinct()


def _sort_struct(order: Sequence[str], carry: Sequence[str]) -> Column:
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in carry if c not in order]
    return F.struct(*fields)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = SELLOUT_KEY,
    order: Sequence[str] = LATEST_ORDER,
) -> DataFrame:
    """One winning row per key: the greatest ``order`` tuple, nulls lowest.

    Rows with a null key column are left out.  The winner is a ``max`` of a
    struct, an associative aggregate that combines partially in each task, so
    the result does not depend on batch split, arrival order or repeats, and a
    hot key is reduced before the shuffle.
    """
    carry = [c for c in df.columns if c not in keys]
    keep = F.lit(True)
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    best = F.max(_sort_struct(order, carry)).alias("_best")
    out = df.where(keep).groupBy(*keys).agg(best)
    values = [F.col(f"_best.o{order.index(c)}").alias(c) if c in order else F.col(f"_best.{c}").alias(c) for c in carry]
    return out.select(*keys, *values)
