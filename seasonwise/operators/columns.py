"""Projections, casts, schema application, key and period columns, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seasonwise.functions import (
    compose_key,
    lenient_double,
    split_key_part,
    week_number,
    week_text,
    year_number,
)


def keyed_projection(
    df: DataFrame,
    keys: Sequence[str] = ("regionid", "product"),
    period: str = "yearweek",
    value: str = "qty",
    constant_name: str | None = "test",
) -> DataFrame:
    """The seasonality input projection: ``keycol, accountid, product, yearweek, qty, productname``.

    ``keycol`` joins the keys with ``_`` (null when a key is null), ``accountid``
    is the store id, ``qty`` the quantity as double, and ``productname`` the
    constant ``constant_name`` (a placeholder the downstream schema expects).
    """
    store, item = keys
    return df.select(
        compose_key(store, item).alias("keycol"),
        F.col(store).alias("accountid"),
        F.col(item),
        F.col(period),
        F.col(value).cast("double").alias(value),
        F.lit(constant_name).cast("string").alias("productname"),
    )


def cast_measures(
    df: DataFrame,
    measures: Sequence[str] = ("qty", "target"),
    keep: Sequence[str] = ("idx", "regionid", "accountid", "product", "item", "yearweek"),
) -> DataFrame:
    """Keep ``keep`` columns unchanged and parse the text ``measures`` into doubles.

    Parsing never fails: text that is not a plain number (``''``, ``N/A``,
    ``1,012``) becomes null; ``NaN`` and ``Infinity`` keep their meaning.
    """
    return df.select(*keep, *[lenient_double(m).alias(m) for m in measures])


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply ``schema`` by position: lower-case names, its types, every column nullable.

    A value that cannot take its type becomes null.  A schema whose column
    count differs from the table's is an error.
    """
    if len(schema.fields) != len(df.columns):
        raise ValueError(
            f"schema has {len(schema.fields)} columns but the table has {len(df.columns)}"
        )
    cols = [
        F.col(f"`{src}`").try_cast(field.dataType).alias(field.name.lower())
        for src, field in zip(df.columns, schema.fields)
    ]
    # try_cast results are always nullable, whatever the source column declares.
    return df.select(*cols)


def with_key(
    df: DataFrame, parts: Sequence[str] = ("regionid", "product"), name: str = "keycol", sep: str = "_"
) -> DataFrame:
    """Add the composite key column ``name``."""
    return df.withColumn(name, compose_key(*parts, sep=sep))


def split_key(
    df: DataFrame, key: str = "keycol", names: Sequence[str] = ("regionid", "product"), sep: str = "_"
) -> DataFrame:
    """Recover the parts of a composite key: the text before the first separator, then the next part."""
    return df.select(F.col(key), *[split_key_part(key, i + 1, sep).alias(n) for i, n in enumerate(names)])


def split_yearweek(df: DataFrame, period: str = "yearweek") -> DataFrame:
    """``yearweek, year, week_no, week``: year and week numbers and the two-character week.

    All three are null when the period is not six ASCII digits.
    """
    return df.select(
        F.col(period),
        year_number(period).alias("year"),
        week_number(period).alias("week_no"),
        week_text(period).alias("week"),
    )


def preview_rows(df: DataFrame, n: int = 20, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (ascending, nulls first, on ``order``).

    Spark plans this as a per-partition top-n followed by a merge of n rows
    from each task, so the table is never sorted as a whole.
    """
    cols = list(order) if order is not None else list(df.columns)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
