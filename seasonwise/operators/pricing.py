"""Quantity uplift, price discounts, labels, rounding and share reconciliation.

All arithmetic is in doubles and in the stated form, so results match a
hand calculation bit for bit: a discount is ``p - p * r`` and rounding is
``floor(x * 10^d + 0.5) / 10^d`` (halves toward +infinity).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonwise.functions import discounted, round_half_up


def scale_quantity(df: DataFrame, factor: float = 1.2, column: str = "qty", output: str = "new_qty") -> DataFrame:
    """Add ``output`` = the quantity as double times ``factor``; null stays null."""
    return df.withColumn(output, F.col(column).cast("double") * F.lit(float(factor)))


def discount_prices(
    df: DataFrame, rate: float | str = 0.2, price: str = "price", output: str = "discounted_price"
) -> DataFrame:
    """Add ``output`` = ``price - price * rate``; ``rate`` is a constant or a column name."""
    return df.withColumn(output, discounted(price, rate))


def discounted_price_list(
    df: DataFrame,
    price: str = "price",
    rate: str = "discount_rate",
    digits: int = 2,
    output: str = "discounted_price",
) -> DataFrame:
    """Apply each row's own discount rate and round the result to ``digits`` places, halves up."""
    return df.withColumn(output, round_half_up(discounted(price, rate), digits))


def prefix_labels(df: DataFrame, prefix: str = "SKU_", column: str = "productname", output: str = "label") -> DataFrame:
    """Add ``output`` = ``prefix`` followed by the text exactly; null stays null."""
    return df.withColumn(output, F.concat(F.lit(prefix), F.col(column)))


def round_measures(
    df: DataFrame, columns: Sequence[str], digits: int = 2, outputs: Sequence[str] | None = None
) -> DataFrame:
    """Round each of ``columns`` to ``digits`` places with halves going up."""
    names = list(outputs) if outputs is not None else list(columns)
    for c, o in zip(columns, names):
        df = df.withColumn(o, round_half_up(c, digits))
    return df


def reconcile_shares(
    df: DataFrame,
    group: str = "regionid",
    item: str = "product",
    value: str = "qty",
    digits: int = 2,
    total: int = 100,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Percentage share of each item in its group, rounded so every group sums exactly to ``total``.

    ``share = total * item_sum / group_sum``, null values left out of both sums.
    It is null for an item with only null values and where the group sum is 0.
    Shares are rounded in whole units of ``10^-digits``; the leftover that
    makes a group's units add up goes to the group's first item with a share by
    ``order`` (ascending; by default the item in code-point order), not to the
    largest remainder.  Rows with a null item are not used.  Sums are exact for
    decimal input, so the shares do not depend on how rows are partitioned.

    One aggregate produces one row per (group, item); the per-group totals are
    windows over those rows, whose number is bounded by the item catalogue.
    """
    scale = 10**digits
    sums = (
        df.where(F.col(item).isNotNull())
        .groupBy(group, item)
        .agg(F.sum(value).alias("_sum"), *[F.min(c).alias(c) for c in (order or []) if c not in (group, item)])
    )
    g = Window.partitionBy(group)
    ordered = g.orderBy(F.col("_sum").isNull(), *[F.col(c).asc() for c in (order or [item])])
    group_sum = F.sum("_sum").over(g)
    share = F.when(group_sum == 0, F.lit(None).cast("double")).otherwise(
        F.lit(float(total)) * F.col("_sum").cast("double") / group_sum.cast("double")
    )
    units = F.floor(F.col("share") * F.lit(float(scale)) + F.lit(0.5))
    shares = sums.select(group, item, share.alias("share"), F.row_number().over(ordered).alias("_rank"))
    shares = shares.withColumn("_units", units)
    leftover = F.lit(total * scale) - F.sum("_units").over(g)
    final_units = F.when(F.col("_rank") == 1, F.col("_units") + leftover).otherwise(F.col("_units"))
    return shares.select(
        group, item, "share", (final_units.cast("double") / F.lit(float(scale))).alias(f"share_{digits}dp")
    )
