"""How sales did: revenue at list prices, units against target, and the effect of promotions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonwise.functions import discounted, is_six_digits, week_number
from seasonwise.operators.quality import SELLOUT_KEY, latest_per_key
from seasonwise.operators.seasonality import ratio_to_average
from seasonwise.operators.series import DEFAULT_CAP, DEFAULT_ORDER, series_rows, with_series_windows
from seasonwise.operators.sizing import footprint

_UNITS = "decimal(38,10)"

# Digits, plain or in comma-separated thousands, with optional sign, fraction and exponent.
_EXPORT_NUMBER = r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

HIERARCHY = ("regionid", "ap1id", "accountid", "salesid")


def price_periods(prices: DataFrame) -> DataFrame:
    """Each price with the week it starts (``_from``) and the week the next one does (``_until``).

    Prices whose week is malformed are left out.
    """
    in_order = Window.partitionBy("productid").orderBy("yearweek", "price", "discount_rate")
    return prices.where(F.col("productid").isNotNull() & is_six_digits("yearweek")).select(
        F.col("productid").alias("_product"),
        F.col("yearweek").alias("_from"),
        F.lead("yearweek").over(in_order).alias("_until"),
        discounted("price", "discount_rate").alias("_unit_price"),
    )


def net_revenue(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue, units and unpriced units per store and week.

    Of restated sales only the latest counts.  A sale's price is the latest one that starts no later,
    less its discount; where there is none, or a part of it is null, the units are unpriced.
    """
    weekly = sales.where(is_six_digits("yearweek") & (week_number("yearweek") <= 53))
    current = latest_per_key(weekly.select(*SELLOUT_KEY, "qty", "loaded_at"), SELLOUT_KEY, ("loaded_at", "qty"))
    periods = price_periods(prices)
    if footprint(periods).broadcastable:
        periods = F.broadcast(periods)
    in_force = (
        (F.col("product") == F.col("_product"))
        & (F.col("yearweek") >= F.col("_from"))
        & (F.col("_until").isNull() | (F.col("yearweek") < F.col("_until")))
    )
    unpriced = F.when(F.col("_unit_price").isNull(), F.col("qty"))
    # Decimals add up to the same in any order; amounts that are none (NaN, infinity) are added as they are.
    amount = F.col("qty").cast("double") * F.col("_unit_price")
    exact = amount.try_cast(_UNITS)
    revenue = F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(F.when(exact.isNull(), amount)), F.lit(0.0))
    nothing = F.lit(0).cast(_UNITS)
    return (
        current.join(periods, in_force, "left")
        .groupBy("regionid", "yearweek")
        .agg(
            revenue.alias("revenue"),
            F.coalesce(F.sum("qty"), nothing).cast(_UNITS).alias("units"),
            F.coalesce(F.sum(unpriced), nothing).cast(_UNITS).alias("unpriced_units"),
        )
    )


def export_number(text: str) -> Column:
    """Number text of the wide export as a double; null for anything that is not a finite number."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    number = F.when(trimmed.rlike(_EXPORT_NUMBER), F.replace(trimmed, F.lit(","), F.lit("")).try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def target_attainment(wide: DataFrame, levels: Sequence[str] = HIERARCHY, copy_key: str = "idx") -> DataFrame:
    """Units, target and their quotient per year for every level of the sales hierarchy.

    Columns below a subtotal's level are null.  The quotient takes only rows that have both numbers.
    Copies of an export row count once.
    """
    rows = wide.select(copy_key, "year", *levels, "qty", "target").distinct()
    rows = rows.select("year", *levels, export_number("qty").alias("qty"), export_number("target").alias("target"))
    both = F.col("qty").isNotNull() & F.col("target").isNotNull()
    rows = rows.withColumns({"_sold": F.when(both, F.col("qty")), "_aimed": F.when(both, F.col("target"))})
    sums = [F.sum(c).alias(c) for c in ("qty", "target", "_sold", "_aimed")]
    # Subtotals are taken over the lowest level's totals, not over all rows once per level.
    lowest = rows.groupBy("year", *levels).agg(*sums)
    sets = [["year", *levels[:n]] for n in range(len(levels) + 1)]
    totals = lowest.groupingSets([[F.col(c) for c in s] for s in sets], "year", *levels).agg(*sums)
    quotient = F.when(F.col("_aimed") != 0, F.col("_sold") / F.col("_aimed"))
    return totals.select("year", *levels, "qty", "target", quotient.alias("attainment"))


def promotion_effect(
    sales: DataFrame, promotions: DataFrame, group: str = "productgroup", order: int = DEFAULT_ORDER, cap: float = DEFAULT_CAP
) -> DataFrame:
    """How many times its usual seasonal level a product group sells in promoted weeks.

    The level of a week is its total over the moving average; the usual level is the mean of the
    unpromoted weeks of the same number.  A week is promoted if any of its ratios is above 0, and left
    out if all are null.  Returns ``group``, ``promo_weeks`` and ``uplift``.
    """
    capped = F.when(F.col("qty") > cap, F.lit(cap).cast(_UNITS)).otherwise(F.col("qty"))
    totals = sales.where(F.col(group).isNotNull() & is_six_digits("yearweek")).groupBy(group, "yearweek").agg(F.sum(capped).alias("qty"))
    rows = series_rows(totals, [group], cap=None)
    # One row for each week: no series is too long for one task.
    smoothed = with_series_windows(rows, {"ma": (-(order // 2), order // 2)}, [group], hot_series_rows=None)
    weekly = smoothed.where(F.col("n") >= order).select(group, "yearweek", "week", ratio_to_average().alias("ratio"))
    plans = promotions.groupBy(F.col(group).alias("_group"), F.col("yearweek").alias("_week")).agg(
        (F.max("promotion_ratio") > 0).alias("_promoted"), F.lit(True).alias("_planned")
    )
    joined = weekly.join(plans, (F.col(group) == F.col("_group")) & (F.col("yearweek") == F.col("_week")), "left")
    promoted = F.when(F.col("_planned").isNull(), F.lit(False)).otherwise(F.col("_promoted"))
    seasons = joined.groupBy(group, "week").agg(
        F.avg(F.when(~promoted, F.col("ratio"))).alias("usual"),
        F.sum(F.when(promoted, F.col("ratio"))).alias("total"),
        F.count(F.when(promoted, F.col("ratio"))).alias("weeks"),
    )
    usable = F.col("usual") > 0
    weeks = F.coalesce(F.sum(F.when(usable, F.col("weeks"))), F.lit(0))
    uplift = F.sum(F.when(usable, F.col("total") / F.col("usual")))
    return seasons.groupBy(group).agg(weeks.alias("promo_weeks"), uplift.alias("_sum")).select(
        group, "promo_weeks", F.when(F.col("promo_weeks") > 0, F.col("_sum") / F.col("promo_weeks")).alias("uplift")
    )
