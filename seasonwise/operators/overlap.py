"""Periods in which two things held at once: list prices and promotions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonwise.functions.iso_weeks import iso_week_number, iso_week_text

# Periods meet in buckets of this many weeks.
BUCKET_WEEKS = 52


def price_spans(prices: DataFrame) -> DataFrame:
    """Each list price with the weeks ``_from`` and ``_to`` it holds; ``_to`` is null for a product's last one.

    A price ends where the next row of its product starts, null prices included.  Repeated rows count once.
    """
    known = prices.select("productid", iso_week_number("yearweek").alias("_from"), "price", "discount_rate")
    known = known.where(F.col("productid").isNotNull() & F.col("_from").isNotNull()).distinct()
    ahead = F.lead("_from").over(Window.partitionBy("productid").orderBy("_from", "price", "discount_rate"))
    return known.withColumn("_to", ahead - 1)


def promotion_spans(promotions: DataFrame) -> DataFrame:
    """The longest unbroken runs of promoted weeks of each group, from ``_begin`` to ``_end``."""
    promoted = promotions.where((F.col("promotion_ratio") > 0) & ~F.isnan("promotion_ratio") & F.col("productgroup").isNotNull())
    weeks = promoted.select("productgroup", iso_week_number("yearweek").alias("_week")).where("_week IS NOT NULL").distinct()
    # Weeks of one run have the same distance from their place among the group's weeks.
    run = F.col("_week") - F.row_number().over(Window.partitionBy("productgroup").orderBy("_week"))
    return (
        weeks.withColumn("_run", run)
        .groupBy("productgroup", "_run")
        .agg(F.min("_week").alias("_begin"), F.max("_week").alias("_end"))
        .drop("_run")
    )


def price_promotion_overlap(prices: DataFrame, promotions: DataFrame, products: DataFrame) -> DataFrame:
    """Every period in which a list price and a promotion of the product's group held together.

    ``products`` ties products to groups; a product listed in several groups takes part in each.  Ids compare
    exactly.  Returns ``productid``, ``productgroup``, ``first_week``, ``last_week``, ``price`` and ``discount_rate``.
    The rows of a product and group cover each promoted week from the first price on once.

    Both kinds of period are cut at fixed buckets of weeks and joined on group and bucket, so a price is compared
    only with promotions near it in time, however long the calendar is.
    """
    promos = promotion_spans(promotions)
    # A price without an end cannot overlap anything after the last promotion.
    last = promos.agg(F.max("_end")).first()[0]
    ties = products.where(F.col("productgroup").isNotNull()).select("productid", "productgroup").distinct()

    def bucket(week: str) -> Column:
        return F.floor(F.col(week) / BUCKET_WEEKS)

    def in_buckets(spans: DataFrame, start: str, end: str) -> DataFrame:
        return spans.where(F.col(start) <= F.col(end)).withColumn("_bucket", F.explode(F.sequence(bucket(start), bucket(end))))

    held = price_spans(prices).withColumn("_to", F.coalesce("_to", F.lit(last)))
    held = in_buckets(held.join(ties, "productid"), "_from", "_to")
    both = held.join(in_buckets(promos, "_begin", "_end"), ["productgroup", "_bucket"])
    first, until = F.greatest("_from", "_begin"), F.least("_to", "_end")
    # Periods that share several buckets are taken where their first common week lies.
    shared = both.where((first <= until) & (F.floor(first / BUCKET_WEEKS) == F.col("_bucket")))
    return shared.select(
        "productid",
        "productgroup",
        iso_week_text(first).alias("first_week"),
        iso_week_text(until).alias("last_week"),
        "price",
        "discount_rate",
    )
