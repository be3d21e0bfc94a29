"""Pricing, labelling, rounding and share jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonwise.operators import pricing
from seasonwise.sources import read_table

SCALE_QUANTITY_SQL = """
SELECT regionid, product, yearweek, CAST(qty AS DOUBLE) * CAST(1.2 AS DOUBLE) AS new_qty FROM sellout_weekly
"""

DISCOUNT_PRICES_SQL = """
SELECT productid, yearweek, price, price - price * CAST(0.2 AS DOUBLE) AS discounted_price FROM price_list
"""

DISCOUNTED_PRICE_LIST_SQL = """
SELECT productid, yearweek, price, discount_rate,
       floor((price - price * discount_rate) * 100 + 0.5) / 100 AS discounted_price
FROM price_list
"""

PREFIX_LABELS_SQL = "SELECT productid, 'SKU_' || productname AS label FROM product_mst"

ROUND_MEASURES_SQL = """
SELECT productgroup, yearweek, promotion_ratio,
       CASE WHEN isnan(promotion_ratio) OR abs(promotion_ratio * 100) >= 4503599627370496 THEN promotion_ratio
            ELSE floor(promotion_ratio * 100 + 0.5) / 100 END AS rounded
FROM promo_week
"""

RECONCILE_SHARES_SQL = """
WITH sums AS (
  SELECT regionid, product, sum(qty) AS s FROM sellout_weekly
  WHERE product IS NOT NULL GROUP BY regionid, product
),
shares AS (
  SELECT regionid, product,
         CASE WHEN sum(s) OVER (PARTITION BY regionid) = 0 THEN NULL
              ELSE 100 * CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY regionid) AS DOUBLE) END AS share,
         row_number() OVER (PARTITION BY regionid ORDER BY s IS NULL, product) AS rn
  FROM sums
),
units AS (SELECT *, floor(share * 100 + 0.5) AS u FROM shares)
SELECT regionid, product, share,
       (CASE WHEN rn = 1 THEN u + 10000 - sum(u) OVER (PARTITION BY regionid) ELSE u END) / 100 AS share_2dp
FROM units
"""


def scale_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly quantities uplifted by 1.2."""
    sales = read_table(spark, data_dir, "sellout_weekly")
    return pricing.scale_quantity(sales, 1.2).select("regionid", "product", "yearweek", "new_qty")


def discount_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prices repriced at a promotion rate of 0.2."""
    prices = read_table(spark, data_dir, "price_list")
    return pricing.discount_prices(prices, 0.2).select("productid", "yearweek", "price", "discounted_price")


def discounted_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prices with each row's own discount applied, rounded to cents halves up."""
    prices = read_table(spark, data_dir, "price_list")
    return pricing.discounted_price_list(prices)


def prefix_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names with the SKU_ prefix."""
    products = read_table(spark, data_dir, "product_mst")
    return pricing.prefix_labels(products, "SKU_").select("productid", "label")


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion ratios rounded to two places, halves up."""
    promos = read_table(spark, data_dir, "promo_week")
    return pricing.round_measures(promos, ["promotion_ratio"], 2, ["rounded"])


def reconcile_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's share of its store's quantity, rounded so each store sums to 100."""
    return pricing.reconcile_shares(read_table(spark, data_dir, "sellout_weekly"))
