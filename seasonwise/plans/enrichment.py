"""Master-data joins of weekly sales over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from seasonwise.functions import compose_key
from seasonwise.operators import cleaning, columns, enrich
from seasonwise.sources import read_table

# Typed schema of refined sales: five nullable strings and a nullable double.
REFINED_SCHEMA = StructType(
    [
        StructField("key", StringType(), True),
        StructField("regionid", StringType(), True),
        StructField("product", StringType(), True),
        StructField("yearweek", StringType(), True),
        StructField("volume", DoubleType(), True),
        StructField("product_name", StringType(), True),
    ]
)

_SALES = "s.regionid, s.productgroup, s.product, s.yearweek, s.qty, s.loaded_at"

JOIN_PRODUCT_SQL = f"""
SELECT {_SALES}, p.productname FROM sellout_weekly s LEFT JOIN product_mst p ON s.product = p.productid
"""

JOIN_PRODUCT_GROUP_SQL = f"""
SELECT {_SALES}, g.productname FROM sellout_weekly s LEFT JOIN group_mst g ON s.productgroup = g.productid
"""

JOIN_REGION_SQL = f"""
SELECT {_SALES}, r.regionname FROM sellout_weekly s LEFT JOIN region_mst r ON s.regionid = r.regionid
"""

JOIN_REGION_INNER_SQL = f"""
SELECT {_SALES}, r.regionname FROM sellout_weekly s JOIN region_mst r ON s.regionid = r.regionid
"""

JOIN_PROMOTIONS_SQL = f"""
SELECT {_SALES}, g.productname, w.promotion_ratio, p.promotion_data
FROM sellout_weekly s
LEFT JOIN group_mst g ON s.productgroup = g.productid
LEFT JOIN promo_week w ON s.productgroup = w.productgroup AND s.yearweek = w.yearweek
LEFT JOIN promo_group p ON s.productgroup = p.productgroup
"""

KEYED_SALES_NAMED_SQL = """
SELECT s.regionid || '_' || s.product AS keycol, s.regionid, s.product, s.yearweek,
       CAST(s.qty AS DOUBLE) AS qty, p.productname
FROM sellout_weekly s LEFT JOIN product_mst p ON s.product = p.productid
"""

REFINE_SALES_SQL = """
SELECT s.regionid || '_' || s.product AS key, s.regionid, s.product, s.yearweek,
       CAST(s.qty AS DOUBLE) * CAST(1.2 AS DOUBLE) AS volume, p.productname AS product_name
FROM sellout_weekly s LEFT JOIN product_mst p ON s.product = p.productid
WHERE s.product IN ('PRODUCT1', 'PRODUCT2')
  AND regexp_full_match(s.yearweek, '[0-9]{6}') AND TRY_CAST(substr(s.yearweek, 5, 2) AS INTEGER) <= 52
"""


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sellout_weekly")


def join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales with the product name."""
    return enrich.join_product(_sales(spark, data_dir), read_table(spark, data_dir, "product_mst"))


def join_product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales with the product-group name."""
    return enrich.join_product_group(_sales(spark, data_dir), read_table(spark, data_dir, "group_mst"))


def join_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales with the store name (left join)."""
    return enrich.join_region(_sales(spark, data_dir), read_table(spark, data_dir, "region_mst"))


def join_region_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales of stores in the master, with the store name."""
    return enrich.join_region(_sales(spark, data_dir), read_table(spark, data_dir, "region_mst"), how="inner")


def join_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales with group name, weekly promotion ratio and group promotion plan."""
    return enrich.join_promotions(
        _sales(spark, data_dir),
        read_table(spark, data_dir, "group_mst"),
        read_table(spark, data_dir, "promo_week"),
        read_table(spark, data_dir, "promo_group"),
    )


def keyed_sales_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly row keyed by store_product, quantity as double, with the product name."""
    named = enrich.join_product(_sales(spark, data_dir), read_table(spark, data_dir, "product_mst"))
    return named.select(
        compose_key("regionid", "product").alias("keycol"),
        "regionid",
        "product",
        "yearweek",
        F.col("qty").cast("double").alias("qty"),
        "productname",
    )


def refine_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """PRODUCT1 and PRODUCT2 sales with product name, 1.2 uplift and valid weeks, typed."""
    named = enrich.join_product(
        _sales(spark, data_dir), read_table(spark, data_dir, "product_mst"), alias="product_name"
    )
    kept = cleaning.filter_valid_weeks(cleaning.filter_products(named))
    shaped = kept.select(
        compose_key("regionid", "product").alias("key"),
        "regionid",
        "product",
        "yearweek",
        (F.col("qty").cast("double") * F.lit(1.2)).alias("volume"),
        "product_name",
    )
    return columns.conform_schema(shaped, REFINED_SCHEMA)
