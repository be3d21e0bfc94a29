"""Approximate sizing reports over the weekly sell-out table of a data folder.

These have no exact reference SQL: their results are estimates whose error
bounds the tests check against exact counts and ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonwise.operators import sketches
from seasonwise.sources import read_table


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct products sold by each store."""
    sales = read_table(spark, data_dir, "sellout_weekly")
    return sketches.approx_distinct(sales, "regionid", "product", output="approx_products")


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly quantity per product."""
    sales = read_table(spark, data_dir, "sellout_weekly")
    return sketches.approx_quantiles(sales, "product", "qty")
