"""Parquet tables of the sales domain.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data folder
chosen by the caller.  Reads are lazy, so Catalyst prunes columns and pushes
filters into the scan of whatever query uses them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of the weekly sell-out domain.
SALES_TABLES = (
    "sellout_weekly",
    "sellout_wide",
    "product_mst",
    "region_mst",
    "group_mst",
    "promo_week",
    "promo_group",
    "price_list",
)


def table_path(data_dir: str | os.PathLike, name: str) -> str:
    return f"{os.fspath(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str | os.PathLike, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
