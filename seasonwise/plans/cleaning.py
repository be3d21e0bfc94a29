"""Cleaning and column jobs over the weekly sell-out tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from seasonwise import functions as fn
from seasonwise.plans._sql import lenient_sql
from seasonwise.operators import cleaning, columns
from seasonwise.sources import read_table

# Declared schema of the weekly sell-out table, applied by position.
SELLOUT_SCHEMA = StructType(
    [
        StructField("REGIONID", StringType()),
        StructField("PRODUCTGROUP", StringType()),
        StructField("PRODUCT", StringType()),
        StructField("YEARWEEK", StringType()),
        StructField("VOLUME", DoubleType()),
        StructField("LOADED_AT", TimestampNTZType()),
    ]
)

# Store, products and week looked up by the point query.
POINT = {"regionid": "A60", "product": "PRODUCT4", "yearweek": "201402"}

_SIX_DIGITS = "regexp_full_match(yearweek, '[0-9]{6}')"
_WEEK = "TRY_CAST(substr(yearweek, 5, 2) AS INTEGER)"
_CAPPED = "CASE WHEN CAST(qty AS DOUBLE) > 700000 THEN 700000.0 ELSE CAST(qty AS DOUBLE) END"

FILTER_VALID_WEEKS_SQL = f"SELECT * FROM sellout_weekly WHERE {_SIX_DIGITS} AND {_WEEK} <= 52"

FILTER_SINCE_YEAR_SQL = f"""
SELECT * FROM sellout_weekly
WHERE {_SIX_DIGITS} AND TRY_CAST(substr(yearweek, 1, 4) AS INTEGER) >= 2016 AND {_WEEK} <> 53
"""

FILTER_PRODUCTS_SQL = "SELECT * FROM sellout_weekly WHERE product IN ('PRODUCT1', 'PRODUCT2')"

FILTER_SCOPE_SQL = "SELECT * FROM sellout_weekly WHERE regionid = 'A01' AND product IN ('PRODUCT1', 'PRODUCT2')"

LOOKUP_POINT_SQL = """
SELECT * FROM sellout_weekly WHERE regionid = 'A60' AND product = 'PRODUCT4' AND yearweek = '201402'
"""

CAP_QUANTITY_SQL = f"""
SELECT regionid, productgroup, product, yearweek, {_CAPPED} AS qty, loaded_at FROM sellout_weekly
"""

CAP_QUANTITY_AUDIT_SQL = f"""
SELECT regionid || '_' || product AS keycol, yearweek, CAST(qty AS DOUBLE) AS org_qty, {_CAPPED} AS new_qty
FROM sellout_weekly
"""

COMPOSE_KEY_SQL = "SELECT regionid, product, regionid || '_' || product AS keycol FROM sellout_weekly"

SPLIT_KEY_SQL = """
SELECT keycol, split_part(keycol, '_', 1) AS regionid, split_part(keycol, '_', 2) AS product
FROM (SELECT regionid || '_' || product AS keycol FROM sellout_weekly)
"""

SPLIT_YEARWEEK_SQL = f"""
SELECT yearweek,
       CASE WHEN {_SIX_DIGITS} THEN CAST(substr(yearweek, 1, 4) AS INTEGER) END AS year,
       CASE WHEN {_SIX_DIGITS} THEN CAST(substr(yearweek, 5, 2) AS INTEGER) END AS week_no,
       CASE WHEN {_SIX_DIGITS} THEN substr(yearweek, 5, 2) END AS week
FROM sellout_weekly
"""

PROJECT_COLUMNS_SQL = """
SELECT regionid || '_' || product AS keycol, regionid AS accountid, product, yearweek,
       CAST(qty AS DOUBLE) AS qty, 'test' AS productname
FROM sellout_weekly
"""

CAST_MEASURES_SQL = f"""
SELECT idx, regionid, accountid, product, item, yearweek,
       {lenient_sql("qty")} AS qty,
       {lenient_sql("target")} AS target
FROM sellout_wide
"""

CONFORM_SCHEMA_SQL = """
SELECT regionid, productgroup, product, yearweek, CAST(qty AS DOUBLE) AS volume, loaded_at FROM sellout_weekly
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM sellout_weekly
ORDER BY loaded_at NULLS FIRST, regionid NULLS FIRST, product NULLS FIRST, yearweek NULLS FIRST,
         qty NULLS FIRST, productgroup NULLS FIRST
LIMIT 20
"""

PREPARE_SERIES_SQL = f"""
SELECT regionid || '_' || product AS keycol, regionid AS accountid, product, yearweek,
       {_CAPPED} AS qty, 'test' AS productname
FROM sellout_weekly
WHERE regionid = 'A01' AND product IN ('PRODUCT1', 'PRODUCT2') AND {_SIX_DIGITS} AND {_WEEK} <= 52
"""


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sellout_weekly")


def filter_valid_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows whose week of year is at most 52."""
    return cleaning.filter_valid_weeks(_sales(spark, data_dir))


def filter_since_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows from 2016 on whose week is not 53."""
    return cleaning.filter_since_year(_sales(spark, data_dir), min_year=2016)


def filter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows of PRODUCT1 and PRODUCT2."""
    return cleaning.filter_products(_sales(spark, data_dir))


def filter_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows of store A01 for PRODUCT1 and PRODUCT2."""
    return cleaning.filter_scope(_sales(spark, data_dir))


def lookup_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows of one store, product and week."""
    return cleaning.lookup_point(_sales(spark, data_dir), POINT)


def cap_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows with quantity capped at 700,000."""
    return cleaning.cap_quantity(_sales(spark, data_dir))


def cap_quantity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly row's key and week with original and capped quantity."""
    return cleaning.cap_quantity_audit(_sales(spark, data_dir))


def compose_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, product and their series key text."""
    return columns.with_key(_sales(spark, data_dir)).select("regionid", "product", "keycol")


def split_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and product recovered from stored series key texts."""
    keys = columns.with_key(_sales(spark, data_dir)).select("keycol")
    return columns.split_key(keys)


def split_yearweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year number, week number and two-character week of every period text."""
    return columns.split_yearweek(_sales(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonality job's input projection of every weekly row."""
    return columns.keyed_projection(_sales(spark, data_dir))


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide export with its text measures parsed into doubles."""
    return columns.cast_measures(read_table(spark, data_dir, "sellout_wide"))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows under the declared sell-out schema."""
    return columns.conform_schema(_sales(spark, data_dir), SELLOUT_SCHEMA)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 weekly rows in load order, repeatable."""
    order = ["loaded_at", "regionid", "product", "yearweek", "qty", "productgroup"]
    return columns.preview_rows(_sales(spark, data_dir), 20, order)


def prepare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped, cleaned series input for store A01 and PRODUCT1, PRODUCT2."""
    scoped = cleaning.filter_valid_weeks(cleaning.filter_scope(_sales(spark, data_dir)))
    return scoped.select(
        fn.compose_key("regionid", "product").alias("keycol"),
        F.col("regionid").alias("accountid"),
        "product",
        "yearweek",
        fn.cap_at(F.col("qty").cast("double"), cleaning.DEFAULT_CAP).alias("qty"),
        F.lit("test").alias("productname"),
    )
