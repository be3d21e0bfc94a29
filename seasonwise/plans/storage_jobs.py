"""Jobs that store their result and return the stored copy read back.

Output folders are new folders below the session's checkpoint folder (see
:mod:`seasonwise.sources.storage`), so repeated runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonwise import sources as src
from seasonwise.operators import enrich, quality
from seasonwise.sources import read_table, work_dir

# The store-name join answered over registered views.
STORE_NAME_SQL = """
select a.regionid, a.product, a.yearweek, a.qty, b.regionname
from maintable a left outer join subtable b on a.regionid = b.regionid
"""

SELLOUT_VALIDATION_SQL = """
SELECT *,
       CASE WHEN product IS NULL THEN 'null_product'
            WHEN NOT coalesce(regexp_full_match(yearweek, '[0-9]{6}'), false)
                 OR TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) > 53 THEN 'bad_yearweek'
            WHEN qty IS NULL THEN 'null_qty' END AS reason
FROM sellout_weekly
"""

SELLOUT_DEDUP_SQL = "SELECT DISTINCT * FROM sellout_weekly"

CSV_SINK_SQL = "SELECT regionid, regionname FROM region_mst"

SQL_OVER_VIEWS_SQL = """
SELECT a.regionid, a.product, a.yearweek, a.qty, b.regionname
FROM sellout_weekly a LEFT OUTER JOIN region_mst b ON a.regionid = b.regionid
"""

CREATE_TABLE_AS_SQL = "SELECT * FROM price_list"

PROMOTION_TABLE_SQL = """
SELECT s.regionid, s.productgroup, s.product, s.yearweek, s.qty, s.loaded_at,
       g.productname, w.promotion_ratio, p.promotion_data
FROM sellout_weekly s
LEFT JOIN group_mst g ON s.productgroup = g.productid
LEFT JOIN promo_week w ON s.productgroup = w.productgroup AND s.yearweek = w.yearweek
LEFT JOIN promo_group p ON s.productgroup = p.productgroup
"""


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def sellout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate weekly rows into a clean and a quarantine table; return both with their reason."""
    path = work_dir(spark, "sellout_validation")
    quality.write_validated(read_table(spark, data_dir, "sellout_weekly"), path)
    valid = quality.read_validated(spark, path, quality.CLEAN).withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(quality.read_validated(spark, path, quality.QUARANTINE))


def sellout_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct weekly rows as a table and return it."""
    path = f"{work_dir(spark, 'sellout_dedup')}/distinct"
    quality.distinct_rows(read_table(spark, data_dir, "sellout_weekly")).write.parquet(path)
    return spark.read.parquet(path)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store master as one CSV file with a header and read it back."""
    path = f"{work_dir(spark, 'csv_sink')}/region_mst"
    src.write_csv(read_table(spark, data_dir, "region_mst"), path, files=1)
    return src.read_csv(spark, path, multiline=True)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store-name join written as SQL over registered views."""
    views = {
        "maintable": read_table(spark, data_dir, "sellout_weekly"),
        "subtable": read_table(spark, data_dir, "region_mst"),
    }
    return src.sql_over_views(spark, views, STORE_NAME_SQL)


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the price list as a new named table and return the stored table."""
    name = _table_name("price_list_copy")
    return src.create_table_as(spark, read_table(spark, data_dir, "price_list"), name, path=work_dir(spark, name))


def promotion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store weekly sales with group name, promotion ratio and plan as a new named table."""
    joined = enrich.join_promotions(
        read_table(spark, data_dir, "sellout_weekly"),
        read_table(spark, data_dir, "group_mst"),
        read_table(spark, data_dir, "promo_week"),
        read_table(spark, data_dir, "promo_group"),
    )
    name = _table_name("sellout_promotions")
    return src.create_table_as(spark, joined, name, path=work_dir(spark, name))
