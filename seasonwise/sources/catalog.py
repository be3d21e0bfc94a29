"""Named views, SQL text over them, and stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(spark: SparkSession, views: Mapping[str, DataFrame], replace: bool = True) -> None:
    """Register each DataFrame as a session view.

    With ``replace`` a name already in use is replaced; without it, creating a
    name that exists fails.
    """
    for name, df in views.items():
        if replace:
            df.createOrReplaceTempView(name)
        else:
            df.createTempView(name)


def drop_views(spark: SparkSession, *names: str) -> None:
    """Drop session views; a dropped view can no longer be queried."""
    for name in names:
        spark.catalog.dropTempView(name)


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register ``views`` and answer ``query`` over them."""
    register_views(spark, views)
    return spark.sql(query)


def create_table_as(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    replace: bool = False,
    path: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Store ``df`` as table ``name`` and return the stored table.

    Creating a name that exists fails unless ``replace`` is set, which replaces
    all its rows.  With ``path`` the table's files live there (an external
    table); otherwise in the session's warehouse.
    """
    writer = df.write.format(fmt).mode("overwrite" if replace else "errorifexists")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return spark.table(name)
