"""Ids in the sales that master tables miss, repeat or leave without a name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _loose(value: str) -> Column:
    """An id without spaces at both ends and with A-Z in lower case."""
    return F.translate(F.trim(F.col(value)), _UPPER, _UPPER.lower())


def unmatched_ids(sales: DataFrame, sales_id: str, master: DataFrame, master_id: str, name: str, label: str) -> DataFrame:
    """Ids of ``sales`` that do not have exactly one named row in ``master``.

    Returns ``master`` (the ``label``), ``id``, ``master_rows``, ``unnamed_rows``, ``sales_rows`` and, for ids without a
    master row, ``similar_id``: the first master id that differs only in outer spaces or the case of A-Z.

    Ids compare exactly; null ids in the sales are left out.  Both tables are counted per id before they are
    joined, so an id with very many sales rows costs one row.
    """
    sold = sales.where(F.col(sales_id).isNotNull()).groupBy(F.col(sales_id).alias("id")).agg(F.count(F.lit(1)).alias("sales_rows"))
    listed = master.where(F.col(master_id).isNotNull()).groupBy(F.col(master_id).alias("id")).agg(
        F.count(F.lit(1)).alias("master_rows"), F.count_if(F.col(name).isNull()).alias("unnamed_rows")
    )
    close = listed.groupBy(_loose("id").alias("_loose")).agg(F.min("id").alias("_similar"))
    found = sold.join(listed, "id", "left").na.fill(0, ["master_rows", "unnamed_rows"])
    found = found.where((F.col("master_rows") != 1) | (F.col("unnamed_rows") > 0)).withColumn("_loose", _loose("id"))
    return found.join(close, "_loose", "left").select(
        F.lit(label).alias("master"),
        "id",
        "master_rows",
        "unnamed_rows",
        "sales_rows",
        F.when(F.col("master_rows") == 0, F.col("_similar")).alias("similar_id"),
    )
