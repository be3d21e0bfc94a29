"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonwise.operators.sizing import footprint
from seasonwise.sources.storage import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body).getItem(0)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ASCII texts, told by their byte length, take Spark's fast ``lower``.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the session's shared checkpoint folder and read it back.

    Cuts the lineage at a durable copy: losing an executor costs a re-read, not a recomputation.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it measures small enough; else unchanged, for a shuffled join."""
    return F.broadcast(df) if footprint(df).broadcastable else df
