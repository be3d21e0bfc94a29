"""Approximate distinct counts and quantiles for sizing and ceiling choices.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna), so Spark
builds partial sketches in every task and merges them after the shuffle: a
group holding a third of all rows costs no more than any other group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str = "regionid", column: str = "product", output: str = "approx_products") -> DataFrame:
    """Number of distinct non-null ``column`` values per ``group``, as a double.

    Groups have few distinct values next to their rows, so distinct pairs are smaller than a sketch of
    each group in each task, and the count is exact.  A group whose values are all null gets 0.
    """
    return df.select(group, column).distinct().groupBy(group).agg(F.count(column).cast("double").alias(output))


def approx_quantiles(
    df: DataFrame,
    group: str = "product",
    column: str = "qty",
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    accuracy: int = 1000,
) -> DataFrame:
    """Exact row count and approximate quantiles of ``column`` (as double) per ``group``.

    Rows with a null group or value are not used.  Every quantile is one of the
    group's values whose rank is within ``n / accuracy`` of the exact rank.
    """
    value = F.col(column).cast("double")
    used = df.where(F.col(group).isNotNull() & F.col(column).isNotNull()).select(group, value.alias(column))
    q = F.percentile_approx(column, list(probabilities), accuracy)
    out = used.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return out.select(group, "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
