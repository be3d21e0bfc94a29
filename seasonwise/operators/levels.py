"""When the sales level of a series changed for good."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonwise.functions.arrays import level_cuts, moving_median
from seasonwise.operators.series import DEFAULT_KEYS, DEFAULT_MAX_WEEK, DEFAULT_ORDER, series_rows


def weekly_means(
    sales: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    period: str = "yearweek",
    value: str = "qty",
    max_week: int | None = DEFAULT_MAX_WEEK,
) -> DataFrame:
    """One row per series and week: ``volume``, the mean of its known values as a double.

    Sums combine before the shuffle, so a series costs no more than its different weeks.
    """
    rows = series_rows(sales.where(F.col(value).isNotNull()), keys, period, value, max_week, cap=None)
    return rows.groupBy(*keys, period).agg(F.avg("volume").alias("volume"))


def level_shifts(
    sales: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    period: str = "yearweek",
    value: str = "qty",
    order: int = DEFAULT_ORDER,
    shortest: int = 52,
    penalty: float = 0.3,
) -> DataFrame:
    """Each series cut into runs of weeks on one sales level.

    Levels are compared by ``ln(1 + m)``, where m is the median over ``order`` weeks around each one, so
    single odd weeks do not count and a change is judged by its ratio.  A cut has to explain at least ``penalty`` of
    all squared differences from the mean; runs have at least ``shortest`` weeks (see
    :func:`seasonwise.functions.arrays.level_cuts`).

    Returns the keys, ``first_week``, ``last_week``, ``weeks`` (their number) and ``level``, the mean weekly volume.
    A series without a change is one run.  A series is handled whole: after the weekly means it has one row for
    each of its weeks, whatever the number of sales rows.
    """

    @F.pandas_udf("array<int>")
    def run_starts(series: pd.Series) -> pd.Series:
        def starts(volumes: np.ndarray) -> list[int]:
            if len(volumes) < 2 * shortest:
                return [0]
            return [0, *level_cuts(np.log1p(np.maximum(moving_median(volumes, order // 2), 0.0)), shortest, penalty)]

        return series.map(starts)

    weeks = F.array_sort(F.collect_list(F.struct(F.col(period).alias("week"), "volume")))
    series = weekly_means(sales, keys, period, value).groupBy(*keys).agg(weeks.alias("_weeks"))
    cut = series.withColumn("_starts", run_starts(F.col("_weeks")["volume"]))
    runs = cut.select(*keys, "_weeks", "_starts", F.posexplode_outer("_starts").alias("_run", "_start"))
    end = F.coalesce(F.get("_starts", F.col("_run") + 1), F.size("_weeks"))
    run = F.slice("_weeks", F.col("_start") + 1, end - F.col("_start"))
    total = F.aggregate("_in_run", F.lit(0.0), lambda sum_, week: sum_ + week["volume"])
    return runs.select(*keys, run.alias("_in_run")).select(
        *keys,
        F.element_at("_in_run", 1)["week"].alias("first_week"),
        F.element_at("_in_run", -1)["week"].alias("last_week"),
        F.size("_in_run").cast("long").alias("weeks"),
        (total / F.size("_in_run")).alias("level"),
    )
