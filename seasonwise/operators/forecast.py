"""Weeks ahead: a forecast from the latest level of a series and its seasonality, and a test of it on the past."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonwise.operators.seasonality import ratio_to_average
from seasonwise.operators.series import (
    DEFAULT_CAP,
    DEFAULT_KEYS,
    DEFAULT_ORDER,
    HOT_SERIES_ROWS,
    HotKeys,
    find_hot_keys,
    series_rows,
    with_series_windows,
)

# Every forecast year has weeks 01 to 52.
YEAR_WEEKS = 52


def _levels_and_seasons(
    sales: DataFrame, keys: Sequence[str], period: str, value: str, order: int, cap: float | None, hot: HotKeys
) -> DataFrame:
    """One row per series of at least ``order`` rows: ``last`` period, ``level`` (the last average) and ``seasons``.

    ``seasons`` maps a week of year to the mean ratio of the series in that week.
    """
    if order < 3 or order % 2 == 0:
        raise ValueError("order must be odd and at least 3")
    rows = series_rows(sales, keys, period, value, YEAR_WEEKS, cap)
    smoothed = with_series_windows(rows, {"ma": (-(order // 2), order // 2)}, keys, hot_keys=hot).where(F.col("n") >= order)
    # Both aggregates group on the series, so they reuse the window's partitioning.
    by_week = smoothed.groupBy(*keys, "week").agg(
        F.avg(ratio_to_average()).alias("index"),
        F.max(F.col(period).try_cast("int")).alias("last"),
        F.max(F.when(F.col("pos") == F.col("n") - 1, F.col("ma"))).alias("level"),
    )
    # At most one entry for each week of year.
    return by_week.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("week", "index"))).alias("seasons"),
        F.max("last").alias("last"),
        F.max("level").alias("level"),
    )


def _of_week(week: Column) -> Column:
    return F.col("level") * F.coalesce(F.try_element_at("seasons", week), F.lit(1.0))


def demand_forecast(
    sales: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    period: str = "yearweek",
    value: str = "qty",
    order: int = DEFAULT_ORDER,
    cap: float | None = DEFAULT_CAP,
    weeks: int = YEAR_WEEKS,
    hot_series_rows: int | None = HOT_SERIES_ROWS,
) -> DataFrame:
    """Forecast of the ``weeks`` weeks after the last one of every series.

    A forecast is the moving average at the end of the series times the mean ratio of that week of
    year, or times 1.0 where the series has no ratio for it.  Returns the keys, ``period`` and
    ``forecast``, which is null if the last average is.  Series under ``order`` rows are left out.
    """
    series = _levels_and_seasons(sales, keys, period, value, order, cap, find_hot_keys(sales, keys, hot_series_rows))
    ahead = series.select("*", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead"))
    # Weeks counted from year 0, the first week of a year being a multiple of 52.
    number = F.floor(F.col("last") / 100) * YEAR_WEEKS + F.col("last") % 100 + F.col("ahead")
    week = F.lpad((number % YEAR_WEEKS + 1).cast("string"), 2, "0")
    return ahead.select(
        *keys,
        F.concat(F.format_string("%04d", F.floor(number / YEAR_WEEKS)), week).alias(period),
        _of_week(week).alias("forecast"),
    )


def forecast_accuracy(
    sales: DataFrame,
    test_year: int = 2020,
    keys: Sequence[str] = DEFAULT_KEYS,
    period: str = "yearweek",
    value: str = "qty",
    order: int = DEFAULT_ORDER,
    cap: float | None = DEFAULT_CAP,
    hot_series_rows: int | None = HOT_SERIES_ROWS,
) -> DataFrame:
    """How well the seasonal forecast would have met ``test_year``, had it been made before that year.

    Levels and seasons come from earlier years only.  A week's actual is the mean of its known volumes.
    Returns the keys and, for every series with a forecast and an actual, ``weeks`` (the number of actuals),
    ``error`` (sum of absolute differences to the sum of absolute actuals) and ``bias`` (the same of signed
    differences: above 0 where the forecast was too high).  Both are null where the forecast is, or where all actuals are 0.
    """
    # Six digits compare as text as they do as numbers, so the scan can skip files by the text range.
    first, after = F.lit(f"{test_year:04d}"), F.lit(f"{test_year + 1:04d}")
    past = sales.where(F.col(period) < first)
    series = _levels_and_seasons(past, keys, period, value, order, cap, find_hot_keys(past, keys, hot_series_rows))
    tested = series_rows(sales.where((F.col(period) >= first) & (F.col(period) < after)), keys, period, value, YEAR_WEEKS, cap)
    actuals = tested.groupBy(*keys, "week").agg(F.avg("volume").alias("actual")).where(F.col("actual").isNotNull())
    # One row per series on both sides of the join: a hot series is no heavier than others.
    actuals = actuals.groupBy(*keys).agg(F.collect_list(F.struct("week", "actual")).alias("actuals"))
    total = F.aggregate("actuals", F.lit(0.0), lambda sum_, x: sum_ + F.abs(x["actual"]))

    def share(of: Callable[[Column], Column]) -> Column:
        missed = F.aggregate("actuals", F.lit(0.0), lambda sum_, x: sum_ + of(_of_week(x["week"]) - x["actual"]))
        return F.when(F.col("total") > 0, missed / F.col("total"))

    return series.join(actuals, list(keys)).withColumn("total", total).select(
        *keys,
        F.size("actuals").cast("long").alias("weeks"),
        share(F.abs).alias("error"),
        share(lambda difference: difference).alias("bias"),
    )
