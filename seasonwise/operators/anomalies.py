"""Weekly quantities that fit neither their neighbours nor the season."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from seasonwise.operators.series import (
    _ORDER_COL,
    DEFAULT_KEYS,
    DEFAULT_MAX_WEEK,
    DEFAULT_ORDER,
    HOT_SERIES_ROWS,
    find_hot_keys,
    series_rows,
    with_series_windows,
)
from seasonwise.sources.storage import keep_result

# Bins per unit of ln(1 + |value|) when a median is searched: values in one bin differ by about 0.1 %.
_BINS = 1024

# Rows whose windows are sorted at once.
_WINDOW_ROWS = 65_536


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """The median of the non-null ``value`` of every group, the mean of the middle two for an even count.

    Values are first counted in narrow bins, which combines map-side.  Only the bin or two that hold the middle
    are then looked at value by value, so a group of any size is never sorted or gathered as a whole.  ``df`` is
    read twice.
    """
    size = F.log1p(F.abs(value)) * F.lit(_BINS)
    binned = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("_value"), F.floor(F.when(F.col(value) < 0, -size).otherwise(size)).alias("_bin")
    )
    lower, upper = F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)

    def holds(rank: Column) -> Column:
        return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_count"))

    up_to = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = binned.groupBy(*keys, "_bin").agg(F.count("*").alias("_count")).select(
        "*",
        (F.sum("_count").over(up_to) - F.col("_count")).alias("_before"),
        F.sum("_count").over(Window.partitionBy(*keys)).alias("_n"),
    )
    middle = bins.where(holds(lower) | holds(upper)).select(*keys, "_bin", F.col("_before").alias("_start"), "_n")
    # Repeated values count as one row here, so a bin of copies stays small.
    values = binned.join(middle, [*keys, "_bin"]).groupBy(*keys, "_bin", "_start", "_n", "_value").agg(F.count("*").alias("_count"))
    in_bin = Window.partitionBy(*keys, "_bin").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.withColumn("_before", F.col("_start") + F.sum("_count").over(in_bin) - F.col("_count"))
    low, high = (F.max(F.when(holds(rank), F.col("_value"))) for rank in (lower, upper))
    return ranked.groupBy(*keys).agg(((low + high) / 2).alias(name))


def _by_series(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], act: Callable[[pa.Table, np.ndarray], pa.Table], schema: StructType
) -> DataFrame:
    """What ``act`` makes of the rows of whole series, given in ``order``, and of the place where each series starts.

    It gets many short series at a time.  A task holds at most one series besides a batch of rows.
    """

    def key(batch: pa.RecordBatch, row: int) -> list:
        return [batch.column(k)[row].as_py() for k in keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # Rows are sorted, so a batch that ends in the series held belongs to it as a whole.
            if held and key(held[0], 0) == key(batch, batch.num_rows - 1):
                held.append(batch)
                continue
            table = pa.Table.from_batches([*held, batch]).combine_chunks()
            new = np.zeros(table.num_rows, dtype=bool)
            new[0] = True
            for k in keys:
                new[1:] |= pc.not_equal(table[k][1:], table[k][:-1]).to_numpy()
            starts = np.flatnonzero(new)
            if len(starts) > 1:
                yield from act(table[: starts[-1]], starts[:-1]).to_batches()
            held = table[starts[-1] :].to_batches()
        if held:
            yield from act(pa.Table.from_batches(held), np.array([0])).to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def _local_medians(rows: DataFrame, keys: Sequence[str], order: int) -> DataFrame:
    """``rows`` of series of ``order`` rows or more, with ``mid``, the median of the ``order`` rows around each."""
    half = order // 2

    def add(table: pa.Table, starts: np.ndarray) -> pa.Table:
        volume = table["volume"].to_numpy()
        lengths = np.diff(starts, append=len(volume))
        first, end = np.repeat(starts, lengths), np.repeat(starts + lengths, lengths)
        mid = np.empty(len(volume))
        for at in range(0, len(volume), _WINDOW_ROWS):
            part = np.arange(at, min(at + _WINDOW_ROWS, len(volume)))
            places = part[:, None] + np.arange(-half, half + 1)
            inside = (places >= first[part, None]) & (places < end[part, None])
            # Missing places sort behind all values.
            around = np.sort(np.where(inside, volume.take(places, mode="clip"), np.nan), axis=1)
            count, each = inside.sum(axis=1), np.arange(len(part))
            mid[part] = 0.5 * around[each, (count - 1) // 2] + 0.5 * around[each, count // 2]
        return table.append_column("mid", pa.array(mid)).filter(pa.array(end - first >= order))

    return _by_series(rows, keys, [_ORDER_COL, "volume"], add, StructType(rows.schema.fields).add("mid", DoubleType()))


def _far_rows(judged: DataFrame, keys: Sequence[str], smallest: float, threshold: float) -> DataFrame:
    """Rows whose ``gap`` is above ``smallest`` and above ``threshold`` times the median gap of their series."""

    def far(table: pa.Table, starts: np.ndarray) -> pa.Table:
        gap = table["gap"].to_numpy()
        lengths = np.diff(starts, append=len(gap))
        usual = (gap[starts + (lengths - 1) // 2] + gap[starts + lengths // 2]) / 2
        return table.filter(pa.array((gap > smallest) & (gap > np.repeat(usual, lengths) * threshold)))

    return _by_series(judged, keys, ["gap"], far, judged.schema)


def sales_anomalies(
    sales: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    period: str = "yearweek",
    value: str = "qty",
    season_keys: Sequence[str] = ("product",),
    order: int = DEFAULT_ORDER,
    threshold: float = 7.4,
    smallest: float = 1.0,
    hot_series_rows: int | None = HOT_SERIES_ROWS,
) -> DataFrame:
    """Rows whose volume lies far from what their neighbours and the season suggest.

    ``expected`` is the median of the ``order`` rows around a row, fewer at the ends, times the season of its week:
    the median ratio of volume to that local median over all series with the same ``season_keys`` (1.0 where there is
    none).  A row is returned if it misses ``expected`` by more than ``smallest`` units and by more than
    ``threshold`` times the median miss of its series.  Medians keep the odd values themselves from
    shifting what is expected.  Volumes are not capped; null ones and series under ``order`` rows are left out.

    Returns the keys, ``period``, ``volume`` and ``expected``; repeated rows are returned as often as they occur.
    """
    known = sales.where(F.col(value).isNotNull())
    half = order // 2
    rows = series_rows(known, keys, period, value, DEFAULT_MAX_WEEK, cap=None)
    hot = find_hot_keys(known, keys, hot_series_rows)

    def without_hot(df: DataFrame) -> DataFrame:
        return df if hot.table is None else df.join(hot.table, list(keys), "left_anti")

    columns = [*keys, period, "week", "volume", "mid"]
    smoothed = _local_medians(without_hot(rows), keys, order).select(*columns)
    if hot.table is not None:
        # Series too long for one task are smoothed in blocks.
        long = with_series_windows(
            rows.join(hot.table, list(keys), "left_semi"),
            {"mid": (-half, half)},
            keys,
            hot_keys=hot,
            middle=lambda volume: F.percentile(volume, F.lit(0.5)),
        )
        smoothed = smoothed.unionByName(long.where(F.col("n") >= order).select(*columns))
    smoothed = keep_result(smoothed, "local-medians")
    ratios = smoothed.where(F.col("mid") > 0).withColumn("ratio", F.col("volume") / F.col("mid"))
    seasons = exact_medians(ratios, [*season_keys, "week"], "ratio", "season")
    expected = F.col("mid") * F.coalesce("season", F.lit(1.0))
    judged = smoothed.join(seasons, [*season_keys, "week"], "left").select(*keys, period, "volume", expected.alias("expected"))
    judged = judged.withColumn("gap", F.abs(F.col("volume") - F.col("expected")))
    far = _far_rows(without_hot(judged), keys, smallest, threshold)
    if hot.table is not None:
        long = keep_result(judged.join(hot.table, list(keys), "left_semi"), "expected-sales")
        usual = exact_medians(long, keys, "gap", "usual")
        long = long.where(F.col("gap") > smallest).join(usual, list(keys)).where(F.col("gap") > F.col("usual") * threshold)
        far = far.unionByName(long.select(*far.columns))
    return far.select(*keys, period, "volume", "expected")
