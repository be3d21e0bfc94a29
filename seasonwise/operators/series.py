"""Weekly series: clean rows, positions and centred moving averages.

A series is every clean row of one key (by default store ``regionid`` and
``product``), ordered by period as a number and then by volume with nulls first.
Repeated rows stay separate rows.  Positions count rows, not calendar weeks: a
missing week is not filled and a window runs straight across a year end.

Two physical paths give the same answer:

* Ordinary series (up to ``hot_series_rows`` rows) are numbered and smoothed
  with one ``Window`` partitioned by the key.  That is a single shuffle, and a
  following aggregate on (key, week) reuses its partitioning.
* Hot series (more rows than that) would put one key into one task.  Their rows
  are range-partitioned on (key, period, volume) so that Spark's sampler splits
  a hot key over many tasks, numbered with per-partition offsets, and smoothed
  in fixed-size blocks of positions.  Each block also receives the ``h`` rows on
  either side as halo copies, so a ``ROWS`` frame inside the block sees exactly
  the rows it would see in the whole series.  No task holds more than one block.

The split costs one cheap pre-aggregation (row count per key) that reads only
the key and filter columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonwise.functions import cap_at, is_six_digits
from seasonwise.operators.cleaning import guard_periods
from seasonwise.operators.sizing import BROADCAST_BYTES, footprint
from seasonwise.sources.storage import checkpoint_dir

DEFAULT_KEYS: tuple[str, ...] = ("regionid", "product")

# Quantities above this are replaced by it before smoothing.
DEFAULT_CAP = 700000.0

# Weeks above this are not part of a series (week 53 and impossible weeks).
DEFAULT_MAX_WEEK = 52

# Window length of the seasonality smoothing.
DEFAULT_ORDER = 17

# A series with more rows than this is smoothed on the hot path.
HOT_SERIES_ROWS = 1_000_000

# Positions per block on the hot path; each block is one window partition.
BLOCK_ROWS = 65_536

# Per-row bytes of the offset table beyond its key columns.
_SPAN_ROW_BYTES = 48

_ORDER_COL = "_period_no"


def series_rows(
    sales: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    period: str = "yearweek",
    value: str = "qty",
    max_week: int | None = DEFAULT_MAX_WEEK,
    cap: float | None = DEFAULT_CAP,
    on_invalid: str = "drop",
) -> DataFrame:
    """Clean rows of weekly series.

    Keeps rows whose key columns are all non-null and whose period is six ASCII
    digits with a week of at most ``max_week`` (week 00 stays; ``None`` keeps
    every week).  Returns the keys, the period text, ``week`` (characters 5-6),
    ``volume`` (the value as double, capped at ``cap`` unless ``cap`` is None;
    negatives and nulls stay) and a hidden numeric period used for ordering.
    Malformed periods are left out, or fail the job with ``on_invalid='error'``.
    """
    sales = guard_periods(sales, period, on_invalid)
    keep = is_six_digits(period)
    if max_week is not None:
        keep = keep & (F.substring(period, 5, 2).try_cast("int") <= F.lit(max_week))
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    volume = F.col(value).cast("double")
    if cap is not None:
        volume = cap_at(volume, cap)
    # The filter guarantees six digits, so the projection needs no further checks.
    return sales.where(keep).select(
        *keys,
        F.col(period),
        F.substring(period, 5, 2).alias("week"),
        F.col(period).try_cast("int").alias(_ORDER_COL),
        volume.alias("volume"),
    )


def _series_order() -> list[Column]:
    return [F.col(_ORDER_COL).asc(), F.col("volume").asc_nulls_first()]


def _cold_windows(
    rows: DataFrame, keys: Sequence[str], frames: Mapping[str, tuple[int, int]], middle: Callable[[Column], Column]
) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*_series_order())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = [
        (F.row_number().over(w) - 1).cast("long").alias("pos"),
        F.count(F.lit(1)).over(whole).alias("n"),
    ]
    cols += [middle(F.col("volume")).over(w.rowsBetween(lo, hi)).alias(name) for name, (lo, hi) in frames.items()]
    return rows.select("*", *cols)


def _hot_windows(
    rows: DataFrame,
    keys: Sequence[str],
    frames: Mapping[str, tuple[int, int]],
    block_rows: int,
    broadcast_offsets: bool,
    middle: Callable[[Column], Column],
) -> DataFrame:
    # Range partitioning samples the sort key, so one hot key spreads over many
    # partitions.  The row id as last sort key lets it split even a run of
    # identical rows (copies are interchangeable, so their order is free).
    # Within a partition rows are in series order, and the ids of
    # monotonically_increasing_id follow that order.  The checkpoint pins those
    # ids (and cuts the lineage) before they are used twice below.
    order = [F.col(k).asc() for k in keys] + _series_order() + [F.col("_row").asc()]
    checkpoint_dir(rows.sparkSession)
    tagged = (
        rows.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .drop("_row")
        .checkpoint()
    )
    spans = tagged.groupBy(*keys, "_part").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    by_part = Window.partitionBy(*keys).orderBy("_part")
    spans = spans.select(
        *keys,
        "_part",
        "_first",
        (F.sum("_cnt").over(by_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("n"),
    )
    if broadcast_offsets:
        spans = F.broadcast(spans)
    placed = tagged.join(spans, [*keys, "_part"]).select(
        *rows.columns,
        (F.col("_offset") + F.col("_seq") - F.col("_first")).alias("pos"),
        "n",
    )

    if not frames:
        return placed
    h = max(max(-lo, hi) for lo, hi in frames.values())
    if h > block_rows:
        raise ValueError("block_rows must be at least half the window length")
    blk = F.floor(F.col("pos") / F.lit(block_rows)).cast("long")
    off = F.col("pos") - blk * F.lit(block_rows)
    copies = F.array(
        F.struct(blk.alias("b"), F.lit(False).alias("halo")),
        F.when((off < h) & (blk > 0), F.struct((blk - 1).alias("b"), F.lit(True).alias("halo"))),
        F.when(
            (off >= block_rows - h) & ((blk + 1) * F.lit(block_rows) < F.col("n")),
            F.struct((blk + 1).alias("b"), F.lit(True).alias("halo")),
        ),
    )
    blocked = placed.select("*", F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_copy"))
    wb = Window.partitionBy(*keys, F.col("_copy.b")).orderBy("pos")
    cols = [middle(F.col("volume")).over(wb.rowsBetween(lo, hi)).alias(name) for name, (lo, hi) in frames.items()]
    return (
        blocked.select("*", *cols)
        .where(~F.col("_copy.halo"))
        .select(*rows.columns, "pos", "n", *frames.keys())
    )


class HotKeys:
    """Keys of series too long for one window task, found by one counting pass.

    ``table`` is None when there are none, which is the common case: then
    every series takes the single-shuffle path.  ``rows`` and ``bytes``
    measure the key table; there are at most (input rows / threshold) keys.
    """

    def __init__(self, table: DataFrame | None, rows: int, size: int = 0):
        self.table = table
        self.rows = rows
        self.bytes = size

    def offsets_broadcastable(self, partitions: int) -> bool:
        """Whether the per-(key, partition) offset table fits the broadcast limit.

        It has at most one row per hot key plus one per range partition.
        """
        per_row = self.bytes / max(self.rows, 1) + _SPAN_ROW_BYTES
        return per_row * (self.rows + partitions) <= BROADCAST_BYTES


def find_hot_keys(
    df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, threshold: int | None = HOT_SERIES_ROWS
) -> HotKeys:
    """Keys with more than ``threshold`` rows among rows whose keys are all non-null.

    ``threshold=None`` declares every series bounded and skips the counting
    pass (one extra read of the key columns), so all series take the
    single-shuffle path.

    Run on the raw table, this reads only the key columns and counts an upper
    bound of each series' length: a key at or below the threshold there is
    certainly not hot, and a key above it is smoothed exactly by the hot path
    whatever its true length.  The count aggregates map-side; the number of
    hot keys is at most (rows / threshold), and it is checked before the key
    table is broadcast.
    """
    if threshold is None:
        return HotKeys(None, 0)
    keep = F.lit(True)
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    hot = df.where(keep).groupBy(*keys).count().where(F.col("count") > F.lit(threshold)).select(*keys)
    checkpoint_dir(df.sparkSession)
    size = footprint(hot)
    if size.rows == 0:
        return HotKeys(None, 0)
    # Later jobs read the few keys from the checkpoint instead of counting again.
    hot = hot.checkpoint()
    return HotKeys(F.broadcast(hot) if size.broadcastable else hot, size.rows, size.bytes)


def with_series_windows(
    rows: DataFrame,
    frames: Mapping[str, tuple[int, int]],
    keys: Sequence[str] = DEFAULT_KEYS,
    hot_series_rows: int | None = HOT_SERIES_ROWS,
    block_rows: int = BLOCK_ROWS,
    hot_keys: HotKeys | None = None,
    middle: Callable[[Column], Column] = F.avg,
) -> DataFrame:
    """Add ``pos`` (0-based), ``n`` (series length) and one moving mean per frame.

    ``frames`` maps an output name to a ``(start, end)`` ROWS frame relative to
    the current row, e.g. ``{"ma": (-8, 8)}``.  Each mean skips null volumes
    and is null when the frame holds none.  ``rows`` comes from
    :func:`series_rows`; its key columns must be non-null.  ``hot_keys``
    (from :func:`find_hot_keys`, ideally over the raw table) is computed from
    ``rows`` when not given.  ``middle`` is the aggregate taken over a frame, the
    mean unless given.
    """
    if not keys:
        raise ValueError("a series needs at least one key column")
    hot = hot_keys if hot_keys is not None else find_hot_keys(rows, keys, hot_series_rows)
    if hot.table is None:
        return _cold_windows(rows, keys, frames, middle)
    cold = _cold_windows(rows.join(hot.table, list(keys), "left_anti"), keys, frames, middle)
    hot_rows = rows.join(hot.table, list(keys), "left_semi")
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small = hot.offsets_broadcastable(partitions)
    return cold.unionByName(_hot_windows(hot_rows, keys, frames, block_rows, small, middle))


def _half(order: int) -> int:
    if order <= 2:
        raise ValueError(f"moving-average order must be at least 3, got {order}")
    return order // 2


def _short_series(windowed: DataFrame, min_rows: int, on_short: str) -> DataFrame:
    """Leave out (``'drop'``) or fail on (``'error'``) series under ``min_rows`` rows."""
    if on_short == "drop":
        return windowed.where(F.col("n") >= F.lit(min_rows))
    if on_short == "error":
        # raise_error sits inside the filter so that column pruning cannot remove it.
        check = F.when(
            F.col("n") < F.lit(min_rows),
            F.raise_error(F.lit(f"series shorter than {min_rows} rows")),
        ).otherwise(F.lit(True))
        return windowed.where(check.cast("boolean"))
    raise ValueError("on_short must be 'drop' or 'error'")


def _even_mean(a: str, b: str) -> Column:
    return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(
        (F.col(a) + F.col(b)) / F.lit(2.0)
    )


def series_position(
    rows: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    hot_series_rows: int | None = HOT_SERIES_ROWS,
    block_rows: int = BLOCK_ROWS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Number each series' rows from 0 in series order, with no gaps."""
    out = with_series_windows(rows, {}, keys, hot_series_rows, block_rows, hot_keys)
    return out.drop("n", _ORDER_COL)


def moving_average_full(
    rows: DataFrame,
    order: int = DEFAULT_ORDER,
    keys: Sequence[str] = DEFAULT_KEYS,
    on_short: str = "drop",
    hot_series_rows: int | None = HOT_SERIES_ROWS,
    block_rows: int = BLOCK_ROWS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Centred moving average at the positions that have a full window.

    Odd ``order`` m: the mean of the m rows centred on the position, for
    ``h <= pos <= n-1-h`` (n - m + 1 rows; series under m rows are short).
    Even m: the mean of the two adjacent m-row means ending one row before and
    one row after centre, i.e. weights 1/2m at both ends and 1/m inside
    (a "2 x m" average); n - m rows, and series need at least m + 1 rows.
    Returns keys, ``pos`` and ``ma``.
    """
    h = _half(order)
    if order % 2:
        frames = {"ma": (-h, h)}
        min_rows = order
    else:
        frames = {"_ma_lo": (-h, h - 1), "_ma_hi": (-h + 1, h)}
        min_rows = order + 1
    windowed = with_series_windows(rows, frames, keys, hot_series_rows, block_rows, hot_keys)
    out = _short_series(windowed, min_rows, on_short)
    out = out.where((F.col("pos") >= h) & (F.col("pos") <= F.col("n") - 1 - h))
    ma = F.col("ma") if order % 2 else _even_mean("_ma_lo", "_ma_hi")
    return out.select(*keys, "pos", ma.alias("ma"))


def moving_average_padded(
    rows: DataFrame,
    order: int = DEFAULT_ORDER,
    keys: Sequence[str] = DEFAULT_KEYS,
    on_short: str = "drop",
    hot_series_rows: int | None = HOT_SERIES_ROWS,
    block_rows: int = BLOCK_ROWS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Centred moving average at every position, shortened at both ends.

    Position i of n averages the non-null volumes at positions
    ``max(0, i-h) .. min(n-1, i+h)``; with m = 17 the first row averages 9
    rows, the second 10, and so on.  For an even order the middle positions use
    the 2 x m average of :func:`moving_average_full` and the first and last h
    positions the shortened formula.  Keeps every input column and adds
    ``pos`` and ``ma``; the row count per series is unchanged.
    """
    h = _half(order)
    frames = {"_ma_edge": (-h, h)}
    if order % 2:
        min_rows = order
        ma = F.col("_ma_edge")
    else:
        frames.update({"_ma_lo": (-h, h - 1), "_ma_hi": (-h + 1, h)})
        min_rows = order + 1
        middle = (F.col("pos") >= h) & (F.col("pos") <= F.col("n") - 1 - h)
        ma = F.when(middle, _even_mean("_ma_lo", "_ma_hi")).otherwise(F.col("_ma_edge"))
    windowed = with_series_windows(rows, frames, keys, hot_series_rows, block_rows, hot_keys)
    out = _short_series(windowed, min_rows, on_short)
    return out.select(*rows.columns, "pos", ma.alias("ma")).drop(_ORDER_COL)


def group_series(
    rows: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    period: str = "yearweek",
) -> DataFrame:
    """Gather each key's rows into one ordered array of (period, volume) pairs.

    Ordered by period as a number, then volume with nulls first; repeats stay.
    ``collect_list`` aggregates partially on the map side.  The result holds a
    whole series in one row by design; the row-level jobs (positions, moving
    averages) suit series too long for that.
    """
    item = F.struct(
        F.col(_ORDER_COL).alias("t"),
        F.col("volume").isNotNull().alias("has_volume"),
        F.col("volume").alias("volume"),
        F.col(period).alias(period),
    )
    pairs = F.transform(
        F.sort_array(F.collect_list(item)),
        lambda x: F.struct(x[period].alias(period), x["volume"].alias("volume")),
    )
    return rows.groupBy(*keys).agg(pairs.alias("series"))


def short_series(
    rows: DataFrame,
    min_rows: int = DEFAULT_ORDER,
    keys: Sequence[str] = DEFAULT_KEYS,
    period: str = "yearweek",
) -> DataFrame:
    """Series with fewer than ``min_rows`` rows: their length and first and last period."""
    return (
        rows.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            # Numbers aggregate by hash; the period text has six digits.
            F.lpad(F.min(_ORDER_COL).cast("string"), 6, "0").alias(f"first_{period}"),
            F.lpad(F.max(_ORDER_COL).cast("string"), 6, "0").alias(f"last_{period}"),
        )
        .where(F.col("n_rows") < F.lit(min_rows))
    )
