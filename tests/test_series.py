"""Moving averages, positions and the seasonality index on small series built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seasonwise.operators import series

SQUARES = [1, 4, 9, 16, 25, 36]


def weekly(spark, values, key=("A01", "PRODUCT1"), start=201601, weeks=None):
    weeks = weeks or [str(start + i) for i in range(len(values))]
    rows = [(key[0], key[1], w, None if v is None else float(v)) for w, v in zip(weeks, values)]
    return spark.createDataFrame(rows, "regionid string, product string, yearweek string, qty double")


def ma_by_pos(df):
    return [r["ma"] for r in df.orderBy("pos").collect()]


def approx(values):
    return pytest.approx(values, rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("hot", [False, True])
def test_full_window_odd(spark, hot):
    rows = series.series_rows(weekly(spark, SQUARES))
    opts = {"hot_series_rows": 2, "block_rows": 2} if hot else {}
    out = series.moving_average_full(rows, 3, **opts)
    assert [r["pos"] for r in out.orderBy("pos").collect()] == [1, 2, 3, 4]
    assert ma_by_pos(out) == approx([14 / 3, 29 / 3, 50 / 3, 77 / 3])


@pytest.mark.parametrize("hot", [False, True])
def test_full_window_even(spark, hot):
    rows = series.series_rows(weekly(spark, SQUARES))
    opts = {"hot_series_rows": 2, "block_rows": 3} if hot else {}
    out = series.moving_average_full(rows, 4, **opts)
    assert [r["pos"] for r in out.orderBy("pos").collect()] == [2, 3]
    assert ma_by_pos(out) == approx([10.5, 17.5])


@pytest.mark.parametrize("order,expected", [
    (3, [2.5, 14 / 3, 29 / 3, 50 / 3, 77 / 3, 30.5]),
    (4, [14 / 3, 7.5, 10.5, 17.5, 21.5, 77 / 3]),
])
@pytest.mark.parametrize("hot", [False, True])
def test_padded(spark, order, expected, hot):
    rows = series.series_rows(weekly(spark, SQUARES))
    opts = {"hot_series_rows": 2, "block_rows": 2} if hot else {}
    assert ma_by_pos(series.moving_average_padded(rows, order, **opts)) == approx(expected)


def test_padded_order_17_on_twenty_rows(spark):
    rows = series.series_rows(weekly(spark, list(range(1, 21))))
    expected = [5 + 0.5 * i for i in range(8)] + [9, 10, 11, 12] + [12.5 + 0.5 * i for i in range(8)]
    assert ma_by_pos(series.moving_average_padded(rows, 17)) == approx(expected)


def test_rows_not_calendar_weeks(spark):
    rows = series.series_rows(weekly(spark, [3, 6, 9], weeks=["201552", "201601", "201630"]))
    assert ma_by_pos(series.moving_average_padded(rows, 3)) == approx([4.5, 6.0, 7.5])


def test_order_below_three_is_an_error(spark):
    rows = series.series_rows(weekly(spark, SQUARES))
    with pytest.raises(ValueError):
        series.moving_average_padded(rows, 2)


def test_short_series_drop_or_error(spark):
    rows = series.series_rows(weekly(spark, list(range(16))))
    assert series.moving_average_padded(rows, 17).count() == 0
    with pytest.raises(Exception, match="shorter than 17"):
        series.moving_average_padded(rows, 17, on_short="error").collect()


def test_even_order_needs_one_more_row(spark):
    rows = series.series_rows(weekly(spark, [1, 2, 3, 4]))
    assert series.moving_average_full(rows, 4).count() == 0


def test_nulls_are_skipped_and_keep_their_position(spark):
    rows = series.series_rows(weekly(spark, [None, 3, 6, None, 9]))
    out = series.moving_average_padded(rows, 3).orderBy("pos").collect()
    assert [r["volume"] for r in out] == [None, 3.0, 6.0, None, 9.0]
    assert [r["ma"] for r in out] == approx([3.0, 4.5, 4.5, 7.5, 9.0])


def test_cap_and_week_filter_before_smoothing(spark):
    df = weekly(spark, [1, 800000, 3, 5], weeks=["201601", "201602", "201653", "201600"])
    rows = series.series_rows(df).orderBy("_period_no").collect()
    assert [(r["yearweek"], r["volume"]) for r in rows] == [("201600", 5.0), ("201601", 1.0), ("201602", 700000.0)]


def test_ties_sort_by_volume_nulls_first(spark):
    df = weekly(spark, [5, None, 2], weeks=["201601", "201601", "201601"])
    out = series.series_position(series.series_rows(df)).orderBy("pos").collect()
    assert [r["volume"] for r in out] == [None, 2.0, 5.0]


def test_hot_path_matches_plain_path_with_many_keys(spark):
    import random

    rnd = random.Random(7)
    data = []
    for key in range(6):
        n = rnd.randint(5, 120)
        for i in range(n):
            week = f"{2014 + i // 52}{i % 52 + 1:02d}"
            data.append((f"A{key:02d}", "P1", week, rnd.choice([None, 0.0, -2.0, float(rnd.randint(0, 50))])))
            if rnd.random() < 0.1:
                data.append(data[-1])
    df = spark.createDataFrame(data, "regionid string, product string, yearweek string, qty double")
    rows = series.series_rows(df)
    plain = series.moving_average_padded(rows, 17).select("regionid", "pos", F.round("ma", 9).alias("ma"))
    split = series.moving_average_padded(rows, 17, hot_series_rows=30, block_rows=11)
    split = split.select("regionid", "pos", F.round("ma", 9).alias("ma"))
    assert plain.exceptAll(split).count() == 0
    assert split.exceptAll(plain).count() == 0


def test_group_series_orders_and_keeps_repeats(spark):
    df = weekly(spark, [3, 1, None, 1], weeks=["201602", "201601", "201601", "201601"])
    rows = series.series_rows(df, max_week=None, cap=None)
    got = series.group_series(rows).collect()[0]["series"]
    assert [(p["yearweek"], p["volume"]) for p in got] == [
        ("201601", None), ("201601", 1.0), ("201601", 1.0), ("201602", 3.0)
    ]


def test_short_series_report(spark):
    df = weekly(spark, [1] * 5, weeks=["201605", "201552", "201601", "201603", "201602"])
    row = series.short_series(series.series_rows(df)).collect()[0]
    assert (row["n_rows"], row["first_yearweek"], row["last_yearweek"]) == (5, "201552", "201605")


def test_series_needs_a_key(spark):
    rows = series.series_rows(weekly(spark, SQUARES))
    with pytest.raises(ValueError):
        series.with_series_windows(rows, {"ma": (-1, 1)}, keys=())


def test_bounded_series_skip_the_hot_check(spark):
    rows = series.series_rows(weekly(spark, SQUARES))
    a = ma_by_pos(series.moving_average_padded(rows, 3, hot_series_rows=None))
    assert a == approx([2.5, 14 / 3, 29 / 3, 50 / 3, 77 / 3, 30.5])


def test_hot_path_handles_a_large_run_of_copies(spark):
    data = [("A01", "P1", "201601", 5.0)] * 1500 + [("A01", "P1", f"2016{w % 52 + 1:02d}", float(w % 11)) for w in range(700)]
    df = spark.createDataFrame(data, "regionid string, product string, yearweek string, qty double").repartition(4)
    rows = series.series_rows(df)
    plain = series.moving_average_padded(rows, 17, hot_series_rows=None).select("pos", F.round("ma", 9).alias("ma"))
    split = series.moving_average_padded(rows, 17, hot_series_rows=100, block_rows=64)
    split = split.select("pos", F.round("ma", 9).alias("ma"))
    assert split.count() == 2200
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_group_series_gathers_a_series_of_any_length(spark):
    n = 60_000
    rows = spark.range(n).select(
        F.lit("A01").alias("regionid"), F.lit("P1").alias("product"), F.lit("201601").alias("yearweek"), F.col("id").cast("double").alias("qty")
    )
    got = series.group_series(series.series_rows(rows)).select(F.size("series"), F.col("series")[n - 1]["volume"]).collect()
    assert [tuple(r) for r in got] == [(n, n - 1.0)]


@pytest.mark.parametrize("partitions,adaptive", [(3, "true"), (50, "true"), (7, "false")])
def test_hot_path_independent_of_partitioning(spark, partitions, adaptive):
    data = [("A01", "P1", f"2016{i % 52 + 1:02d}", float(i % 5) if i % 9 else None) for i in range(300)]
    df = spark.createDataFrame(data * 2, "regionid string, product string, yearweek string, qty double")
    rows = series.series_rows(df)
    plain = series.moving_average_padded(rows, 17, hot_series_rows=None).select("pos", F.round("ma", 9).alias("ma"))
    expected = sorted(map(tuple, plain.collect()))
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled"))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        split = series.moving_average_padded(rows, 17, hot_series_rows=50, block_rows=32)
        got = sorted(map(tuple, split.select("pos", F.round("ma", 9).alias("ma")).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    assert got == expected
