"""Forecast, revenue, history, gaps, targets and strict mode on small tables, against values worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seasonwise.operators import forecast, history, master_data, performance, quality
from seasonwise.plans import seasonality
from seasonwise.sources.tables import table_path
from seasonwise.streaming.jobs import refresh_batch

SALES = "regionid string, productgroup string, product string, yearweek string, qty decimal(38,10), loaded_at timestamp_ntz"


def sales(spark, rows):
    """Rows of (product, yearweek, qty, day of loading) in store A01 and group G1."""
    return spark.createDataFrame(
        [("A01", "G1", p, w, None if q is None else Decimal(q), datetime(2020, 1, d)) for p, w, q, d in rows], SALES
    )


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_forecast_of_a_level_series_with_one_high_week(spark):
    # 34 weeks of 10 units ending in week 52 but for 44 in its first one, week 19.
    rows = [("P", f"2019{w:02d}", 44 if w == 19 else 10, 1) for w in range(19, 53)]
    found = {r["yearweek"]: r["forecast"] for r in forecast.demand_forecast(sales(spark, rows)).collect()}
    assert sorted(found) == [f"2020{w:02d}" for w in range(1, 53)]
    assert found["202001"] == 10.0 and found["202052"] == 10.0
    assert found["202019"] == pytest.approx(10 * 44 / ((44 + 8 * 10) / 9))


def test_forecast_needs_a_whole_window_and_counts_on_from_week_zero(spark):
    short = [("P", f"2019{w:02d}", 1, 1) for w in range(1, 17)]
    assert forecast.demand_forecast(sales(spark, short)).count() == 0
    zero = [("P", "202000", 5, 1)] * 17
    found = sorted(r["yearweek"] for r in forecast.demand_forecast(sales(spark, zero)).collect())
    assert (found[0], found[-1]) == ("202001", "202052")


def test_revenue_takes_the_latest_sale_and_the_price_in_force(spark):
    sold = sales(
        spark,
        [("P1", "202010", 3, 1), ("P1", "202010", 5, 2), ("P1", "202009", 1, 1), ("P2", "202010", 7, 1), ("P1", "20201", 9, 1), ("P3", "202010", None, 1)],
    )
    prices = spark.createDataFrame(
        [("P1", "202010", 10.0, 0.5), ("P1", "202010", 10.0, 0.5), ("P1", "202011", 99.0, 0.0), ("P2", "202001", 4.0, 0.0), ("P2", "202005", 4.0, None)],
        "productid string, yearweek string, price double, discount_rate double",
    )
    assert rows_of(performance.net_revenue(sold, prices)) == [
        ("A01", "202009", 0.0, Decimal(1), Decimal(1)),
        ("A01", "202010", 25.0, Decimal(12), Decimal(7)),
    ]


def test_history_keeps_returning_values_and_merges_equal_ones(spark):
    loads = [("P", "202010", 1, 1), ("P", "202010", 1, 2), ("P", "202010", None, 3), ("P", "202010", 1, 4), ("P", "202010", 0, 4), (None, "202010", 1, 1)]
    found = history.value_history(sales(spark, loads + loads)).select("qty", "valid_from", "valid_to").orderBy("valid_from").collect()
    day = [datetime(2020, 1, d) for d in range(1, 5)]
    assert [tuple(r) for r in found] == [(Decimal(1), day[0], day[2]), (None, day[2], day[3]), (Decimal(1), day[3], None)]


def test_missing_weeks_run_across_the_year_end(spark):
    rows = [("P", w, None, 1) for w in ("201950", "201950", "201953", "202002", "202003", "202005", "2020 6")]
    found = rows_of(history.missing_weeks(sales(spark, rows)).drop("regionid", "product"))
    assert found == [("201951", "202001", 3), ("202004", "202004", 1)]


def test_targets_by_level_count_copies_once_and_only_whole_numbers(spark):
    wide = spark.createDataFrame(
        [
            (1, "2020", "A01", "C1", "K1", "S1", "1,200", " 600 "),
            (1, "2020", "A01", "C1", "K1", "S1", "1,200", " 600 "),
            (2, "2020", "A01", "C1", "K1", "S2", "5", "N/A"),
            (3, "2020", "A01", "C1", "K1", "S2", "NaN", "0"),
            (4, "2020", "A02", "C1", "K1", "S1", "1,20", "1e400"),
        ],
        "idx long, year string, regionid string, ap1id string, accountid string, salesid string, qty string, target string",
    )
    found = {tuple(r)[1:5]: tuple(r)[5:] for r in performance.target_attainment(wide).collect()}
    assert len(found) == 10
    assert found[None, None, None, None] == (1205.0, 600.0, 2.0)
    assert found["A01", "C1", "K1", "S2"] == (5.0, 0.0, None)
    assert found["A02", None, None, None] == (None, None, None)


def test_promoted_weeks_are_held_against_the_same_week_of_other_years(spark):
    # Level sales of 10, but 30 in the promoted week 10 of 2020.
    weeks = [f"{y}{w:02d}" for y in (2018, 2019, 2020) for w in range(1, 53)]
    sold = sales(spark, [("P", w, 30 if w == "202010" else 10, 1) for w in weeks])
    plans = spark.createDataFrame(
        [("G1", "202010", 0.2), ("G1", "202010", None), ("G1", "201910", None), ("g1", "201810", 0.2)],
        "productgroup string, yearweek string, promotion_ratio double",
    )
    (found,) = performance.promotion_effect(sold, plans).collect()
    assert found["promo_weeks"] == 1
    assert found["uplift"] == pytest.approx(30 / ((16 * 10 + 30) / 17))


def test_strict_jobs_fail_before_they_write(spark, tmp_dir):
    rows = sales(spark, [("P", "202010", 1, 2), ("P", "2020 1", 1, 2), ("P", None, 1, 1), (None, "x", 1, 3), ("Q", "202054", 1, 1)])
    assert rows_of(quality.malformed_series(rows)) == [
        ("A01", "P", 2, datetime(2020, 1, 1)),
        ("A01", None, 1, datetime(2020, 1, 3)),
    ]
    rows.write.parquet(table_path(tmp_dir, "sellout_weekly"))
    assert seasonality.seasonality_index(spark, tmp_dir).count() == 0
    for job in (seasonality.seasonality_index, seasonality.weekly_profile, seasonality.demand_forecast):
        with pytest.raises(ValueError, match="3 rows with a malformed yearweek"):
            job(spark, tmp_dir, strict=True)
    with pytest.raises(ValueError):
        refresh_batch(rows, 1, f"{tmp_dir}/landing", f"{tmp_dir}/index", strict=True)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{tmp_dir}/landing")
    assert quality.require_periods(rows.where(F.col("yearweek") == "202010")).count() == 1


def test_ids_without_one_named_master_row(spark):
    sold = spark.createDataFrame([("P1",)] * 3 + [("p2 ",), ("P3",), ("P4",), ("P5",), (None,)], "product string")
    rows = [("P1", "Lamp"), ("P2", "Cup"), (" P2", "Cup"), ("P3", "Old"), ("P3", None), ("P4", None)]
    master = spark.createDataFrame(rows, "productid string, productname string")
    found = master_data.unmatched_ids(sold, "product", master, "productid", "productname", "products")
    assert rows_of(found) == [
        ("products", "P3", 2, 1, 1, None),
        ("products", "P4", 1, 1, 1, None),
        ("products", "P5", 0, 0, 1, None),
        ("products", "p2 ", 0, 0, 1, " P2"),
    ]


def test_history_shuffles_and_sorts_once(spark):
    loads = spark.createDataFrame([], "regionid string, product string, yearweek string, qty double, loaded_at timestamp")
    plan = history.value_history(loads.repartition(3))._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan
    text = history.value_history(loads)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in text
