"""Exact medians, odd quantities and the forecast's error against plain Python."""

from __future__ import annotations

from statistics import median

import numpy as np
import pytest

from seasonwise.operators.anomalies import _local_medians, exact_medians, sales_anomalies
from seasonwise.operators.forecast import forecast_accuracy
from seasonwise.operators.series import _ORDER_COL

SALES = "regionid string, product string, yearweek string, qty double"


def test_medians_of_groups_equal_the_library(spark):
    draw = np.random.default_rng(5)
    groups = {
        "one": [3.5],
        "two": [-2.0, 5.0],
        "copies": [1.0] * 500 + [2.0] * 500,
        "close": (1 + draw.random(801) * 1e-6).tolist(),
        "wide": (draw.standard_normal(1000) * 10.0 ** draw.integers(-9, 9, 1000)).tolist(),
        "zeros": [0.0, -0.0, 0.0, -1.0],
        None: [4.0, 6.0],
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("one", None), ("nothing", None)]
    found = exact_medians(spark.createDataFrame(rows, "g string, v double").repartition(7), ["g"], "v", "m").collect()
    # Groups with a null key have no median: keys are compared by equality.
    assert {r["g"]: r["m"] for r in found} == {g: median(v) for g, v in groups.items() if g is not None}


def test_a_typing_error_is_found_and_the_season_is_not(spark):
    weeks = [f"{year}{week:02d}" for year in (2017, 2018, 2019) for week in range(1, 53)]
    # Made-up sales: every store sells ten times as much in week 51; one week of one store has two digits too many.
    usual = {w: (100.0 if w.endswith("51") else 10.0) + int(w) % 3 for w in weeks}
    rows = [(store, "P", w, usual[w]) for store in ("A01", "A02", "A03") for w in weeks if (store, w) != ("A02", "201820")]
    wrong = ("A02", "P", "201820", 1200.0)
    rows += [wrong, wrong, ("A09", "P", "201901", 9e9), ("A01", None, "201901", 9e9), ("A01", "P", "20190", 9e9), ("A01", "P", "201902", None)]
    sales = spark.createDataFrame(rows, SALES)
    assert [tuple(r)[:4] for r in sales_anomalies(sales).collect()] == [wrong, wrong]
    assert [tuple(r)[:4] for r in sales_anomalies(sales, hot_series_rows=20).collect()] == [wrong, wrong]
    assert sales_anomalies(sales.limit(0)).count() == 0


def test_error_and_bias_of_a_past_year(spark):
    past = [f"2019{week:02d}" for week in range(1, 53)]
    rows = [("A01", product, w, 10.0) for product in "PQRS" for w in past]
    rows += [("A01", "P", "202001", 8.0), ("A01", "P", "202001", 12.0), ("A01", "P", "202002", 20.0), ("A01", "P", "202003", None)]
    rows += [("A01", "Q", "202001", 5.0), ("A01", "Q", "202101", 99.0), ("A01", "Q", "202053", 99.0)]
    rows += [("A01", "R", "202001", 0.0), ("A01", "S", "202101", 1.0), ("A01", "T", "202001", 1.0)]
    found = {r["product"]: tuple(r)[2:] for r in forecast_accuracy(spark.createDataFrame(rows, SALES)).collect()}
    assert found == {
        "P": (2, pytest.approx(10 / 30), pytest.approx(-10 / 30)),
        "Q": (1, pytest.approx(1.0), pytest.approx(1.0)),
        "R": (1, None, None),
    }


def test_local_medians_of_short_and_long_series(spark):
    draw = np.random.default_rng(7)
    lengths = {("A01", "P"): 25_000, ("A01", "Q"): 4, ("A02", "P"): 5, ("A02", "Q"): 60, ("B", "P"): 9_000}
    series = {key: sorted((201001 + i // 50, float(v)) for i, v in enumerate(draw.integers(0, 99, n))) for key, n in lengths.items()}
    rows = [(*key, *row) for key, values in series.items() for row in values]
    sales = spark.createDataFrame(rows, f"regionid string, product string, {_ORDER_COL} int, volume double").repartition(5)
    found = sorted(tuple(r) for r in _local_medians(sales, ["regionid", "product"], 5).collect())
    assert found == sorted(
        (*key, *row, median(v for _, v in values[max(0, i - 2) : i + 3]))
        for key, values in series.items()
        for i, row in enumerate(values)
        if len(values) >= 5
    )


def test_usual_rows_are_sorted_out_in_one_step(spark):
    rows = [("A01", "P", f"2019{week:02d}", float(week)) for week in range(1, 53)]
    found = sales_anomalies(spark.createDataFrame(rows, SALES))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # One shuffle brings the series together; the others belong to the seasons of its products.
    assert plan.count("MapInArrow") == 1 and plan.count("Scan parquet") == 3
