"""Forecasts that add up, against a plain solver that moves one store-product at a time."""

from __future__ import annotations

import numpy as np
import pytest

from seasonwise.operators import consistent


def plain_solution(bases):
    """``bases`` maps (store, product) to a base, None standing for a sum; returns the forecasts of store-products."""
    members = [m for m in bases if None not in m]
    weight = {n: max(abs(b), 1.0) for n, b in bases.items()}
    f = dict.fromkeys(members, 0.0)
    sums = dict.fromkeys(bases, 0.0)
    for _ in range(20_000):
        most = 0.0
        for s, p in members:
            nodes = [(s, p), (s, None), (None, p), (None, None)]
            slope = sum((sums[n] - bases[n]) / weight[n] for n in nodes)
            new = max(0.0, f[s, p] - slope / sum(1 / weight[n] for n in nodes))
            most = max(most, abs(new - f[s, p]))
            for n in nodes:
                sums[n] += new - f[s, p]
            f[s, p] = new
        if most < 1e-7:
            return sums
    raise AssertionError("not solved")


def check(spark, sales):
    bases, found = {}, {}
    for r in consistent.base_forecasts(sales, 2020).collect():
        bases.setdefault(r["week"], {})[r["regionid"], r["product"]] = r["base"]
    for r in consistent.consistent_forecast(sales).collect():
        found.setdefault(r["week"], {})[r["regionid"], r["product"]] = r["forecast"]
    assert sorted(found) == sorted(bases) == [f"{w:02d}" for w in range(1, 53)]
    for week in list(bases)[::17]:
        want = plain_solution(bases[week])
        assert found[week].keys() == want.keys()
        for node, value in want.items():
            assert found[week][node] == pytest.approx(value, rel=1e-3, abs=1e-2), (week, node)


def test_made_up_sales_with_returns(spark):
    # Made-up sales; some products are mostly returned, so that forecasts of 0 hold the others up.
    draw = np.random.default_rng(2)
    rows = []
    for s in range(5):
        for p in range(7):
            if (s + p) % 6:
                mean = float(draw.choice([-30.0, 2.0, 80.0, 4000.0]))
                rows += [(f"A{s}", f"P{p}", f"{y}{w:02d}", mean + float(draw.normal(0, 3))) for y in (2019, 2020) for w in range(1, 53, 3)]
    rows += [("A9", "P0", "201901", 5.0), ("A0", None, "202001", 5.0), ("A0", "P1", "202053", 5.0), ("A0", "P1", "202001", None)]
    check(spark, spark.createDataFrame(rows, "regionid string, product string, yearweek string, qty double"))


def test_sample(spark, data_root):
    sales = spark.read.parquet(str(data_root / "sf0.001" / "sellout_weekly.parquet"))
    check(spark, sales)
    assert consistent.consistent_forecast(sales.limit(0)).count() == 0


def test_a_large_plan_needs_no_job_for_each_step(spark):
    # Made-up sales of 60 stores with 50 products each; heavy products in small stores need many steps.
    draw = np.random.default_rng(4)
    means = np.exp(draw.normal(3, 2.5, (60, 50)))
    rows = [(f"A{s}", f"P{p}", f"2020{w:02d}", float(means[s, p] * draw.random())) for s in range(60) for p in range(50) for w in (1, 20, 40)]
    sales = spark.createDataFrame(rows, "regionid string, product string, yearweek string, qty double")
    spark.sparkContext.setJobGroup("plan", "made-up plan")
    found = consistent.consistent_forecast(sales).where("week = '20'").collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("plan")
    spark.sparkContext.setJobGroup("other", "")
    assert len(jobs) < 20
    f = {(r["regionid"], r["product"]): r["forecast"] for r in found}
    assert len(f) == 61 * 51 and min(f.values()) >= 0
    for s in range(60):
        assert f[f"A{s}", None] == pytest.approx(sum(f[f"A{s}", f"P{p}"] for p in range(50)), rel=1e-6)


def test_both_ways_to_solve_agree(spark):
    # Made-up sales.
    rows = [(f"A{s}", f"P{p}", f"2020{w:02d}", float((s * 7 + p * 3 + w) % 11 - 2)) for s in range(4) for p in range(3) for w in range(1, 20)]
    sales = spark.createDataFrame(rows, "regionid string, product string, yearweek string, qty double")
    one, other = (
        {tuple(r)[:3]: r["forecast"] for r in consistent.consistent_forecast(sales, task_series=n).collect()} for n in (consistent.TASK_SERIES, 1)
    )
    assert one.keys() == other.keys()
    assert all(other[k] == pytest.approx(v, rel=1e-3, abs=1e-2) for k, v in one.items())
