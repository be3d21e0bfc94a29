"""The trained forecast: better than last year's figures, blind to the year it forecasts, complete."""

from __future__ import annotations

from statistics import median

import numpy as np
import pytest

from seasonwise.operators import learned
from seasonwise.operators.learned import learned_forecast, train_forecast_model, weekly_actuals

SALES = "regionid string, product string, yearweek string, qty double"


def made_up_sales(factor=1.0):
    """Three years of 12 store-products with a season and noise; ``factor`` changes the last year only."""
    draw = np.random.default_rng(7)
    rows = []
    for store in range(3):
        for product in range(4):
            for year in (2017, 2018, 2019):
                for week in range(1, 53):
                    season = 1 + 0.5 * np.sin(week / 52 * 2 * np.pi)
                    qty = float(round((20 + 30 * product + 5 * store) * season * draw.lognormal(0, 0.3)))
                    rows.append((f"A{store:02d}", f"P{product}", f"{year}{week:02d}", qty * (factor if year == 2019 else 1)))
    # A new store, a new product and both at once in the last year; rows that are no weeks or have no quantity.
    rows += [("A99", "P1", "201910", 5.0), ("A01", "P99", "201910", 5.0), ("A99", "P99", "201952", -5.0)]
    return rows + [("A01", "P1", "201953", 5.0), ("A01", "P1", "201900", 5.0), ("A01", "P98", "201901", None), ("A01", None, "201901", 1.0)]


def test_forecasts_of_the_saved_model(spark, tmp_dir):
    sales = spark.createDataFrame(made_up_sales(), SALES)
    train_forecast_model(sales, 2019, f"{tmp_dir}/model")
    found = {tuple(r)[:3]: r["forecast"] for r in learned_forecast(sales, 2019, f"{tmp_dir}/model").collect()}
    actual = {(r["regionid"], r["product"], r["yearweek"]): r["actual"] for r in weekly_actuals(sales).collect()}
    assert set(found) == {key for key in actual if key[2] >= "2019"} and len(found) == 12 * 52 + 3
    assert all(f is not None and 0 <= f < 1000 for f in found.values())
    before = {key: actual[key[0], key[1], f"2018{key[2][4:]}"] for key in found if "99" not in key[0] + key[1]}
    assert median(abs(found[k] - actual[k]) for k in before) < 0.9 * median(abs(v - actual[k]) for k, v in before.items())

    changed = spark.createDataFrame(made_up_sales(50.0), SALES)
    train_forecast_model(changed, 2019, f"{tmp_dir}/again")
    again = {tuple(r)[:3]: r["forecast"] for r in learned_forecast(changed, 2019, f"{tmp_dir}/again").collect()}
    assert again == {key: pytest.approx(f, rel=1e-6) for key, f in found.items()}


def test_a_model_needs_a_past(spark, tmp_dir):
    with pytest.raises(ValueError, match="no sales before 2017"):
        train_forecast_model(spark.createDataFrame(made_up_sales(), SALES), 2017, f"{tmp_dir}/model")


def test_rows_do_not_carry_the_weeks_of_their_year(spark):
    # Made-up sales.
    rows = [("A01", "P", f"{y}{w:02d}", 5.0) for y in (2018, 2019) for w in range(1, 53)]
    actuals = learned.weekly_actuals(spark.createDataFrame(rows, "regionid string, product string, yearweek string, qty double"))
    carrying, nodes = 0, [learned._with_features(actuals, actuals)._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        carrying += node.nodeName() == "Join" and "_weeks" in node.output().toString()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert carrying <= 1
