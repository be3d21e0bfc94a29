"""Level shifts against trying every way to cut a series."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from seasonwise.functions.arrays import level_cuts, moving_median
from seasonwise.operators.levels import level_shifts


def every_way(x, shortest, penalty):
    """The cheapest cuts of all possible ones; of equal ones the fewest, then the earliest."""
    n = len(x)
    total = ((x - x.mean()) ** 2).sum()
    best = (total, [])
    for k in range(1, n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), k):
            runs = np.split(x, cuts)
            if all(len(r) >= shortest for r in runs):
                cost = sum(((r - r.mean()) ** 2).sum() for r in runs) + penalty * total * k
                if cost < best[0] - 1e-9 * total:
                    best = (cost, list(cuts))
    return best[1]


@pytest.mark.parametrize("penalty", [0.0, 0.02, 0.3])
def test_cuts_equal_the_best_of_all(penalty):
    draw = np.random.default_rng(3)
    for n in range(1, 19):
        for _ in range(6):
            x = draw.integers(0, 3, n) + np.repeat(draw.integers(0, 9, n), 6)[:n].astype(float)
            assert level_cuts(x, 4, penalty) == every_way(x, 4, penalty), (x, penalty)


def test_median_has_fewer_neighbours_at_the_ends():
    assert moving_median(np.array([5.0, 1.0, 9.0, 2.0]), 1).tolist() == [3.0, 5.0, 2.0, 5.5]


def test_a_shift_is_found_and_odd_weeks_are_not(spark):
    weeks = [f"{year}{week:02d}" for year in range(2014, 2018) for week in range(1, 53)]
    # Made-up sales: 10 a week, from 2016 on 40 a week; one absurd week; each week also as two halves of its mean.
    rows = [("A01", "P", w, 10.0 if w < "2016" else 40.0) for w in weeks if w != "201510"] + [("A01", "P", "201510", 90000.0)]
    rows += [("A01", "Q", w, q) for w in weeks for q in (1.0, 3.0, None)]
    rows += [("A01", "R", "201401", -5.0), ("A01", None, "201401", 1.0), ("A01", "S", "2014", 1.0), ("A01", "R", "201453", 7.0)]
    sales = spark.createDataFrame(rows, "regionid string, product string, yearweek string, qty double")
    found = {(r["product"], r["first_week"]): tuple(r)[3:] for r in level_shifts(sales).collect()}
    assert found == {
        ("P", "201401"): ("201552", 104, pytest.approx((103 * 10 + 90000) / 104)),
        ("P", "201601"): ("201752", 104, 40.0),
        ("Q", "201401"): ("201752", 208, 2.0),
        ("R", "201401"): ("201401", 1, -5.0),
    }
