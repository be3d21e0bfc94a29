"""Similar yearly patterns against comparing every pair step by step."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from seasonwise.functions.arrays import nearest_profiles, warped_distances
from seasonwise.operators import similarity
from seasonwise.plans import seasonality
from tests.compare import duckdb_over


def plain_distance(p, q, band):
    best = {}
    for i, a in enumerate(p):
        for j, b in enumerate(q):
            if abs(i - j) <= band:
                before = [best[s] for s in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if s in best]
                best[i, j] = abs(a - b) + (min(before) if before else 0.0)
    return best[len(p) - 1, len(q) - 1]


def test_nearest_are_those_of_every_pair():
    draw = np.random.default_rng(1)
    rows = np.repeat(draw.integers(0, 4, (60, 6)), 2, axis=1) + draw.integers(0, 2, (60, 12)).astype(float)
    every = np.array([[plain_distance(p, q, 2) for q in rows] for p in rows])
    assert np.allclose(warped_distances(np.repeat(rows, 60, axis=0), np.tile(rows, (60, 1)), 2).reshape(60, 60), every)
    best, distance = nearest_profiles(rows, rows, np.arange(60), 5, 2)
    for i in range(60):
        want = sorted((every[i, j], j) for j in range(60) if j != i)[:5]
        assert list(zip(distance[i], best[i])) == want
    few = nearest_profiles(rows[:3], rows[:3], np.arange(3), 5, 2)[0]
    assert sorted(few[0].tolist()) == [-1, -1, -1, 1, 2]


@pytest.mark.parametrize("slice_products", [7, 1000])
def test_products_of_the_sample(spark, data_root, monkeypatch, slice_products):
    monkeypatch.setattr(similarity, "SLICE_PRODUCTS", slice_products)
    monkeypatch.setattr(similarity, "BLOCK_PRODUCTS", 5)
    folder = data_root / "sf0.001"
    con = duckdb_over(folder)
    con.execute("CREATE TABLE used AS SELECT * FROM sellout_weekly WHERE yearweek NOT LIKE '____00'")
    ratios = seasonality.SEASONAL_RATIO_SQL.replace("FROM sellout_weekly", "FROM used")
    profiles = defaultdict(dict)
    for product, week, ratio in con.sql(f"SELECT product, week, avg(ratio) FROM ({ratios}) GROUP BY 1, 2 HAVING avg(ratio) IS NOT NULL").fetchall():
        profiles[product][week] = ratio
    whole = {p: [w[k] for k in sorted(w)] for p, w in profiles.items() if len(w) == 52}
    assert len(whole) > 10
    found = defaultdict(list)
    for r in seasonality.similar_seasons(spark, str(folder)).orderBy("product", "rank").collect():
        found[r["product"]].append((r["rank"], r["similar_product"], pytest.approx(r["distance"])))
    for p, values in whole.items():
        near = sorted((plain_distance(values, q, 4), other) for other, q in whole.items() if other != p)[:5]
        assert [(n, other, d) for n, (d, other) in enumerate(near, 1)] == found[p]
    assert len(found) == len(whole)
