"""The approximate reports over the real tables, checked against exact answers from DuckDB."""

from __future__ import annotations

import pytest

from seasonwise.plans import sketches
from tests.compare import duckdb_over


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return data_root / request.param


def test_active_products_within_five_percent(spark, folder):
    got = {r["regionid"]: r["approx_products"] for r in sketches.approx_active_products(spark, str(folder)).collect()}
    exact = dict(
        duckdb_over(folder)
        .sql("SELECT regionid, count(DISTINCT product) FROM sellout_weekly GROUP BY regionid")
        .fetchall()
    )
    assert got.keys() == exact.keys()
    within = sum(abs(got[k] - n) <= 0.05 * n or got[k] == n for k, n in exact.items())
    assert within >= 0.95 * len(exact)


def test_volume_quantiles_within_one_percent_of_rank(spark, folder):
    got = {r["product"]: r for r in sketches.approx_volume_quantiles(spark, str(folder)).collect()}
    values: dict[str, list[float]] = {}
    con = duckdb_over(folder)
    for product, qty in con.sql(
        "SELECT product, CAST(qty AS DOUBLE) FROM sellout_weekly WHERE product IS NOT NULL AND qty IS NOT NULL"
    ).fetchall():
        values.setdefault(product, []).append(qty)
    assert got.keys() == values.keys()
    for product, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[product]["n_rows"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[product][name]
            assert v in vals
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            assert first - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1
