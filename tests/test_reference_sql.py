"""Every query that has reference SQL returns the same rows as DuckDB running that SQL.

Checked on the smallest data folder and on the copy with nulls, repeated rows
and repeated keys.  Floats are compared to six places, because the two engines
add the same numbers in different orders.
"""

from __future__ import annotations

import pytest
from seasonwise.operators import series
from seasonwise.plans import cleaning, enrichment, pricing, reports, seasonality, storage_jobs
from tests.compare import assert_same_rows, duckdb_over

MODULES = [seasonality, cleaning, enrichment, pricing, reports, storage_jobs]

CASES = [
    (module, name.removesuffix("_SQL").lower())
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and callable(getattr(module, name.removesuffix("_SQL").lower(), None))
]

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        path = data_root.parent / request.param
    if not path.exists():
        pytest.skip(f"no data folder {request.param}")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


def test_cases_found():
    assert len(CASES) >= 40


@pytest.mark.parametrize("module,name", CASES, ids=[f"{m.__name__.rsplit('.', 1)[1]}.{n}" for m, n in CASES])
def test_query_matches_reference_sql(spark, folder, con, module, name):
    df = getattr(module, name)(spark, str(folder))
    assert_same_rows(df, con, getattr(module, f"{name.upper()}_SQL"))


# A low threshold and small blocks send every series of the sample through the hot path.
HOT = {"hot_series_rows": 40, "block_rows": 64}


def test_hot_path_even_average_matches_reference_sql(spark, folder, con):
    rows = series.series_rows(spark.read.parquet(str(folder / "sellout_weekly.parquet")))
    assert_same_rows(series.moving_average_full(rows, 52, **HOT), con, seasonality.MOVING_AVERAGE_EVEN_SQL)


def test_hot_path_positions_match_reference_sql(spark, folder, con):
    rows = series.series_rows(spark.read.parquet(str(folder / "sellout_weekly.parquet")))
    out = series.series_position(rows, **HOT).select("regionid", "product", "yearweek", "volume", "pos")
    assert_same_rows(out, con, seasonality.SERIES_POSITION_SQL)
