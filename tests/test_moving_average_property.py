"""Property: both smoothing paths equal a direct computation on random series."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seasonwise.operators import series

VALUES = st.one_of(st.none(), st.sampled_from([0.0, -3.0, 1.5]), st.integers(0, 40).map(float))
SERIES = st.lists(st.tuples(st.integers(0, 25), VALUES), min_size=1, max_size=70)


def direct(rows, order):
    """Sort by (week, value nulls first) and average the shortened centred frame."""
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0.0))
    h = order // 2
    out = []
    for i, (week, value) in enumerate(ordered):
        frame = [v for _, v in ordered[max(0, i - h) : i + h + 1] if v is not None]
        out.append((week, value, sum(frame) / len(frame) if frame else None))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=SERIES, order=st.sampled_from([3, 5, 17]))
def test_padded_average_matches_direct(spark, data, order):
    weeks = [(f"2016{w:02d}", v) for w, v in data]
    schema = "regionid string, product string, yearweek string, qty double"
    df = spark.createDataFrame([("A01", "P", w, v) for w, v in weeks], schema)
    rows = series.series_rows(df, cap=None)
    expected = direct([(int(w), v) for w, v in weeks], order) if len(weeks) >= order else []
    for opts in ({}, {"hot_series_rows": 5, "block_rows": 9}):
        got = series.moving_average_padded(rows, order, **opts).orderBy("pos").collect()
        assert len(got) == len(expected)
        for g, (week, value, ma) in zip(got, expected):
            assert int(g["yearweek"]) == week and g["volume"] == value
            assert (g["ma"] is None and ma is None) or abs(g["ma"] - ma) <= 1e-9 * max(1.0, abs(ma))
