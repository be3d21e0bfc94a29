"""Physical plans: one shuffle for the seasonality index, no Python evaluation, pushed filters."""

from __future__ import annotations

import contextlib
import io
import re

from seasonwise.plans import cleaning, enrichment, seasonality


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def exchanges(df) -> list[str]:
    pattern = r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)"
    return [line for line in plan_text(df).splitlines() if re.search(pattern, line)]


def test_seasonality_index_shuffles_once(spark, data_root):
    df = seasonality.seasonality_index(spark, str(data_root / "sf0.001"))
    shuffles = exchanges(df)
    assert len(shuffles) == 1, plan_text(df)
    assert "hashpartitioning(regionid" in shuffles[0]


def test_no_python_evaluation_in_the_flagship(spark, data_root):
    text = plan_text(seasonality.seasonality_index(spark, str(data_root / "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_filters_and_columns_reach_the_scan(spark, data_root):
    text = plan_text(cleaning.filter_scope(spark, str(data_root / "sf0.001")))
    assert "PushedFilters: [IsNotNull(regionid), EqualTo(regionid,A01)" in text
    pruned = plan_text(seasonality.weekly_profile(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<regionid:string,product:string,yearweek:string,qty:decimal(38,10)>" in pruned


def test_small_masters_are_broadcast(spark, data_root):
    text = plan_text(enrichment.join_promotions(spark, str(data_root / "sf0.001")))
    assert text.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in text


def test_no_query_funnels_rows_into_one_partition(spark, data_root):
    from seasonwise.plans import pricing, sketches

    folder = str(data_root / "sf0.001")
    modules = [seasonality, cleaning, enrichment, pricing, sketches]
    names = [
        (m, n)
        for m in modules
        for n in dir(m)
        if not n.startswith("_") and callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
    ]
    assert len(names) >= 40
    for module, name in names:
        if name == "preview_rows":
            continue  # a top-n report: per-task top rows, then one small merge by design
        text = plan_text(getattr(module, name)(spark, folder))
        assert "SinglePartition" not in text, f"{name} has a single-partition exchange"
        assert not re.search(r"Window \[.*\], \[\], ", text), f"{name} has an unpartitioned window"


def test_weekly_profile_counts_after_its_shuffle(spark, data_root):
    text = seasonality.weekly_profile(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange") == 1
    assert text.rindex("HashAggregate") < text.index("Exchange")
