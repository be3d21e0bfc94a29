"""Loads that leave one side of a job empty, replays of loads, and names with line breaks."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seasonwise.operators import pricing, quality
from seasonwise.streaming import jobs, keyed_table

SCHEMA = "regionid string, productgroup string, product string, yearweek string, qty decimal(38,10), loaded_at timestamp_ntz"


def load(spark, weeks, product="P1", region="A01", qty=1, hour=0):
    rows = [(region, "G1", product, w, str(qty), f"2020-01-01 {hour:02d}:00:00") for w in weeks]
    text = spark.createDataFrame(rows, "regionid string, productgroup string, product string, yearweek string, qty string, at string")
    return text.select(*text.columns[:4], F.col("qty").cast("decimal(38,10)").alias("qty"), F.col("at").cast("timestamp_ntz").alias("loaded_at"))


@pytest.mark.parametrize(("weeks", "clean", "bad"), [(["201601", "201602"], 2, 0), (["x", "2016"], 0, 2), ([], 0, 0)])
def test_validation_with_one_side_empty(spark, tmp_dir, weeks, clean, bad):
    quality.write_validated(load(spark, weeks), f"{tmp_dir}/batch")
    assert quality.read_validated(spark, f"{tmp_dir}/batch", quality.CLEAN).count() == clean
    assert quality.read_validated(spark, f"{tmp_dir}/batch", quality.QUARANTINE).count() == bad
    jobs.ingest_batch(load(spark, weeks), "one", f"{tmp_dir}/stream")
    landed = jobs.read_landed(spark, f"{tmp_dir}/stream")
    assert landed.where("reason is null").count() == clean and landed.where("reason is not null").count() == bad


def test_a_table_without_any_keyed_row_is_empty(spark, tmp_dir):
    keyed_table.merge_batch(load(spark, ["201601"], product=None), "a", tmp_dir)
    assert keyed_table.read_current(spark, tmp_dir).count() == 0


def test_a_smaller_load_replaces_the_larger_one_of_its_id(spark, tmp_dir):
    current = lambda: sorted((r["yearweek"], int(r["qty"])) for r in keyed_table.read_current(spark, tmp_dir).collect())
    keyed_table.merge_batch(load(spark, ["201601", "201602"], qty=1), "a", tmp_dir)
    keyed_table.merge_batch(load(spark, ["201602"], qty=2, hour=1), "b", tmp_dir)
    keyed_table.merge_batch(load(spark, ["201602", "201603"], qty=3, hour=2), "c", tmp_dir)
    assert current() == [("201601", 1), ("201602", 3), ("201603", 3)]
    keyed_table.merge_batch(load(spark, ["201604"], qty=4, hour=2), "c", tmp_dir)
    assert current() == [("201601", 1), ("201602", 2), ("201604", 4)]
    keyed_table.merge_batch(load(spark, []), "a", tmp_dir)
    assert current() == [("201602", 2), ("201604", 4)]


def test_a_new_load_does_not_read_earlier_ones(spark, tmp_dir):
    keyed_table.merge_batch(load(spark, ["201601", "201602"], qty=5, hour=1), "a", tmp_dir)
    for file in Path(tmp_dir, "log", "batch_id=a").rglob("*.parquet"):
        # Deliberately damaged for this test: reading it would fail.
        file.write_bytes(b"not a table")
    keyed_table.merge_batch(load(spark, ["201601"], qty=9), "b", tmp_dir)
    keyed_table.merge_batch(load(spark, ["201602", "201603"], qty=9, hour=2), "c", tmp_dir)
    found = {r["yearweek"]: int(r["qty"]) for r in keyed_table.read_current(spark, tmp_dir).collect()}
    assert found == {"201601": 5, "201602": 9, "201603": 9}


def test_the_stored_index_follows_loads_and_replays(spark, tmp_dir):
    landing, index = f"{tmp_dir}/landing", f"{tmp_dir}/index"
    weeks = [f"2016{w:02d}" for w in range(1, 31)]
    count = lambda: {r["product"]: r["count"] for r in jobs.read_index(spark, index).groupBy("product").count().collect()}
    assert count() == {}
    jobs.refresh_batch(load(spark, weeks[:10]), "a", landing, index)
    assert count() == {}
    jobs.refresh_batch(load(spark, weeks[10:]), "b", landing, index)
    jobs.refresh_batch(load(spark, weeks[:20], product="P2"), "c", landing, index)
    assert count() == {"P1": 30, "P2": 20}
    jobs.refresh_batch(load(spark, weeks[10:20]), "b", landing, index)
    jobs.refresh_batch(load(spark, weeks[:5], product="P2"), "c", landing, index)
    assert count() == {"P1": 20}


def test_a_restart_with_another_spelling_of_the_checkpoint_stores_nothing_twice(spark, tmp_dir):
    load(spark, ["201601", "201602"]).write.parquet(f"{tmp_dir}/loads")
    for spelling in (f"{tmp_dir}/ckpt", f"file:{tmp_dir}/ckpt/"):
        jobs.ingest_stream(spark, f"{tmp_dir}/loads", load(spark, []).schema, f"{tmp_dir}/landed", spelling).awaitTermination()
    tags = [r["batch_id"] for r in spark.read.parquet(f"{tmp_dir}/landed").select("batch_id").distinct().collect()]
    assert len(tags) == 1 and not tags[0].startswith("None")
    assert jobs.read_landed(spark, f"{tmp_dir}/landed").count() == 2


def test_shares_have_one_row_per_product_whatever_the_order(spark):
    rows = [("S", "a", 1.0, 5), ("S", "a", 1.0, 9), ("S", "b", 1.0, 7)]
    table = spark.createDataFrame(rows, "regionid string, product string, qty double, place int")
    got = {r["product"]: r["share_2dp"] for r in pricing.reconcile_shares(table, order=["place"]).collect()}
    assert got == {"a": 66.67, "b": 33.33}
