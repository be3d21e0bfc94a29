"""Validation, de-duplication, latest-wins merges and the streaming jobs on small loads built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seasonwise.operators import quality, sizing
from seasonwise.streaming import jobs, keyed_table

SCHEMA = (
    "regionid string, productgroup string, product string, yearweek string, "
    "qty decimal(38,10), loaded_at timestamp_ntz"
)


def t(day, hour=0):
    return dt.datetime(2020, 1, day, hour)


def loads(spark):
    d = Decimal
    rows = [
        ("A01", "G1", "P1", "202001", d("5"), t(1)),
        ("A01", "G1", "P1", "202001", d("7"), t(3)),  # restated later
        ("A01", "G1", "P1", "202001", d("7"), t(3)),  # exact repeat
        ("A01", "G2", "P1", "202001", d("7"), t(3)),  # tie on time and qty, larger group wins
        ("A01", "G1", "P1", "202002", None, t(2)),
        ("A01", "G1", "P1", "202002", d("1"), t(2)),  # larger qty wins over null
        ("A01", "G1", None, "202002", d("1"), t(2)),
        ("A01", "G1", "P1", "202053", d("1"), t(2)),
        ("A01", "G1", "P1", "202054", d("1"), t(2)),
        ("A01", "G1", "P1", " 20201", d("1"), t(2)),
        ("A01", "G1", "P1", None, d("1"), t(2)),
        ("A02", "G1", "P2", "202001", d("9"), t(1)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_validation_reasons(spark):
    got = [r["reason"] for r in quality.validate_rows(loads(spark)).collect()]
    bad = "bad_yearweek"
    assert got == [None, None, None, None, "null_qty", None, "null_product", None, bad, bad, bad, None]


def test_split_valid_keeps_every_row_once(spark):
    valid, rejected = quality.split_valid(quality.validate_rows(loads(spark)))
    assert valid.count() + rejected.count() == loads(spark).count()


def test_validated_write_splits_by_status(spark, tmp_dir):
    quality.write_validated(loads(spark), tmp_dir)
    clean = quality.read_validated(spark, tmp_dir, quality.CLEAN)
    bad = quality.read_validated(spark, tmp_dir, quality.QUARANTINE)
    assert "reason" not in clean.columns and clean.count() == 7
    assert sorted(r["reason"] for r in bad.collect()) == ["bad_yearweek"] * 3 + ["null_product", "null_qty"]


def test_distinct_rows(spark):
    assert quality.distinct_rows(loads(spark)).count() == loads(spark).count() - 1


def winners(df):
    return {(r["regionid"], r["product"], r["yearweek"]): (r["productgroup"], r["qty"], r["loaded_at"]) for r in df.collect()}


def test_latest_per_key(spark):
    got = winners(quality.latest_per_key(loads(spark)))
    assert got[("A01", "P1", "202001")] == ("G2", Decimal("7.0000000000"), t(3))
    assert got[("A01", "P1", "202002")] == ("G1", Decimal("1.0000000000"), t(2))
    assert all(k[1] is not None and k[2] is not None for k in got)


@pytest.mark.parametrize("split", [[12], [3, 9], [1, 1, 1, 9], [6, 6]])
def test_keyed_table_independent_of_batches_and_replays(spark, tmp_dir, split):
    df = loads(spark).withColumn("_i", F.monotonically_increasing_id())
    rows = df.orderBy(F.desc("_i")).collect()
    batches, start = [], 0
    for size in split:
        part = rows[start : start + size]
        start += size
        batches.append(spark.createDataFrame([r[:-1] for r in part], SCHEMA))
    keyed_table.merge_batches(batches, tmp_dir, load_name="load")
    keyed_table.merge_batch(batches[0], "load-0", tmp_dir)  # replayed batch
    assert winners(keyed_table.read_current(spark, tmp_dir)) == winners(quality.latest_per_key(loads(spark)))


def write_loads(spark, df, folder, files):
    df.repartitionByRange(files, "loaded_at").write.parquet(folder)


def test_ingest_stream_survives_a_restart(spark, tmp_dir):
    import time

    src = f"{tmp_dir}/src"
    write_loads(spark, loads(spark), src, 3)
    args = (spark, src, loads(spark).schema, f"{tmp_dir}/landed", f"{tmp_dir}/ckpt")
    # Stop after the first micro-batch (one file of three), then resume.
    first = jobs.ingest_stream(*args, max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 120
    while not first.recentProgress and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    assert len(first.recentProgress) == 1
    jobs.ingest_stream(*args, max_files_per_trigger=1).awaitTermination()
    landed = jobs.read_landed(spark, f"{tmp_dir}/landed")
    expected = quality.validate_rows(loads(spark))
    assert landed.select(*expected.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(landed.select(*expected.columns)).count() == 0


def test_new_checkpoint_never_overwrites_earlier_batches(spark, tmp_dir):
    assert jobs.batch_tag("query-a", 0) != jobs.batch_tag("query-b", 0)
    assert jobs.batch_tag("query-a", 3) == jobs.batch_tag("query-a", 3)
    rows = loads(spark)
    jobs.ingest_batch(rows, jobs.batch_tag("query-a", 0), tmp_dir)
    jobs.ingest_batch(rows, jobs.batch_tag("query-b", 0), tmp_dir)
    assert jobs.read_landed(spark, tmp_dir).count() == 2 * rows.count()


def test_replayed_batch_replaces_its_partial_output(spark, tmp_dir):
    rows = loads(spark)
    jobs.ingest_batch(rows.limit(3), 7, tmp_dir)  # a first attempt that stopped part-way
    jobs.ingest_batch(rows, 7, tmp_dir)  # the replay of the same batch id
    landed = jobs.read_landed(spark, tmp_dir)
    assert landed.count() == rows.count()


def test_upsert_stream_matches_batch_winners(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    write_loads(spark, loads(spark), src, 4)
    q = jobs.upsert_stream(spark, src, loads(spark).schema, f"{tmp_dir}/table", f"{tmp_dir}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    assert winners(keyed_table.read_current(spark, f"{tmp_dir}/table")) == winners(quality.latest_per_key(loads(spark)))


def test_replay_takes_back_quarantined_rows(spark, tmp_dir):
    # Made-up loads: the first attempt has rows with malformed weeks, the replay has none.
    good = loads(spark).where(quality.rejection_reason().isNull())
    jobs.ingest_batch(loads(spark), 7, tmp_dir)
    jobs.ingest_batch(good, 7, tmp_dir)
    assert jobs.read_landed(spark, tmp_dir).count() == good.count()


def test_parts_of_the_keyed_table_are_merged_in_slices(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(keyed_table, "SLICE_ROWS", 5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Made-up loads: the second restates half of the stores of one week.
    rows = [(f"A{i}", "G1", "P1", "202001", Decimal(i), t(1)) for i in range(60)]
    later = [(f"A{i}", "G1", "P1", "202001", Decimal(i + 100), t(2)) for i in range(30)]
    keyed_table.merge_batches([spark.createDataFrame(x, SCHEMA) for x in (rows, later)], tmp_dir, load_name="load")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    current = keyed_table.read_current(spark, tmp_dir)
    assert {r["regionid"]: int(r["qty"]) for r in current.collect()} == {f"A{i}": i + 100 * (i < 30) for i in range(60)}
    assert current.count() == 60 and len(current.inputFiles()) > 1


def _spy(monkeypatch, module, name, spark, seen):
    plain = getattr(module, name)

    def noted(*args, **kwargs):
        seen.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return plain(*args, **kwargs)

    monkeypatch.setattr(module, name, noted)


def test_merging_uses_more_tasks_for_more_rows(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 2)
    before, seen = spark.conf.get("spark.sql.shuffle.partitions"), []
    _spy(monkeypatch, keyed_table, "latest_per_key", spark, seen)
    rows = [[(f"A{i}", "G1", "P1", "202001", Decimal(i), t(n)) for i in range(60)] for n in (1, 2)]
    keyed_table.merge_batches([spark.createDataFrame(x, SCHEMA) for x in rows], tmp_dir, load_name="load")
    # Each load, and what it is merged with; the mark of the week counts as a row only where a load is merged again.
    assert seen == [30, 30, 30, 60]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert keyed_table.read_current(spark, tmp_dir).count() == 60
