"""A stored table with one row per key, updated load by load, latest load winning.

Layout below ``table_dir``:

* ``log/batch_id=N/part=P`` holds the per-key winners of load N.  A load owns its
  folder, so merging the same id again replaces all of that load.
* ``current/part=P`` holds the winners over the whole log.  A load rewrites only
  the parts it touches.

Rows are parted by week (by default), so a weekly load rewrites the weeks it
has rows for and no others.  A new load is merged with the current rows of these
weeks, so its cost does not grow with the number of loads before it.  Only a load
that is merged again, and so may take rows back, reads the log of its weeks.

The winner is a maximum, which is associative, commutative and idempotent, so
the current table does not depend on how rows were split into loads, on their
order, or on repeats.  If a run stops between the two writes, merging the load
again repairs it: the log is the source of truth and the current table is
derived from it.

A part that loses all its rows keeps one row with null keys, in the log and in
the current table.  It marks the part as used, and readers skip it.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonwise.operators.quality import LATEST_ORDER, SELLOUT_KEY, latest_per_key
from seasonwise.operators.sizing import enough_tasks
from seasonwise.sources.storage import read_written

SELLOUT_SCHEMA = (
    "regionid string, product string, yearweek string, productgroup string, qty decimal(38,10), loaded_at timestamp_ntz"
)


# Rows of a part that are merged and written together.
SLICE_ROWS = 1_000_000


def _part(columns: Sequence[str]) -> Column:
    # The letter keeps the value text when Spark reads it back from the folder name.
    return F.concat(F.lit("p"), F.concat_ws("_", *columns))


def _parts(df: DataFrame) -> list[str]:
    """The parts of a written load: as many values as periods, not rows."""
    return sorted(r["part"] for r in df.select("part").distinct().collect())


def _with_marks(rows: DataFrame, parts: Sequence[str]) -> DataFrame:
    """``rows`` and a row with null keys for each of ``parts``."""
    marks = rows.sparkSession.createDataFrame([(p,) for p in parts], "part string")
    return rows.unionByName(marks, allowMissingColumns=True)


def merge_batch(
    batch: DataFrame,
    batch_id: int | str,
    table_dir: str,
    keys: Sequence[str] = SELLOUT_KEY,
    order: Sequence[str] = LATEST_ORDER,
    part_by: Sequence[str] = ("yearweek",),
) -> None:
    """Merge ``batch`` into the table at ``table_dir`` as load ``batch_id``.

    Merging the same id again replaces that load, also where the new one is smaller, so ids must be
    unique per distinct load.  Rows with a null key are left out.  ``part_by`` names key columns
    with few values.
    """
    spark = batch.sparkSession
    base = table_dir.rstrip("/")
    own = f"{base}/log/batch_id={quote(str(batch_id), safe='')}"
    before = _parts(read_written(spark, own, "part string"))
    with enough_tasks(spark, batch.count()):
        winners = _with_marks(latest_per_key(batch, keys, order).withColumn("part", _part(part_by)), before)
        # Rebalancing gives about one file per part at a sensible size, and adaptive
        # execution splits a part too large for one task.
        winners.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(own)
    touched = _parts(read_written(spark, own, "part string"))
    if not touched:
        return
    ordered = [*keys, *[c for c in batch.columns if c not in keys], "part"]
    if before:
        rows = spark.read.parquet(f"{base}/log").where(F.col("part").isin(touched)).drop("batch_id")
    else:
        earlier = read_written(spark, f"{base}/current", "part string").where(F.col("part").isin(touched))
        rows = spark.read.parquet(own).unionByName(earlier, allowMissingColumns=True)
    total, most = rows.groupBy("part").count().agg(F.sum("count"), F.max("count")).first()
    with enough_tasks(spark, total):
        if before:
            # Parts may have lost all their rows.
            current = _with_marks(latest_per_key(rows, ["part", *keys], order).select(*ordered), touched).hint("rebalance", "part")
        else:
            # Each side has one row per key, so nothing is gained by merging before the shuffle.  One shuffle
            # then serves both the merge and the files.
            slices = F.pmod(F.xxhash64(*keys), F.lit(-(-most // SLICE_ROWS)))
            sliced = rows.withColumn("_slice", slices).repartition("part", "_slice")
            current = latest_per_key(sliced, ["part", "_slice", *keys], order).select(*ordered)
        # Dynamic overwrite replaces parts only after all rows have been read and written.
        (
            current.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part")
            .parquet(f"{base}/current")
        )


def read_current(
    spark: SparkSession, table_dir: str, keys: Sequence[str] = SELLOUT_KEY, schema: str = SELLOUT_SCHEMA
) -> DataFrame:
    """The current table: one row per key, key columns first.  Before the first row it is empty, with ``schema``."""
    rows = read_written(spark, f"{table_dir.rstrip('/')}/current", schema).drop("part")
    for key in keys:
        rows = rows.where(F.col(key).isNotNull())
    return rows


def merge_batches(batches: Sequence[DataFrame], table_dir: str, load_name: str, **options) -> None:
    """Merge several batches in order as loads ``<load_name>-0``, ``<load_name>-1``, ..."""
    for i, batch in enumerate(batches):
        merge_batch(batch, f"{load_name}-{i}", table_dir, **options)
