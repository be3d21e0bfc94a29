"""Structured Streaming jobs over weekly sell-out loads landing as files.

Each job reads a folder of Parquet load files as a stream and handles every
micro-batch in ``foreachBatch``.  The stream's checkpoint records which files
each batch id covers, and every batch writes only partitions named by its
batch id (dynamic partition overwrite), so a batch replayed after a stop
rewrites the same files: results are exactly once across restarts.  Late rows
are never dropped, since no watermark discards them; each job's state is a
table, not in-memory stream state, so it survives lost executors.
"""

from __future__ import annotations

import time
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seasonwise.operators import quality, seasonality
from seasonwise.operators.series import DEFAULT_KEYS
from seasonwise.operators.sizing import enough_tasks, footprint
from seasonwise.sources.storage import read_written, work_dir
from seasonwise.streaming import keyed_table

# Bucket partitions of the landed series rows.
INDEX_BUCKETS = 64


def _load_stream(spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def batch_tag(query_id: str, epoch: int) -> str:
    """The id a micro-batch writes under: the query's id and the epoch.

    Spark keeps the query's id in the checkpoint.  A restart from it replays an
    epoch into the same partitions (exactly once), however the folder's name is
    spelled; a stream started with a new checkpoint restarts epochs at 0 but can
    never overwrite the batches of an earlier one.
    """
    return f"{query_id}-{epoch:012d}"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    def tagged(df: DataFrame, epoch: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(df, batch_tag(query_id, epoch))

    writer = stream.writeStream.foreachBatch(tagged).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------
# Ingest: validate each row, land valid rows and quarantine the rest.
# ---------------------------------------------------------------------------


def ingest_batch(batch: DataFrame, batch_id: int | str, landing_dir: str) -> None:
    """Validate one batch and write it once under its batch id, split by status.

    Clean rows land in ``status=clean``, rejected rows with their reason in
    ``status=quarantine``; replaying the batch id rewrites the same partitions.
    Each is written straight to its own folder, so no task sorts its rows.
    """
    validated = quality.validate_rows(batch)
    clean = F.col("reason").isNull()
    for status, rows in ((quality.QUARANTINE, validated.where(~clean)), (quality.CLEAN, validated.where(clean))):
        folder = f"{landing_dir.rstrip('/')}/status={status}/batch_id={quote(str(batch_id), safe='')}"
        rows.write.mode("overwrite").parquet(folder)


def ingest_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    landing_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing the load files in ``source_dir`` into clean and quarantine partitions."""
    stream = _load_stream(spark, source_dir, schema, max_files_per_trigger)
    return _start(stream, lambda df, i: ingest_batch(df, i, landing_dir), checkpoint, available_now)


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed row with its reason (null for clean rows)."""
    clean = quality.read_validated(spark, landing_dir, quality.CLEAN).drop("batch_id")
    clean = clean.withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(quality.read_validated(spark, landing_dir, quality.QUARANTINE).drop("batch_id"))


# ---------------------------------------------------------------------------
# Upsert: keep one current row per store, product and week.
# ---------------------------------------------------------------------------


def upsert_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging the load files in ``source_dir`` into the keyed table at ``table_dir``."""
    stream = _load_stream(spark, source_dir, schema, max_files_per_trigger)
    return _start(stream, lambda df, i: keyed_table.merge_batch(df, i, table_dir), checkpoint, available_now)


# ---------------------------------------------------------------------------
# Seasonality refresh: keep the stored index equal to the batch index.
# ---------------------------------------------------------------------------


INDEX_SCHEMA = "regionid string, product string, week string, avg_volume double, avg_ma double, avg_ratio double, version long"


def _series_bucket(buckets: int):
    return F.pmod(F.xxhash64(*DEFAULT_KEYS), F.lit(buckets)).cast("int")


def refresh_batch(
    batch: DataFrame,
    batch_id: int | str,
    landing_dir: str,
    index_dir: str,
    buckets: int = INDEX_BUCKETS,
    strict: bool = False,
) -> None:
    """Land one batch and recompute the index of the series it has rows for.

    Landed rows lie in buckets of whole series, so only the touched buckets are
    read and only the touched series are smoothed.  Their new index is written
    under the batch's id, each series with a mark; readers take a series from
    where it was computed last.  The same id again replaces the batch, and the
    series it had before are recomputed too.  With ``strict``, a batch with a malformed week fails
    before any of it lands.
    """
    spark = batch.sparkSession
    if strict:
        quality.require_periods(batch)
    folder = f"batch_id={quote(str(batch_id), safe='')}"
    landed = batch.select("regionid", "product", "yearweek", "qty").withColumn("bucket", _series_bucket(buckets))
    keys = [F.col(k).isNotNull() for k in DEFAULT_KEYS]
    before = read_written(spark, f"{index_dir}/{folder}", INDEX_SCHEMA).select(*DEFAULT_KEYS)
    touched_path = work_dir(spark, "touched-series")
    touched = before.union(batch.select(*DEFAULT_KEYS)).where(keys[0] & keys[1]).distinct()
    touched.withColumn("bucket", _series_bucket(buckets)).write.parquet(touched_path)
    touched = spark.read.parquet(touched_path)
    landed.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{landing_dir}/{folder}")
    # At most `buckets` small values come back to the Spark driver.
    numbers = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
    if not numbers:
        return
    touched = touched.drop("bucket")
    side = F.broadcast(touched) if footprint(touched).broadcastable else touched
    landed = spark.read.parquet(landing_dir).where(F.col("bucket").isin(numbers))
    with enough_tasks(spark, landed.count()):
        rows = landed.join(side, list(DEFAULT_KEYS), "left_semi")
        index = seasonality.seasonality_index(rows).unionByName(touched, allowMissingColumns=True)
        index.withColumn("version", F.lit(time.time_ns())).write.mode("overwrite").parquet(f"{index_dir}/{folder}")


def seasonality_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    landing_dir: str,
    index_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = INDEX_BUCKETS,
    strict: bool = False,
) -> StreamingQuery:
    """Start keeping the seasonality index at ``index_dir`` current with the load files.

    ``buckets`` sets how finely landed rows are parted; it must stay the same for a landing folder.
    ``strict`` stops the stream at a malformed week.
    """
    stream = _load_stream(spark, source_dir, schema, max_files_per_trigger)
    return _start(
        stream, lambda df, i: refresh_batch(df, i, landing_dir, index_dir, buckets, strict), checkpoint, available_now
    )


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """The stored seasonality index; empty while no series is long enough."""
    rows = read_written(spark, index_dir, INDEX_SCHEMA).drop("batch_id")
    last = rows.groupBy(*DEFAULT_KEYS).agg(F.max("version").alias("version"))
    return rows.where(F.col("week").isNotNull()).join(last, [*DEFAULT_KEYS, "version"]).drop("version")
