"""Size checks that decide whether a table may be broadcast to every task, and how many tasks rows need."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Tables up to this many bytes in memory are broadcast.
BROADCAST_BYTES = 128 * 1024 * 1024

# Per-row and per-field overhead of Spark's row format, in bytes.
_ROW_OVERHEAD = 16
_FIELD_OVERHEAD = 8

# Upper bound of a fixed-width value (numbers, dates, timestamps, decimals).
_FIXED_BYTES = 16


@dataclass(frozen=True)
class Footprint:
    """Row count and an upper estimate of the in-memory bytes of one copy of a table."""

    rows: int
    bytes: int

    @property
    def broadcastable(self) -> bool:
        return self.bytes <= BROADCAST_BYTES


def _field_bytes(name: str, data_type) -> Column:
    col = F.col(f"`{name}`")
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0)) + F.lit(_FIELD_OVERHEAD)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        # Nested values are measured by their JSON text, a generous estimate.
        return F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0)) + F.lit(_FIELD_OVERHEAD)
    return F.lit(_FIXED_BYTES)


def _row_bytes(df: DataFrame) -> Column:
    per_row = F.lit(_ROW_OVERHEAD)
    for field in df.schema.fields:
        per_row = per_row + _field_bytes(field.name, field.dataType)
    return per_row


def footprint(df: DataFrame) -> Footprint:
    """Row count and an upper estimate of one in-memory copy of ``df``, in one aggregate.

    Text is measured by its actual UTF-8 length, so a table of a few rows
    with very long values is caught as well as a table of many rows.
    """
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes")).first()
    return Footprint(int(row["rows"]), int(row["bytes"] or 0))


def footprints(*dfs: DataFrame) -> list[Footprint]:
    """:func:`footprint` of several tables, measured together in one Spark job."""
    parts = [df.select(F.lit(i).alias("t"), _row_bytes(df).alias("b")) for i, df in enumerate(dfs)]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    found = {
        r["t"]: Footprint(int(r["rows"]), int(r["bytes"] or 0))
        for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("rows"), F.sum("b").alias("bytes")).collect()
    }
    return [found.get(i, Footprint(0, 0)) for i in range(len(dfs))]


# Rows that a task sorts or groups at a time.
TASK_ROWS = 1_000_000
# Bytes of stored files that a task reads where it sorts them; Parquet rows take many times as much in memory.
TASK_READ_BYTES = 16 << 20


@contextmanager
def enough_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """While it lasts, jobs of the session use as many tasks as ``rows`` rows need, so that none grows with the table.

    Plan and run the jobs inside.  The session's own settings hold for few rows and are put back afterwards; adaptive
    execution joins tasks that turn out small.
    """
    shuffles, reads = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"
    before = {name: spark.conf.get(name) for name in (shuffles, reads)}
    if rows > TASK_ROWS:
        spark.conf.set(shuffles, max(int(before[shuffles]), -(-rows // TASK_ROWS)))
        spark.conf.set(reads, TASK_READ_BYTES)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
