"""Where jobs keep the files they write for themselves.

Jobs that materialise intermediate tables (lineage cuts, merge logs, stream
state) write below the session's checkpoint folder, which on a cluster is a
shared file system every executor can reach.  The folder comes from the
session: ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
setting.  In local mode, where all tasks share one machine, the library sets one
itself below the session's warehouse folder if neither is set.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _spark_context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one below the warehouse if none is configured.

    A remote session has no SparkContext to set; there the configured
    ``spark.checkpoint.dir`` is used as it is.
    """
    sc = _spark_context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc is None:
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this session")
        return configured
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for ``name`` below the checkpoint folder.

    The folder is not created; the first write creates it.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/seasonwise/{name}-{uuid.uuid4().hex}"


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows written to ``path``; an empty table of ``schema`` if none have been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def keep_result(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the checkpoint folder and read from there.

    Like a checkpoint it cuts the lineage at a durable copy.  Unlike one it has its true size, so steps that
    build on each other still choose their joins well.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
