"""Session settings suited to these jobs at scale.

``tune_session`` fills in settings the cluster configuration leaves unset and
never overrides one that is set (for example by ``spark-submit --conf``):

* adaptive execution, so shuffle partitions coalesce to a target size and
  skewed join partitions are split at run time;
* a target of 256 MB per shuffle partition, and a high initial partition count
  for adaptive execution to coalesce from;
* UTC session time, so period and load-time handling never depends on the
  machine.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


# Target size of one shuffle partition; adaptive execution coalesces toward it.
PARTITION_BYTES = 256 * 1024 * 1024


def partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES, minimum: int = 200) -> int:
    """Initial shuffle partitions for an input of ``input_bytes``: one per target size.

    Start high and let adaptive execution coalesce: 100 TB at 256 MB gives
    about 400,000 partitions, each small enough to sort and window in memory
    without spilling.
    """
    return max(minimum, math.ceil(input_bytes / partition_bytes))


def _explicitly_set(spark: SparkSession, key: str) -> bool:
    """Whether ``key`` was set by the application or cluster rather than defaulted."""
    try:
        return spark.sparkContext.getConf().contains(key)
    except Exception:
        # A remote session exposes no SparkContext; treat set values as explicit.
        return spark.conf.get(key, None) is not None


def tune_session(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Apply :data:`DEFAULTS` (and ``shuffle_partitions``, if given) where unset; return the session."""
    settings = dict(DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in settings.items():
        if spark.conf.get(key, None) is None or not _explicitly_set(spark, key):
            spark.conf.set(key, value)
    return spark


def get_session(app_name: str = "seasonwise", shuffle_partitions: int | None = None) -> SparkSession:
    """The active or a new session, tuned with :func:`tune_session`."""
    return tune_session(SparkSession.builder.appName(app_name).getOrCreate(), shuffle_partitions)
