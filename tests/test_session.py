"""Session tuning fills unset settings only."""

from __future__ import annotations

from seasonwise.session import DEFAULTS, tune_session


def test_tune_session_keeps_explicit_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    tune_session(spark)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == DEFAULTS["spark.sql.adaptive.skewJoin.enabled"]


def test_partitions_for_scales_with_input():
    from seasonwise.session import partitions_for

    assert partitions_for(0) == 200
    assert partitions_for(100 * 1024**4) == 409_600
