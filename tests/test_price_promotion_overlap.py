"""Overlapping prices and promotions on rows worked out by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from seasonwise.functions.iso_weeks import iso_week_number, iso_week_text
from seasonwise.operators import overlap


def test_week_numbers_follow_the_calendar(spark):
    mondays = [date(1999, 12, 27) + timedelta(weeks=i) for i in range(1200)]
    texts = ["{:04d}{:02d}".format(*m.isocalendar()[:2]) for m in mondays]
    wrong = ["201453", "201400", "201454", "2014", "201 01", "000001", None]
    weeks = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *wrong])], "i int, week string")
    found = weeks.select("i", iso_week_number("week").alias("n")).select("i", "n", iso_week_text(F.col("n")).alias("t")).orderBy("i").collect()
    first = found[0]["n"]
    assert [(r["n"], r["t"]) for r in found[:1200]] == [(first + i, t) for i, t in enumerate(texts)]
    assert all(r["n"] is None for r in found[1200:])


@pytest.mark.parametrize("bucket", [2, 52])
def test_periods_meet_once(spark, monkeypatch, bucket):
    monkeypatch.setattr(overlap, "BUCKET_WEEKS", bucket)
    prices = spark.createDataFrame(
        [("P1", "201550", 9.0, 0.1), ("P1", "201550", 9.0, 0.1), ("P1", "201603", None, None), ("P1", "201453", 1.0, 0.0), ("P2", "201701", 5.0, 0.0)],
        "productid string, yearweek string, price double, discount_rate double",
    )
    promoted = ["201548", "201551", "201552", "201553", "201601", "201602", "201603", "201604", "201604", "201606"]
    rows = [("G", w, 0.2) for w in promoted] + [("G", "201605", 0.0), ("G", "201607", None), ("H", "201601", 0.3)]
    promotions = spark.createDataFrame(rows, "productgroup string, yearweek string, promotion_ratio double")
    products = spark.createDataFrame([("P1", "G"), ("P1", "G"), ("P1", "H"), ("P1", None), ("P2", "G")], "productid string, productgroup string")
    found = overlap.price_promotion_overlap(prices, promotions, products).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("P1", "G", "201551", "201602", 9.0, 0.1),
        ("P1", "G", "201603", "201604", None, None),
        ("P1", "G", "201606", "201606", None, None),
        ("P1", "H", "201601", "201601", 9.0, 0.1),
    ]
    assert overlap.price_promotion_overlap(prices, promotions.limit(0), products).count() == 0
