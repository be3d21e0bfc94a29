"""Column functions, filters, pricing and rounding on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from seasonwise.functions import cap_at, compose_key, lenient_double, round_half_up, split_key_part
from seasonwise.operators import cleaning, columns, pricing
from seasonwise.plans.cleaning import SELLOUT_SCHEMA


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def values(df, column="y"):
    return [r[column] for r in df.collect()]


def sales(spark, weeks):
    rows = [("A01", "G1", "PRODUCT1", w, 1) for w in weeks]
    return spark.createDataFrame(rows, "regionid string, productgroup string, product string, yearweek string, qty int")


def test_valid_weeks_keeps_week_00_and_drops_53_and_bad_text(spark):
    df = sales(spark, ["201600", "201652", "201653", "201654", None, "2016", "2016ab", " 201601", "201601 "])
    assert sorted(values(cleaning.filter_valid_weeks(df), "yearweek")) == ["201600", "201652"]


def test_since_year_keeps_week_54_but_not_53(spark):
    df = sales(spark, ["201552", "201601", "201653", "201654", "2016x1"])
    assert sorted(values(cleaning.filter_since_year(df, 2016), "yearweek")) == ["201601", "201654"]


def test_product_filter_is_exact_and_ignores_list_order(spark):
    rows = [("A01", p) for p in ["PRODUCT1", "product1", "PRODUCT3 ", "PRODUCT2", None, "PRODUCT1"]]
    df = spark.createDataFrame(rows, "regionid string, product string")
    a = values(cleaning.filter_products(df, ["PRODUCT2", "PRODUCT1", "PRODUCT1"]), "product")
    assert sorted(a) == ["PRODUCT1", "PRODUCT1", "PRODUCT2"]


def test_cap_leaves_negatives_nan_and_null(spark):
    df = one_column(spark, [-5.0, 700000.0, 700001.0, float("nan"), None], "double")
    got = values(df.select(cap_at("x", 700000).alias("y")))
    assert got[:3] == [-5.0, 700000.0, 700000.0]
    assert math.isnan(got[3]) and got[4] is None


def test_cap_is_idempotent(spark):
    df = one_column(spark, [1.0, 9e9, -3.0], "double")
    once = df.select(cap_at("x", 10).alias("x"))
    assert values(once, "x") == values(once.select(cap_at("x", 10).alias("x")), "x")


def test_compose_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("A01", "PRODUCT1"), ("A01", None)], "a string, b string")
    assert values(df.select(compose_key("a", "b").alias("y"))) == ["A01_PRODUCT1", None]


def test_split_key_parts(spark):
    df = one_column(spark, ["A01_PRODUCT1", "A01_P_X", "NOSEP", None])
    got = df.select(split_key_part("x", 1).alias("a"), split_key_part("x", 2).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [("A01", "PRODUCT1"), ("A01", "P"), ("NOSEP", ""), (None, None)]


def test_split_yearweek(spark):
    df = sales(spark, ["201407", "2014", None, "20140a"])
    got = columns.split_yearweek(df).collect()
    parts = [(r["year"], r["week_no"], r["week"]) for r in got]
    assert parts == [(2014, 7, "07")] + [(None, None, None)] * 3


def test_lenient_double(spark):
    texts = ["12", " 8.5 ", "-3", "1e3", "NaN", "nan", "Infinity", "-INFINITY", "", "N/A", "1,012", None, "1d", "0x10", ".5", "5.", "-.5e1"]
    got = values(one_column(spark, texts).select(lenient_double("x").alias("y")))
    assert got[:4] == [12.0, 8.5, -3.0, 1000.0]
    assert math.isnan(got[4]) and math.isnan(got[5])
    assert got[6:8] == [float("inf"), float("-inf")]
    assert got[8:] == [None] * 9


def test_round_half_up(spark):
    df = one_column(spark, [0.125, -0.125, 1.005, None, float("nan"), float("inf"), 2.0**60], "double")
    got = values(df.select(round_half_up("x", 2).alias("y")))
    assert got[:4] == [0.13, -0.12, 1.0, None]
    assert math.isnan(got[4]) and got[5] == float("inf") and got[6] == 2.0**60


def test_discount_form(spark):
    df = one_column(spark, [1000.0, 1200.0, 1300.0, 1500.0, 10000.0, None], "double").withColumnRenamed("x", "price")
    assert values(pricing.discount_prices(df, 0.2), "discounted_price") == [800.0, 960.0, 1040.0, 1200.0, 8000.0, None]


def test_prefix_keeps_text_exactly(spark):
    # Product names made up for the test.
    df = spark.createDataFrame([("P1", "유리컵"), ("P2", " Tail "), ("P3", None)], "productid string, productname string")
    assert values(pricing.prefix_labels(df), "label") == ["SKU_유리컵", "SKU_ Tail ", None]


def test_reconcile_gives_leftover_to_first_item(spark):
    df = spark.createDataFrame(
        [("S", "a", 20.114), ("S", "b", 30.124), ("S", "c", 49.762)],
        "regionid string, product string, qty double",
    )
    got = {r["product"]: r["share_2dp"] for r in pricing.reconcile_shares(df).collect()}
    assert got == {"a": 20.12, "b": 30.12, "c": 49.76}


def test_reconcile_keeps_items_without_quantities(spark):
    rows = [("S", "a", None), ("S", "b", 1.0), ("S", "b", None), ("S", "c", 2.0), ("T", "a", None), ("U", "a", 0.0)]
    out = pricing.reconcile_shares(spark.createDataFrame(rows, "regionid string, product string, qty double"))
    got = {(r["regionid"], r["product"]): r["share_2dp"] for r in out.collect()}
    assert got == {("S", "a"): None, ("S", "b"): 33.33, ("S", "c"): 66.67, ("T", "a"): None, ("U", "a"): None}
    # The leftover unit goes to the first product that has a share.
    thirds = [("S", "a", None), ("S", "b", 1.0), ("S", "c", 1.0), ("S", "d", 1.0)]
    out = pricing.reconcile_shares(spark.createDataFrame(thirds, "regionid string, product string, qty double"))
    assert {r["product"]: r["share_2dp"] for r in out.collect()} == {"a": None, "b": 33.34, "c": 33.33, "d": 33.33}


def test_reconcile_units_sum_exactly(spark):
    rows = [("S1", f"p{i}", float(i % 5 + 1) / 3) for i in range(13)] + [("S2", "x", 0.0), ("S2", "y", 0.0)]
    df = spark.createDataFrame(rows, "regionid string, product string, qty double")
    out = pricing.reconcile_shares(df)
    units = out.groupBy("regionid").agg(F.sum(F.round(F.col("share_2dp") * 100)).alias("u")).collect()
    assert {r["regionid"]: r["u"] for r in units} == {"S1": 10000.0, "S2": None}


def test_conform_schema_by_position(spark):
    df = spark.createDataFrame(
        [("A01", "G", "P", "201401", "12.5", None), ("A02", None, None, "x", "bad", None)],
        "a string, b string, c string, d string, e string, f timestamp_ntz",
    )
    out = columns.conform_schema(df, SELLOUT_SCHEMA)
    assert out.columns == ["regionid", "productgroup", "product", "yearweek", "volume", "loaded_at"]
    assert all(f.nullable for f in out.schema.fields)
    assert values(out, "volume") == [12.5, None]
    with pytest.raises(ValueError):
        columns.conform_schema(df.drop("f"), SELLOUT_SCHEMA)


def test_preview_is_repeatable(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("a"), F.col("id").alias("b"))
    first = [tuple(r) for r in columns.preview_rows(df.repartition(4), 5, ["a", "b"]).collect()]
    assert first == [(0, 0), (0, 7), (0, 14), (0, 21), (0, 28)]


def test_malformed_periods_can_fail_the_job(spark):
    df = sales(spark, ["201601", "2016ab"])
    assert cleaning.filter_valid_weeks(df).count() == 1
    with pytest.raises(Exception, match="malformed period: 2016ab"):
        cleaning.filter_valid_weeks(df, on_invalid="error").collect()


def test_reconcile_with_caller_order(spark):
    df = spark.createDataFrame(
        [("S", "a", 20.114, 3), ("S", "b", 30.124, 1), ("S", "c", 49.762, 2)],
        "regionid string, product string, qty double, rank int",
    )
    got = {r["product"]: r["share_2dp"] for r in pricing.reconcile_shares(df, order=["rank"]).collect()}
    assert got == {"a": 20.11, "b": 30.13, "c": 49.76}
