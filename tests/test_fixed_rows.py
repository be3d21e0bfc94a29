"""Sales queries on small tables, against rows worked out by hand."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from seasonwise.plans import cleaning, enrichment, pricing, seasonality
from seasonwise.sources.tables import table_path

SALES = [
    ("A01", "G1", "PRODUCT1", "201601", 10),
    ("A01", "G1", "PRODUCT1", "201601", 10),
    ("A01", "G1", "PRODUCT1", "201701", None),
    ("A01", None, "PRODUCT2", "201653", 800000),
    ("A01", "G2", "PRODUCT2", "201602", 750000),
    ("A01", "G1", None, "201602", 1),
    ("A60", "G1", "PRODUCT4", "201402", -2),
    ("A60", "G1", "PRODUCT4", "201402 ", 5),
]

# Product and store names made up for the tests.
PRODUCTS = [("PRODUCT1", "Kettle", "G1"), ("PRODUCT4", "Lamp", "G1"), ("PRODUCT4", "Lamp, new", "G1")]
REGIONS = [("A01", "North")]
PRICES = [
    ("PRODUCT1", "201601", 10.0, 0.25),
    ("PRODUCT2", "201601", 1.25, 0.1),
    ("PRODUCT3", "201601", None, 0.1),
]


def write_tables(spark, folder: str, sales: list[tuple]) -> str:
    rows = spark.createDataFrame(sales, "regionid string, productgroup string, product string, yearweek string, qty long")
    rows = rows.withColumns(
        {"qty": F.col("qty").cast("decimal(38,10)"), "loaded_at": F.lit("2017-02-01 00:00:00").cast("timestamp_ntz")}
    )
    tables = {
        "sellout_weekly": rows,
        "product_mst": spark.createDataFrame(PRODUCTS, "productid string, productname string, productgroup string"),
        "region_mst": spark.createDataFrame(REGIONS, "regionid string, regionname string"),
        "price_list": spark.createDataFrame(PRICES, "productid string, yearweek string, price double, discount_rate double"),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(folder, name))
    return folder


EXPECTED = {
    cleaning.project_columns: [
        ("A01_PRODUCT1", "A01", "PRODUCT1", "201601", 10.0, "test"),
        ("A01_PRODUCT1", "A01", "PRODUCT1", "201601", 10.0, "test"),
        ("A01_PRODUCT1", "A01", "PRODUCT1", "201701", None, "test"),
        ("A01_PRODUCT2", "A01", "PRODUCT2", "201653", 800000.0, "test"),
        ("A01_PRODUCT2", "A01", "PRODUCT2", "201602", 750000.0, "test"),
        (None, "A01", None, "201602", 1.0, "test"),
        ("A60_PRODUCT4", "A60", "PRODUCT4", "201402", -2.0, "test"),
        ("A60_PRODUCT4", "A60", "PRODUCT4", "201402 ", 5.0, "test"),
    ],
    cleaning.cap_quantity_audit: [
        ("A01_PRODUCT1", "201601", 10.0, 10.0),
        ("A01_PRODUCT1", "201601", 10.0, 10.0),
        ("A01_PRODUCT1", "201701", None, None),
        ("A01_PRODUCT2", "201653", 800000.0, 700000.0),
        ("A01_PRODUCT2", "201602", 750000.0, 700000.0),
        (None, "201602", 1.0, 1.0),
        ("A60_PRODUCT4", "201402", -2.0, -2.0),
        ("A60_PRODUCT4", "201402 ", 5.0, 5.0),
    ],
    cleaning.prepare_series: [
        ("A01_PRODUCT1", "A01", "PRODUCT1", "201601", 10.0, "test"),
        ("A01_PRODUCT1", "A01", "PRODUCT1", "201601", 10.0, "test"),
        ("A01_PRODUCT1", "A01", "PRODUCT1", "201701", None, "test"),
        ("A01_PRODUCT2", "A01", "PRODUCT2", "201602", 700000.0, "test"),
    ],
    enrichment.keyed_sales_named: [
        ("A01_PRODUCT1", "A01", "PRODUCT1", "201601", 10.0, "Kettle"),
        ("A01_PRODUCT1", "A01", "PRODUCT1", "201601", 10.0, "Kettle"),
        ("A01_PRODUCT1", "A01", "PRODUCT1", "201701", None, "Kettle"),
        ("A01_PRODUCT2", "A01", "PRODUCT2", "201653", 800000.0, None),
        ("A01_PRODUCT2", "A01", "PRODUCT2", "201602", 750000.0, None),
        (None, "A01", None, "201602", 1.0, None),
        ("A60_PRODUCT4", "A60", "PRODUCT4", "201402", -2.0, "Lamp"),
        ("A60_PRODUCT4", "A60", "PRODUCT4", "201402", -2.0, "Lamp, new"),
        ("A60_PRODUCT4", "A60", "PRODUCT4", "201402 ", 5.0, "Lamp"),
        ("A60_PRODUCT4", "A60", "PRODUCT4", "201402 ", 5.0, "Lamp, new"),
    ],
    enrichment.refine_sales: [
        ("A01_PRODUCT1", "A01", "PRODUCT1", "201601", 12.0, "Kettle"),
        ("A01_PRODUCT1", "A01", "PRODUCT1", "201601", 12.0, "Kettle"),
        ("A01_PRODUCT1", "A01", "PRODUCT1", "201701", None, "Kettle"),
        ("A01_PRODUCT2", "A01", "PRODUCT2", "201602", 900000.0, None),
    ],
    pricing.scale_quantity: [
        ("A01", "PRODUCT1", "201601", 12.0),
        ("A01", "PRODUCT1", "201601", 12.0),
        ("A01", "PRODUCT1", "201701", None),
        ("A01", "PRODUCT2", "201653", 960000.0),
        ("A01", "PRODUCT2", "201602", 900000.0),
        ("A01", None, "201602", 1.2),
        ("A60", "PRODUCT4", "201402", -2.4),
        ("A60", "PRODUCT4", "201402 ", 6.0),
    ],
    pricing.discounted_price_list: [
        ("PRODUCT1", "201601", 10.0, 0.25, 7.5),
        ("PRODUCT2", "201601", 1.25, 0.1, 1.13),
        ("PRODUCT3", "201601", None, 0.1, None),
    ],
    seasonality.weekly_profile: [
        ("A01", "PRODUCT1", "01", 10.0, 3),
        ("A01", "PRODUCT2", "02", 750000.0, 1),
        ("A01", "PRODUCT2", "53", 800000.0, 1),
        ("A60", "PRODUCT4", "02", -2.0, 1),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), SALES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_rows(spark, folder, query):
    assert Counter(map(tuple, query(spark, folder).collect())) == Counter(EXPECTED[query])


def test_filters_return_sales_rows_unchanged(spark, folder):
    def found(query):
        return Counter((*r[:4], None if r["qty"] is None else int(r["qty"])) for r in query(spark, folder).collect())

    assert found(cleaning.filter_scope) == Counter(SALES[:5])
    assert found(cleaning.lookup_point) == Counter([SALES[6]])


# One sale of 17 in the ninth of 17 weeks lies in every window; windows grow from 9 rows at the ends to 17.
PEAK = [(f"{w:02d}", 17.0 if w == 9 else 0.0, 17 / (8 + min(w, 18 - w)), 17.0 if w == 9 else 0.0) for w in range(1, 18)]


def test_index_with_names(spark, tmp_dir):
    sales = [("A01", "G1", "PRODUCT1", f"2016{w:02d}", 17 if w == 9 else 0) for w in range(1, 18)]
    got = seasonality.seasonality_named(spark, write_tables(spark, tmp_dir, sales)).orderBy("week").collect()
    assert [tuple(r[:5]) for r in got] == [("A01", "PRODUCT1", week, "Kettle", "North") for week, *_ in PEAK]
    for row, (_, *measures) in zip(got, PEAK):
        assert tuple(row[5:]) == pytest.approx(measures)


def test_index_of_group_totals(spark, tmp_dir):
    sales = [("A01", "G1", "PRODUCT1", f"2016{w:02d}", 7 if w == 9 else 0) for w in range(1, 18)]
    sales += [("A01", "G1", None, "201609", 10), ("A01", None, "PRODUCT1", "201609", 99)]
    got = seasonality.seasonality_by_group(spark, write_tables(spark, tmp_dir, sales)).orderBy("week").collect()
    assert [tuple(r[:3]) for r in got] == [("A01", "G1", week) for week, *_ in PEAK]
    for row, (_, *measures) in zip(got, PEAK):
        assert tuple(row[3:]) == pytest.approx(measures)
