"""Approximate reports stay within their error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from seasonwise.operators import sketches


def test_distinct_estimate_close_to_exact(spark):
    df = spark.range(200_000).select(
        (F.col("id") % 7).cast("string").alias("regionid"),
        F.when(F.col("id") % 13 == 0, None).otherwise((F.col("id") % (F.col("id") % 7 * 900 + 3)).cast("string")).alias("product"),
    )
    df = df.unionByName(spark.createDataFrame([("empty", None)], "regionid string, product string"))
    est = {r["regionid"]: r["approx_products"] for r in sketches.approx_distinct(df).collect()}
    exact = {r["regionid"]: r["n"] for r in df.groupBy("regionid").agg(F.countDistinct("product").alias("n")).collect()}
    assert est["empty"] == 0.0
    for store, n in exact.items():
        assert abs(est[store] - n) <= 0.05 * max(n, 1)


def test_quantiles_rank_within_one_percent(spark):
    df = spark.range(50_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("p"), (F.col("id") % 5).cast("string"))).alias("product"),
        F.when(F.col("id") % 101 == 0, None).otherwise(((F.col("id") * 7919) % 10007).cast("decimal(38,10)")).alias("qty"),
    )
    single = spark.createDataFrame([("single", 4.5)], "product string, qty double")
    df = df.unionByName(single.withColumn("qty", F.col("qty").cast("decimal(38,10)")))
    out = {r["product"]: r for r in sketches.approx_quantiles(df).collect()}
    assert (out["single"]["p50"], out["single"]["p90"], out["single"]["p99"]) == (4.5, 4.5, 4.5)
    values = {}
    for r in df.where("qty is not null").collect():
        values.setdefault(r["product"], []).append(float(r["qty"]))
    for product, vals in values.items():
        vals.sort()
        n = len(vals)
        assert out[product]["n_rows"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            got = out[product][name]
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n or math.isclose(lo, target, abs_tol=0.01 * n + 1)
