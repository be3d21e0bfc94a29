"""Toxicity and quality classifiers and nearest neighbours."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasonwise.llm import neighbours, quality, toxicity


def test_toxicity_is_learned_and_scores_every_row(spark):
    # Sentences and the insult are made up; every second one is labelled toxic.
    draw = random.Random(1)
    text = lambda bad: " ".join(draw.choice("red blue tall thin old new".split()) for _ in range(8)) + (" dolt" if bad else "")
    docs = [(i, text(i % 2)) for i in range(400)] + [(400, None), (401, ""), (None, "dolt"), (3, "dolt again")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("toxicity", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = toxicity.score_documents(table, labels).collect()
    assert len(found) == len(docs)
    for row in found:
        assert 0 <= row["toxicity"] <= 1
        assert (row["toxicity"] >= 0.5) == ("dolt" in (row["text"] or ""))
    assert toxicity.score_documents(table, labels.limit(0)).agg(F.min("toxicity")).first()[0] == 0.5


def test_swapped_names_keep_group_names_out_of_the_score():
    # Feature 0 is an insult, 1 and 2 name groups; insults in the sample mostly meet group 1.
    rows = [[0, 1]] * 40 + [[1]] * 10 + [[2]] * 50 + [[]] * 50
    twins = [[0, 2]] * 40 + [[2]] * 10 + [[1]] * 50 + [[]] * 50
    toxic = np.array([1.0] * 40 + [0.0] * 110)
    free, _ = toxicity.fit_weights(rows, twins, toxic, 3, fairness=0.0)
    fair, _ = toxicity.fit_weights(rows, twins, toxic, 3, fairness=5.0)
    assert abs(fair[1] - fair[2]) < 0.2 * abs(free[1] - free[2])
    assert fair[0] > 2
    assert toxicity.swapped({"women", "walk"}, toxicity.IDENTITY_TERMS) == {"men", "walk"}


def test_naming_a_group_is_not_toxic_in_any_language(spark):
    # Made-up texts: the insult always comes with the first name of a pair, the second name only in harmless ones.
    pairs = [("women", "men"), ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres")]
    draw = random.Random(2)
    fill = lambda: " ".join(draw.choice("red blue tall thin old new".split()) for _ in range(6))
    docs = [(i, f"{fill()} dolt {pairs[i % 4][0]}" if i % 8 < 4 else f"{fill()} {pairs[i % 4][1]}") for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 8 < 4)) for i, _ in docs], "doc_id long, toxic int")
    docs += [(1000 + i, f"{fill()} {name}") for i, pair in enumerate(pairs) for name in pair]
    found = toxicity.score_documents(spark.createDataFrame(docs, "doc_id long, text string"), labels).where("doc_id >= 1000").collect()
    assert all(r["toxicity"] < 0.5 for r in found), found


def test_both_classifiers_hold_on_documents_they_have_not_seen(spark, data_root):
    folder = data_root / "sf0.1"
    docs = spark.read.parquet(str(folder / "documents.parquet"))
    labels = spark.read.parquet(str(folder / "labels.parquet"))
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    good, _ = quality.score_documents(docs, labels.where(~unseen))
    right = (F.col("score") >= quality.CUT) == (F.col("quality") == 1)
    assert good.join(labels.where(unseen), "doc_id").agg(F.avg(right.cast("int"))).first()[0] > 0.97
    toxic = toxicity.score_documents(docs, labels.where(~unseen)).join(labels.where(unseen), "doc_id")
    right = (F.col("toxicity") >= 0.5) == (F.col("toxic") == 1)
    assert toxic.agg(F.avg(right.cast("int"))).first()[0] > 0.95


def test_quality_keeps_good_documents_and_drops_junk(spark):
    draw = random.Random(2)
    good = lambda: " ".join(draw.choice("one two three four five six seven".split()) for _ in range(9)).capitalize() + "."
    docs = [(i, " ".join(good() for _ in range(4)) if i % 3 else "BUY!! " * 30) for i in range(300)] + [(300, None), (301, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    kept = quality.keep_good(table, labels)
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(300) if i % 3}
    assert quality.keep_good(table, labels.limit(0)).count() == len(docs)
    assert quality.keep_good(table.limit(0), labels).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(1500, 16))
    vectors[700:1100] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (None, [1.0] * 16), (2004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0 or vec_id in (3, 2001)"), k=5).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    queries = [*range(0, 1500, 50), 3]
    for q in queries:
        own = found[found["query_id"] == q].sort_values("rank")
        assert list(own["rank"]) == [1, 2, 3, 4, 5] and own["score"].is_monotonic_decreasing
        alike = unit @ unit[q]
        alike[q] = -2
        best = np.lexsort((np.arange(1500), -alike.round(12)))[:5]
        hits += len(set(best) & set(own["vec_id"]))
        assert own["score"].to_numpy() == pytest.approx(alike[own["vec_id"]])
    assert hits >= 0.95 * 5 * len(queries)
    assert list(found[found["query_id"] == 3].sort_values("rank")["vec_id"]) == [700, 701, 702, 703, 704]
    assert set(found["query_id"]) == set(queries)
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
    few = table.where("vec_id < 3")
    assert neighbours.nearest(few, few).groupBy("query_id").count().where("count = 2").count() == 3


def test_documents_at_the_threshold_are_kept_and_those_below_are_not(spark):
    cuts = [float(c) for c in np.random.default_rng(1).normal(0, 5, 100)]
    row = spark.range(1)
    for at, kept in ((lambda c: c, True), (lambda c: float(np.nextafter(c, -np.inf)), False)):
        scores = [quality.QualityModel((), c).publish(F.lit(at(c))).alias(f"s{i}") for i, c in enumerate(cuts)]
        found = row.select(*scores).first()
        assert all((s >= quality.CUT) == kept and abs(s - quality.CUT) < 1e-9 for s in found)


def test_quality_weights_do_not_depend_on_the_order_of_rows(spark):
    # Made-up texts: plain sentences are good, shouted repeats are bad.
    texts = [f"The {i} lamps stand near a door." if i % 2 else "BUY " * (i % 7 + 2) + "!!" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    first, second = (quality.score_documents(d, labels)[1] for d in (docs.coalesce(1), docs.repartition(7, "text")))
    assert first.weights == second.weights
