"""Hard negatives against scoring every row, and searches that end early."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasonwise.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>"


def plain(rows, is_anchor, positives=5, negatives=3):
    """Every anchor scored against every row of its length."""
    found = set()
    for anchor, label, vector in rows:
        if is_anchor(anchor):
            near = [(i, m, v) for i, m, v in rows if i != anchor and len(v) == len(vector)]
            scored = sorted((-sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(vector, v)), i, m) for i, m, v in near)
            for s, positive, _ in [x for x in scored if x[2] == label][:positives]:
                close = [(i, -t) for t, i, m in scored if m != label and 50 * -s <= 100 * -t <= 95 * -s][:negatives]
                found |= {(anchor, positive, rank, i, -s, t) for rank, (i, t) in enumerate(close, 1)}
    return found


# Few different components make many ties; the second kind has vectors of two lengths.
@pytest.mark.parametrize("lengths,values", [([4], [-1.0, 0.0, 0.5, 1.0]), ([3, 6], None)])
def test_result_equals_scoring_every_row(spark, monkeypatch, lengths, values):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "SLICE_BYTES", 600)
    draw = random.Random(5)
    rows = [(i, i % 3, [draw.choice(values) if values else draw.gauss(0, 1) for _ in range(lengths[i % len(lengths)])]) for i in range(200)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0).collect()
    want = plain(rows, lambda i: i % 9 == 0)
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 50


def test_rows_of_all_kinds(spark):
    good = [(1, 0, [1.0, 0.0]), (2, 0, [1.0, 0.0]), (3, 1, [0.75, 0.0]), (4, 1, [1.0, 0.0]), (5, 0, []), (6, 0, [0.0, 0.0])]
    # Invented rows that take no part.
    odd = [(None, 0, [1.0, 0.0]), (7, None, [0.8, 0.0]), (8, 1, None), (9, 1, [0.8, None]), (10, 1, [math.nan, 0.0]), (11, 1, [math.inf, 0.0])]
    vectors = spark.createDataFrame([*good, *good, *odd], SCHEMA).withColumn("rank", F.lit("clashing name"))
    found = {tuple(r) for r in hard_negatives.mine_hard_negatives(vectors, F.lit(True)).collect()}
    assert found == plain(good, lambda i: True) and (1, 2, 1, 3, 65536, 49152) in found
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_search_ends_before_all_rows_are_met():
    # Rows along one axis: the list of that axis shows the best ones at its top.
    parts = np.zeros((5000, 2), dtype=np.int64)
    parts[:, 0] = np.arange(5000)
    lists = np.argsort(parts, axis=0, kind="stable").T.astype(np.int32)
    shard = hard_negatives.Shard(np.arange(5000), np.zeros(5000, dtype=np.int64), parts, lists)
    met = 0
    for rows, _, threshold in shard.walk(np.array([3, 0])):
        met += len(rows)
        if threshold < 3 * 4990:
            break
    assert met < 500
    best = hard_negatives.best_positives(shard, 4999, 0, np.array([3, 0]), 5)
    assert best.ids.tolist() == [4998, 4997, 4996, 4995, 4994] and best.scores[0] == 3 * 4998
