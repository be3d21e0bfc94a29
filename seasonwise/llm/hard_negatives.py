"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

An anchor's positives are the rows of its own label with the largest inner product to it.  Its
hard negatives are rows of other labels that come close: their score lies between two shares of a
positive's score.

Rows are dealt to shards.  For each dimension a shard lists its rows in order of that component.
An anchor reads all lists side by side, from the top where its own component is positive and from
the bottom where it is negative, and scores each row it meets for the first time.  No row further
down can score more than the threshold, the sum of the anchor's components times those last read.
So the search ends once the threshold is below the last place of every list it has to fill.

All scores are whole numbers, so ties are real ties and the result is exact.  The best rows of
each shard are merged, first for the positives and then, with their scores known, for the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonwise.llm.expressions import store

SHARD_ROWS = 8_192

# Anchors are sent to the shards in slices of at most this many bytes of components.
SLICE_BYTES = 32 * 1024 * 1024

_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
_ANCHORS = "width int, anchor_ids binary, anchor_labels binary, anchor_parts binary, known array<int>, positives binary"


class Shard:
    """Rows with whole-number components and their order in each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, lists: np.ndarray):
        self.ids, self.labels, self.lists = ids, labels, lists
        self.largest = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))
        self.rows, self.exact = rows, rows.astype("float64")

    def walk(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Rows met for the first time, their scores, and the most that any row not met yet can score."""
        n, width = self.rows.shape
        # Doubles hold these sums exactly if they stay below 2**53; otherwise whole numbers are added.
        doubles = width * self.largest * int(np.abs(anchor).max(initial=0)) < 2**53
        rows, wanted = (self.exact, anchor.astype("float64")) if doubles else (self.rows, anchor)
        dimensions = np.flatnonzero(anchor)
        # Each list's first place to read and the direction from there.
        start, way = np.where(anchor[dimensions] > 0, [[n - 1], [-1]], [[0], [1]])[:, :, None]
        fresh = np.ones(n, dtype=bool)
        depth, step = 0, max(16, n // 64)
        while len(dimensions) and fresh.any():
            until = min(n, depth + step)
            read = self.lists[dimensions[:, None], start + way * np.arange(depth, until)]
            met = np.zeros(n, dtype=bool)
            met[read.ravel()] = True
            new = np.flatnonzero(met & fresh)
            fresh[new] = False
            last = self.rows[read[:, -1], dimensions]
            threshold = sum(map(int.__mul__, anchor[dimensions].tolist(), last.tolist()))
            yield new, (rows.take(new, axis=0) @ wanted).astype(np.int64), threshold
            depth, step = until, 2 * step
        if not len(dimensions):
            yield np.arange(n), np.zeros(n, dtype=np.int64), -1


class Best:
    """The ``k`` best rows with scores from ``low`` to ``high``; equal scores are ordered by id."""

    def __init__(self, k: int, low: int | None = None, high: int | None = None):
        self.k, self.low, self.high = k, low, high
        self.ids = self.scores = np.zeros(0, dtype=np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        keep = np.ones(len(ids), dtype=bool)
        if self.low is not None:
            keep = (scores >= self.low) & (scores <= self.high)
        if len(self.ids) == self.k:
            keep &= scores >= self.scores[-1]
        ids, scores = np.concatenate([self.ids, ids[keep]]), np.concatenate([self.scores, scores[keep]])
        if len(ids) > 4 * self.k:
            keep = scores >= np.partition(scores, -self.k)[-self.k]
            ids, scores = ids[keep], scores[keep]
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]

    def open(self, threshold: int) -> bool:
        """Whether a row that scores up to ``threshold`` could still get in."""
        if len(self.ids) == self.k and threshold < self.scores[-1]:
            return False
        return self.low is None or (self.low <= self.high and threshold >= self.low)


def best_positives(shard: Shard, anchor_id: int, label: int, anchor: np.ndarray, k: int) -> Best:
    """The ``k`` best other rows of the anchor's label in a shard."""
    best = Best(k)
    for rows, scores, threshold in shard.walk(anchor):
        mine = (shard.labels[rows] == label) & (shard.ids[rows] != anchor_id)
        best.add(shard.ids[rows[mine]], scores[mine])
        if not best.open(threshold):
            break
    return best


def best_negatives(shard: Shard, label: int, anchor: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[Best]:
    """For each window of scores the ``k`` best rows of other labels in a shard."""
    found = [Best(k, low, high) for low, high in windows]
    if not any(low <= high for low, high in windows):
        return found
    for rows, scores, threshold in shard.walk(anchor):
        other = shard.labels[rows] != label
        for best in found:
            best.add(shard.ids[rows[other]], scores[other])
        if not any(best.open(threshold) for best in found):
            break
    return found


def usable_rows(vectors: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``parts``, each component times ``scale`` rounded down, of the rows that take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    parts = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    known = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False))
    return vectors.where(known).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), parts.alias("parts")
    )


def _shards(rows: DataFrame) -> DataFrame:
    """The stored shards: rows of one vector length, their components and their lists.

    Of rows that share an id, the one with the smallest label and vector stays.
    """
    width = F.size("parts")
    # One entry for each vector length.
    shards = {r["width"]: -(-r["count"] // SHARD_ROWS) for r in rows.groupBy(width.alias("width")).count().collect()}
    of_width = F.create_map(*[F.lit(x) for pair in (shards or {0: 1}).items() for x in pair])
    dealt = rows.withColumns({"width": width, "shard": F.pmod(F.xxhash64("vec_id"), F.element_at(of_width, width))})

    def make(group: pd.DataFrame) -> pd.DataFrame:
        parts = np.array(group["parts"].tolist(), dtype=np.int64).reshape(len(group), group["width"].iloc[0])
        order = np.lexsort((*parts.T[::-1], group["label"], group["vec_id"]))
        ids = group["vec_id"].to_numpy()[order]
        order = order[np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])]
        parts = parts[order]
        ids, labels = (group[c].to_numpy(dtype=np.int64)[order] for c in ("vec_id", "label"))
        lists = np.argsort(parts, axis=0, kind="stable").astype(np.int32)
        packed = {"ids": ids, "labels": labels, "parts": parts, "lists": lists.T}
        return pd.DataFrame({"width": [parts.shape[1]]} | {name: [values.tobytes()] for name, values in packed.items()})

    # A set number of partitions, so that small shards are not merged into a few long tasks.
    dealt = dealt.repartition(max(1, sum(shards.values())), "width", "shard")
    schema = "width int, ids binary, labels binary, parts binary, lists binary"
    return store(dealt.groupBy("width", "shard").applyInPandas(make, schema), "component-lists")


def _search(shards: DataFrame, anchors: DataFrame, find: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Every anchor looked up in every shard of its vector length.

    ``anchors`` has ``vec_id``, ``label``, ``parts`` and ``positives``, an array of (id, score).  They go to the
    shards in slices of bounded size, one after the other, so neither the shards nor their lists are shuffled.
    ``find`` takes a shard and an anchor's fields and yields the rows of ``_FOUND`` without the anchor's id.
    """
    size = anchors.agg(F.sum(F.size("parts") * 8 + F.size("positives") * 16 + 16)).first()[0] or 0
    slices = max(1, -(-size // SLICE_BYTES))
    sliced = anchors.withColumns({"width": F.size("parts"), "slice": F.pmod(F.xxhash64("vec_id"), F.lit(slices))})

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        numbers = {"anchor_ids": group["vec_id"].tolist(), "anchor_labels": group["label"].tolist()}
        numbers["anchor_parts"] = group["parts"].tolist()
        numbers["positives"] = [(p["vec_id"], p["score"]) for own in group["positives"] for p in own]
        packed = {name: [np.array(values, dtype=np.int64).tobytes()] for name, values in numbers.items()}
        return pd.DataFrame({"width": [group["width"].iloc[0]], "known": [[len(own) for own in group["positives"]]]} | packed)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                ids, labels, anchor_ids, anchor_labels = (
                    np.frombuffer(x, dtype=np.int64) for x in (pair.ids, pair.labels, pair.anchor_ids, pair.anchor_labels)
                )
                rows = np.frombuffer(pair.parts, dtype=np.int64).reshape(len(ids), pair.width)
                lists = np.frombuffer(pair.lists, dtype=np.int32).reshape(pair.width, len(ids))
                anchors = np.frombuffer(pair.anchor_parts, dtype=np.int64).reshape(len(anchor_ids), pair.width)
                positives = np.split(np.frombuffer(pair.positives, dtype=np.int64).reshape(-1, 2), np.cumsum(pair.known)[:-1])
                shard = Shard(ids, labels, rows, lists)
                found = [
                    (anchor_id, *row)
                    for anchor_id, label, anchor, own in zip(anchor_ids.tolist(), anchor_labels.tolist(), anchors, positives)
                    for row in find(shard, anchor_id, label, anchor, own.tolist())
                ]
                yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    found = None
    for number in range(slices):
        asked = sliced.where(F.col("slice") == number).groupBy("width").applyInPandas(pack, _ANCHORS)
        part = store(shards.join(F.broadcast(asked), "width").mapInPandas(look, _FOUND), "found-rows")
        found = part if found is None else found.union(part)
    return found


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best rows of each key over all shards, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives for each of the ``positives`` best positives of each anchor.

    A row's score is its inner product with the anchor, over components times ``scale`` rounded down.  Hard
    negatives of a positive are the ``negatives`` best rows of another label that score ``low`` to ``high`` percent
    of what the positive scores.  Equal scores are ordered by id.  Returns ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part; rows that share an
    id count once; vectors are only compared with those of their own length.  An anchor without positives, or a
    positive without rows in its range, gives no rows.  Scores must fit into 64 bits.
    """
    columns = {"vec_id": vec_id, "vector": vector, "label": label, "scale": scale}
    shards = _shards(usable_rows(vectors, **columns))
    anchors = usable_rows(vectors.where(is_anchor), **columns)
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "parts")).alias("row")).select("vec_id", "row.*")
    anchors = store(anchors, "anchors")

    def same_label(shard: Shard, anchor_id: int, own: int, anchor: np.ndarray, _: list) -> Iterator[tuple]:
        best = best_positives(shard, anchor_id, own, anchor, positives)
        return ((None, None, i, score) for i, score in zip(best.ids.tolist(), best.scores.tolist()))

    def other_label(shard: Shard, anchor_id: int, own: int, anchor: np.ndarray, known: list) -> Iterator[tuple]:
        # The scores s with low * positive <= 100 * s <= high * positive.
        windows = [(-(-low * score // 100), high * score // 100) for _, score in known]
        for (positive, score), best in zip(known, best_negatives(shard, own, anchor, windows, negatives)):
            yield from ((positive, score, i, s) for i, s in zip(best.ids.tolist(), best.scores.tolist()))

    none = F.array().cast("array<struct<vec_id: long, score: long>>")
    best = _first(_search(shards, anchors.withColumn("positives", none), same_label), positives, "anchor_id")
    known = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = _search(shards, store(anchors.join(known, "vec_id"), "positives"), other_label)
    return _first(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
