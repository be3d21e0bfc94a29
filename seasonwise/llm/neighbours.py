"""Approximate nearest neighbours by small-world graphs, one per shard.

Vectors are dealt to shards of bounded size.  Each shard gets a hierarchical
navigable small-world graph: every vector is on the lowest level, and each level
above holds a sixteenth of the one below.  A node's neighbours are the nearest
ones that lie in different directions, kept as one flat array of positions per
level.  A search walks greedily down from the top and then explores the lowest
level with a list of the best nodes found so far.  The best of every shard are
merged.  Many queries walk together, so each step is one array operation.

Equal vectors would only lead to each other, so the graph holds each vector once,
with the smallest ids that have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonwise.llm.expressions import store

SHARD_ROWS = 4_096
QUERY_ROWS = 512
LEVEL_SHARE = 16
NEIGHBOURS = 16
NEAREST_TRIED = 48
BEAM = 96

# Queries are sent to the shards in slices of at most this many bytes of components.
SLICE_BYTES = 32 * 1024 * 1024

_FOUND = "query_id long, vec_id long, score double"
_INDEX = "shard int, ids array<long>, vectors binary, levels array<int>, graph binary"


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype("float32")


def level_sizes(n: int) -> list[int]:
    """Nodes on each level from the lowest; a level's nodes are the first ones of the level below."""
    sizes = [n]
    while sizes[-1] > 2 * LEVEL_SHARE:
        sizes.append(sizes[-1] // LEVEL_SHARE)
    return sizes


def _connect(vectors: np.ndarray) -> np.ndarray:
    """Neighbour positions of each node, ``2 * NEIGHBOURS`` wide and filled up with the node itself."""
    n = len(vectors)
    near = np.empty((n, min(NEAREST_TRIED, max(0, n - 1))), dtype=np.int32)
    for at in range(0, n, 512):
        alike = vectors[at : at + 512] @ vectors.T
        alike[np.arange(len(alike)), np.arange(at, at + len(alike))] = -np.inf
        best = np.argpartition(-alike, near.shape[1] - 1, axis=1)[:, : near.shape[1]] if near.shape[1] else near[at : at + 512]
        near[at : at + 512] = np.take_along_axis(best, np.argsort(-np.take_along_axis(alike, best, 1), axis=1), 1)
    out: list[list[int]] = []
    for i in range(n):
        around = vectors[near[i]]
        own, between = around @ vectors[i], around @ around.T
        kept: list[int] = []
        # Take a node unless one already taken is closer to it than this one is.
        for j in range(len(own)):
            if not kept or between[j, kept].max() < own[j]:
                kept.append(j)
                if len(kept) == NEIGHBOURS:
                    break
        out.append([int(near[i, j]) for j in kept])
    back: list[list[int]] = [[] for _ in range(n)]
    for i, found in enumerate(out):
        for j in found:
            back[j].append(i)
    flat = np.repeat(np.arange(n, dtype=np.int32)[:, None], 2 * NEIGHBOURS, axis=1)
    for i in range(n):
        both = list(dict.fromkeys(out[i] + back[i]))[: 2 * NEIGHBOURS]
        flat[i, : len(both)] = both
    return flat


def build(vectors: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and the flat neighbour arrays of all levels, lowest first."""
    sizes = level_sizes(len(vectors))
    return sizes, np.concatenate([_connect(vectors[:size]) for size in sizes])


def search(queries: np.ndarray, vectors: np.ndarray, sizes: list[int], graph: np.ndarray, k: int, beam: int = BEAM) -> np.ndarray:
    """Positions of about the ``k`` nearest nodes of each query, -1 where there are fewer."""
    starts = np.cumsum([0, *sizes])
    every = np.arange(len(queries))
    here = np.zeros(len(queries), dtype=np.int64)
    for level in range(len(sizes) - 1, 0, -1):
        links = graph[starts[level] : starts[level + 1]]
        best = np.einsum("qd,qd->q", queries, vectors[here])
        while True:
            around = links[here]
            alike = np.einsum("qd,qnd->qn", queries, vectors[around])
            top = alike.argmax(axis=1)
            better = alike[every, top] > best
            if not better.any():
                break
            here = np.where(better, around[every, top], here)
            best = np.where(better, alike[every, top], best)
    links = graph[: sizes[0]]
    seen = np.zeros((len(queries), sizes[0]), dtype=bool)
    seen[every, here] = True
    found = np.full((len(queries), beam), -1, dtype=np.int64)
    score = np.full((len(queries), beam), -np.inf, dtype="float32")
    done = np.ones((len(queries), beam), dtype=bool)
    found[:, 0], score[:, 0], done[:, 0] = here, np.einsum("qd,qd->q", queries, vectors[here]), False
    while not done.all():
        # Each query opens its best node not yet opened; queries without one open their first again, to no effect.
        at = np.where(done, -np.inf, score).argmax(axis=1)
        done[every, at] = True
        around = links[found[every, at]]
        fresh = ~seen[every[:, None], around]
        seen[every[:, None], around] = True
        # A node's array may repeat the node itself, which has been seen by now.
        alike = np.where(fresh, np.einsum("qd,qnd->qn", queries, vectors[around]), -np.inf).astype("float32")
        found, score = np.concatenate([found, around], 1), np.concatenate([score, alike], 1)
        done = np.concatenate([done, ~fresh], 1)
        keep = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
        found, score, done = (np.take_along_axis(a, keep, 1) for a in (found, score, done))
        found = np.where(np.isneginf(score), -1, found)
    order = np.argsort(-score, axis=1)[:, :k]
    return np.take_along_axis(found, order, 1)


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines of matching rows in double precision."""
    return (queries * vectors).sum(1) / np.sqrt((queries * queries).sum(1)) / np.sqrt((vectors * vectors).sum(1))


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared.

    Rows with a null id, and vectors that are null, zero, or hold a null or non-finite component are left out.
    """
    plain = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    return plain.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))


def build_index(usable: DataFrame, k: int) -> DataFrame:
    """The stored graphs of vectors of one length: a row per shard.

    Each different vector is listed with the ``k + 1`` smallest ids that have it.
    """
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    once = usable.withColumn("n", first).where(F.col("n") <= k + 1)
    once = store(once.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    shards = max(1, -(-once.count() // SHARD_ROWS))

    def make(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first", ignore_index=True)
        exact = np.stack(rows["vector"].to_numpy()).astype("float64")
        sizes, graph = build(unit(exact))
        ids = np.full((len(rows), k + 1), -1, dtype=np.int64)
        for i, own in enumerate(rows["ids"]):
            ids[i, : len(own)] = own
        known = np.array([len(own) for own in rows["ids"]], dtype=np.int64)
        return pd.DataFrame(
            {
                "shard": [int(rows["shard"][0])],
                "ids": [np.concatenate([known, ids.ravel()])],
                "vectors": [exact.tobytes()],
                "levels": [np.array(sizes, dtype=np.int32)],
                "graph": [graph.tobytes()],
            }
        )

    # Dealt by a hash, so that ids in a row do not share a shard and every shard has its share of all regions.
    dealt = once.withColumns({"first": F.xxhash64("vector"), "shard": F.pmod(F.xxhash64("vector", F.lit(1)), F.lit(shards)).cast("int")})
    # A set number of partitions keeps small shards apart, here and where they are searched.
    return store(dealt.repartition(shards, "shard").groupBy("shard").applyInPandas(make, _INDEX), "vector-graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``, the query's own id left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact cosine in double precision;
    equal scores are ordered by id.  Rows that :func:`usable_vectors` leaves out take no part.  Vectors are compared
    with those of their own length, one length after the other.
    """
    usable, asked = usable_vectors(vectors, vec_id, vector), usable_vectors(queries, vec_id, vector)
    found = usable.sparkSession.createDataFrame([], _FOUND)
    for row in asked.select(F.size("vector").alias("length")).distinct().orderBy("length").collect():
        of_length = F.size("vector") == row["length"]
        own = asked.where(of_length).withColumnRenamed("vec_id", "query_id").distinct()
        found = found.union(_search_shards(build_index(usable.where(of_length), k), own, row["length"], k))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.where("vec_id != query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _search_shards(index: DataFrame, asked: DataFrame, length: int, k: int) -> DataFrame:
    """Every query looked up in every shard.

    The queries of a slice of about ``SLICE_BYTES`` are broadcast, so the graphs are read where they lie and never shuffled.
    """
    slices = max(1, -(-asked.count() * length * 8 // SLICE_BYTES))
    sliced = asked.withColumn("slice", F.pmod(F.xxhash64("query_id"), F.lit(slices)))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                flat = np.asarray(row.ids)
                n = len(flat) // (k + 2)
                known, ids = flat[:n], flat[n:].reshape(n, k + 1)
                exact = np.frombuffer(row.vectors, dtype="float64").reshape(n, -1)
                near, levels = unit(exact), [int(x) for x in row.levels]
                graph = np.frombuffer(row.graph, dtype=np.int32).reshape(-1, 2 * NEIGHBOURS)
                wanted = np.asarray(row.wanted, dtype="float64").reshape(len(row.query_ids), -1)
                for start in range(0, len(wanted), QUERY_ROWS):
                    numbers, part = row.query_ids[start : start + QUERY_ROWS], wanted[start : start + QUERY_ROWS]
                    got = search(unit(part), near, levels, graph, k + 1)
                    at, place = np.nonzero(got >= 0)
                    node = got[at, place]
                    times = known[node]
                    yield pd.DataFrame(
                        {
                            "query_id": np.repeat(numbers[at], times),
                            "vec_id": ids[node][np.arange(k + 1) < times[:, None]],
                            "score": np.repeat(_exact(part[at], exact[node]), times),
                        }
                    )

    found = None
    for number in range(slices):
        rows = sliced.where(F.col("slice") == number).groupBy("slice").agg(F.collect_list(F.struct("query_id", "vector")).alias("rows"))
        rows = rows.select("slice", F.col("rows")["query_id"].alias("query_ids"), F.flatten(F.col("rows")["vector"]).alias("wanted"))
        pairs = index.withColumn("slice", F.lit(number).cast("long")).join(F.broadcast(rows), "slice")
        part = pairs.mapInPandas(find, _FOUND)
        found = part if found is None else found.union(part)
    return found
