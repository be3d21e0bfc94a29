"""Placing rows on shards by a hierarchical weighted hash tree.

Shards sit in racks, racks in regions.  A row descends the tree: at each level
every child draws ``ln(u) / weight`` with ``u`` hashed from the row's key and the
child's name, and the largest draw wins.  A child's share is therefore its share
of the weight, and a draw depends on no other child.  When a weight grows, rows
only move into the subtree that grew; when it shrinks, they only leave it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonwise.llm.expressions import broadcast_if_small


@dataclass(frozen=True)
class Shard:
    """One shard and its place in the tree."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def layout(shards: int, base: int = 24, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """A tree of ``shards`` equal shards.

    The first ``base`` fill racks and regions in order.  Each later one opens a region of its own, so
    adding it changes no other subtree and rows move only into the new shard.
    """
    placed = []
    for i in range(shards):
        if i < base:
            rack = i // per_rack
            placed.append(Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", i))
        else:
            placed.append(Shard(f"added-{i}", f"rack-added-{i}", i))
    return placed


def _draw(key: Sequence[Column], name: Column, weight: Column) -> Column:
    """``ln(u) / weight`` with u in (0, 1] from 53 hashed bits."""
    bits = F.shiftrightunsigned(F.xxhash64(name, *key), 11).cast("double")
    return F.log((bits + 1.0) / F.lit(float(2**53))) / weight


def _descend(key: Sequence[Column], nodes: dict[str, tuple[float, Column]]) -> Column:
    """The value of the child with the largest draw; equal draws go to the later name."""
    draws = [
        F.struct(_draw(key, F.lit(name), F.lit(weight)).alias("draw"), F.lit(name).alias("name"), value.alias("value"))
        for name, (weight, value) in sorted(nodes.items())
    ]
    return F.array_max(F.array(*draws))["value"] if len(draws) > 1 else draws[0]["value"]


def place(key: Sequence[Column], shards: Sequence[Shard]) -> Column:
    """The shard number for a key.  Shards of weight 0 take no rows; null keys hash like any value."""
    tree: dict[str, dict[str, list[Shard]]] = {}
    for s in shards:
        if s.weight > 0:
            tree.setdefault(s.region, {}).setdefault(s.rack, []).append(s)
    if not tree:
        raise ValueError("no shard has a positive weight")

    def weight(members) -> float:
        return float(sum(s.weight for s in members))

    def choose(prefix: str, children: dict[str, tuple[float, object]], below) -> Column:
        """Draw among the children by name, then evaluate only the winner's subtree."""
        if len(children) == 1:
            return below(next(iter(children)))
        winner = _descend(key, {f"{prefix}/{n}": (w, F.lit(n)) for n, (w, _) in children.items()})
        names = sorted(children)

        def pick(won: Column) -> Column:
            chain = F.when(won == names[0], below(names[0]))
            for n in names[1:]:
                chain = chain.when(won == n, below(n))
            return chain

        return F.transform(F.array(winner), pick).getItem(0)

    def in_rack(region: str, rack: str) -> Column:
        members = tree[region][rack]
        return _descend(key, {f"shard/{s.shard}": (float(s.weight), F.lit(int(s.shard))) for s in members})

    def in_region(region: str) -> Column:
        racks = {rack: (weight(members), None) for rack, members in tree[region].items()}
        return choose(f"rack/{region}", racks, lambda rack: in_rack(region, rack))

    regions = {r: (weight(s for m in racks.values() for s in m), None) for r, racks in tree.items()}
    return choose("region", regions, in_region).cast("int")


def with_slots(placed: DataFrame, shard: str, order: Sequence[str], slices: int = 256, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is cut into ``slices`` by a hash of the order columns.  Slices are counted first, then
    numbered on their own from the count of those before them, so no task holds a whole shard.
    Rows equal in every order column may swap numbers.
    """
    cut = placed.withColumn("__slice", F.pmod(F.xxhash64(*order, F.lit("slice")), F.lit(slices)).cast("int"))
    counts = cut.groupBy(shard, "__slice").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(shard).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "__slice", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy(shard, "__slice").orderBy(*order)
    numbered = cut.withColumn("__row", F.row_number().over(within))
    return (
        numbered.join(broadcast_if_small(starts), [shard, "__slice"])
        .withColumn(slot, (F.col("__start") + F.col("__row") - 1).cast("long"))
        .drop("__slice", "__start", "__row")
    )


def shard_documents(documents: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every document to one of ``shards`` equal shards by its id.

    Returns ``doc_id``, ``size`` (bytes of the text plus 8), ``text_crc32``, ``shard``, ``slot`` (its
    number in the shard) and ``grown_shard`` (its place with one more shard).  A null text counts as
    empty.  Rows with the same id, null included, share a shard and get slots of their own.
    """
    key = [F.col("doc_id")]
    content = F.coalesce(F.col(text), F.lit(""))
    placed = documents.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"),
    ).withColumns({"shard": place(key, layout(shards)), "grown_shard": place(key, layout(shards + 1))})
    return with_slots(placed, "shard", ["doc_id", "text_crc32", "size"])
