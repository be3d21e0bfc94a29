"""A manifest of a dataset: a Merkle tree of its rows that keeps its versions.

Rows are the leaves.  Each part of the dataset (a language, say) has a tree of its own, with the
leaves in order of their key; the roots of the parts, in order, are the leaves of the top tree.
On every level two neighbours become the digest of both, and a last one without a neighbour the
digest of itself, until one node is left.

A changed row makes a version of the tree.  Only its ancestors are copied; every other node is
shared with the original.  The tree is kept in aligned blocks of ``2**BITS`` neighbours, each a
row of a stored table, so a block of one level is a node of the block above.  A task copies the
ancestors inside a block and goes on with the siblings handed down from the blocks above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonwise.llm.expressions import broadcast_if_small, store

BITS = 10

_VERSIONS = "key string, leaf string, subroot string, root string, proof string, version_root string, copies array<string>"
_PATHS = "tree string, block long, path string, subroot string, root string"


def digest(*parts: str) -> str:
    """SHA-256 of all parts in a row, in lower-case hexadecimal digits."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """The leaf of a row: the digest of each field's length in bytes, a colon and its text, or of ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def grow(nodes: Sequence[str], alone: bool) -> list[list[str]]:
    """All levels of a block, lowest first.

    The block that holds its whole level (``alone``) ends at one node, any other after ``BITS`` levels.
    """
    levels = [list(nodes)]
    while len(levels[-1]) > 1 if alone else len(levels) <= BITS:
        below = levels[-1]
        levels.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]]) -> list[str]:
    """For each lowest node the siblings on its way up a block, as :func:`fold` takes them."""
    steps = []
    for level in levels[:-1]:
        pairs = [(level[i ^ 1] if i ^ 1 < len(level) else "", i % 2) for i in range(len(level))]
        steps.append([f"{other}|" if right else f"|{other}" for other, right in pairs])
    return [" ".join(step[i >> height] for height, step in enumerate(steps)) for i in range(len(levels[0]))]


def fold(leaf: str, proof: str) -> list[str]:
    """The ancestors of a leaf, lowest first, from its siblings; the last one is the root.

    A proof has a step for each level, separated by spaces: the sibling before the node, ``|``, and the one after it.
    """
    copies = []
    for step in proof.split():
        before, _, after = step.partition("|")
        leaf = digest(before, leaf, after)
        copies.append(leaf)
    return copies


def _number(leaves: DataFrame) -> DataFrame:
    """``index``, the place from 0 of each leaf in its tree, and ``size``, the leaves of that tree.

    Leaves are dealt by ranges of (tree, key, row), so neither a large tree nor a run of equal rows is in one task.
    """
    order = ["tree", "order", "row"]
    stored = store(leaves.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    ranged = stored.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    ranged = store(
        ranged.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "manifest-order"
    )
    spans = ranged.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = spans.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = ranged.join(broadcast_if_small(spans), ["tree", "part"])
    return placed.withColumn("index", F.col("place") + F.col("shift")).drop("part", "place", "shift", "order")


def _blocks(nodes: DataFrame, *payload: str) -> DataFrame:
    """The stored blocks of one level, a row each, with arrays of their nodes in order."""
    columns = ["node", *payload]
    members = F.array_sort(F.collect_list(F.struct("index", *columns)))
    blocks = nodes.groupBy("tree", F.shiftright("index", BITS).alias("block")).agg(
        F.first("size").alias("size"), members.alias("members")
    )
    return store(blocks.select("tree", "block", "size", *[F.col("members")[c].alias(c) for c in columns]), "manifest-blocks")


def _block_nodes(blocks: DataFrame) -> DataFrame:
    """Each block as a node of the level above."""

    @F.pandas_udf("string")
    def root(nodes: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([grow(block, n <= 2**BITS)[-1][0] for block, n in zip(nodes, size)])

    above = F.ceil(F.col("size") / 2**BITS).alias("size")
    return blocks.select("tree", F.col("block").alias("index"), above, root("node", "size").alias("node"))


def _trees(leaves: DataFrame, *payload: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every level, lowest first, and the root of each tree."""
    levels = [_blocks(leaves, *payload)]
    while True:
        nodes = store(_block_nodes(levels[-1]), "manifest-nodes")
        if nodes.where("size > 1").isEmpty():
            return levels, nodes.select("tree", "node")
        levels.append(_blocks(nodes))


def _beside(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """Blocks with the siblings of their own nodes above them."""
    return blocks.join(broadcast_if_small(paths), ["tree", "block"])


def _hand_down(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """The paths of every node of a level, each of which is a block of the level below."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False):
                own = siblings(grow(block.node, block.size <= 2**BITS))
                first = block.block << BITS
                yield pd.DataFrame(
                    {
                        "tree": block.tree,
                        "block": range(first, first + len(own)),
                        "path": [f"{path} {block.path}".strip() for path in own],
                        "subroot": block.subroot,
                        "root": block.root,
                    }
                )

    return store(_beside(blocks, paths).mapInPandas(spread, _PATHS), "manifest-paths")


def _versions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The leaves of each block with their proofs and, where a row changed, the nodes of its version."""
    for batch in batches:
        for block in batch.itertuples(index=False):
            proofs = [f"{path} {block.path}".strip() for path in siblings(grow(block.node, block.size <= 2**BITS))]
            copies = [fold(new or leaf, proof) for leaf, new, proof in zip(block.node, block.changed, proofs)]
            yield pd.DataFrame(
                {
                    "key": block.key,
                    "leaf": block.node,
                    "subroot": block.subroot,
                    "root": block.root,
                    "proof": proofs,
                    "version_root": [c[-1] if c else new or leaf for c, leaf, new in zip(copies, block.node, block.changed)],
                    "copies": [c if new else None for c, new in zip(copies, block.changed)],
                }
            )


def build_manifest(rows: DataFrame, part: str, key: str, leaf: str = "leaf", changed: str = "changed_leaf") -> DataFrame:
    """The Merkle tree of a dataset, one row for each leaf.

    ``leaf`` holds the digest of each row (see :func:`row_digest`) and ``changed`` the digest of its changed
    state, null where it did not change.  Trees are made for each value of ``part``, null before all others, then in
    the order of their UTF-8 bytes; leaves are in order of ``key``, null first, and rows with one key in any order.

    Returns ``key`` under its own name, ``leaf``, ``subroot`` (the root of its part), ``root`` (of all), ``proof``
    (its siblings on the way to the root, see :func:`fold`), ``version_root`` (the root recomputed from the changed
    leaf if there is one, else from the leaf) and ``copies`` (the nodes that the version does not share, lowest first;
    null without a change).  An empty table gives an empty manifest.
    """
    # A text that is never null and sorts like the part with nulls first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"),
        F.col(key).alias("order"),
        F.col(key).cast("string").alias("key"),
        F.col(leaf).alias("node"),
        F.col(changed).alias("changed"),
    )
    levels, roots = _trees(_number(leaves), "key", "changed")
    # The roots of all parts are the leaves of one more tree.
    top = roots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("tree").alias("name"), "node")
    top_levels, whole = _trees(_number(top), "name")
    only_block = F.lit(0).cast("long").alias("block")
    nothing = F.lit("")
    paths = whole.select("tree", only_block, nothing.alias("path"), nothing.alias("subroot"), F.col("node").alias("root"))
    for blocks in reversed(top_levels):
        paths = _hand_down(blocks, paths)
    parts = top_levels[0].select(F.shiftleft("block", BITS).alias("first"), F.posexplode(F.arrays_zip("name", "node")))
    parts = parts.select((F.col("first") + F.col("pos")).alias("block"), "col.name", "col.node")
    paths = paths.join(parts, "block").select(
        F.col("name").alias("tree"), only_block, "path", F.col("node").alias("subroot"), "root"
    )
    for blocks in reversed(levels[1:]):
        paths = _hand_down(blocks, paths)
    found = _beside(levels[0], paths).mapInPandas(_versions, _VERSIONS)
    return found.select(F.col("key").cast(rows.schema[key].dataType).alias(key), *found.columns[1:])
