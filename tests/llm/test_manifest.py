"""The manifest against a tree that is built in one go, and versions that share untouched nodes."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from seasonwise.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def plain_siblings(levels, i):
    return [level[j ^ 1] if (j := i >> height) ^ 1 < len(level) else "" for height, level in enumerate(levels[:-1])]


def plain_manifest(rows):
    """(key, subroot, root, siblings) of each (key, part, leaf)."""
    parts = sorted({p for _, p, _ in rows}, key=lambda p: b"" if p is None else b"=" + p.encode())
    trees = {p: plain_tree([leaf for _, q, leaf in sorted(r for r in rows if r[1] == p)]) for p in parts}
    top = plain_tree([trees[p][-1][0] for p in parts])
    return {
        (key, trees[p][-1][0], top[-1][0], "".join(plain_siblings(trees[p], i) + plain_siblings(top, parts.index(p))))
        for p in parts
        for i, key in enumerate(sorted(k for k, q, _ in rows if q == p))
    }


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "": 1, "de": 16, "en": 70, "é": 5, "z": 17, "中": 2}])
def test_trees_of_many_blocks_equal_plain_ones(spark, monkeypatch, sizes):
    # Blocks of four nodes, so that these small trees have several levels of them.
    monkeypatch.setattr(manifest, "BITS", 2)
    rows = [(i * 7 % 997, part, h(str(i), str(part))) for part, n in sizes.items() for i in range(n)]
    rows = [(key + 1000 * at, part, leaf) for at, (key, part, leaf) in enumerate(rows)]
    leaves = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, lang string, leaf string, changed_leaf string")
    found = manifest.build_manifest(leaves.repartition(5), "lang", "doc_id").collect()
    got = {(r["doc_id"], r["subroot"], r["root"], r["proof"].replace("|", "").replace(" ", "")) for r in found}
    assert got == plain_manifest(rows) and len(found) == len(rows)
    assert all(r["version_root"] == r["root"] and r["copies"] is None for r in found)


def test_a_changed_row_copies_only_its_ancestors(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BITS", 2)
    old = [h(str(i)) for i in range(23)]
    rows = [(i, "en", leaf, h("new", str(i)) if i in (0, 9, 22) else None) for i, leaf in enumerate(old)]
    leaves = spark.createDataFrame(rows, "doc_id int, lang string, leaf string, changed_leaf string")
    found = {r["doc_id"]: r for r in manifest.build_manifest(leaves, "lang", "doc_id").collect()}
    before = plain_tree(old)
    for i in (0, 9, 22):
        after = plain_tree([*old[:i], h("new", str(i)), *old[i + 1 :]])
        changed = [node for level, same in zip(after[1:], before[1:]) for node in level if node not in same]
        assert found[i]["copies"] == changed and found[i]["version_root"] == after[-1][0] != before[-1][0]
    assert manifest.fold(old[5], found[5]["proof"])[-1] == found[5]["root"] == before[-1][0]


def test_leaf_of_a_row():
    assert manifest.digest("a", "b") == h("ab")


def test_rows_of_all_kinds(spark):
    # Invented rows: nulls in every column, repeated rows, an empty text, and a column with a clashing name.
    rows = [(None, None, None), (1, "en", "é"), (1, "en", "é"), (2, "en", ""), (3, None, "x" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit(1))
    leaf = manifest.row_digest(F.col("doc_id"), F.col("text"))
    leaves = docs.withColumns({"leaf": leaf, "changed_leaf": F.lit(None).cast("string")})
    found = manifest.build_manifest(leaves, "lang", "doc_id").collect()
    assert sorted((r["doc_id"] or 0, r["leaf"]) for r in found) == sorted(
        [(0, h("--")), (1, h("1:12:é")), (1, h("1:12:é")), (2, h("1:20:")), (3, h("1:3300000:", "x" * 300_000))]
    )
    assert len({r["root"] for r in found}) == 1 and len({r["subroot"] for r in found}) == 2
    assert manifest.build_manifest(leaves.limit(0), "lang", "doc_id").count() == 0
