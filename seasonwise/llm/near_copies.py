"""Near-duplicate documents by SimHash and deletion-variant signatures.

The fingerprint of a text has 64 bits.  Every run of three words votes with the
bits of its hash, and a bit is set if more than half of the votes are for it, so
texts that share most of their wording differ in few bits.  Fingerprints at most
``MAX_BITS`` (2) apart are linked, and links are followed to whole groups.

To find links without comparing all pairs, a fingerprint is cut into two halves.
Of two differing bits at least one half has at most one, so after deleting the
right bit that half is equal in both.  Each half is therefore indexed once for
every deleted bit; equal signatures are joined and the full distance is checked.

A signature shared by many fingerprints would make too many pairs.  Those
fingerprints are linked another way, which is also exact: two values are at most
two bits apart just when some value is at most one bit from both.  Each is listed
under its 65 closest values, where at most 65 can meet, and all that meet are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from seasonwise.llm.expressions import broadcast_if_small, store

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

# Fingerprints under one signature up to which they are compared in pairs.
PAIRED = 32

# Shingles hashed at a time, to bound memory on very long texts.
_CHUNK = 1 << 16


def fingerprint(text: str | None) -> int:
    """SimHash of a whole text as an unsigned number.

    Words are split at ASCII white space with A-Z in lower case.  Texts of fewer than three words are
    one shingle; texts without words have fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - SHINGLE_WORDS + 1)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, last, _CHUNK):
        part = words[start : min(start + _CHUNK, last) + SHINGLE_WORDS - 1]
        shingles = map(b" ".join, zip(part, part[1:], part[2:])) if len(words) >= SHINGLE_WORDS else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > last, bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of each text, its 64 bits as a signed number."""
    for texts in batches:
        yield pd.Series(np.array([fingerprint(t) for t in texts], dtype="u8").view("i8"))


def as_hex(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _bit(i: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), i)


def _signatures(value: Column) -> Column:
    """Each half with each of its bits deleted, tagged with the half and the bit."""
    low = value.bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
    high = F.shiftrightunsigned(value, 32)

    def without(i: Column) -> Column:
        bit = (i % 32).cast("int")
        half = F.when(i < 32, low).otherwise(high)
        return half.bitwiseAND(F.bitwise_not(_bit(bit))).bitwiseOR(F.call_function("shiftleft", i.cast("long"), F.lit(32)))

    return F.transform(F.sequence(F.lit(0), F.lit(63)), without)


def links(values: DataFrame, column: str = "fingerprint") -> DataFrame:
    """Pairs (``a``, ``b``) of different fingerprints that tie together all that are at most two bits apart.

    Every such pair is either returned or joined through others that are.
    """
    distinct = values.select(F.col(column).alias("a")).where(F.col("a").isNotNull()).distinct()
    listed = distinct.select("a", F.explode(_signatures(F.col("a"))).alias("signature"))
    shared = store(listed.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-signatures")
    members = store(listed.join(broadcast_if_small(shared), "signature"), "signature-members")

    few = members.where(F.col("n") <= PAIRED).select("signature", "a")
    pairs = few.join(few.withColumnRenamed("a", "b"), "signature").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    )

    many = members.where(F.col("n") > PAIRED).select("a").distinct()
    around = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("a").bitwiseXOR(_bit(i.cast("int"))))
    meeting = many.select("a", F.explode(F.array_append(around, F.col("a"))).alias("near"))
    met = meeting.groupBy("near").agg(F.array_sort(F.collect_set("a")).alias("all")).where(F.size("all") > 1)
    tied = met.select(F.col("all")[0].alias("a"), F.explode(F.slice("all", 2, 65)).alias("b"))
    return pairs.select("a", "b").union(tied).distinct()


def groups(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges``: the smallest node that can be reached.

    Neighbours are moved to the smallest neighbour of each node, first the larger and then the smaller
    ones, until every group is a star.  The number of rounds grows with the logarithm of a group's size.
    """
    edges = store(edges.select("a", "b"), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(edges.select("a", "a").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        larger = both.where("b > a").join(least, "a").select(F.col("to").alias("a"), "b").distinct()
        # Now every edge leads from a smaller to a larger node.
        least = larger.groupBy("b").agg(F.min("a").alias("to"))
        smaller = larger.join(least, "b")
        moved = smaller.select(F.col("to").alias("a"), F.col("a").alias("b")).union(smaller.select(F.col("to").alias("a"), "b"))
        edges = store(moved.where("a < b").distinct(), "links")


def with_group(fingerprints: DataFrame, doc_id: str = "doc_id", column: str = "fingerprint") -> DataFrame:
    """``fingerprints`` with ``component_id``, the smallest document id in reach of each row.

    Null ids count as larger than any other.  Read twice: pass a stored table.
    """
    firsts = fingerprints.groupBy(F.col(column).alias("node")).agg(F.min(doc_id).alias("first"))
    rooted = firsts.join(broadcast_if_small(groups(links(fingerprints, column))), "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of_node = rooted.join(lowest, "root").select(F.col("node").alias(column), "component_id")
    return fingerprints.join(of_node, column, "left")


def group_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every document, repeated rows included."""
    prints = store(documents.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("fingerprint")), "fingerprints")
    return with_group(prints).select("doc_id", as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with its columns unchanged: that with the smallest id.

    Of rows that repeat this id one stays.
    """
    marked = documents.withColumns({"__print": simhash(F.col(text)), "__row": F.monotonically_increasing_id()})
    marked = store(marked, "documents-with-fingerprints")
    narrow = marked.select(F.col(doc_id).alias("doc_id"), F.col("__print").alias("fingerprint"), "__row")
    grouped = store(with_group(narrow), "near-copies")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    kept = grouped.groupBy(F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(
        F.min(order).alias("first")
    )
    spare = grouped.join(kept.select(F.col("first.__row").alias("__row")), "__row", "left_anti").select("__row")
    return marked.join(broadcast_if_small(spare), "__row", "left_anti").select(documents.columns)
