"""Fingerprints of documents by winnowing.

Every run of ``gram`` characters gets a rolling hash.  Of each window of ``window``
neighbouring hashes the smallest is kept, the rightmost one where several are equal, and
with it its position.  So any passage of ``window + gram - 1`` characters that two texts
share gives both the same kept hash, and the positions tell where it lies in each.

A fingerprint is a text of ten hexadecimal digits for each kept hash: two for the distance
from the one before (the first: from the start), eight for the hash.  Equal texts have equal
fingerprints.  A text shorter than ``gram`` is one run; null and empty texts have an empty
fingerprint.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

GRAM = 12
WINDOW = 24

# An odd multiplier and its inverse modulo 2**64.
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 2**64)

_PRINT = np.dtype([("gap", "u1"), ("hash", ">u4")])


def _powers(base: int, n: int) -> np.ndarray:
    """``base**0`` to ``base**(n - 1)`` modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def rolling_hashes(text: str, gram: int) -> np.ndarray:
    """A 32-bit hash of each run of ``gram`` characters.

    Each is the difference of two running sums, so its cost does not depend on ``gram``.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
    runs = (sums[gram:] - sums[:-gram]) * _powers(_INVERSE, len(codes) - gram + 1)
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(_BASE)
    return runs >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions, in characters from 0, and hashes of the runs that are kept."""
    if not text:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    hashes = rolling_hashes(text, min(gram, len(text)))
    window = min(window, len(hashes))
    # With the position counted backwards in the low half, the smallest key is the rightmost smallest hash.
    last = np.uint64(2**32 - 1)
    least = hashes << np.uint64(32) | last - np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    kept = least[np.flatnonzero(np.diff(least, prepend=least[0] ^ last))]
    return (last - (kept & last)).astype(np.int64), (kept >> np.uint64(32)).astype(np.int64)


def encode(positions: np.ndarray, hashes: np.ndarray) -> str:
    """The fingerprint text of kept positions and hashes."""
    prints = np.empty(len(hashes), dtype=_PRINT)
    prints["gap"], prints["hash"] = np.diff(positions, prepend=0), hashes
    return prints.tobytes().hex()


def decode(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a fingerprint text."""
    prints = np.frombuffer(bytes.fromhex(fingerprint), dtype=_PRINT)
    return np.cumsum(prints["gap"], dtype=np.int64), prints["hash"].astype(np.int64)


def alike(a: str, b: str) -> float:
    """Kept hashes that two fingerprints have in common, as a share of both; two empty ones are fully alike."""
    if a == b:
        return 1.0
    ours, theirs = decode(a)[1].tolist(), decode(b)[1].tolist()
    return 2 * (Counter(ours) & Counter(theirs)).total() / (len(ours) + len(theirs))


def fingerprint_texts(
    rows: DataFrame,
    texts: Mapping[str, str],
    near: Mapping[str, tuple[str, str]] | None = None,
    gram: int = GRAM,
    window: int = WINDOW,
    keep_texts: bool = True,
) -> DataFrame:
    """``rows`` with the fingerprints of whole texts.

    ``texts`` names the new column for each text column.  ``near`` names columns for the likeness of two of the new
    ones: from 0 to 1, about the share of text in common (see :func:`alike`).  Other columns are unchanged; one
    with the name of a new column is replaced.  Without ``keep_texts`` the text columns go.
    """
    if not (gram >= 1 and 1 <= window <= 255):
        raise ValueError("gram must be at least 1 and window between 1 and 255")
    near = dict(near or {})
    left = [c for c in rows.columns if c not in {*texts.values(), *near} and (keep_texts or c not in texts)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Few texts at a time become Python objects, however many a batch holds.
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                prints = {
                    name: [encode(*winnow(t or "", gram, window)) for t in part.column(text).to_pylist()]
                    for text, name in texts.items()
                }
                shares = {name: [alike(x, y) for x, y in zip(prints[a], prints[b])] for name, (a, b) in near.items()}
                new = [*(pa.array(p, pa.string()) for p in prints.values()), *(pa.array(n, pa.float64()) for n in shares.values())]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in left), *new], [*left, *prints, *shares])

    schema = StructType([rows.schema[c] for c in left])
    for name in texts.values():
        schema = schema.add(name, StringType())
    for name in near:
        schema = schema.add(name, DoubleType())
    return rows.select(*dict.fromkeys([*left, *texts])).mapInArrow(add, schema)


def kept_runs(documents: DataFrame, fingerprint: str = "fingerprint", doc_id: str = "doc_id") -> DataFrame:
    """One row for each kept hash: ``doc_id``, ``position``, ``hash``.

    Joined with itself on ``hash``, it finds the passages that documents share.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, prints in zip(batch["doc_id"], batch["prints"]):
                positions, hashes = decode(prints or "")
                yield pd.DataFrame({"doc_id": [name] * len(hashes), "position": positions, "hash": hashes})

    columns = documents.select(F.col(doc_id).alias("doc_id"), F.col(fingerprint).alias("prints"))
    schema = StructType([columns.schema["doc_id"], StructField("position", LongType()), StructField("hash", LongType())])
    return columns.mapInPandas(spread, schema)
