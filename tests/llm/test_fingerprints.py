"""Winnowed fingerprints against a plain version and the passages they promise to find."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasonwise.llm import fingerprints


def plain(text: str, gram: int, window: int) -> list[int]:
    """Positions of the kept runs, one window after the other."""
    runs = [fingerprints.rolling_hashes(text[i : i + gram], min(gram, len(text)))[0] for i in range(max(1, len(text) - gram + 1))]
    kept = []
    for start in range(max(1, len(runs) - window + 1)):
        found = runs[start : start + window]
        kept.append(start + max(i for i, x in enumerate(found) if x == min(found)))
    return sorted(set(kept))


texts = st.text(st.sampled_from("ab é🎉\0"), min_size=1, max_size=80)


@settings(max_examples=300, deadline=None)
@given(texts, st.integers(1, 9), st.integers(1, 12))
def test_kept_positions_equal_a_plain_version(text, gram, window):
    positions, hashes = fingerprints.winnow(text, gram, window)
    assert positions.tolist() == plain(text, gram, window)
    again = fingerprints.decode(fingerprints.encode(positions, hashes))
    assert again[0].tolist() == positions.tolist() and again[1].tolist() == hashes.tolist()


@settings(max_examples=200, deadline=None)
@given(texts, texts, st.text(st.sampled_from("xyz "), min_size=13, max_size=40))
def test_every_long_enough_shared_passage_is_found(before, after, passage):
    gram, window = 6, 8
    ours = zip(*(x.tolist() for x in fingerprints.winnow(before + passage + after, gram, window)))
    theirs = zip(*(x.tolist() for x in fingerprints.winnow(passage, gram, window)))
    start = len(before)
    inside = {(at - start, found) for at, found in ours if start <= at <= start + len(passage) - gram}
    assert set(theirs) <= inside


def test_documents_of_all_kinds(spark):
    # Invented texts: null, empty, one letter, very long, one letter repeated, and copies.
    long = " ".join(str(i * i) for i in range(60_000))
    rows = [(1, None), (2, ""), (3, "a"), (4, long), (5, "a" * 5000), (6, long), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clashing name"))
    found = fingerprints.fingerprint_texts(docs, {"text": "fingerprint"}).cache()
    assert found.columns == docs.columns and fingerprints.fingerprint_texts(docs.limit(0), {"text": "prints"}).count() == 0
    by_id = {r["doc_id"]: r["fingerprint"] for r in found.collect()}
    assert by_id[1] == by_id[2] == "" and by_id[3] == by_id[None] != "" and by_id[4] == by_id[6]
    runs = fingerprints.kept_runs(found).collect()
    assert Counter(r["doc_id"] for r in runs) == {i: len(t) // 10 for i, t in by_id.items() if t}
    assert max(r["position"] for r in runs if r["doc_id"] == 4) <= len(long) - fingerprints.GRAM


def test_likeness_is_about_the_share_in_common(spark):
    text = " ".join(str(i * i) for i in range(4000))
    other = " ".join(str(i * i + 1) for i in range(4000))
    n = len(text)
    rows = [(text, text[: 3 * n // 4] + other[: n // 4]), (text, text), (text, other), ("", None), ("", text)]
    pairs = spark.createDataFrame(rows, "a string, b string")
    compared = fingerprints.fingerprint_texts(pairs, {"a": "x", "b": "y"}, {"near": ("x", "y")}, keep_texts=False)
    assert compared.columns == ["x", "y", "near"]
    found = [r["near"] for r in compared.collect()]
    assert found[0] == pytest.approx(0.75, abs=0.03)
    assert found[1] == found[3] == 1.0 and found[2] < 0.1 and found[4] == 0.0


def test_wrong_settings_are_refused(spark):
    with pytest.raises(ValueError):
        fingerprints.fingerprint_texts(spark.createDataFrame([("a",)], "text string"), {"text": "print"}, window=256)
    assert np.all(np.diff(fingerprints.winnow("ab" * 99)[0]) <= fingerprints.WINDOW)
