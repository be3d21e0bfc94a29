"""Document quality as a pairwise ranking (Bradley-Terry).

Each text is described by a few measures of its surface: repeated words and
lines, symbols, capitals, word and sentence lengths.  From labelled documents,
pairs of a good and a bad one are drawn; the weights maximise the likelihood
that the good one wins, where the chance to win is the logistic function of the
difference in score.  A pair is thus one logistic observation on a difference of
features.

The threshold is a quantile of the scores of the whole corpus: of its
percentiles, the one that separates the labelled documents best.  The published
score is moved so that this threshold falls on ``CUT``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from seasonwise.llm.expressions import store

# Labelled documents used to fit the weights, the pairs drawn from them, and percentiles tried.
FIT_ROWS = 20_000
PAIRS = 100_000
QUANTILES = 200

# Published score of a document at the threshold.
CUT = 0.3

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
_STOPS = b".?"

MEASURES = (
    "few_words",
    "repeated_words",
    "commonest_word",
    "repeated_neighbours",
    "symbols",
    "bars",
    "exclamations",
    "capitals",
    "digits",
    "long_words",
    "few_stops",
    "repeated_lines",
)


def measures(text: str | None) -> list[float]:
    """The measures of one whole text, each between 0 and 1.

    Null counts as empty, and an empty text has the worst value of every measure.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    if not n:
        return [1.0] * len(MEASURES)
    counts = Counter(words)
    size = len(raw)

    def share(chars: bytes) -> float:
        return (size - len(raw.translate(None, chars))) / size

    lines = [line for line in raw.split(b"\n") if line]
    # In long texts words recur by themselves, so the number of different ones is held against its root.
    expected = min(n, 4.0 * n**0.5)
    return [
        1.0 / n,
        1.0 - min(1.0, len(counts) / expected),
        max(counts.values()) / n if n > 9 else 0.0,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        min(1.0, 10 * share(_SYMBOLS)),
        min(1.0, 10 * share(b"|")),
        min(1.0, 10 * share(b"!")),
        share(_UPPER),
        share(_DIGITS),
        min(1.0, size / n / 40),
        1.0 - min(1.0, 20 * (size - len(raw.translate(None, _STOPS))) / n),
        1.0 - len(set(lines)) / len(lines),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def _measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(measures, na_action=None)


def _rank(values: list[float] | np.ndarray, weights: np.ndarray) -> float:
    return float(np.dot(values, weights))


def ranking_score(text: Column, weights: np.ndarray) -> Column:
    """The unbounded ranking score of a text."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_rank(measures(t), weights) for t in texts], dtype="float64")

    return scored(text)


def fit_pairs(good: np.ndarray, bad: np.ndarray, pairs: int = PAIRS, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights that make rows of ``good`` beat rows of ``bad``, by Newton's method on drawn pairs.

    With either side empty there is no preference to learn and all weights are 0.
    """
    weights = np.zeros(good.shape[1] if good.size else len(MEASURES))
    if not len(good) or not len(bad):
        return weights
    draw = np.random.default_rng(7)
    x = good[draw.integers(len(good), size=pairs)] - bad[draw.integers(len(bad), size=pairs)]
    for _ in range(steps):
        win = 1.0 / (1.0 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (1.0 - win) / pairs - ridge * weights
        curve = (x * (win * (1.0 - win))[:, None]).T @ x / pairs + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def best_cut(levels: np.ndarray, scores: np.ndarray, good: np.ndarray) -> float:
    """Of ``levels``, the threshold that tells most labelled documents apart; the middle one of equals."""
    if not len(levels) or not len(scores):
        return 0.0
    right = np.array([((scores >= level) == good).sum() for level in levels])
    best = np.flatnonzero(right == right.max())
    return float(levels[best[len(best) // 2]])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the measures and the ranking score at the threshold."""

    weights: tuple[float, ...]
    cut: float

    def publish(self, ranking: Column) -> Column:
        """A ranking score moved into 0 to 1: at least ``CUT`` from the threshold on, less below it."""
        moved = 1.0 / (1.0 + F.exp(F.lit(self.cut + float(np.log(1 / CUT - 1))) - ranking))
        # The threshold is the score of real documents, which rounding must not put on its other side.
        below = F.least(moved, F.lit(float(np.nextafter(CUT, 0.0))))
        return F.when(ranking >= self.cut, F.greatest(moved, F.lit(CUT))).otherwise(below)

    def score(self, text: Column) -> Column:
        """Quality of a text from 0 to 1; at least ``CUT`` for documents to keep."""
        return self.publish(ranking_score(text, np.array(self.weights)))


def _labelled(documents: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Measures and labels of at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(doc_id).alias("id"), (F.col(label) == 1).alias("good")
    )
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = texts.join(F.broadcast(chosen), "id").select("good", _measured("text").alias("x")).limit(rows).collect()
    x = np.array([r["x"] for r in found], dtype="float64").reshape(len(found), len(MEASURES))
    good = np.array([r["good"] for r in found], dtype=bool)
    # Rows arrive in any order; a fixed one makes the drawn pairs, and so the weights, the same in every run.
    order = np.lexsort((good, *x.T))
    return x[order], good[order]


def score_documents(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    fit_rows: int = FIT_ROWS,
) -> tuple[DataFrame, QualityModel]:
    """Fit on ``labels`` and score every document.

    Returns a table of ``doc_id`` and ``score``, one row per input row, and the model.  The fit uses at most
    ``fit_rows`` labelled documents; the threshold comes from the scores of all documents.  Without labels
    of both kinds every score is ``CUT``.  Null and empty texts get the lowest score.
    """
    x, good = _labelled(documents, labels, doc_id, text, label, fit_rows)
    weights = fit_pairs(x[good], x[~good])
    ranked = documents.select(F.col(doc_id).alias("doc_id"), ranking_score(F.col(text), weights).alias("ranking"))
    ranked = store(ranked, "quality-scores")
    at = [i / QUANTILES for i in range(QUANTILES + 1)]
    levels = ranked.agg(F.percentile_approx("ranking", at, 10_000)).first()[0] or []
    # Scored one by one as the corpus is: a product of matrices may round otherwise.
    scores = np.array([_rank(row, weights) for row in x])
    model = QualityModel(tuple(map(float, weights)), best_cut(np.array(levels), scores, good))
    return ranked.select("doc_id", model.publish(F.col("ranking")).alias("score")), model


def keep_good(documents: DataFrame, labels: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that score at least ``CUT``, with their columns unchanged."""
    _, model = score_documents(documents, labels, text=text, **options)
    return documents.where(model.score(F.col(text)) >= CUT)
