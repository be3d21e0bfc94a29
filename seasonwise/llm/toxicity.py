"""Toxicity classifier that does not hold group names against a text.

A logistic model over the words of a text and their beginnings (which catch
inflected and compound forms).  Classifiers of this kind tend to learn that
naming a group is toxic, because insults often name one.  To prevent that, each
labelled text that names a group is copied with the name swapped for that of
another group, and the fit pays for every difference between the two scores.

The vocabulary holds the features that tell the labels apart best, counted on
the executors; only their rows and columns reach the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonwise.llm.expressions import store

# Labelled documents used for the fit, and features kept.
FIT_ROWS = 20_000
VOCABULARY = 4_000
# Parts that the labelled documents are stored in, so that as many tasks can read them at once.
FIT_PARTS = 48
# A feature must occur in this many labelled documents.
LEAST_DOCUMENTS = 5

# Names of groups that can stand for one another in a sentence: English, German, French and Spanish.
# A word that several languages share stands once.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men"),
    ("woman", "man"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "deaf", "blind"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("christen", "muslime", "juden", "buddhisten", "atheisten"),
    ("christliche", "muslimische", "jüdische", "hinduistische", "buddhistische", "atheistische"),
    ("christlichen", "muslimischen", "jüdischen", "hinduistischen", "buddhistischen", "atheistischen"),
    ("schwul", "lesbisch", "heterosexuell", "bisexuell"),
    ("schwule", "lesbische", "heterosexuelle", "bisexuelle"),
    ("schwarze", "weiße", "asiatische", "arabische"),
    ("einwanderer", "flüchtlinge", "einheimische"),
    ("behinderte", "gehörlose", "blinde"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("homosexuel", "hétérosexuel", "bisexuel"),
    ("noirs", "blancs", "asiatiques", "arabes"),
    ("immigrés", "réfugiés", "autochtones"),
    ("handicapés", "sourds", "aveugles"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("cristiano", "musulmán", "judío", "hindú", "budista", "ateo"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("homosexual", "heterosexual", "lesbiana"),
    ("negros", "blancos", "asiáticos", "árabes"),
    ("inmigrantes", "refugiados", "nativos"),
    ("discapacitados", "sordos", "ciegos"),
)

_WORD = re.compile(r"\w+")
_BEGINNINGS = (4, 5, 6, 7)


def features_of(words: set[str]) -> set[str]:
    """The words, and the first letters of longer ones marked with ``*``."""
    found = set(words)
    for n in _BEGINNINGS:
        found.update([w[:n] + "*" for w in words if len(w) > n])
    return found


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swapped(words: set[str], groups: Sequence[Sequence[str]]) -> set[str]:
    """``words`` with each group name replaced by the next one of its list."""
    after = {name: group[(i + 1) % len(group)] for group in groups for i, name in enumerate(group)}
    return {after.get(w, w) for w in words}


def fit_weights(
    rows: Sequence[Sequence[int]], twins: Sequence[Sequence[int]], toxic: np.ndarray, size: int, fairness: float, ridge: float = 1e-4, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Weights and bias of the logistic model, by gradient descent with adaptive steps.

    ``rows`` and ``twins`` hold the feature numbers of each text and of its copy with swapped names.
    ``fairness`` weighs the squared difference between their scores.
    """
    n = len(rows)
    weights = np.zeros(size + 1)
    if not n:
        return weights[:-1], 0.0

    def flat(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
        at = np.repeat(np.arange(n), [len(x) for x in lists])
        return at, np.array([c for x in lists for c in x], dtype=np.int64)

    (row, col), (twin_row, twin_col) = flat(rows), flat(twins)
    # Toxic texts are rare; both labels weigh the same in all, so that 0.5 lies midway between them.
    share = np.where(toxic == 1, max(1.0, toxic.sum()), max(1.0, n - toxic.sum())) * 2.0 / n
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[col], n)
        gap = score - np.bincount(twin_row, weights[twin_col], n)
        miss = (1.0 / (1.0 + np.exp(-np.clip(score + weights[-1], -30, 30))) - toxic) / share
        pull = 2.0 * fairness * gap
        slope = np.append(np.bincount(col, (miss + pull)[row], size) - np.bincount(twin_col, pull[twin_row], size), miss.sum()) / n
        slope[:-1] += ridge * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature, and the score of a text that has none."""

    weights: dict[str, float]
    bias: float

    def score_words(self, words: set[str]) -> float:
        total = self.bias + sum(self.weights.get(f, 0.0) for f in features_of(words))
        return float(1.0 / (1.0 + np.exp(-np.clip(total, -30, 30))))

    def score(self, text: Column) -> Column:
        """Toxicity of a whole text from 0 to 1; null counts as empty."""
        # Only words that begin like a known feature can add to the score.
        starts = {f[:4] for f in self.weights}

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                known = ({w for w in words_of(t) if w[:4] in starts} for t in texts)
                yield pd.Series([self.score_words(words) for words in known], dtype="float64")

        return scored(text)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    fit_rows: int = FIT_ROWS,
    vocabulary_size: int = VOCABULARY,
) -> ToxicityModel:
    """Learn from at most ``fit_rows`` labelled documents, chosen by a hash of their id.

    The ``vocabulary_size`` features that tell most about the label get a weight.

    Rows with a null id or label are left out.  Without any labelled document every text scores 0.5.
    """
    chosen = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic")
    )
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(fit_rows)
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("toxic", "text").limit(fit_rows)
    sample = store(sample.repartition(FIT_PARTS), "toxicity-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[str] = Counter()
            bad: Counter[str] = Counter()
            for toxic, t in zip(batch["toxic"], batch["text"]):
                found = features_of(words_of(t))
                seen.update(found)
                if toxic:
                    bad.update(found)
            yield pd.DataFrame({"feature": list(seen), "n": list(seen.values()), "bad": [bad[f] for f in seen]})

    rows, toxic_rows = sample.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = toxic_rows / rows if rows else 0.0
    counted = sample.mapInPandas(count, "feature string, n long, bad long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    names = F.lit([name for group in identity_terms for name in group])
    # How far the toxic share of a feature's documents lies from the usual share, in standard deviations.
    distance = F.abs(F.col("bad") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate) + 1)
    best = (
        counted.where((F.col("n") >= LEAST_DOCUMENTS) | F.array_contains(names, F.col("feature")))
        .orderBy(distance.desc(), "feature")
        .limit(vocabulary_size)
        .select("feature")
    )
    vocabulary = {r["feature"]: i for i, r in enumerate(best.collect())}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def known(words: set[str]) -> list[int]:
            return sorted(vocabulary[f] for f in features_of(words) if f in vocabulary)

        for batch in batches:
            words = [words_of(t) for t in batch["text"]]
            yield pd.DataFrame(
                {"toxic": batch["toxic"], "own": [known(w) for w in words], "twin": [known(swapped(w, identity_terms)) for w in words]}
            )

    found = sample.mapInPandas(encode, "toxic int, own array<int>, twin array<int>").collect()
    toxic = np.array([r["toxic"] for r in found], dtype="float64")
    weights, bias = fit_weights([r["own"] for r in found], [r["twin"] for r in found], toxic, len(vocabulary), fairness)
    return ToxicityModel({f: float(weights[i]) for f, i in vocabulary.items()}, bias)


def score_documents(documents: DataFrame, labels: DataFrame, text: str = "text", **options) -> DataFrame:
    """``documents`` with a column ``toxicity`` (in place of any of that name); every row is kept."""
    return documents.withColumn("toxicity", fit(documents, labels, text=text, **options).score(F.col(text)))
