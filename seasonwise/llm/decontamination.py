"""Benchmark decontamination by winnowed word-gram fingerprints.

A passage counts as shared when a window of consecutive benchmark words (13 by
default) occurs in a document.  Items shorter than the window are one window as
a whole.  Comparing every window with every document would be wasteful, so:

1. **Winnow.** Each text is cut into words, every run of ``gram`` words is
   hashed, and of each window only the smallest hash is kept.  Two equal
   windows keep the same hash, so every shared window shares a fingerprint,
   while only about two of seven word positions are kept.
2. **Join** the fingerprints of documents and benchmark.
3. **Extend.** In documents with a common fingerprint, the windows around the
   hit are compared word by word with the benchmark's windows, and the words of
   the equal ones are marked.

Everything is built from Spark expressions.  Results depend on the text alone,
so copies of one text are resolved once and no group is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonwise.llm.expressions import broadcast_if_small, let, lower_ascii, store

WINDOW_WORDS = 13
GRAM_WORDS = 8

# Characters between words: ASCII other than digits and letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_KEY = "__text_key"


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; an empty array for null."""
    return F.coalesce(F.array_remove(F.split(lower_ascii(text), _SEPARATORS), ""), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, _SEPARATORS), "")), F.lit(0)).cast("long")


def _combine(values: Column, step: int, how) -> Column:
    """``how(values[i], values[i + step])`` for every i that has both."""
    n = F.greatest(F.size(values) - step, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(step + 1), n), how)


def _over_runs(values: Column, length: int, join_at) -> Column:
    """Fold every run of ``length`` neighbours by doubling; ``join_at(step)`` joins two parts ``step`` apart."""

    def grow(current: Column, have: int) -> Column:
        if have == length:
            return current
        step = min(have, length - have)
        return let(_combine(current, step, join_at(step)), lambda longer: grow(longer, have + step))

    return grow(values, 1)


def _gram_hashes(word_hashes: Column, gram: int) -> Column:
    def join_at(step: int):
        turn = 7 * step % 63 + 1
        return lambda a, b: F.shiftleft(a, turn).bitwiseXOR(F.shiftrightunsigned(a, 64 - turn)).bitwiseXOR(b)

    return _over_runs(word_hashes, gram, join_at)


def fingerprints(word_list: Column, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> Column:
    """For each window of ``window`` words, the smallest hash of its ``gram``-word runs."""
    hashes = F.transform(word_list, lambda w: F.xxhash64(w))
    return let(
        hashes,
        lambda h: let(
            _gram_hashes(h, gram),
            lambda g: _over_runs(g, window - gram + 1, lambda _: lambda a, b: F.least(a, b)),
        ),
    )


def _benchmark_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """(item_id, span, words): every window of every item; short items are one window of their own length."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), words(F.col(text)).alias("w"))
    items = items.where(F.size("w") > 0).withColumn("span", F.least(F.size("w"), F.lit(window)))
    starts = F.sequence(F.lit(1), F.size("w") - F.col("span") + 1)
    return items.select("item_id", "span", F.explode(F.transform(starts, lambda i: F.slice("w", i, F.col("span")))).alias("words"))


def _covered(spans: Column) -> Column:
    """Number of word positions inside any of the (start, span) windows."""
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(s: Column, x: Column) -> Column:
        end = (x["start"] + x["span"]).cast("long")
        fresh = end - F.greatest(s["end"], x["start"].cast("long"))
        return F.struct((s["n"] + F.greatest(fresh, F.lit(0))).alias("n"), F.greatest(s["end"], end).alias("end"))

    return F.aggregate(F.array_sort(spans), state, add, lambda s: s["n"])


def shared_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Texts that share a window with the benchmark, one row per distinct text.

    Columns: ``__text_key`` (MD5 of the text), ``n_words``, ``n_hit`` (words inside a shared window),
    ``windows`` (their start and length in words) and ``item_ids`` (as sorted text).
    Null and empty texts share nothing; an empty benchmark gives an empty table.
    """
    windows = store(_benchmark_windows(benchmark, item_id, item_text, window), "benchmark-windows")
    # At most ``window`` different lengths.
    spans = sorted(r["span"] for r in windows.select("span").distinct().collect())
    grams = {span: gram if span == window else span for span in spans}

    def prints(word_list: Column, span: int) -> Column:
        return fingerprints(word_list, span, grams[span])

    source = documents.select(F.col(text).alias("text")).where(F.col("text").isNotNull())
    if not spans:
        return source.where(F.lit(False)).select(
            F.md5("text").alias(_KEY),
            F.lit(0).cast("long").alias("n_words"),
            F.lit(0).cast("long").alias("n_hit"),
            F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("span"))).alias("windows"),
            F.array(F.lit("")).alias("item_ids"),
        )

    test_prints = None
    for span in spans:
        part = windows.where(F.col("span") == span).select(F.explode(prints(F.col("words"), span)).alias("print"))
        test_prints = part if test_prints is None else test_prints.union(part)
    test_prints = broadcast_if_small(test_prints.distinct())

    kept = let(words(F.col("text")), lambda w: F.array_distinct(F.concat(*[prints(w, span) for span in spans])))
    common = (
        source.select(F.md5("text").alias(_KEY), F.explode(kept).alias("print"))
        .join(test_prints, "print", "left_semi")
        .groupBy(_KEY)
        .agg(F.collect_set("print").alias("prints"))
    )
    common = broadcast_if_small(store(common, "common-fingerprints"))

    def extend(span: int) -> Column:
        """The windows of ``span`` words whose fingerprint is a common one."""
        width = F.lit(span)

        def window_at(p: Column, i: Column) -> Column:
            at = F.struct(i.alias("start"), width.alias("span"), F.slice("w", i + 1, width).alias("words"))
            return F.when(F.array_contains("prints", p), at)

        return F.array_compact(F.transform(prints(F.col("w"), span), window_at))

    near = source.withColumn(_KEY, F.md5("text")).join(common, _KEY).select(_KEY, "prints", words(F.col("text")).alias("w"))
    around = None
    for span in spans:
        part = near.select(_KEY, F.size("w").cast("long").alias("n_words"), F.explode(extend(span)).alias("at"))
        around = part if around is None else around.union(part)
    around = around.select(_KEY, "n_words", "at.start", "at.span", "at.words")

    shared = store(around.join(broadcast_if_small(windows.select("words").distinct()), "words", "left_semi"), "shared-windows")
    places = shared.groupBy(_KEY).agg(
        F.max("n_words").alias("n_words"), F.collect_set(F.struct("start", "span")).alias("windows")
    )
    items = (
        shared.select(_KEY, "words")
        .distinct()
        .join(broadcast_if_small(windows.select("words", "item_id").distinct()), "words")
        .groupBy(_KEY)
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return places.join(items, _KEY).select(
        _KEY, "n_words", _covered(F.col("windows")).alias("n_hit"), F.array_sort("windows").alias("windows"), "item_ids"
    )


def is_contaminated(n_hit: Column, n_words: Column, one_in: int = 20) -> Column:
    """Whether shared passages hold at least one word in ``one_in`` of a text."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)


def mark_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    Every row is kept, repeated rows too; a text without words has zeros.  Columns of these
    names that the input already has are replaced.
    """
    hits = store(shared_passages(documents, benchmark, text, **options), "contamination")
    hits = hits.select(_KEY, F.col("n_hit").alias("__hit"), F.col("item_ids").alias("__items"))
    joined = documents.withColumn(_KEY, F.md5(text)).join(broadcast_if_small(hits), _KEY, "left")
    marked = joined.withColumns(
        {
            "n_words": word_count(F.col(text)),
            "n_hit": F.coalesce("__hit", F.lit(0).cast("long")),
            "item_ids": F.coalesce("__items", F.array().cast("array<string>")),
        }
    )
    return marked.withColumn("contaminated", is_contaminated(F.col("n_hit"), F.col("n_words"))).drop(_KEY, "__hit", "__items")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``documents`` without those that :func:`is_contaminated` holds for; columns unchanged."""
    hits = store(shared_passages(documents, benchmark, text, **options), "contamination")
    bad = hits.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select(_KEY)
    return documents.withColumn(_KEY, F.md5(text)).join(broadcast_if_small(bad), _KEY, "left_anti").drop(_KEY)
