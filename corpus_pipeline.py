"""From raw documents to training tokens.

The stages, in order: documents of low quality go, one document of each group of
near copies stays, documents that repeat the benchmark go, personal data is
replaced by pseudonyms, and the remaining texts are encoded as token ids and
decoded from them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonwise.llm import bpe, decontamination, near_copies, pseudonyms, quality
from seasonwise.llm.expressions import store
from seasonwise.llm.queries import DEMO_KEY, WORD_VOCABULARY, training_labels, vocabulary
from seasonwise.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, training_labels(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and ``n_chars`` of the new text."""
    replaced = pseudonyms.pseudonymise(docs, DEMO_KEY)
    return replaced.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else replaced


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's id, its token ids, and the text decoded from them."""
    return bpe.encode_documents(docs.select("doc_id", "text"), vocabulary(WORD_VOCABULARY), decoded="decoded_text").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded_text"
    )


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pseudonyms", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
