"""The text operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Tables:
``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, html).
Vocabulary files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonwise.llm import bpe, decontamination, near_copies, neighbours, pseudonyms, quality, sharding, toxicity, warc
from seasonwise.sources.tables import read_table

# Key of the published demonstration; a production job passes a secret of its own to ``pseudonymise``.
DEMO_KEY = "demonstration-key"

SHARDS = 24

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether labels of a document are kept from training: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))


def personal_data_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and contact details replaced, and how many were."""
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents"), DEMO_KEY, count="replaced")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(documents, training_labels(spark, data_dir))
    score = F.col("toxicity")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    scored, _ = quality.score_documents(read_table(spark, data_dir, "documents"), training_labels(spark, data_dir))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality.CUT).cast("int").alias("predicted")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24, its slot there, and its place were there one shard more."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return near_copies.group_documents(read_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives say of every page after it was written to one."""
    records = warc.archive_pages(read_table(spark, data_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's tokens, and the checksum of the text decoded from them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_documents(documents, vocabulary(WORD_VOCABULARY), decoded="decoded_text").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_contamination(documents, read_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
