"""The corpus operators applied to whole tables of a data folder.

Each function takes the session and a folder with one ``<table>.parquet`` per
table, and returns one row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import factorization, kneser_ney
from sightline.llm.language_id import identify_languages, page_evidence
from sightline.llm.packing import pack_documents
from sightline.llm.quality_rules import assess_documents
from sightline.llm.secret_scan import PATTERNS, find_secrets, written
from sightline.llm.sharding import assign_shards, number_slots
from sightline.llm.simhash import near_duplicate_groups
from sightline.llm.source_mix import mix_sources, tempered_weights


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from 0, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line cleaning keeps it."""
    return assess_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "kept_share")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a classifier that never sees the labels of one fold in four."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", F.floor(F.log2(F.greatest("n_chars", F.lit(1)))).alias("size_class"))
    labels = _table(spark, data_dir, "labels").where(_fold(4) != 2)
    model = factorization.learn(docs, labels, "quality", metadata=["size_class"])
    scored = factorization.score_quality(docs, model, metadata=["size_class"])
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and its near-duplicate group, named by the smallest doc_id."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and every web page, from all that is known of each.

    A document has a doc_id, declares its language in a column and has its
    source for a host; a page has a page_id, markup and an address.
    """
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", "lang", F.col("source").alias("host"))
    pages = _table(spark, data_dir, "pages")
    pages = pages.select(F.lit(None).cast("long").alias("doc_id"), "page_id",
                         *[c.alias(n) for n, c in page_evidence(pages["html"], pages["url"]).items()])
    return identify_languages(docs.unionByName(pages), host="host").drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document, by a model that learns from all but one fold in seven."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (_fold(7) == 2).alias("held_out"))
    model = kneser_ney.learn(docs.where(~F.col("held_out")))
    return kneser_ney.score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated or left out so that sources have shares by the root of their size."""
    docs = _table(spark, data_dir, "documents")
    return mix_sources(docs, tempered_weights(docs, exponent=0.5))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 4096."""
    return pack_documents(_table(spark, data_dir, "documents"), length=4096)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 16, and among 17."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = number_slots(assign_shards(docs, ["doc_id"], 16))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: counts by fixed pattern, their digest, and all places."""
    found = F.col("secrets")
    fixed = F.filter(found, lambda x: x["kind"] != "entropy")
    kinds = F.transform(found, lambda x: x["kind"])
    counts = {f"n_{kind}": (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long") for kind in PATTERNS}
    return find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *[c.alias(n) for n, c in counts.items()],
        F.sha2(written(fixed), 256).alias("base_sha256"), written(found).alias("spans"))
