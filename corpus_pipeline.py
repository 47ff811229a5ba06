"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.language_id import identify_languages
from sightline.llm.packing import pack_documents
from sightline.llm.quality_rules import assess_documents
from sightline.llm.simhash import near_duplicate_groups
from sightline.llm.source_mix import mix_sources, tempered_weights
from sightline.llm.text import free_name, staged


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear from text, declaration and source."""
    return identify_languages(docs).where("known").select(docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    kept = assess_documents(docs).where("kept")
    return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast("long")}
                            ).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group.

    Rows are told apart by a number of their own, so rows that share a doc_id or
    have none are only merged if their texts are near duplicates.
    """
    row, order = free_name(docs, "row"), free_name(docs, "order")
    # Written and read back, as the numbers may differ each time they are worked out.
    numbered = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    ordered = numbered.withColumn(order, F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", F.col(row).alias("row")))
    groups = near_duplicate_groups(ordered, key=order, shingle=4, distance=4)
    first = groups.where(F.col(order)["row"] == F.col("component_id")["row"]).select(F.col(order)["row"].alias(row))
    return numbered.join(first, row, "left_semi").select(docs.columns)


def balanced_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have shares by the root of their size."""
    return mix_sources(docs, tempered_weights(docs, exponent=0.5)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return pack_documents(docs, length=4096)


STAGES = [
    ("language", known_language),
    ("quality", clean_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", balanced_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
