"""The corpus pipeline: from raw documents to packed training sequences.

Five stages, each working on all that the one before it kept. The first four
return documents with the columns that they got.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import read_table, stored, unused
from shoplens.llm.credentials import without_secrets
from shoplens.llm.languages import in_known_language, learned_languages, least_scores
from shoplens.llm.line_dedup import without_repeated_passages
from shoplens.llm.packing import RANKS_FILE, pack_documents
from shoplens.llm.simhash import near_duplicates


def row_key() -> Column:
    """What stands for a row in decisions about it: equal only for rows with the same id, or none, and the same text."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")


def by_row_key(docs: DataFrame) -> DataFrame:
    """The texts with their row keys as ids."""
    return docs.select(row_key().alias("doc_id"), "text")


def keep(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose row keys are in ``keys`` (as ``doc_id``)."""
    (own,) = unused(docs, "key")
    return docs.join(keys.toDF(own), row_key() == F.col(own), "left_semi")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no language that was learned.

    Where no document has a language, there is nothing to learn from and all stay.
    """
    known = learned_languages(docs)
    if not known:
        return docs
    found = in_known_language(by_row_key(docs), known, least_scores(docs, known))
    return keep(docs, stored(found.distinct(), "pipeline_languages"))


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; documents that consist of them for the greater part go."""
    (removed,) = unused(docs, "removed")
    clean = without_repeated_passages(docs, removed)
    return clean.where((F.col(removed) == 0) | (F.trim("text") != "") & (F.col(removed) <= F.length("text"))).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near duplicates keep the one with the smallest id, documents without an id last.

    Of rows with the same id and text one stays.
    """
    groups = near_duplicates(by_row_key(docs)).groupBy(F.col("doc_id").alias("key")).agg(F.first("component_id").alias("group"))
    ids = docs.select(row_key().alias("key"), F.col("doc_id").isNull().alias("unnamed"), "doc_id").distinct()
    first = groups.join(ids, "key").groupBy("group").agg(F.min(F.struct("unnamed", "doc_id", "key")).alias("first"))
    (own,) = unused(docs, "key")
    kept = docs.withColumn(own, row_key()).join(stored(first.select(F.col("first.key").alias(own)), "pipeline_groups"), own)
    return kept.dropDuplicates([own]).select(*docs.columns)


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return without_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", new_passages),
    ("near-duplicate removal", one_of_each_group),
    ("secret removal", no_secrets),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
