"""The corpus operators applied to the tables ``documents``, ``embeddings``, ``labels`` and ``benchmark`` of a folder."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import (decontamination, embedding_duplicates, language, mixing, near_duplicates, pseudonyms, quality_rules,
                         quality_score, sharding, toxicity)
from lectern.llm.common import table


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, the similarity and the place."""
    return decontamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    docs = table(spark, root, "documents")
    return quality_score.score(docs, quality_score.train(docs, table(spark, root, "labels")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, learned from the labelled ones."""
    docs = table(spark, root, "documents")
    return toxicity.score(docs, toxicity.train(docs, table(spark, root, "labels")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    groups = near_duplicates.near_duplicate_groups(table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    docs = table(spark, root, "documents")
    return language.predict(docs, language.train(docs))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document."""
    rows = mixing.copies_of(table(spark, root, "documents").select("doc_id", "source", "text"))
    return rows.select("doc.doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    return quality_rules.verdicts(table(spark, root, "documents"))


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with pseudonyms for the personal values in its text.

    The setting ``spark.lectern.pseudonymKey`` holds the secret key; without it a
    published one is used, which suits trials only.
    """
    key = spark.conf.get("spark.lectern.pseudonymKey", None)
    if not key:
        warnings.warn("spark.lectern.pseudonymKey is not set: anyone can undo these pseudonyms", stacklevel=2)
    return pseudonyms.without_private_values(table(spark, root, "documents"), key or "trial")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(table(spark, root, "documents").select("doc_id"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The number of links, the group and the verdict for every embedding."""
    return embedding_duplicates.near_duplicate_vectors(table(spark, root, "embeddings"))
