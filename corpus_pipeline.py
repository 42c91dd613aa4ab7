"""Prepares a text corpus for training: five stages, each on what the one before it kept.

A stage takes ``(spark, docs, root)``, where ``root`` is the folder with the tables
``labels`` and ``benchmark``, and returns the documents that remain with their
columns.  ``run`` stores the result of each stage in the shared folder before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.llm import decontamination, mixing, near_duplicates, quality_score, sharding
from lectern.llm.common import table
from lectern.session import materialize


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality score rejects."""
    return quality_score.keep_good(docs, table(spark, root, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.remove_contaminated(docs, table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or drops documents so that the sources reach their target shares."""
    return mixing.mixed(docs)


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds the shard of each document."""
    return sharding.place(docs)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"corpus_{name.replace(' ', '_')}")
    return docs
