"""Shared pieces of the corpus operators: table access, hold-out folds and labelled samples."""

from __future__ import annotations

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
# Number signs such as ½ or ① are no letters.
NOT_LETTERS = regex.compile(r"\P{L}+")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{str(root).rstrip('/')}/{name}.parquet")


def words(text) -> Column:
    """The words of a text; an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def fold(doc_id, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; null without an id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def is_held_out(doc_id, folds: int, held: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(fold(doc_id, folds) == held, F.lit(False))


def copy_key(text) -> Column:
    """A key that copies and most near copies of a text share, and other texts do not: its eight least word hashes."""
    hashes = F.transform(F.split(F.lower(text), SPACE + "+"), lambda w: F.xxhash64(w))
    return F.xxhash64(F.slice(F.array_sort(F.array_distinct(hashes)), 1, 8))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held: int,
                    limit: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``limit`` labelled documents to learn from.

    Documents of the held-out fold, without text or without a 0/1 label are left
    out.  Copies and near copies with one label count once, so that a passage
    copied thousands of times cannot outweigh the rest; a document labelled both
    ways counts as 1.  The choice is among four times as many labelled documents,
    taken by a hash of their ids.
    """
    known = (labels.where(F.col(label).isin(0, 1) & (fold("doc_id", folds) != held))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(4 * limit))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    # Rows of two numbers, at most 4 * ``limit`` and ``limit`` of them, reach every task.
    distinct = (texts.join(F.broadcast(known), "doc_id").select("doc_id", "label", copy_key(F.col("text")).alias("_copy"))
                .groupBy("_copy", "label").agg(F.min("doc_id").alias("doc_id")))
    chosen = distinct.select("doc_id", "label").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "label")


def letters_only(text: str) -> bytes:
    """The lower-case letter runs of a text, one space apart, as UTF-8."""
    return NOT_LETTERS.sub(" ", text.lower()).encode("utf-8", "surrogatepass").strip()


def small_or_not(stored: DataFrame, rows: int = 200_000) -> DataFrame:
    """A stored table, marked for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(stored) if stored.limit(rows + 1).count() <= rows else stored
