"""Catalog queries and the nightly catalog job.

The job reads the four talk tables as text, builds the nested catalog, keeps the
on-theme talks, refuses to write when an ``_id`` repeats, and otherwise overwrites
the collection keyed by ``_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.catalog import build_catalog as _build, filter_by_theme, stored_talks
from lectern.plans.jobs import JobReport, write_keyed
from lectern.session import materialize, run_folder
from lectern.sources.documents import duplicate_keys
from lectern.sources.tables import TalkTables, read_text_table


def catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return _build(t.talks, t.details, t.tags, t.related)


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The nested, unfiltered catalog."""
    return catalog_rows(spark, root)


def theme_filter(spark: SparkSession, root: str) -> DataFrame:
    """The stored (on-theme) catalog."""
    return filter_by_theme(catalog_rows(spark, root))


def stored_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The on-theme catalog, materialized once for queries that read it many times."""
    return materialize(theme_filter(spark, root))


def stored_talk_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored talk with only what suggestions need, materialized: descriptions are not moved or written."""
    return materialize(stored_talks(theme_filter(spark, root)), "stored_talks")


def catalog_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored-catalog ``_id`` values held by more than one row; they block the write."""
    return duplicate_keys(theme_filter(spark, root), "_id")


def read_talk_inputs(spark: SparkSession, input_dir: str, fmt: str = "parquet"):
    """The four raw talk tables, all atomic columns as text, checked by name."""
    ext = "csv" if fmt == "csv" else fmt

    def read(name, required, quote_escape=True):
        return read_text_table(spark, f"{input_dir}/{name}.{ext}", fmt=fmt, required=required,
                               quote_escape=quote_escape, multi_line=(fmt == "csv"))

    talks = read("talks", ["id"])
    details = read("talk_details", ["id"])
    tags = read("talk_tags", ["id", "tag"], quote_escape=False)
    related = read("related_talks", ["id", "related_id", "title"], quote_escape=False)
    return talks, details, tags, related


def run_catalog_job(spark: SparkSession, input_dir: str, output_dir: str, fmt: str = "parquet",
                    out_fmt: str = "json", log=print) -> JobReport:
    """Build and store the on-theme catalog; a repeated ``_id`` blocks the write."""
    stored = filter_by_theme(_build(*read_talk_inputs(spark, input_dir, fmt)))
    return write_keyed(stored, output_dir, key="_id", fmt=out_fmt, log=log)


def catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the catalog job into a fresh folder and return the rows it stores."""
    return run_catalog_job(spark, root, run_folder(spark, "catalog_job")).rows


def export_catalog_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stored catalog rows as JSON document text, also written as JSON Lines to ``target``.

    Null columns and null struct fields are left out of each document, which is
    what the JSON writer does; arrays keep their order and their null elements.
    """
    stored = theme_filter(spark, root)
    target = target or run_folder(spark, "catalog_documents")
    stored.write.mode("overwrite").json(target)
    body = F.struct(*[F.col(c) for c in stored.columns])
    return stored.select("_id", F.to_json(body, {"ignoreNullFields": "true"}).alias("document"))


def merge_tag_changes(stored: DataFrame, talks: DataFrame, details: DataFrame, tags: DataFrame,
                      related: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert of the stored catalog after tags are added.

    Only talks named by a change are rebuilt: their raw rows are selected with
    semi joins, rebuilt with the changed tag table and filtered again.  Stored
    rows of other talks are kept exactly as written; rebuilt rows replace the
    stored rows of their ``_id`` or are inserted when the talk newly qualifies.
    """
    added = (changes.where(F.col("tag").isNotNull()).dropDuplicates(["change_id"])
             .select("id", "tag"))
    touched = added.select("id").distinct()

    def only(df: DataFrame) -> DataFrame:
        return df.join(touched, "id", "left_semi")

    fresh = filter_by_theme(_build(only(talks), only(details),
                                   only(tags.select("id", "tag")).unionByName(added), only(related)))
    kept = stored.join(touched.withColumnRenamed("id", "_id"), "_id", "left_anti")
    return kept.unionByName(fresh)


def catalog_tag_change_merge(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return merge_tag_changes(theme_filter(spark, root), t.talks, t.details, t.tags, t.related, t.tag_changes)
