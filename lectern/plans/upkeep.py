"""Jobs that keep stored collections right: catalog upserts and repairs of tags, accounts, links and details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.operators.catalog import build_catalog, filter_by_theme
from lectern.operators.repair import (
    linked_talks,
    read_details,
    repaired_accounts,
    repaired_details,
    repaired_links,
    repaired_tags,
    tag_spellings,
    unreadable_details,
)
from lectern.session import materialize, run_folder
from lectern.sources.documents import duplicate_keys
from lectern.sources.tables import TalkTables
from lectern.sources.versions import add_version, compact, current_documents, live_writes, logged_rows

CHANGES = T.StructType([T.StructField("change_id", T.LongType()), T.StructField("id", T.StringType()),
                        T.StructField("tag", T.StringType())])

# Writes after which a merge first stores the collection as one version again, so that reads stay fast.
MOST_WRITES = 20


def _one_per_id(rows: DataFrame, key: str = "_id") -> DataFrame:
    """One whole row per ``key``: the least by its values, so that every run keeps the same."""
    rest = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.min(F.struct(*rest)).alias("doc")).select(key, "doc.*")


def load_catalog(tables: TalkTables, path: str) -> T.StructType:
    """Store the on-theme catalog as a new collection at ``path`` and return its schema.

    Ids with several catalog rows keep one of them; ``repeated_keys`` lists them with their counts.
    """
    rows = materialize(filter_by_theme(build_catalog(tables.talks, tables.details, tables.tags, tables.related)), "catalog")
    add_version(tables.spark, path, documents=_one_per_id(rows), repeated_keys=duplicate_keys(rows),
                changes=tables.spark.createDataFrame([], CHANGES))
    return rows.schema


def merge_into_catalog(tables: TalkTables, path: str, schema: T.StructType, changes: DataFrame) -> DataFrame:
    """Merge added tags into the collection at ``path``; returns it with a ``change`` column.

    Only talks that a new change names are built again, from the raw tables and all
    changes merged so far, and only their documents are written.  ``change`` is
    'inserted', 'replaced' or 'kept'.  Changes are known by ``change_id``, and they
    are stored together with the documents, so merging them again changes nothing.
    """
    spark = tables.spark
    merged = logged_rows(spark, path, "changes", CHANGES).drop("version")
    known = merged.select(F.col("change_id").alias("_known"))
    new = materialize(changes.where(F.col("tag").isNotNull()).dropDuplicates(["change_id"])
                      .join(known, F.col("change_id").eqNullSafe(F.col("_known")), "left_anti")
                      .select(*CHANGES.fieldNames()), "new_changes")
    if len(live_writes(spark, path)) >= MOST_WRITES:
        compact(spark, path, schema)
    before = current_documents(spark, path, schema)
    if new.isEmpty():
        return before.drop("version").withColumn("change", F.lit("kept"))
    touched = new.select("id").distinct()

    def only(df: DataFrame) -> DataFrame:
        return df.join(touched, "id", "left_semi")

    tags = only(tables.tags.select("id", "tag").unionByName(merged.select("id", "tag")).unionByName(new.select("id", "tag")))
    rows = materialize(filter_by_theme(build_catalog(only(tables.talks), only(tables.details), tags, only(tables.related))), "rebuilt")
    stored = materialize(before.select("_id"), "stored_ids").withColumn("_stored", F.lit(True))
    version = add_version(spark, path, documents=_one_per_id(rows), repeated_keys=duplicate_keys(rows), changes=new)
    change = (F.when(F.col("version") < version, "kept").when(F.col("_stored"), "replaced").otherwise("inserted"))
    return (current_documents(spark, path, schema).join(stored, "_id", "left")
            .select(*schema.fieldNames(), change.alias("change")))


def stored_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Load the catalog into a fresh collection, merge all tag changes and read it back."""
    tables, path = TalkTables(spark, root), run_folder(spark, "catalog_collection")
    return merge_into_catalog(tables, path, load_catalog(tables, path), tables.tag_changes)


def run_tag_repair_job(tags: DataFrame, target: str) -> DataFrame:
    """Store the repaired tags in ``target``/tags and each replaced spelling with its new one in ``target``/spellings."""
    spark = tags.sparkSession
    spellings = materialize(tag_spellings(tags), "spellings")
    repaired_tags(tags, spellings).write.parquet(f"{target}/tags")
    used = tags.select("tag").distinct().withColumn("normal", F.lower(F.trim("tag")))
    (used.join(spellings, "normal").where("tag <> spelling").select("tag", "spelling")
     .write.parquet(f"{target}/spellings"))
    return spark.read.parquet(f"{target}/tags")


def tag_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Every talk's tags in one spelling each."""
    return run_tag_repair_job(TalkTables(spark, root).tags, run_folder(spark, "tag_repair"))


def run_account_repair_job(accounts: DataFrame, target: str) -> DataFrame:
    """Store all accounts with repaired usernames in ``target``/accounts and the conflicts in ``target``/conflicts.

    Returns ``_id, username, status``; passwords stay in the stored accounts.
    """
    repaired = repaired_accounts(accounts)
    repaired.drop("status").write.parquet(f"{target}/accounts")
    rows = materialize(repaired.select("_id", "username", "status"), "account_names")
    rows.where("status = 'conflict'").drop("status").write.parquet(f"{target}/conflicts")
    return rows


def account_name_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """The username and the outcome of the repair for every account."""
    return run_account_repair_job(TalkTables(spark, root).accounts, run_folder(spark, "account_repair"))


def run_link_repair_job(talks: DataFrame, related: DataFrame, target: str) -> DataFrame:
    """Store the links that lead to a talk in ``target``/related_talks.parquet and the other rows in ``target``/unresolved."""
    linked = linked_talks(talks, related)
    links = materialize(repaired_links(linked), "repaired_links")
    links.drop("repair").write.parquet(f"{target}/related_talks.parquet")
    linked.where("target IS NULL").select("edge.*").write.parquet(f"{target}/unresolved")
    return links


def related_link_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Every watch-next link with a talk as its target, and how the target was found."""
    t = TalkTables(spark, root)
    return run_link_repair_job(t.talks, t.related, run_folder(spark, "link_repair"))


def run_export_repair_job(talks: DataFrame, details: DataFrame, target: str) -> DataFrame:
    """Store one details row per id and each talk once, under the names of their tables in ``target``.

    Lengths and dates that cannot be read go to ``target``/unreadable for review.
    """
    read = read_details(details)
    rows = materialize(repaired_details(read), "repaired_details")
    rows.drop("conflict").write.parquet(f"{target}/talk_details.parquet")
    _one_per_id(talks, "id").write.parquet(f"{target}/talks.parquet")
    unreadable_details(read).write.parquet(f"{target}/unreadable")
    return rows


def talk_export_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """One details row for each talk, with a readable length and date."""
    t = TalkTables(spark, root)
    return run_export_repair_job(t.talks, t.details, run_folder(spark, "export_repair"))
