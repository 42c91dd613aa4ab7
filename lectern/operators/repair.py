"""Repairs of stored values: tag spellings, usernames, links that lead nowhere, several details rows for a talk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import clock_seconds, duration_seconds, normal_form
from lectern.functions.time import utc_text
from lectern.operators.catalog import THEME_KEYWORDS
from lectern.operators.skew import salted_join
from lectern.session import materialize

# How the target of a link is found, in the order in which the ways are tried.
LINK_REPAIRS = ("kept", "trimmed", "by_title")


def tag_spellings(tags: DataFrame, keywords=THEME_KEYWORDS) -> DataFrame:
    """``(normal, spelling)``: the one spelling of all tags that share a normal form.

    A keyword keeps its own spelling.  Any other tag takes the one that most talks
    carry, without the spaces around it; ties go to the first in binary order.
    """
    carried = (tags.select("id", normal_form("tag").alias("normal"), F.trim("tag").alias("spelling"))
               .where("normal <> ''").distinct().groupBy("normal", "spelling").agg(F.count("id").alias("n")))
    common = carried.groupBy("normal").agg(F.min(F.struct(-F.col("n"), "spelling")).alias("first"))
    fixed = F.create_map(*[c for k in keywords for c in (F.lit(k.lower()), F.lit(k))])
    return common.select("normal", F.coalesce(F.try_element_at(fixed, F.col("normal")), F.col("first.spelling")).alias("spelling"))


def repaired_tags(tags: DataFrame, spellings: DataFrame) -> DataFrame:
    """``(id, tag, repaired)``: each talk's distinct tags in their one spelling.

    ``repaired`` tells that the talk did not carry this very spelling before.
    Null and blank tags are dropped.
    """
    rows = tags.select("id", "tag", normal_form("tag").alias("normal")).where("normal <> ''").distinct()
    return (salted_join(rows, spellings, "normal").groupBy("id", "spelling")
            .agg((~F.max(F.col("tag") == F.col("spelling"))).alias("repaired"))
            .select("id", F.col("spelling").alias("tag"), "repaired"))


def repaired_accounts(accounts: DataFrame) -> DataFrame:
    """``accounts`` with usernames in lower case where that name is free, and a ``status``.

    A name goes to the account that is stored under it already, else to the
    smallest ``_id`` among those that differ from it in case only.  ``status`` is
    'missing' (no username), 'kept', 'renamed' or 'conflict' (another account has
    the name; the stored spelling stays).
    """
    rows = accounts.withColumn("_name", F.when(F.col("username") != "", F.lower("username")))
    owners = (rows.where(F.col("_name").isNotNull()).groupBy("_name")
              .agg(F.min(F.struct(F.col("username") != F.col("_name"), "_id"))["_id"].alias("_owner")))
    own = F.col("_owner") == F.col("_id")
    status = (F.when(F.col("_name").isNull(), "missing").when(~own, "conflict")
              .when(F.col("username") == F.col("_name"), "kept").otherwise("renamed"))
    return (salted_join(rows, owners, "_name", how="left").withColumn("status", status)
            .withColumn("username", F.when(F.col("status") == "renamed", F.col("_name")).otherwise(F.col("username")))
            .select(*accounts.columns, "status"))


def linked_talks(talks: DataFrame, related: DataFrame) -> DataFrame:
    """``(edge, target, step)``: every row of ``related`` with the talk that it means.

    ``target`` holds the ``id`` and ``title`` of that talk, and ``step`` the place in ``LINK_REPAIRS`` of the
    way that found it: the target id as it is, without the spaces around it, or the
    only talk with the recorded title.  Both are null if none does.  Each way is tried
    only on the rows that the earlier ones left.
    """
    titles = talks.where("id IS NOT NULL").groupBy("id").agg(F.min("title").alias("title"))
    target = F.struct("id", "title").alias("target")
    by_id = titles.select(F.col("id").alias("key"), target)
    only = (talks.where("id IS NOT NULL AND title IS NOT NULL").groupBy(F.col("title").alias("key"))
            .agg(F.min("id").alias("id"), F.max("id").alias("_last")).where("id = _last"))
    by_title = only.join(titles, "id").select("key", target)

    rows, found = related.select(F.struct("*").alias("edge")), None
    tries = ((F.col("edge.related_id"), by_id), (F.trim("edge.related_id"), by_id), (F.col("edge.title"), by_title))
    for step, (key, known) in enumerate(tries):
        tried = materialize(salted_join(rows.withColumn("key", key), known, "key", how="left"), "links")
        hits = tried.where("target IS NOT NULL").select("edge", "target", F.lit(step).alias("step"))
        found = hits if found is None else found.unionByName(hits)
        rows = tried.where("target IS NULL").select("edge")
    return found.unionByName(rows, allowMissingColumns=True)


def repaired_links(linked: DataFrame) -> DataFrame:
    """``(id, related_id, title, repair)``: the distinct links of :func:`linked_talks` that lead to a talk."""
    names = F.array(*[F.lit(name) for name in LINK_REPAIRS])
    return (linked.where("target IS NOT NULL").groupBy("edge.id", F.col("target.id").alias("related_id"))
            .agg(F.min("target.title").alias("title"), F.min("step").alias("step"))
            .select("id", "related_id", "title", F.get(names, F.col("step")).alias("repair")))


def read_details(details: DataFrame) -> DataFrame:
    """``details`` with ``_seconds`` and ``_time``: the length and the date that can be read, else null."""
    seconds = F.coalesce(duration_seconds("duration"), clock_seconds("duration"))
    return details.withColumns({"_seconds": F.when(seconds >= 0, seconds), "_time": utc_text("publishedAt")})


def repaired_details(read: DataFrame) -> DataFrame:
    """One row for each id of :func:`read_details`, each column chosen separately among the rows of the id.

    That is the longest description (the first in binary order among equally long ones), the
    greatest length, the latest date and an analysis with phrases; null where no row has
    one.  ``conflict`` tells that readable values of the id differ.
    """
    text, analysis = F.col("description"), F.col("comprehend_analysis")
    differs = F.lit(False)
    for c in ("description", "_seconds", "_time"):
        differs = differs | F.coalesce(F.min(c) < F.max(c), F.lit(False))
    return read.groupBy("id").agg(
        F.min(F.when(text.isNotNull(), F.struct(-F.length(text), text.alias("text"))))["text"].alias("description"),
        F.max("_seconds").cast("string").alias("duration"), F.max("_time").alias("publishedAt"),
        F.min(F.when(analysis["KeyPhrases"].isNotNull(), analysis)).alias("comprehend_analysis"), differs.alias("conflict"))


def unreadable_details(read: DataFrame) -> DataFrame:
    """``(id, column, value)``: lengths and dates of :func:`read_details` that are given but cannot be read."""
    values = [F.when(F.col(c).isNull(), F.struct(F.lit(name).alias("column"), F.col(name).alias("value")))
              for name, c in (("duration", "_seconds"), ("publishedAt", "_time"))]
    return read.select("id", F.explode(F.array(*values)).alias("v")).where("v.value IS NOT NULL").select("id", "v.column", "v.value")
