""""Watch next" suggestions for every stored talk, and bulk answers to requests.

A talk is served by its links when any link resolves to a stored talk (all of
them, no limit, a self link included); otherwise by the three smallest ids among
other stored talks that share a tag with it.  Ids compare as strings, so '10'
sorts before '9'.

The fallback is the costly part: applied to every talk, "other talks sharing a
tag" is quadratic in tag popularity.  It is cut exactly by keeping, per tag, only
the ``k + 1`` smallest ids before the join: a winner for source S is preceded in
any of S's tags by at most ``k - 1`` other winners and S itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.catalog import stored_talks
from lectern.operators.skew import hot_keys, salted_join
from lectern.session import materialize

FALLBACK_LIMIT = 3


def link_suggestions(talks: DataFrame) -> DataFrame:
    """``(source_id, _id, title, url)``: distinct link targets that are stored talks."""
    ids = talks.select("_id", "title", "url")
    edges = talks.select(F.col("_id").alias("source_id"),
                         F.explode(F.array_distinct("WatchNext_id")).alias("_id"))
    # Popular talks are the target of many links: split those keys over tasks.
    return salted_join(edges, ids, "_id").select("source_id", "_id", "title", "url")


def tag_suggestions(talks: DataFrame, served: DataFrame, k: int = FALLBACK_LIMIT) -> DataFrame:
    """``(source_id, _id, title, url)``: k smallest other ids sharing a tag, for unserved talks."""
    tagged = talks.select("_id", "title", "url", F.explode(F.array_distinct("tags")).alias("tag"))
    # k + 1 smallest ids per tag; the limit runs map-side too (partial window group
    # limit), so even the most popular tag ships only a few rows per partition.
    first = Window.partitionBy("tag").orderBy("_id")
    candidates = (tagged.withColumn("_r", F.row_number().over(first))
                  .where(F.col("_r") <= k + 1)
                  .select("tag", F.col("_id").alias("cand"), "title", "url"))
    sources = (tagged.select(F.col("_id").alias("source_id"), "tag")
               .join(served, "source_id", "left_anti"))
    pairs = (salted_join(sources, candidates, "tag")
             .where(F.col("cand") != F.col("source_id"))
             .select("source_id", "cand", "title", "url")
             .dropDuplicates(["source_id", "cand"]))
    best = Window.partitionBy("source_id").orderBy("cand")
    return (pairs.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k)
            .select("source_id", F.col("cand").alias("_id"), "title", "url"))


def watch_next_all(stored: DataFrame, k: int = FALLBACK_LIMIT) -> DataFrame:
    """``(source_id, _id, title, url, via)`` for every stored talk; via is 'link' or 'tag'."""
    talks = stored_talks(stored)
    links = link_suggestions(talks)
    served = links.select("source_id").distinct()
    tags = tag_suggestions(talks, served, k)
    return (links.withColumn("via", F.lit("link"))
            .unionByName(tags.withColumn("via", F.lit("tag"))))


def suggestion_lists(suggestions: DataFrame) -> DataFrame:
    """``(source_id, suggestions)``: each talk's suggestions as one array sorted by ``_id``.

    A suggestion holds ``common_phrases`` too if ``suggestions`` has that column.
    """
    fields = ["_id", "title", "url"] + [c for c in suggestions.columns if c == "common_phrases"]
    return suggestions.groupBy("source_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("suggestions"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; redelivered copies are identical rows."""
    return requests.dropDuplicates(["request_id"])


def request_status(requests: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Requests with ``status``: 'invalid', 'not_found' or 'ok' (exact id text).

    ``stored_ids`` holds one ``_id`` per stored talk.  The flagship talk draws a
    large share of requests, so the lookup join splits hot ids across tasks.
    """
    known = stored_ids.select(F.col("_id").alias("id"), F.lit(True).alias("_found"))
    joined = salted_join(requests, known, "id", how="left")
    status = (F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("invalid"))
              .when(F.col("_found").isNull(), F.lit("not_found"))
              .otherwise(F.lit("ok")))
    return joined.withColumn("status", status).drop("_found")


def answer_requests(requests: DataFrame, stored: DataFrame, suggestions: DataFrame | None = None) -> DataFrame:
    """``(request_id, ts, id, status, suggestions)`` for every distinct request.

    Suggestions are computed once per talk and then looked up, so a talk's
    answer never depends on which request asks and a hot talk costs one row.  Hot ids are
    counted in the raw log, copies included, so that distinct requests are found only once.
    """
    talks = stored_talks(stored)
    if suggestions is None:
        suggestions = watch_next_all(stored)
    per_talk = (talks.select("_id")
                .join(suggestion_lists(suggestions).withColumnRenamed("source_id", "_id"), "_id", "left")
                .select(F.col("_id").alias("id"), F.lit(True).alias("_found"), "suggestions"))
    hot = materialize(hot_keys(requests, "id"), "hot_keys")
    joined = salted_join(distinct_requests(requests), per_talk, "id", how="left", hot=hot)
    status = (F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("invalid"))
              .when(F.col("_found").isNull(), F.lit("not_found"))
              .otherwise(F.lit("ok")))
    empty = F.array().cast(per_talk.schema["suggestions"].dataType)
    return joined.select(
        "request_id", "ts", "id", status.alias("status"),
        F.when(status == "ok", F.coalesce(F.col("suggestions"), empty)).otherwise(empty).alias("suggestions"))
