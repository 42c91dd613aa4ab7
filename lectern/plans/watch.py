""""Watch next" queries: precomputed suggestions and bulk request analytics.

Request analytics pre-aggregate requests per requested talk before touching the
suggestion tables, so the flagship talk (a large share of all requests) becomes
one row early, instead of a hot key in every later join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.time import utc_date, utc_month
from lectern.operators.catalog import stored_talks
from lectern.operators.paths import PATH_THEMES
from lectern.operators.recommend import answer_requests, watch_next_all as _watch_next_all
from lectern.plans.catalog import stored_catalog, stored_talk_rows
from lectern.sources.tables import TalkTables


def watch_next_all(spark: SparkSession, root: str) -> DataFrame:
    return _watch_next_all(stored_catalog(spark, root))


def watch_next_links(spark: SparkSession, root: str) -> DataFrame:
    return watch_next_all(spark, root).where(F.col("via") == "link").drop("via")


def watch_next_fallback(spark: SparkSession, root: str) -> DataFrame:
    return watch_next_all(spark, root).where(F.col("via") == "tag").drop("via")


def watch_next_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How stored talks are served: 'link', 'tag' or 'none'; always three rows."""
    stored = stored_catalog(spark, root)
    served = (_watch_next_all(stored).groupBy("source_id")
              .agg(F.first("via").alias("outcome"), F.count(F.lit(1)).alias("_n")))
    per_talk = (stored.select("_id").distinct()
                .join(served.withColumnRenamed("source_id", "_id"), "_id", "left")
                .select(F.coalesce("outcome", F.lit("none")).alias("outcome"),
                        F.coalesce("_n", F.lit(0)).alias("_n")))
    counts = per_talk.groupBy("outcome").agg(F.count(F.lit(1)).alias("talks"), F.sum("_n").alias("suggestions"))
    outcomes = spark.createDataFrame([("link",), ("tag",), ("none",)], "outcome string")
    return (outcomes.join(counts, "outcome", "left")
            .select("outcome", F.coalesce("talks", F.lit(0)).cast("bigint").alias("talks"),
                    F.coalesce("suggestions", F.lit(0)).cast("bigint").alias("suggestions")))


def answered_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct watch request with status and suggestions (ts and id kept)."""
    return answer_requests(TalkTables(spark, root).watch_requests, stored_talk_rows(spark, root))


def watch_next_request_job(spark: SparkSession, root: str) -> DataFrame:
    return answered_requests(spark, root).select("request_id", "status", "suggestions")


def watch_status_daily(spark: SparkSession, root: str) -> DataFrame:
    rows = answered_requests(spark, root)
    return (rows.groupBy(utc_date("ts").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("requests")))


def _ok_counts(spark: SparkSession, root: str, *extra) -> DataFrame:
    """Answered ('ok') distinct requests counted per requested id (and extra keys)."""
    rows = answered_requests(spark, root).where(F.col("status") == "ok")
    return rows.groupBy("id", *extra).agg(F.count(F.lit(1)).alias("requests"))


def top_requested_talks(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The most requested stored talks by answered requests; ties by id."""
    counts = _ok_counts(spark, root)
    titles = TalkTables(spark, root).talks.select("id", "title").dropDuplicates(["id"])
    best = counts.orderBy(F.col("requests").desc(), F.col("id")).limit(top)
    # Window over the top rows only: at most ``top`` rows reach the single task.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("id"))))
    return (ranked.join(titles, "id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "id", "title", "requests"))


def unknown_talk_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requested ids not in the stored catalog, counted, and whether they are talks at all."""
    rows = answered_requests(spark, root).where(F.col("status") == "not_found")
    counts = rows.groupBy("id").agg(F.count(F.lit(1)).alias("requests"))
    talk_ids = TalkTables(spark, root).talks.select("id").distinct().withColumn("_t", F.lit(True))
    return (counts.join(talk_ids, "id", "left")
            .select("id", "requests", F.coalesce("_t", F.lit(False)).alias("in_talks")))


def suggestion_impressions(spark: SparkSession, root: str) -> DataFrame:
    """How often each talk is shown as a suggestion over answered requests, by kind."""
    stored = stored_catalog(spark, root)
    counts = _ok_counts(spark, root).withColumnRenamed("id", "source_id")
    shown = _watch_next_all(stored).join(counts, "source_id")
    return (shown.groupBy("_id").agg(
        F.sum("requests").alias("impressions"),
        F.sum(F.when(F.col("via") == "link", F.col("requests")).otherwise(0)).alias("by_link"),
        F.sum(F.when(F.col("via") == "tag", F.col("requests")).otherwise(0)).alias("by_tag")))


def requests_per_theme_monthly(spark: SparkSession, root: str, themes=PATH_THEMES) -> DataFrame:
    """Answered requests per theme and UTC month, counted per talk first."""
    stored = stored_catalog(spark, root)
    counts = _ok_counts(spark, root, utc_month("ts").alias("month"))
    talk_themes = (stored_talks(stored)
                   .select(F.col("_id").alias("id"), F.explode(F.array_distinct("tags")).alias("theme"))
                   .where(F.col("theme").isin(list(themes))))
    return (counts.join(talk_themes, "id")
            .groupBy("theme", "month").agg(F.sum("requests").alias("requests")))
