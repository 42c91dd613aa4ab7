"""Key-phrase queries over the description corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.operators import phrases as P
from lectern.operators.paths import PATH_THEMES
from lectern.operators.quality import publication_year
from lectern.operators.recommend import answer_requests, watch_next_all as _watch_next_all
from lectern.plans.catalog import stored_talk_rows
from lectern.session import materialize
from lectern.sources.tables import TalkTables


def _phrases(spark: SparkSession, root: str) -> DataFrame:
    return P.key_phrases(TalkTables(spark, root).details)


def key_phrases(spark: SparkSession, root: str) -> DataFrame:
    return _phrases(spark, root)


def phrase_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return P.phrase_frequency(P.phrase_counts(TalkTables(spark, root).details))


def phrase_trends_by_year(spark: SparkSession, root: str) -> DataFrame:
    details = TalkTables(spark, root).details
    years = (details.select("id", publication_year().alias("year"))
             .where(F.col("year").isNotNull()).distinct())
    flat = P.key_phrases(details).select("id", F.explode("key_phrases").alias("phrase"))
    return flat.join(years, "id").groupBy("year", "phrase").agg(F.count(F.lit(1)).alias("talks"))


def top_phrases_per_theme(spark: SparkSession, root: str, themes=PATH_THEMES, top: int = 20) -> DataFrame:
    t = TalkTables(spark, root)
    members = (t.tags.where(F.col("tag").isin(list(themes)))
               .select("id", F.col("tag").alias("theme")).distinct())
    flat = P.key_phrases(t.details).select("id", F.explode("key_phrases").alias("phrase"))
    counts = members.join(flat, "id").groupBy("theme", "phrase").agg(F.count(F.lit(1)).alias("talks"))
    best = Window.partitionBy("theme").orderBy(F.col("talks").desc(), F.col("phrase"))
    return (counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("theme", F.col("rank").cast("int").alias("rank"), "phrase", "talks"))


def stored_phrase_agreement(spark: SparkSession, root: str) -> DataFrame:
    details = TalkTables(spark, root).details
    return P.phrase_agreement(details, P.key_phrases(details))


def _shared(spark: SparkSession, root: str, stored: DataFrame, suggestions: DataFrame) -> DataFrame:
    """``suggestions`` with the shared phrases; both of their talks are in the stored catalog."""
    details = TalkTables(spark, root).details
    phrases = materialize(P.key_phrases(details, ids=stored.select(F.col("_id").alias("id")).distinct()))
    return P.shared_phrases(suggestions, phrases, P.stored_phrases(details))


def shared_phrases(spark: SparkSession, root: str) -> DataFrame:
    stored = stored_talk_rows(spark, root)
    return _shared(spark, root, stored, _watch_next_all(stored)).select("source_id", "_id", "common_phrases")


def watch_next_enriched_request_job(spark: SparkSession, root: str) -> DataFrame:
    """Bulk watch-next answers whose suggestions carry the phrases shared with the request."""
    stored = stored_talk_rows(spark, root)
    suggestions = materialize(_watch_next_all(stored))
    enriched = _shared(spark, root, stored, suggestions)
    return (answer_requests(TalkTables(spark, root).watch_requests, stored, enriched)
            .select("request_id", "status", "suggestions"))
