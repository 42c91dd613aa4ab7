"""Audit and summary queries over the raw talk tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import quality as Q
from lectern.plans.catalog import catalog_rows, stored_catalog, theme_filter
from lectern.session import run_folder
from lectern.sources.tables import TalkTables


def detail_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    return Q.detail_duplicates(TalkTables(spark, root).details)


def duration_parse_audit(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every detail row's duration classified; 'bad' rows also go to a quarantine folder."""
    audit = Q.duration_audit(TalkTables(spark, root).details)
    audit.where(F.col("status") == "bad").write.mode("overwrite").parquet(
        quarantine or run_folder(spark, "duration_quarantine"))
    return audit


def talks_without_details(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return Q.unmatched_ids(t.talks, t.details)


def orphan_tag_rows(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return Q.orphan_tags(t.talks, t.tags)


def dangling_related_links(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return Q.dangling_links(t.talks, t.related)


def tag_case_variants(spark: SparkSession, root: str) -> DataFrame:
    return Q.tag_case_variants(TalkTables(spark, root).tags)


def catalog_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return Q.quality_summary(t.talks, t.details, t.tags, t.related)


def speaker_talk_summary(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return Q.speaker_summary(t.talks, t.details)


def talks_per_year(spark: SparkSession, root: str) -> DataFrame:
    return Q.talks_per_year(TalkTables(spark, root).details)


def tag_popularity(spark: SparkSession, root: str) -> DataFrame:
    return Q.tag_popularity(TalkTables(spark, root).tags, theme_filter(spark, root))


def theme_keyword_coverage(spark: SparkSession, root: str) -> DataFrame:
    return Q.keyword_coverage(TalkTables(spark, root).tags, theme_filter(spark, root))


def theme_overlap_histogram(spark: SparkSession, root: str) -> DataFrame:
    return Q.overlap_histogram(catalog_rows(spark, root))


def related_title_drift(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return Q.title_drift(t.talks, t.related)


def request_redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.redeliveries(TalkTables(spark, root).watch_requests)


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return Q.tag_cooccurrence(TalkTables(spark, root).tags)
