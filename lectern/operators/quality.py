"""Data-quality audits over the raw talk tables.

Every audit aggregates before it joins: counts per id (or per target) are
combined map-side, and only the small per-key results meet the talk list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import duration_seconds, duration_status, normal_form
from lectern.operators.catalog import THEME_KEYWORDS, theme_overlap
from lectern.operators.skew import salted_join


def _ids(df: DataFrame, col: str = "id") -> DataFrame:
    return df.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()


def detail_duplicates(details: DataFrame) -> DataFrame:
    """Ids with two or more detail rows: ``rows`` and distinct ``versions`` (nulls equal)."""
    versions = details.groupBy(*details.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("id").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2))


def duration_audit(details: DataFrame) -> DataFrame:
    """``(id, raw, seconds, status)`` for every detail row."""
    return details.select("id", F.col("duration").alias("raw"),
                          duration_seconds("duration").alias("seconds"),
                          duration_status("duration").alias("status"))


def unmatched_ids(talks: DataFrame, details: DataFrame) -> DataFrame:
    """Ids only in the talk list ('talk_only') or only in the details ('details_only')."""
    t, d = _ids(talks), _ids(details)
    return (t.join(d, "id", "left_anti").withColumn("side", F.lit("talk_only"))
            .unionByName(d.join(t, "id", "left_anti").withColumn("side", F.lit("details_only"))))


def orphan_tags(talks: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag rows per id for ids that are not talks (null tags and repeats counted)."""
    per_id = tags.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    return per_id.join(_ids(talks), "id", "left_anti")


def dangling_links(talks: DataFrame, related: DataFrame) -> DataFrame:
    """Edge targets that are not talks, with distinct sources and edge rows."""
    per_target = (related.where(F.col("related_id").isNotNull())
                  .groupBy("related_id")
                  .agg(F.count_distinct("id").alias("sources"), F.count(F.lit(1)).alias("edges")))
    return per_target.join(_ids(talks).withColumnRenamed("id", "related_id"), "related_id", "left_anti")


def tag_case_variants(tags: DataFrame) -> DataFrame:
    """Normal forms written more than one way, with the spellings and talks."""
    named = tags.where(F.col("tag").isNotNull()).withColumn("normal_tag", normal_form("tag"))
    return (named.groupBy("normal_tag")
            .agg(F.sort_array(F.collect_set("tag")).alias("spellings"),
                 F.count_distinct("id").alias("talks"))
            .where(F.size("spellings") >= 2))


def quality_summary(talks: DataFrame, details: DataFrame, tags: DataFrame, related: DataFrame) -> DataFrame:
    """Nine named checks with the number of offending items each."""
    spark = talks.sparkSession
    talk_ids = _ids(talks)

    def scalar(df: DataFrame, expr) -> F.Column:
        return df.select(expr).scalar()

    def n(df: DataFrame):
        return scalar(df, F.count(F.lit(1)))

    sides = unmatched_ids(talks, details)
    edges = related.where(F.col("related_id").isNotNull())
    checks = [
        ("repeated_talk_rows", n(talks) - n(talks.distinct())),
        ("talks_without_details", n(sides.where(F.col("side") == "talk_only"))),
        ("details_without_talks", n(sides.where(F.col("side") == "details_only"))),
        ("ids_with_several_details", n(detail_duplicates(details))),
        ("bad_durations", n(duration_audit(details).where(F.col("status") == "bad"))),
        ("orphan_tag_rows", F.coalesce(scalar(orphan_tags(talks, tags), F.sum("rows")), F.lit(0))),
        ("repeated_tag_rows", n(tags) - n(tags.distinct())),
        ("dangling_edges", n(edges.join(talk_ids.withColumnRenamed("id", "related_id"), "related_id", "left_anti"))),
        ("self_links", n(related.where(F.col("related_id") == F.col("id")))),
    ]
    one = spark.range(1)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), value.cast("bigint").alias("value")) for name, value in checks
    ])).alias("c")).select("c.check", "c.value")


def speaker_summary(talks: DataFrame, details: DataFrame) -> DataFrame:
    """Talks per speaker with the first and last publication text."""
    speakers = (talks.select("id", F.explode(F.split(F.col("speakers"), ", ")).alias("speaker"))
                .select("id", F.trim("speaker").alias("speaker"))
                .where(F.col("speaker") != "").distinct())
    published = (details.where(F.col("publishedAt").isNotNull()).groupBy("id")
                 .agg(F.min("publishedAt").alias("_first"), F.max("publishedAt").alias("_last")))
    return (speakers.join(published, "id", "left").groupBy("speaker")
            .agg(F.count(F.lit(1)).alias("talks"), F.min("_first").alias("first_published"),
                 F.max("_last").alias("last_published")))


def publication_year(c="publishedAt"):
    head = F.substring(F.col(c), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def talks_per_year(details: DataFrame) -> DataFrame:
    rows = details.select("id", publication_year().alias("year"), duration_seconds("duration").alias("s"))
    return (rows.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("talks"),
                 F.sum("s").alias("seconds")))


def tag_popularity(tags: DataFrame, stored: DataFrame) -> DataFrame:
    raw = (tags.where(F.col("tag").isNotNull()).groupBy("tag")
           .agg(F.count_distinct("id").alias("talks"), F.count(F.lit(1)).alias("rows")))
    on_theme = (stored.select("_id", F.explode(F.array_distinct("tags")).alias("tag")).distinct()
                .groupBy("tag").agg(F.count(F.lit(1)).alias("_stored")))
    return (raw.join(on_theme, "tag", "left")
            .select("tag", "talks", "rows", F.coalesce("_stored", F.lit(0)).cast("bigint").alias("stored_talks")))


def keyword_coverage(tags: DataFrame, stored: DataFrame, keywords=THEME_KEYWORDS) -> DataFrame:
    """Per keyword: talks tagged exactly, stored talks carrying it, and near misses."""
    spark = tags.sparkSession
    kws = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    kws = kws.withColumn("_norm", normal_form("keyword"))
    # The keyword list is a fixed literal of a few rows: broadcasting it is bounded.
    near = (tags.where(F.col("tag").isNotNull()).withColumn("_norm", normal_form("tag"))
            .join(F.broadcast(kws), "_norm")
            .groupBy("keyword", "id").agg(F.max((F.col("tag") == F.col("keyword")).cast("int")).alias("_exact")))
    per_kw = near.groupBy("keyword").agg(
        F.sum("_exact").alias("tagged_talks"),
        F.sum(1 - F.col("_exact")).alias("near_miss_talks"))
    stored_kw = (stored.select("_id", F.explode(F.array_distinct("tags")).alias("keyword")).distinct()
                 .join(F.broadcast(kws.select("keyword")), "keyword")
                 .groupBy("keyword").agg(F.count(F.lit(1)).alias("stored_talks")))
    return (kws.select("keyword").join(per_kw, "keyword", "left").join(stored_kw, "keyword", "left")
            .select("keyword",
                    F.coalesce("tagged_talks", F.lit(0)).cast("bigint").alias("tagged_talks"),
                    F.coalesce("stored_talks", F.lit(0)).cast("bigint").alias("stored_talks"),
                    F.coalesce("near_miss_talks", F.lit(0)).cast("bigint").alias("near_miss_talks")))


def overlap_histogram(catalog: DataFrame, keywords=THEME_KEYWORDS) -> DataFrame:
    return (catalog.select("_id", theme_overlap("tags", keywords).cast("int").alias("overlap"))
            .groupBy("overlap").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_id").alias("talks")))


def title_drift(talks: DataFrame, related: DataFrame) -> DataFrame:
    """Edges whose recorded title is null or differs from the target's current title."""
    edges = (related.where(F.col("related_id").isNotNull())
             .select("id", "related_id", F.col("title").alias("recorded_title")).distinct())
    current = (talks.select(F.col("id").alias("related_id"), F.col("title").alias("current_title"))
               .dropDuplicates(["related_id"]))
    joined = salted_join(edges, current, "related_id")
    return (joined.where(F.col("recorded_title").isNull() | (F.col("recorded_title") != F.col("current_title")))
            .select("id", "related_id", "recorded_title", "current_title"))


def redeliveries(requests: DataFrame) -> DataFrame:
    return (requests.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def tag_cooccurrence(tags: DataFrame) -> DataFrame:
    """Talks per unordered pair of tags carried together.

    Pairs are generated inside each talk's own (small) tag array, so no join is
    needed; the pair counts are then combined map-side.
    """
    per_talk = (tags.where(F.col("tag").isNotNull()).groupBy("id")
                .agg(F.array_sort(F.collect_set("tag")).alias("t")))
    pairs = per_talk.select(F.explode(F.flatten(F.transform(
        "t", lambda x, i: F.transform(F.slice("t", i + 2, F.greatest(F.size("t") - i - 1, F.lit(0))),
                                      lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")))))).alias("p"))
    return pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("talks"))
