"""The nested talk catalog and its theme filter.

``build_catalog`` joins the four raw tables into one row per talk row and detail
row, with the talk's tags and its "watch next" edges nested as arrays.  All four
inputs are keyed by ``id``, so the tag and edge lists are aggregated *before* the
joins (no tags x edges product) and all three joins share one hash partitioning on
``id``: each raw table is shuffled once and the joins add no exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The nineteen theme keywords of the space-talk catalog, compared exactly
# (case and spaces count).
THEME_KEYWORDS = (
    "space", "aliens", "asteroid", "astronomy", "Big Bang", "dark matter",
    "exploration", "evolution", "innovation", "Mars", "Moon", "planets", "NASA",
    "quantum", "rocket science", "Solar System", "Sun", "String Theory", "Universe",
)

# Minimum number of distinct theme keywords a stored talk must carry.
MIN_THEME_OVERLAP = 3

CATALOG_TAIL = ("tags", "WatchNext_id", "WatchNext_title")


def tag_lists(tags: DataFrame) -> DataFrame:
    """``(id, tags)``: non-null tags sorted by binary order, repeats kept.

    An id whose tag values are all null gets ``[]``; an id without rows gets no row.
    """
    return tags.groupBy("id").agg(F.sort_array(F.collect_list("tag")).alias("tags"))


def edge_lists(related: DataFrame) -> DataFrame:
    """``(id, WatchNext_id, WatchNext_title)`` as parallel arrays.

    Edges with a null target are dropped and exact repeats count once.  Ids and
    titles are collected as one struct so the two arrays stay aligned (a null
    title keeps its slot); the structs sort by target, then title, null first.
    """
    edges = (related.where(F.col("related_id").isNotNull()).dropDuplicates()
             .select("id", "related_id", "title"))
    lists = edges.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("related_id", "title"))).alias("_edges"))
    return lists.select(
        "id",
        F.col("_edges.related_id").alias("WatchNext_id"),
        F.col("_edges.title").alias("WatchNext_title"),
    )


def build_catalog(talks: DataFrame, details: DataFrame, tags: DataFrame,
                  related: DataFrame | None = None) -> DataFrame:
    """One nested row per talks row and matching details row (left joins on ``id``).

    Detail columns whose names clash with talk columns are kept with a
    ``details_`` prefix.  Repeated rows on either side multiply, as a join does.
    """
    talk_cols = [c for c in talks.columns if c != "id"]
    detail_cols = [c for c in details.columns if c != "id"]
    renamed = [F.col(f"`{c}`").alias(f"details_{c}" if c in talk_cols or c in CATALOG_TAIL else c)
               for c in detail_cols]
    details = details.select("id", *renamed)
    out = (talks.join(details, "id", "left")
           .join(tag_lists(tags), "id", "left"))
    if related is not None:
        out = out.join(edge_lists(related), "id", "left")
    else:
        out = (out.withColumn("WatchNext_id", F.lit(None).cast("array<string>"))
               .withColumn("WatchNext_title", F.lit(None).cast("array<string>")))
    body = [c for c in out.columns if c not in ("id",) + CATALOG_TAIL]
    return out.select(F.col("id").alias("_id"), *[F.col(f"`{c}`") for c in body], *CATALOG_TAIL)


def theme_overlap(tags_col="tags", keywords=THEME_KEYWORDS):
    """Number of distinct keywords among the tags (exact text); 0 for null tags."""
    kw = F.array(*[F.lit(k) for k in keywords])
    tags = F.coalesce(F.col(tags_col), F.array().cast("array<string>"))
    return F.size(F.array_intersect(tags, kw))


def filter_by_theme(catalog: DataFrame, keywords=THEME_KEYWORDS,
                    min_overlap: int = MIN_THEME_OVERLAP) -> DataFrame:
    """Catalog rows whose tags hold at least ``min_overlap`` distinct keywords.

    A narrow filter on the nested rows: no shuffle, and raising the threshold
    only removes rows.  Null or empty tag lists never pass.
    """
    keep = (F.size(F.col("tags")) > 0) & (theme_overlap("tags", keywords) >= min_overlap)
    return catalog.where(F.coalesce(keep, F.lit(False)))


def stored_talks(stored: DataFrame) -> DataFrame:
    """One row per stored ``_id`` with the fields that rows sharing an id agree on."""
    return stored.select("_id", "title", "url", "tags", "WatchNext_id").dropDuplicates(["_id"])
