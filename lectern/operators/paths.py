"""Chronological learning paths: one playlist per theme tag.

All themes come out of a single ``groupBy(theme)`` over the exploded tags, so the
plan is the same size for seven themes or for every tag; the theme filter sits
below the aggregation and reaches the exploded rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.text import duration_seconds, title_words

# The seven themes that get a learning path, compared exactly.
PATH_THEMES = ("Mars", "dark matter", "rocket science", "innovation", "exploration", "NASA", "Universe")

# A theme needs this many member rows to become a path.
MIN_PATH_TALKS = 3

PATH_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("talk_ids", T.ArrayType(T.StringType())),
    T.StructField("path_title", T.StringType()),
    T.StructField("talks_count", T.IntegerType()),
    T.StructField("total_duration_minutes", T.DoubleType()),
    T.StructField("badge_to_unlock", T.StringType()),
    T.StructField("path_description", T.StringType()),
    T.StructField("main_tag", T.StringType()),
])


def theme_members(catalog: DataFrame, themes=PATH_THEMES) -> DataFrame:
    """``(theme, _id, publishedAt, seconds)``: each catalog row once per theme it carries."""
    rows = catalog.select(
        "_id", "publishedAt", duration_seconds("duration").alias("seconds"),
        F.explode(F.array_distinct("tags")).alias("theme"))
    if themes is None:
        return rows.where(F.col("theme").isNotNull())
    return rows.where(F.col("theme").isin(list(themes)))


def paths_from_members(members: DataFrame, min_talks: int = MIN_PATH_TALKS) -> DataFrame:
    """Shape grouped theme members into path documents."""
    grouped = (members.groupBy("theme")
               .agg(F.sort_array(F.collect_list(F.struct("publishedAt", "_id"))).alias("_members"),
                    F.sum("seconds").alias("_seconds"),
                    F.count(F.lit(1)).alias("_rows"))
               .where(F.col("_rows") >= min_talks))
    minutes = F.round(F.col("_seconds") / F.lit(60.0), 0)
    label = title_words(F.col("theme"))
    shaped = grouped.select(
        F.col("theme").alias("_id"),
        F.col("_members._id").alias("talk_ids"),
        F.concat(F.lit("Explore: "), label).alias("path_title"),
        F.size("_members").cast("int").alias("talks_count"),
        minutes.cast("double").alias("total_duration_minutes"),
        F.concat(F.lit("Expert in "), label).alias("badge_to_unlock"),
        F.concat(F.lit("A path of "), F.size("_members").cast("string"), F.lit(" talk ("),
                 minutes.cast("bigint").cast("string"), F.lit(".0 min) to explore the theme of '"),
                 F.col("theme"), F.lit("'.")).alias("path_description"),
        F.col("theme").alias("main_tag"),
    )
    return shaped


def learning_paths(catalog: DataFrame, themes=PATH_THEMES, min_talks: int = MIN_PATH_TALKS) -> DataFrame:
    """One path per theme carried by at least ``min_talks`` catalog rows.

    ``themes=None`` makes every tag value a theme.  Ids are ordered by
    ``publishedAt`` (binary text order, null first), then ``_id``; a talk with two
    catalog rows appears twice.  Minutes are the summed whole seconds over 60,
    rounded half up once, after the sum.
    """
    return paths_from_members(theme_members(catalog, themes), min_talks)


def path_positions(paths: DataFrame, talks: DataFrame) -> DataFrame:
    """One row per path position (from 1) with the talk's title, null when unknown."""
    titles = talks.select(F.col("id").alias("talk_id"), "title").dropDuplicates(["talk_id"])
    flat = paths.select(F.col("_id").alias("path_id"), F.posexplode("talk_ids").alias("_pos", "talk_id"))
    return (flat.join(titles, "talk_id", "left")
            .select("path_id", (F.col("_pos") + 1).cast("int").alias("position"), "talk_id", "title"))


def path_membership(paths: DataFrame) -> DataFrame:
    """For each talk in any path: number of distinct paths and their sorted ids."""
    flat = paths.select(F.col("_id").alias("theme"), F.explode("talk_ids").alias("talk_id")).distinct()
    return (flat.groupBy("talk_id")
            .agg(F.count(F.lit(1)).cast("int").alias("paths"),
                 F.sort_array(F.collect_list("theme")).alias("themes")))
