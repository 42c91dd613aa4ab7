"""Queries over the "watch next" link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import graph as G
from lectern.sources.tables import TalkTables

# The flagship talk that draws the most requests; the default start of hop counts.
HOT_TALK = "40003"


def talk_in_degree(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return G.in_degree(t.talks, t.related)


def reciprocal_links(spark: SparkSession, root: str) -> DataFrame:
    return G.reciprocal_pairs(TalkTables(spark, root).related)


def two_hop_related(spark: SparkSession, root: str) -> DataFrame:
    return G.two_hop(TalkTables(spark, root).related)


def related_components(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return G.component_sizes(t.talks, t.related)


def talk_rank(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return G.stationary_rank(t.talks, t.related)


def hops_from_hot_talk(spark: SparkSession, root: str, start: str = HOT_TALK) -> DataFrame:
    return G.hop_distances(TalkTables(spark, root).related, start)
