"""The "watch next" link graph: degrees, reciprocity, two-hop reach, components,
stationary rank and hop distance.

Iterative algorithms keep the graph as edge and node DataFrames, run one round
per step as joins and aggregations, and write each round's state to the shared
checkpoint folder, so lineage stays one round long and a lost executor costs at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.skew import salted_join
from lectern.session import materialize, run_folder


def link_edges(related: DataFrame, drop_self: bool = False) -> DataFrame:
    """Distinct ``(src, dst)`` pairs of edges with a target, exact text."""
    e = (related.where(F.col("related_id").isNotNull())
         .select(F.col("id").alias("src"), F.col("related_id").alias("dst")).distinct())
    return e.where(F.col("src") != F.col("dst")) if drop_self else e


def in_degree(talks: DataFrame, related: DataFrame) -> DataFrame:
    """Distinct source talks pointing at each talk (self links count); 0 when none."""
    per_target = (link_edges(related).groupBy(F.col("dst").alias("id"))
                  .agg(F.count(F.lit(1)).alias("in_links")))
    return (talks.select("id").distinct().join(per_target, "id", "left")
            .select("id", F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links")))


def reciprocal_pairs(related: DataFrame) -> DataFrame:
    """Unordered pairs ``(id_a < id_b)`` with an edge each way."""
    e = link_edges(related, drop_self=True)
    fwd = e.where(F.col("src") < F.col("dst")).select(F.col("src").alias("id_a"), F.col("dst").alias("id_b"))
    back = e.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("id_a"), F.col("src").alias("id_b"))
    return fwd.join(back, ["id_a", "id_b"])


def two_hop(related: DataFrame) -> DataFrame:
    """Targets two hops away but not one, with the number of distinct middle talks.

    The middle talk of a popular path is a hot key (many talks link to the
    flagship talks), so the hop join splits hot middles over tasks.
    """
    e = link_edges(related, drop_self=True)
    first = e.select(F.col("src").alias("source_id"), F.col("dst").alias("mid"))
    second = e.select(F.col("src").alias("mid"), F.col("dst").alias("target_id"))
    paths = salted_join(first, second, "mid").where(F.col("target_id") != F.col("source_id"))
    direct = e.select(F.col("src").alias("source_id"), F.col("dst").alias("target_id"))
    return (paths.join(direct, ["source_id", "target_id"], "left_anti")
            .groupBy("source_id", "target_id").agg(F.count(F.lit(1)).alias("via_count")))


def linked_groups(edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id reachable, for every id that a ``(src, dst)`` edge names.

    Alternating star contraction: edges point from the larger id to the smaller.
    The small-star step ties an id's smaller neighbours (and the id) to the
    least of them; the large-star step moves each edge's lower end to that end's
    own least neighbour.  The number of rounds grows with the logarithm of the
    longest path, not with its length.  Every step is written to the shared
    folder, and the loop ends when a round leaves the edges as they were, so the
    result is never cut short.  Edges with a null end and self links are ignored.
    """
    def least(links):
        return links.groupBy("node").agg(F.min("parent").alias("low"))

    def state(links):
        return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first()

    links = materialize(edges.where(F.col("src") != F.col("dst"))
                        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("parent"))
                        .distinct(), "components")
    before = state(links)
    while before[0]:
        low = least(links)
        moved = links.join(low, "node").where(F.col("parent") != F.col("low"))
        links = materialize(low.select("node", F.col("low").alias("parent"))
                            .unionByName(moved.select(F.col("parent").alias("node"), F.col("low").alias("parent")))
                            .distinct(), "components")
        # Stored first, so that the join below can split a parent with very many links.
        low = materialize(least(links), "components").withColumnRenamed("node", "parent")
        links = materialize(links.join(low, "parent", "left")
                            .select("node", F.coalesce("low", "parent").alias("parent")).distinct(), "components")
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("parent").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("node").alias("id"), F.col("parent").alias("component")).unionByName(roots)


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node: the smallest node id reachable ignoring direction."""
    linked = linked_groups(edges)
    return (nodes.select("id").distinct().join(linked, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_sizes(talks: DataFrame, related: DataFrame) -> DataFrame:
    """``(id, component, size)`` for every talk and every id named by an edge."""
    edges = link_edges(related)
    nodes = (talks.select("id")
             .unionByName(related.select("id"))
             .unionByName(related.select(F.col("related_id").alias("id")))
             .where(F.col("id").isNotNull()).distinct())
    labels = components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")


def stationary_rank(talks: DataFrame, related: DataFrame, damping: float = 0.85,
                    tol: float = 5e-8, max_rounds: int = 500) -> DataFrame:
    """``(id, rank)``: the damped stationary distribution of the talk-to-talk links.

    Links count once per (source, target) pair, only between different known
    talks.  Rank held by talks without links is spread evenly, so ranks always
    sum to 1.  Talks are numbered, and the links stay where they are, dealt by source, so a
    power step moves only ranks.  Each step writes the new ranks to the shared folder; the written files then give
    the rank held by link-less talks (used by the next step) and the largest relative change (the stop test).
    """
    spark = talks.sparkSession
    folder = run_folder(spark, "stationary_rank")
    nodes = materialize(talks.select("id").where(F.col("id").isNotNull()).distinct()
                        .withColumn("node", F.monotonically_increasing_id()), "ranked_talks")
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    e = materialize(link_edges(related, drop_self=True)
                    .join(nodes.select(F.col("id").alias("src"), F.col("node").alias("from")), "src")
                    .join(nodes.select(F.col("id").alias("dst"), F.col("node").alias("to")), "dst").select("from", "to"), "ranked_links")
    out = e.groupBy("from").agg(F.count(F.lit(1)).alias("links"))
    ranks = materialize(nodes.join(out.withColumnRenamed("from", "node"), "node", "left")
                        .select("node", F.coalesce("links", F.lit(0)).alias("links"), F.lit(1.0 / n).alias("rank")), "first_ranks")
    dangling = ranks.where("links = 0").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    e = e.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "from").persist()
    try:
        for step in range(max_rounds):
            given = ranks.where("links > 0").select(F.col("node").alias("from"), (F.col("rank") / F.col("links")).alias("share"))
            flow = e.join(given, "from").groupBy(F.col("to").alias("node")).agg(F.sum("share").alias("_in"))
            new_rank = F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n))
            path = f"{folder}/round={step}"
            (ranks.join(flow, "node", "left").select("node", "links", new_rank.alias("rank"), F.col("rank").alias("_old"))
             .select("node", "links", "rank", (F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).cast("float").alias("change"))
             .write.parquet(path))
            ranks = spark.read.parquet(path)
            dangling, delta = ranks.agg(F.sum(F.when(F.col("links") == 0, F.col("rank")).otherwise(0.0)), F.max("change")).first()
            ranks = ranks.drop("change")
            if delta < tol:
                return nodes.join(ranks, "node").select("id", "rank")
    finally:
        e.unpersist()
    raise RuntimeError(f"ranks still change by {delta:.2g} after {max_rounds} steps")


def hop_distances(related: DataFrame, start: str) -> DataFrame:
    """``(id, hops)``: fewest directed link hops from ``start`` (start itself at 0).

    Breadth-first: each round joins the frontier with the edges and keeps the
    targets not seen before.  Every round's frontier is checkpointed.
    """
    spark = related.sparkSession
    e = materialize(link_edges(related).withColumnRenamed("src", "id"))
    seen = materialize(spark.createDataFrame([(start, 0)], "id string, hops int"))
    frontier = seen
    hops = 0
    while True:
        hops += 1
        reached = (frontier.select("id").join(e, "id").select(F.col("dst").alias("id")).distinct()
                   .join(seen.select("id"), "id", "left_anti"))
        frontier = materialize(reached.withColumn("hops", F.lit(hops)))
        if frontier.isEmpty():
            break
        seen = materialize(seen.unionByName(frontier))
    return seen
