"""Merkle manifest of a dataset: one hash that stands for all documents, and a proof for each.

Every document is a leaf.  The leaves of a source are ordered by ``doc_id``, and runs
of three nodes are hashed into one until a single node is left, the source's
root.  The roots of the sources, in order of their names, give the root of the dataset the
same way.  A proof lists the other nodes of each run on the way up, so anyone who
holds a document and its proof can compute the root again.

The place of a leaf comes from a bitmap index, without sorting the leaves: each source has
a bitmap of its ids, stored as its 64-bit words that are not zero.  A directory
holds how many ids precede each word, and the bits below an id in its own word give the
rest.  From then on a node is known by its tree and place.  Groups of 81 neighbours meet in
one array, in which four levels are built at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.skew import ranks_within
from lectern.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
# Levels built in one array, and the nodes that these take in.
LEVELS = 4
GROUP = RUN ** LEVELS


@dataclass
class Manifest:
    """``sources``: ``(source, tree, size, subroot, above)``; ``levels``: the nodes of every fourth level, leaves first."""

    root: str | None
    sources: DataFrame
    levels: list[DataFrame]


def digest(*parts):
    return F.sha2(F.concat(*parts), 256)


def leaves(docs: DataFrame, fields=FIELDS) -> DataFrame:
    """``(doc_id, source, leaf)``: the hash of each document's fields, each with its length so that none can run into the next."""
    def field(name):
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return docs.select("doc_id", "source", digest(*[field(f) for f in fields]).alias("leaf"))


def _directory(words: DataFrame) -> DataFrame:
    """``words`` with ``before``: how many ids of the source lie in earlier words.

    Words are put in order over many partitions.  Each partition adds up its own, and
    what a source holds in the partitions before comes from one row for each of them.
    """
    ordered = materialize(words.repartitionByRange("source", "word").withColumn("part", F.spark_partition_id()), "bitmaps")
    earlier = lambda *group: Window.partitionBy("source", *group).rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy("source", "part").agg(F.sum("n").alias("n"))
             .select(F.col("source").alias("_source"), F.col("part").alias("_part"),
                     F.sum("n").over(earlier().orderBy("part")).alias("offset")))
    rows = ordered.withColumn("inside", F.sum("n").over(earlier("part").orderBy("word")))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))
    before = F.coalesce("inside", F.lit(0)) + F.coalesce("offset", F.lit(0))
    return rows.join(parts, same).select("source", "word", "bits", "n", before.alias("before"))


def placed(hashed: DataFrame) -> DataFrame:
    """``(doc_id, source, leaf, place)``: the place of each leaf in its source, from 0.

    A bitmap cannot tell rows apart that share an id.  Where a word holds such rows, or rows
    without an id, they are ordered by id and leaf; equal leaves may swap places.
    """
    bit = F.expr("shiftleft(1L, int(doc_id & 63))")
    rows = hashed.withColumn("word", F.shiftright("doc_id", 6))
    words = rows.groupBy("source", "word").agg(F.bit_or(bit).alias("bits"), F.count(F.lit(1)).alias("n"))
    index = materialize(_directory(words), "bitmap_directory").withColumnsRenamed({"source": "_source", "word": "_word"})
    joined = rows.join(index, F.col("source").eqNullSafe(F.col("_source")) & F.col("word").eqNullSafe(F.col("_word")))
    single = F.coalesce(F.bit_count("bits") == F.col("n"), F.lit(False))
    below = F.expr("bit_count(bits & ~shiftleft(-1L, int(doc_id & 63)))")
    columns = ["doc_id", "source", "leaf"]
    found = joined.where(single).select(*columns, (F.col("before") + below).alias("place"))
    if index.where(~single).isEmpty():
        return found
    repeated = ranks_within(joined.where(~single).select(*columns, "word", "before"), ["source", "word"], ["doc_id", "leaf"])
    return found.unionByName(repeated.select(*columns, (F.col("before") + F.col("rank") - 1).alias("place")))


def _groups(nodes: DataFrame) -> DataFrame:
    """Neighbours in one row: ``members`` by their slot, and ``level0`` to ``level4``, the nodes above them.

    A level is null once its tree has come down to one node.
    """
    grouped = (nodes.groupBy("tree", F.floor(F.col("place") / GROUP).alias("group"))
               .agg(F.first("size").alias("size"),
                    F.array_sort(F.collect_list(F.struct((F.col("place") % GROUP).cast("int").alias("slot"), "node", "load")))
                    .alias("members")))
    grouped = grouped.withColumn("level0", F.col("members.node"))
    for i in range(LEVELS):
        nodes_below, width = F.col(f"level{i}"), F.ceil(F.col("size") / RUN ** i)
        runs = F.transform(F.sequence(F.lit(1), F.size(nodes_below), F.lit(RUN)),
                           lambda at: F.sha2(F.array_join(F.slice(nodes_below, at, RUN), ""), 256))
        grouped = grouped.withColumn(f"level{i + 1}", F.when(width > 1, runs))
    return grouped


def _climb(nodes: DataFrame, biggest: int) -> list[DataFrame]:
    """Every fourth level from ``nodes`` up, until each tree has one node."""
    levels = [nodes]
    while biggest > 1:
        top = F.coalesce(*[F.col(f"level{i}") for i in range(LEVELS, -1, -1)])[0]
        levels.append(materialize(_groups(levels[-1]).select(
            "tree", F.col("group").alias("place"), F.ceil(F.col("size") / GROUP).alias("size"), top.alias("node"),
            F.lit(None).cast("string").alias("load")), "merkle_level"))
        biggest = -(-biggest // GROUP)
    return levels


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(tree, node, load, proof)`` for every node of the lowest level.

    A proof has one step for each level, with commas between: the run's nodes to the left, a colon, those to the right.
    ``above`` holds the steps that follow the top of each tree, null if there are none.
    """
    found = levels[-1].join(above, "tree").select("tree", "place", "node", "load", F.col("above").alias("proof"))
    for nodes in reversed(levels[:-1]):
        def steps(slot):
            for i in range(LEVELS):
                at, level = F.floor(slot / RUN ** i).cast("int"), F.col(f"level{i}")
                own = at % RUN
                left, right = F.slice(level, at - own + 1, own), F.slice(level, at + 2, RUN - 1 - own)
                yield F.when(F.col(f"level{i + 1}").isNotNull(),
                             F.concat(F.array_join(left, ""), F.lit(":"), F.array_join(right, "")))

        upper = found.select("tree", F.col("place").alias("group"), F.col("proof").alias("rest"))
        members = F.transform("members", lambda m: F.struct(
            m["slot"].alias("slot"), m["node"].alias("node"), m["load"].alias("load"),
            F.concat_ws(",", *steps(m["slot"]), F.col("rest")).alias("proof")))
        found = (_groups(nodes).join(upper, ["tree", "group"]).select("tree", "group", F.inline(members))
                 .select("tree", (F.col("group") * GROUP + F.col("slot")).alias("place"), "node", "load", "proof"))
    return found.select("tree", "node", "load", F.nullif("proof", F.lit("")).alias("proof"))


def build(docs: DataFrame) -> Manifest:
    """The manifest of all rows of ``docs``; without rows its root is null.

    Every row is a leaf, those with null fields, repeated ids or no id included.  A null source comes first.
    """
    rows = materialize(placed(materialize(leaves(docs), "leaves")), "leaf_places")
    sizes = ranks_within(rows.groupBy("source").agg(F.count(F.lit(1)).alias("size")), [], ["source"], "tree")
    sizes = materialize(sizes.withColumn("tree", F.col("tree") - 1), "manifest_sources")
    count, biggest = sizes.agg(F.count(F.lit(1)), F.max("size")).first()
    named = sizes.withColumnRenamed("source", "_source")
    nodes = (rows.join(named, F.col("source").eqNullSafe(F.col("_source")))
             .select("tree", "place", "size", F.col("leaf").alias("node"), F.col("doc_id").cast("string").alias("load")))
    levels = _climb(nodes, biggest or 0)
    tops = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"), "node",
                             F.col("tree").cast("string").alias("load"))
    upper = _climb(tops, count)
    root = upper[-1].first()
    nothing = upper[-1].select("tree", F.lit(None).cast("string").alias("above"))
    proofs = _proofs(upper, nothing).select(F.col("load").cast("long").alias("tree"), F.col("node").alias("subroot"),
                                            F.col("proof").alias("above"))
    return Manifest(root and root["node"], materialize(sizes.join(proofs, "tree"), "manifest_roots"), levels)


def folded(leaf, proof):
    """The root that a leaf and its proof lead to."""
    steps = F.coalesce(F.split(proof, ","), F.array().cast("array<string>"))
    return F.aggregate(steps, leaf, lambda node, step: digest(
        F.substring_index(step, ":", 1), node, F.substring_index(step, ":", -1)))


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Checks ``docs`` against a manifest: a row for each leaf of the manifest.

    ``leaf``, ``subroot``, ``root`` and ``proof`` are the manifest's (a null proof: the only document).
    ``folded_root`` is what the document of that id in ``docs`` leads to, null if there is none, and ``verified`` tells
    whether it is the root.  Of several rows with one id, the one that the manifest knows is
    taken, else the one with the least hash.  Rows that the manifest doesn't know are not reported.
    """
    now = materialize(leaves(docs).select(F.col("doc_id").cast("string").alias("id"), F.col("leaf").alias("now")), "leaves_now")
    known = now.distinct().withColumn("same", F.lit(True))
    least = now.groupBy("id").agg(F.min("now").alias("other"))
    nodes = manifest.levels[0]
    claimed = (nodes.join(known, nodes["load"].eqNullSafe(known["id"]) & (F.col("node") == F.col("now")), "left").drop("id", "now")
               .join(least, nodes["load"].eqNullSafe(least["id"]), "left")
               .withColumn("load", F.struct(F.col("load").alias("doc_id"),
                                            F.when(F.col("same"), F.col("node")).otherwise(F.col("other")).alias("now")))
               .select("tree", "place", "size", "node", "load"))
    levels = [claimed, *manifest.levels[1:]]
    proofs = _proofs(levels, manifest.sources.select("tree", "above"))
    roots = manifest.sources.select("tree", "subroot")
    root = F.lit(manifest.root)
    return (proofs.join(roots, "tree")
            .select(F.col("load.doc_id").cast("long").alias("doc_id"), F.col("node").alias("leaf"), "subroot", root.alias("root"),
                    "proof", folded(F.col("load.now"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
