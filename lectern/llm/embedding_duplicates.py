"""Groups of embeddings that point in nearly the same direction.

Spherical k-means, fitted on a bounded sample, gives every vector a cell: that of
the centre it is most similar to.  Vectors are compared within cells, in blocks,
by one matrix product each.  Two similar vectors can lie on either side of a
border, so a vector also visits each later cell whose border it could reach by
turning as far as the least similarity allows.  With that, every pair above the
similarity is found, and exactly once.

A block never returns pairs.  It returns, for each vector with links, how many it
has and one member of its group, so a group of a million copies stays as small
as its members.  Equal vectors are compared once, as one vector with a weight.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.graph import linked_groups
from lectern.session import materialize

SIMILARITY = 0.98
# Vectors that the centres are fitted on, and the most centres fitted on them.
SAMPLE, MAX_CELLS = 10_000, 500
# Vectors per side of a comparison; bounds the memory of a task.
BLOCK = 2048


def _usable(label: str, vector: str):
    """Whether a row can link: a label and a vector that is not zero and has only finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.col(label).isNotNull() & F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means over unit vectors: the unit mean of each cell, from ``cells`` of the vectors on."""
    centres = sample[:cells]
    for _ in range(rounds):
        home = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def assign(vectors: np.ndarray, centres: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each vector, and which later cells it visits.

    The border between two cells is a plane.  A vector at least ``similarity``
    alike lies within sin(angle) of this one, measured across any plane.
    """
    scores = vectors @ centres.T
    home = scores.argmax(axis=1)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)[home]
    reach = sqrt(1 - similarity ** 2) * apart + 1e-9
    later = np.arange(len(centres)) > home[:, None]
    return home, later & (scores.max(axis=1, keepdims=True) - scores <= reach)


def _groups(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it can reach."""
    first = np.full(len(near), -1)
    for start in range(len(near)):
        front = np.array([start]) if first[start] < 0 else np.array([], dtype=int)
        while len(front):
            first[front] = start
            front = np.flatnonzero(near[front].any(axis=0) & (first < 0))
    return first


def _compare(similarity: float):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key[-2:]
        rows = rows.sort_values("slot", kind="stable")
        unit, weight = _unit(rows["vector"]), rows["weight"].to_numpy()
        split = len(rows) if low == high else int((rows["slot"] == low).sum())
        near = np.zeros((len(rows), len(rows)), dtype=bool)
        if low == high:
            near[:] = np.triu(unit @ unit.T >= similarity, 1)
        else:
            near[:split, split:] = unit[:split] @ unit[split:].T >= similarity
        near |= near.T
        linked = np.flatnonzero(near.any(axis=1))
        near, node = near[np.ix_(linked, linked)], rows["node"].to_numpy()[linked]
        return pd.DataFrame({"node": node, "links": near @ weight[linked], "other": node[_groups(near)]})
    return compare


def _celled(nodes: DataFrame, similarity: float) -> DataFrame:
    """``nodes`` with the cells where each is compared: its own (``home``) and those it visits."""
    count = nodes.count()
    cells = min(MAX_CELLS, ceil(sqrt(count) / 16))
    rows = nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("length", "vector").toPandas()
    centres = {n: fit_centres(_unit(part["vector"]), cells) for n, part in rows.groupby("length")}

    def place(batches):
        for batch in batches:
            for length, part in batch.groupby("length"):
                if length in centres:
                    home, visits = assign(_unit(part["vector"]), centres[length], similarity)
                else:  # so rare a length that the sample holds none: one cell
                    home, visits = np.zeros(len(part), dtype=int), np.zeros((len(part), 1), dtype=bool)
                at, cell = np.nonzero(visits)
                yield part.assign(cell=home, home=True)
                yield part.iloc[at].assign(cell=cell, home=False)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return nodes.mapInPandas(place, f"{kinds}, cell int, home boolean")


def _links(nodes: DataFrame, similarity: float) -> DataFrame:
    """``(node, links, other)``: for each block a node has links in, their weight and a member of its group."""
    group = ["label", "length", "cell"]
    placed = materialize(_celled(nodes, similarity), "vector_cells")
    slots = lambda own: F.ceil(F.count(F.when(own, 1)) / BLOCK).cast("int")
    sizes = materialize(placed.groupBy(*group).agg(slots(F.col("home")).alias("own"), slots(~F.col("home")).alias("guests"))
                        .where("own > 0"), "vector_blocks")
    # Own blocks meet each other and every block of guests; guests don't meet guests.
    hashed = F.xxhash64("node")
    slot = F.when(F.col("home"), F.pmod(hashed, F.col("own"))).otherwise(F.col("own") + F.pmod(hashed, F.col("guests")))
    last = F.when(F.col("home"), F.col("own") + F.col("guests")).otherwise(F.col("own")) - 1
    meets = F.transform(F.sequence(F.lit(0), last), lambda s: F.struct(
        F.least("slot", s).alias("low"), F.greatest("slot", s).alias("high")))
    blocks = (placed.join(sizes, group).withColumn("slot", slot.cast("int"))
              .select(*group, "slot", "node", "weight", "vector", F.explode(meets).alias("meet"))
              .select("*", "meet.low", "meet.high").drop("meet"))
    return blocks.groupBy(*group, "low", "high").applyInPandas(_compare(similarity), "node bigint, links bigint, other bigint")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, key: str = "vec_id",
                           vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows with equal labels and vectors of equal length link if their cosine is at
    least ``similarity``.  ``n_links`` counts the other rows a row links with,
    ``component_id`` is the smallest key that links lead to, and ``kept`` marks
    the row that represents its group.  Rows without a label, and vectors that are
    null, empty, zero or hold a null or non-finite number, link with nothing and are
    kept.  Each of several equal rows counts as a vector of its own; they share
    a key, so ``kept`` is the same for all of them.  An empty table gives an empty one.
    Other columns are not read.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    # Two hashes with different seeds stand for the vector: 128 bits.
    same = ["label", "first", "second"]
    rows = rows.withColumns({"usable": _usable("label", "vector"), "first": F.xxhash64("vector"),
                             "second": F.xxhash64(F.lit(1), "vector")})
    nodes = materialize(rows.where("usable").groupBy(*same)
                        .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector"))
                        .select("*", F.monotonically_increasing_id().alias("node"), F.size("vector").alias("length")), "vectors")
    found = materialize(_links(nodes.select("node", "label", "length", "weight", "vector"), similarity), "vector_links")
    linked = linked_groups(found.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (nodes.select(*same, "node", "least", "weight").join(links, "node", "left")
             .join(linked.withColumnRenamed("id", "node"), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    named = materialize(named, "vector_groups")
    heads = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = materialize(named.join(heads, "component")
                        .select(*same, "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")),
                        "vector_names")
    component = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("id"))
    return (rows.drop("vector").join(named.withColumn("usable", F.lit(True)), [*same, "usable"], "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
