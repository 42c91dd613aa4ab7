"""Mixes sources to target shares of all words.

Each source has a target in words.  Within a source, documents are taken at rates
that stay as close to one copy each as the target allows, in the sense of entropy:
such rates are ``exp(lambda * size)``, at most three.  One multiplier per source
meets its target; Newton steps on that convex problem run over all sources at
once, on counts of documents by source and size.  The rates are then rounded to
whole copies so that the rounding errors cancel within a source.  Only DataFrame
functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.common import WORD, small_or_not
from lectern.operators.skew import ranks_within
from lectern.session import materialize

MAX_COPIES = 3
# Sources in the order of their names weigh this much, over and over.
WEIGHTS = (1, 2, 3)
# The steps end when every source is this close to its target, as a share of it.
CLOSE = 1e-6
# After the rounding, so many documents per source may change their copies by one to close the remaining gap.
CORRECTIONS = 4


def size_of(text):
    """The number of words of a text; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS) -> DataFrame:
    """Adds ``number`` and ``target`` to one row per source with its ``source_size``.

    The sources share the total size by weight.  No target exceeds ``MAX_COPIES``
    times the source; what is cut off is shared by the others, so all targets
    below the limit are one common level times their weight.  That level is found
    by ordering the sources by how early they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sources.withColumn("number", F.row_number().over(by_name))
    rows = rows.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.col("number") - 1) % len(weights) + 1))
    limit = F.col("source_size") * F.lit(float(MAX_COPIES))
    early = Window.orderBy("reach", "number")
    everyone = Window.partitionBy(F.lit(0))
    rows = rows.withColumn("reach", limit / F.col("weight"))
    rows = (rows.withColumn("before", F.coalesce(F.sum(limit).over(early.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("left", F.sum("weight").over(early.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .withColumn("level", (F.sum("source_size").over(everyone) - F.col("before")) / F.col("left"))
            .withColumn("level", F.min(F.when(F.col("reach") >= F.col("level"), F.struct("reach", "number", "level")))
                        .over(everyone)["level"]))
    target = F.least(limit, F.coalesce("level", F.lit(0.0)) * F.col("weight"))
    return rows.select("source", "number", "source_size", target.alias("target"))


def _multipliers(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """``(number, lam)``: the multiplier with which each source meets its target.

    ``counts`` has ``number, size, x, n``, where ``x`` is the size relative to the
    source's mean.  The logarithm of the taken words grows with the multiplier, so
    each step also narrows the range in which it lies, and a Newton step that
    leaves the range is replaced by the middle of the range.
    """
    share = F.log(F.col("target") / F.col("source_size")) / F.col("least_x")
    top = F.lit(math.log(MAX_COPIES)) / F.col("least_x")
    state = materialize(sources.where("source_size > 0 AND target > 0").select(
        "number", "target", F.lit(0.0).alias("lam"),
        F.when(share < 0, share).otherwise(0.0).alias("lo"), F.when(share < 0, 0.0).otherwise(top).alias("hi"),
        F.lit(1.0).alias("gap")), "mix_step")
    while (state.agg(F.max("gap")).first()[0] or 0.0) > CLOSE:
        rate = F.least(F.lit(float(MAX_COPIES)), F.exp(F.col("lam") * F.col("x")))
        words = F.col("n") * F.col("size") * rate
        free = F.when(rate < MAX_COPIES, words * F.col("x")).otherwise(0.0)
        step = (counts.join(state, "number").groupBy("number", "target", "lam", "lo", "hi")
                .agg(F.sum(words).alias("taken"), F.sum(free).alias("slope")))
        off = F.log(F.col("taken") / F.col("target"))
        step = (step.withColumn("lo", F.when(off < 0, F.col("lam")).otherwise(F.col("lo")))
                .withColumn("hi", F.when(off >= 0, F.col("lam")).otherwise(F.col("hi")))
                .withColumn("next", F.when(F.col("slope") > 0, F.col("lam") - off * F.col("taken") / F.col("slope"))))
        inside = (F.col("next") > F.col("lo")) & (F.col("next") < F.col("hi"))
        # A range that can no longer be halved holds the best multiplier that a number can express.
        tight = F.col("hi") - F.col("lo") <= 1e-14 * F.greatest(F.abs("hi"), F.abs("lo"), F.lit(1e-300))
        gap = F.when(tight, 0.0).otherwise(F.abs(off))
        state = materialize(step.select(
            "number", "target",
            F.when(gap <= CLOSE, F.col("lam")).when(inside, F.col("next"))
            .otherwise((F.col("lo") + F.col("hi")) / 2).alias("lam"), "lo", "hi", gap.alias("gap")), "mix_step")
    return state.select("number", "lam")


def _rounded(counts: DataFrame) -> DataFrame:
    """Adds ``copies``: whole copies of all ``n`` documents of a source and size together.

    Going from the longest documents to the shortest, the fractions are added up
    and a copy is granted whenever the sum passes a half.  The gap that remains
    is closed by one copy more or less of the size that fits it best.
    """
    whole = F.floor("rate")
    down = Window.partitionBy("number").orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, 0)
    rows = counts.withColumn("part", F.col("n") * (F.col("rate") - whole)).withColumn("sum", F.sum("part").over(down))
    granted = F.floor(F.col("sum") + 0.5) - F.floor(F.col("sum") - F.col("part") + 0.5)
    rows = rows.withColumn("copies", F.least(F.col("n") * MAX_COPIES, F.col("n") * whole + F.greatest(granted, F.lit(0))).cast("long"))
    source = Window.partitionBy("number")
    for _ in range(CORRECTIONS):
        rows = rows.withColumn("gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        room = F.when(F.col("gap") > 0, F.col("copies") < F.col("n") * MAX_COPIES).otherwise(F.col("copies") > 0)
        miss = F.abs(F.abs("gap") - F.col("size"))
        fits = F.when(room & (miss < F.abs("gap")), F.struct(miss.alias("miss"), F.col("size").alias("size")))
        rows = rows.withColumn("best", F.min(fits).over(source)["size"])
        rows = rows.withColumn("copies", F.col("copies") + F.when(F.col("best") == F.col("size"), F.signum("gap"))
                               .otherwise(0).cast("long"))
    return rows.drop("part", "sum", "gap", "best")


def mixture(docs: DataFrame, weights=WEIGHTS) -> DataFrame:
    """The plan of the mix: ``source, size, source_size, target, base, cut``, stored.

    A document of that source and size is taken ``base`` times, and once more if
    the hash of its id is at most ``cut``.
    """
    sized = materialize(docs.select("doc_id", "source", size_of(F.col("text")).alias("size")), "mix_sizes")
    counts = materialize(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix_counts")
    sources = counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("docs"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"))
    named = source_targets(sources.select("source", "source_size"), weights)
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    sources = materialize(named.join(sources, same(named, sources)).select(
        named["source"], "number", named["source_size"], "target", "docs",
        (F.col("least") * F.col("docs") / F.nullif(named["source_size"], F.lit(0))).alias("least_x")), "mix_sources")
    rows = materialize(counts.join(sources, same(counts, sources)).select(
        counts["source"], "number", "source_size", "target", "size", "n",
        F.coalesce(F.col("size") * F.col("docs") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("x")), "mix_counts")
    lam = _multipliers(rows.where("size > 0").select("number", "size", "x", "n"), sources)
    rate = F.when(F.col("size") == 0, 1.0).otherwise(
        F.coalesce(F.least(F.lit(float(MAX_COPIES)), F.exp(F.col("lam") * F.col("x"))), F.lit(0.0)))
    copies = materialize(_rounded(rows.join(lam, "number", "left").withColumn("rate", rate)), "mix_copies")
    copies = copies.select("source", "size", "source_size", "target", F.expr("copies div n").alias("base"),
                           (F.col("copies") % F.col("n")).alias("more"))
    # Where only some of the documents of one size get a copy more, find the hash up to which they do.
    split = materialize(copies.where("more > 0").select("source", "size", "more"), "mix_split")
    on = lambda a, b: a["source"].eqNullSafe(b["source"]) & (a["size"] == b["size"])
    torn = sized.join(split, on(sized, split)).select(
        sized["source"], sized["size"], "more", F.xxhash64("doc_id").alias("hash"))
    cuts = (ranks_within(torn, ["source", "size"], ["hash"]).where(F.col("rank") == F.col("more"))
            .select("source", "size", F.col("hash").alias("cut")))
    return materialize(copies.join(cuts, on(copies, cuts), "left").select(
        copies["source"], copies["size"], "source_size", "target", "base", "cut"), "mix_plan")


def copies_of(docs: DataFrame, weights=WEIGHTS) -> DataFrame:
    """``doc`` (the whole row), ``size, source_size, target, copies`` for every row of ``docs``.

    Null and empty texts have size 0 and one copy.  A null source is a source of
    its own.  Rows that repeat an id are taken equally often.  The result depends
    on the rows alone, so a rerun gives the same.
    """
    plan = small_or_not(mixture(docs, weights))
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("own"), F.xxhash64("doc_id").alias("hash"),
                       size_of(F.col("text")).alias("words"))
    joined = rows.join(plan, rows["own"].eqNullSafe(plan["source"]) & (rows["words"] == plan["size"]))
    more = F.coalesce((F.col("hash") <= F.col("cut")).cast("long"), F.lit(0))
    return joined.select("doc", "size", "source_size", "target", (F.col("base") + more).alias("copies"))


def mixed(docs: DataFrame, weights=WEIGHTS) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken."""
    rows = copies_of(docs, weights).where("copies > 0")
    return rows.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")
