"""Skew-aware building blocks: hot-key salting and ranks that span partitions.

The talk data has hot keys by construction: one flagship talk draws a large share
of all requests and links, and one tag sits on almost half of the talks.  A plain
shuffle join or window sends every row of such a key to one task.  These helpers
split such a key by its number of rows, so that tasks get about equal work whatever its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import materialize

# Parts that a task's even share of the rows is made of: a key with more rows than a part is split.
PARTS_PER_TASK = 8


def _keys(key) -> list:
    return [key] if isinstance(key, str) else list(key)


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, key, tasks: int | None = None) -> DataFrame:
    """Non-null values of ``key`` (a column or list of columns) with too many rows for one part, and their ``splits``.

    A part is an eighth of what each of ``tasks`` (by default the number of shuffle partitions) would
    get if rows were dealt evenly.  So there are fewer than ``8 * tasks`` such keys, and the result is safe
    to broadcast.  The count per key is a partial (map-side) aggregation, so the hot key itself is never gathered.
    """
    keys = _keys(key)
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    counts = df.where(nonnull).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()  # reads the same exchange
    splits = F.ceil(F.col("_n") * F.lit(PARTS_PER_TASK * (tasks or _tasks(df))) / total).cast("int")
    return counts.select(*keys, splits.alias("splits")).where("splits > 1")


def _salted(big: DataFrame, keys: list, hot: DataFrame, tasks: int) -> DataFrame:
    """``big`` with ``_salt``: the part of its key that each row belongs to, 0 for keys that are not split.

    The salt is a hash of the whole row, so a retried task salts identically.
    """
    missing = F.lit(False)
    for k in keys:
        missing = missing | F.col(k).isNull()
    splits = F.when(missing, F.lit(tasks)).otherwise(F.coalesce("splits", F.lit(1)))
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]), splits)
    return big.join(hot, keys, "left").withColumn("_salt", salt.cast("int")).drop("splits")


def salted_join(big: DataFrame, small: DataFrame, key, how: str = "inner", tasks: int | None = None,
                hot: DataFrame | None = None) -> DataFrame:
    """Equi-join on ``key`` that splits the hot keys of ``big`` over as many tasks as their rows need.

    The matching ``small`` rows are copied once for each part of a key.  Rows of ``big`` without a key match
    nothing, so they are spread over all tasks.  Inner, left, semi and anti joins keep
    their meaning, because every ``big`` row still meets exactly the ``small`` rows of its key.  The
    hot keys are found once and stored, so both sides read the same few rows.  Callers
    that join again pass ``hot`` (a stored :func:`hot_keys` result) to reuse it.
    """
    keys, tasks = _keys(key), tasks or _tasks(big)
    if hot is None:
        hot = materialize(hot_keys(big, keys, tasks), "hot_keys")
    hot = F.broadcast(hot)
    copies = F.sequence(F.lit(0), F.coalesce("splits", F.lit(1)) - 1)
    small_s = small.join(hot, keys, "left").withColumn("_salt", F.explode(copies)).drop("splits")
    return _salted(big, keys, hot, tasks).join(small_s, keys + ["_salt"], how).drop("_salt")


def ranks_within(df: DataFrame, group_cols, order_cols, name: str = "rank") -> DataFrame:
    """``row_number()`` over ``group_cols`` ordered by ``order_cols``, without one task per group.

    A range-partitioned global sort spreads even a huge group over many
    partitions.  Each partition then knows each group's local row numbers; a
    small table of (partition, group) counts gives each partition the number of
    the group's rows sorted before it.  The sorted rows are written once with
    their partition and row numbers, because range boundaries come from a sample
    and a second evaluation could draw them elsewhere.  Order columns should make
    the order total (rows that tie completely are interchangeable).
    """
    group_cols = list(group_cols)
    keys = group_cols + list(order_cols)
    ordered = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .withColumn("_part", F.spark_partition_id())
                          .withColumn("_row", F.monotonically_increasing_id()), "ranks")
    spans = ordered.groupBy("_part", *group_cols).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    same = F.col("o._part") == F.col("s._part")
    for c in group_cols:
        same = same & F.col(f"o.`{c}`").eqNullSafe(F.col(f"s.`{c}`"))
    joined = ordered.alias("o").join(spans.alias("s"), same)
    rank = (F.col("_row") - F.col("_first") + F.col("_before") + 1).cast("long")
    return joined.select(*[F.col(f"o.`{c}`") for c in df.columns], rank.alias(name))
