"""Skew helpers give the same rows as their plain counterparts on a hot key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lectern.operators.skew import _salted, hot_keys, ranks_within, salted_join
from tests.helpers import rows_of


def _hot(spark):
    # One key holds about a third of the rows, as a popular talk or tag would.
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        F.col("id").alias("v"))
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("5", 3), ("nope", 4)], "k string, w int")
    return big, small


def test_hot_keys_find_the_hot_key(spark):
    big, _ = _hot(spark)
    assert [(r.k, r.splits) for r in hot_keys(big, "k", tasks=8).collect()] == [("hot", 22)]


@pytest.mark.parametrize("tasks", [8, 1000])
def test_no_task_gets_over_twice_the_mean(spark, tasks):
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, "warm").when(F.col("id") % 7 != 1, F.col("id").cast("string"))
        .alias("k"), F.col("id").alias("v"))
    hot = hot_keys(rows, "k", tasks)
    dealt = _salted(rows, ["k"], hot, tasks).groupBy(F.pmod(F.hash("k", "_salt"), F.lit(tasks)).alias("task")).count()
    assert dealt.agg(F.max("count")).first()[0] <= 2 * 400_000 / tasks


def test_salted_join_equals_plain_join(spark):
    big, small = _hot(spark)
    for how in ("inner", "left", "left_anti", "left_semi"):
        assert rows_of(salted_join(big, small, "k", how=how, tasks=7)) == \
            rows_of(big.join(small, "k", how))


def test_ranks_within_equals_row_number(spark):
    big, _ = _hot(spark)
    want = big.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy("v")))
    assert rows_of(ranks_within(big.repartition(5), ["k"], ["v"])) == rows_of(want)
