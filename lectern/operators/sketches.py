"""Approximate and heavy-hitter counts over the watch request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.time import utc_date

def distinct_talks_per_day(requests: DataFrame, rsd: float | None = None) -> DataFrame:
    """``(day, talks)``: distinct requested ids per UTC day.

    By default the count is exact: Spark runs it as two aggregations, the first
    keyed by (day, id) and combined map-side, so only distinct pairs are
    shuffled and neither a busy day nor a hot talk is gathered.  With ``rsd`` a
    HyperLogLog++ sketch per day is used instead (fixed memory per group); at a
    few dozen talks a day a single register collision already moves that
    estimate by more than 3%, which is why it is not the default.
    """
    named = requests.where(F.col("id").isNotNull() & (F.col("id") != ""))
    count = F.count_distinct("id") if rsd is None else F.approx_count_distinct("id", rsd)
    return named.groupBy(utc_date("ts").alias("day")).agg(count.alias("talks"))


def top_requested_ids(requests: DataFrame, top: int = 20) -> DataFrame:
    """``(id, requests)``: the most requested ids by distinct ``request_id``.

    Counting distinct request ids per id runs as two aggregations, the first
    keyed by (id, request_id); that spreads the hottest id over all tasks and
    removes redelivered copies.  The final top-k keeps ``top`` rows per task.
    The counts are exact, which more than meets a heavy-hitter tolerance.
    """
    named = requests.where(F.col("id").isNotNull() & (F.col("id") != ""))
    counts = named.groupBy("id").agg(F.count_distinct("request_id").alias("requests"))
    return counts.orderBy(F.col("requests").desc(), F.col("id")).limit(top)
