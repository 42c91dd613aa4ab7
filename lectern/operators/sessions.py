"""How many accounts are signed in at a time, from logins whose tokens expire."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.time import utc_hour


def signed_in_hourly(logins: DataFrame, hours_valid: int = 3) -> DataFrame:
    """``(hour, accounts, peak)`` from ``logins (userId, ts)``.

    ``accounts`` counts the distinct accounts signed in at any moment of the UTC
    hour, ``peak`` the most at one moment.  Logins of one account within an hour
    always overlap, so they are one span before anything is shuffled by account.
    Spans are cut where the next one begins and at full hours; every hour is then
    counted on its own.
    """
    spans = (logins.where(F.col("ts").isNotNull()).groupBy("userId", utc_hour("ts").alias("h"))
             .agg(F.min("ts").alias("start"), F.max("ts").alias("last")))
    following = F.lead("start").over(Window.partitionBy("userId").orderBy("start"))
    spans = spans.select("userId", "start", F.least(F.col("last") + F.expr(f"INTERVAL {hours_valid} HOURS"), following).alias("end"))
    pieces = (spans.select("*", F.explode(F.sequence(utc_hour("start"), utc_hour(F.col("end") - F.expr("INTERVAL 0.000001 SECOND")),
                                                     F.expr("INTERVAL 1 HOUR"))).alias("hour"))
              .select("userId", "hour", F.greatest("start", "hour").alias("start"),
                      F.least("end", F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("end")))
    accounts = pieces.groupBy("hour").agg(F.count_distinct("userId").alias("accounts"))
    changes = (pieces.select("hour", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                       F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c"))
               .groupBy("hour", "c.at").agg(F.sum("c.change").alias("change")))
    present = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peaks = changes.select("hour", present.alias("n")).groupBy("hour").agg(F.max("n").alias("peak"))
    return accounts.join(peaks, "hour")
