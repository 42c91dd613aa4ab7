"""Streaming jobs: landing, counting, classifying and keeping paths current."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.text import normal_form
from lectern.functions.time import utc_date, utc_hour
from lectern.operators.accounts import accepted_accounts, decide_signups, resolve_logins, signup_claims, taken_names
from lectern.operators.catalog import build_catalog
from lectern.operators.paths import PATH_THEMES, PATH_SCHEMA, paths_from_members, theme_members
from lectern.operators.recommend import request_status
from lectern.session import materialize
from lectern.streaming.common import (
    CHANGE_SCHEMA,
    REQUEST_SCHEMA,
    SEARCH_SCHEMA,
    WATCH_SCHEMA,
    read_batches,
    read_stream,
    run_until_drained,
    write_batch,
)

def _start(stream: DataFrame, checkpoint: str, once: bool = True, **sink):
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    for k, v in sink.items():
        writer = writer.option(k, v) if k != "format" else writer.format(v)
    return writer


def _day(time: str) -> Column:
    """The UTC day of an event as text, 'none' without a time."""
    return F.coalesce(utc_date(time).cast("string"), F.lit("none"))


def _new_rows(df: DataFrame, landed: str, batch_id: int, key: str, time: str) -> DataFrame:
    """The rows of a batch whose ``key`` no earlier batch has landed, each key once, with their ``day``.

    Repeats of a key are equal rows and so lie on one day.  What has landed is kept in a folder
    for each day, and only the days of this batch are read, however much has landed since: a very late row
    counts and a very late repeat does not.  A replayed batch sees the same earlier batches and gives the same rows.
    """
    rows = df.dropDuplicates([key]).withColumn("day", _day(time))
    if batch_id == 0:
        return rows
    days = [r.day for r in rows.select("day").distinct().collect()]  # days of a calendar
    schema = T.StructType([df.schema[key], T.StructField("day", T.StringType())])
    earlier = read_batches(df.sparkSession, landed, schema).where((F.col("batch") < batch_id) & F.col("day").isin(days))
    return rows.join(earlier.select(key), key, "left_anti").select(*rows.columns)


def _land(rows: DataFrame, target: str, batch_id: int, key: str) -> None:
    """Write the rows of a batch by day; busy days are split over tasks and quiet ones share them."""
    write_batch(rows.repartitionByRange("day", key), target, batch_id, by="day")


def land_tag_changes(changes: DataFrame, target: str, checkpoint: str, once: bool = True):
    """Land the change stream with each ``change_id`` once, one batch folder per micro-batch."""
    def batch(df: DataFrame, batch_id: int) -> None:
        _land(_new_rows(df, target, batch_id, "change_id", "changed_at"), target, batch_id, "change_id")

    return _start(changes, checkpoint, once).foreachBatch(batch).start()


def count_watch_requests(requests: DataFrame, target: str, checkpoint: str, once: bool = True):
    """Land each watch request once; :func:`watch_counts` counts them by talk and hour."""
    def batch(df: DataFrame, batch_id: int) -> None:
        _land(_new_rows(df, target, batch_id, "request_id", "ts"), target, batch_id, "request_id")

    return _start(requests, checkpoint, once).foreachBatch(batch).start()


def watch_counts(spark: SparkSession, target: str) -> DataFrame:
    """Hourly distinct requests per talk id over everything that has landed."""
    return (read_batches(spark, target, WATCH_SCHEMA).where(F.col("id").isNotNull() & (F.col("id") != ""))
            .groupBy("id", utc_hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("requests")))


def count_search_tags(requests: DataFrame, target: str, checkpoint: str, once: bool = True):
    """Hourly searches per normalised tag, kept as a log of the counts of each batch.

    A late row adds to its hour whenever it arrives: :func:`search_tag_counts`
    sums over the log.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        counts = (df.where(F.col("ts").isNotNull()).groupBy(utc_hour("ts").alias("hour"), normal_form("tag").alias("tag"))
                  .agg(F.count(F.lit(1)).alias("requests")))
        write_batch(counts, target, batch_id)

    return _start(requests, checkpoint, once).foreachBatch(batch).start()


def search_tag_counts(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("tag", T.StringType()),
                           T.StructField("requests", T.LongType())])
    return read_batches(spark, target, schema).groupBy("hour", "tag").agg(F.sum("requests").alias("requests"))


def resolve_login_stream(requests: DataFrame, accounts: DataFrame, target: str, checkpoint: str,
                         once: bool = True):
    """Enrich login requests with account profiles, one batch folder per micro-batch."""
    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(resolve_logins(df, accounts).drop("ts"), target, batch_id)

    return _start(requests, checkpoint, once).foreachBatch(batch).start()


LOGIN_OUT = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("userId", T.StringType()), T.StructField("username", T.StringType()),
    T.StructField("userType", T.StringType()),
])


SIGNUP_CLAIMS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("username", T.StringType()), T.StructField("userType", T.StringType()),
    T.StructField("_valid", T.BooleanType()), T.StructField("_early", T.StringType()),
])
SIGNUP_OUT = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("username", T.StringType()), T.StructField("userType", T.StringType()),
    T.StructField("status", T.StringType()),
])
ACCOUNT_OUT = T.StructType([T.StructField(c, T.StringType()) for c in ("_id", "username", "userType")])


def _waiting(spark: SparkSession, target: str, step: int) -> DataFrame:
    """The requests that the micro-batch of ``step`` left undecided and no closing step has decided since."""
    left = read_batches(spark, f"{target}/waiting", SIGNUP_CLAIMS).where(F.col("batch") == step).drop("batch")
    closed = read_batches(spark, f"{target}/decided", SIGNUP_OUT).where(F.col("batch") == step + 1)
    return left.join(closed.select("request_id"), "request_id", "left_anti").select(*SIGNUP_CLAIMS.fieldNames())


def _decide(ready: DataFrame, accounts: DataFrame, target: str, step: int) -> None:
    """Decide requests and store the decisions and new accounts of this step."""
    taken = taken_names(accounts)
    if step > 0:
        before = read_batches(ready.sparkSession, f"{target}/decided", SIGNUP_OUT)
        taken = taken.unionByName(taken_names(before.where((F.col("batch") < step) & (F.col("status") == "accepted")), "duplicate"))
    decided = materialize(decide_signups(ready, taken), "signup_decisions")
    write_batch(decided, f"{target}/decided", step)
    write_batch(accepted_accounts(decided), f"{target}/accounts", step)


def decide_signup_stream(requests: DataFrame, accounts: DataFrame, target: str, checkpoint: str,
                         hours_late: int = 2, once: bool = True):
    """Decide sign-ups as they arrive, in the order of their time and id.

    A request waits until one that is ``hours_late`` hours younger has arrived, so
    that an earlier request for the same name can still come first.  One that
    arrives even later is decided too, after those already decided.
    ``accounts`` are the accounts stored before the stream first started.
    Each micro-batch writes its own folders of ``decided``, ``accounts`` and
    ``waiting`` under ``target`` from what earlier ones wrote, so a replay writes
    the same rows.  Passwords are never written.  Micro-batches have even numbers,
    which leaves room for :func:`close_signup_stream`.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        claims = signup_claims(df)
        if step > 0:
            claims = claims.unionByName(_waiting(df.sparkSession, target, step - 2))
        claims = materialize(claims, "signup_claims")
        newest = claims.agg(F.max(F.unix_micros("ts"))).first()[0] or 0
        waits = F.coalesce(F.unix_micros("ts") >= newest - hours_late * 3_600_000_000, F.lit(False))
        _decide(claims.where(~waits), accounts, target, step)
        write_batch(claims.where(waits), f"{target}/waiting", step)

    return _start(requests, checkpoint, once).foreachBatch(batch).start()


def close_signup_stream(spark: SparkSession, accounts: DataFrame, target: str) -> None:
    """Decide the requests that still wait, once the stream has stopped and its input is complete."""
    step = read_batches(spark, f"{target}/waiting", SIGNUP_CLAIMS).agg(F.max("batch")).first()[0]
    if step is not None:
        left = read_batches(spark, f"{target}/waiting", SIGNUP_CLAIMS).where(F.col("batch") == step)
        _decide(left.drop("batch"), accounts, target, step + 1)


def classify_watch_stream(requests: DataFrame, stored_ids: DataFrame, target: str, checkpoint: str,
                          once: bool = True):
    """Status of each distinct watch request against the stored catalog, as they arrive."""
    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = _new_rows(df, target, batch_id, "request_id", "ts")
        _land(request_status(fresh, stored_ids).select("request_id", "status", "day"), target, batch_id, "request_id")

    return _start(requests, checkpoint, once).foreachBatch(batch).start()


WATCH_STATUS_OUT = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("status", T.StringType())])


THEME_MEMBERS = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("publishedAt", T.StringType()),
    T.StructField("seconds", T.LongType()), T.StructField("theme", T.StringType()),
])


def refresh_paths(changes: DataFrame, talks: DataFrame, details: DataFrame, tags: DataFrame,
                  members: str, target: str, checkpoint: str, themes=PATH_THEMES, once: bool = True):
    """Keep the path collection (partitioned by ``main_tag``) current as tags are added.

    The talks of each theme are stored under ``members``, a folder for each batch and theme.  The first
    micro-batch fills it from the raw tables.  Later ones add the talks that are new to a theme, for which they
    look up those talks alone, and write the paths of the themes they touched from the stored members.
    A replayed batch adds the same talks and writes the same paths.
    """
    spark, theme_list = talks.sparkSession, list(themes)

    def catalog_members(tagged: DataFrame) -> DataFrame:
        ids = tagged.select("id").distinct()
        rows = build_catalog(talks.join(ids, "id", "left_semi"), details.join(ids, "id", "left_semi"), tagged, None)
        return theme_members(rows, theme_list).select(*THEME_MEMBERS.fieldNames())

    def batch(df: DataFrame, batch_id: int) -> None:
        added = df.where(F.col("tag").isin(theme_list)).select("id", "tag").distinct()
        if batch_id == 0:
            touched = theme_list
            added = added.union(tags.where(F.col("tag").isin(theme_list)).select("id", "tag")).distinct()
        else:
            touched = [r.tag for r in added.select("tag").distinct().collect()]  # some of the themes
            if not touched:
                return
            stored = read_batches(spark, members, THEME_MEMBERS).where((F.col("batch") < batch_id) & F.col("theme").isin(touched))
            added = added.join(stored.select(F.col("_id").alias("id"), F.col("theme").alias("tag")), ["id", "tag"], "left_anti")
        write_batch(catalog_members(added), members, batch_id, by="theme")
        current = read_batches(spark, members, THEME_MEMBERS).where((F.col("batch") <= batch_id) & F.col("theme").isin(touched))
        (paths_from_members(current).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("main_tag").parquet(target))

    return _start(changes, checkpoint, once).foreachBatch(batch).start()


def read_paths(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(PATH_SCHEMA).parquet(target).select(*PATH_SCHEMA.fieldNames())
