"""Streaming queries, run over a table file until the stream is drained.

Each query streams one raw table, writes its sink and checkpoint under a fresh
folder of the shared checkpoint location, waits until the available input is
processed, and returns the sink's current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.catalog import stored_talks
from lectern.plans.catalog import stored_catalog
from lectern.session import run_folder
from lectern.sources.tables import TalkTables
from lectern.streaming import jobs as J
from lectern.streaming.common import (
    CHANGE_SCHEMA,
    REQUEST_SCHEMA,
    SEARCH_SCHEMA,
    WATCH_SCHEMA,
    read_batches,
    read_stream,
    run_until_drained,
)


def _stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """A stream over one raw table, stored as a single file or as a folder of files."""
    # Spark streams a single file only if its path is a pattern; this one matches the table alone.
    return read_stream(spark, f"{root}/{{{name}}}.parquet", schema)


def tag_change_dedupe_stream(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "tag_changes_landed")
    run_until_drained(J.land_tag_changes(_stream(spark, root, "tag_changes", CHANGE_SCHEMA),
                                         f"{run}/table", f"{run}/checkpoint"))
    return read_batches(spark, f"{run}/table", CHANGE_SCHEMA).drop("batch")


def watch_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "watch_counts")
    run_until_drained(J.count_watch_requests(_stream(spark, root, "watch_requests", WATCH_SCHEMA),
                                             f"{run}/log", f"{run}/checkpoint"))
    return J.watch_counts(spark, f"{run}/log")


def trending_search_tags_stream(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "search_tags")
    run_until_drained(J.count_search_tags(_stream(spark, root, "search_requests", SEARCH_SCHEMA),
                                          f"{run}/log", f"{run}/checkpoint"))
    return J.search_tag_counts(spark, f"{run}/log")


def login_resolution_stream(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "login_resolution")
    accounts = TalkTables(spark, root).accounts
    run_until_drained(J.resolve_login_stream(_stream(spark, root, "login_requests", REQUEST_SCHEMA),
                                             accounts, f"{run}/log", f"{run}/checkpoint"))
    return read_batches(spark, f"{run}/log", J.LOGIN_OUT).drop("batch")


def signup_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    """The decision on every sign-up, taken as the requests arrive."""
    run = run_folder(spark, "signup_intake")
    accounts = TalkTables(spark, root).accounts
    run_until_drained(J.decide_signup_stream(_stream(spark, root, "signup_requests", REQUEST_SCHEMA),
                                             accounts, f"{run}/log", f"{run}/checkpoint"))
    J.close_signup_stream(spark, accounts, f"{run}/log")
    return read_batches(spark, f"{run}/log/decided", J.SIGNUP_OUT).select("request_id", "username", "userType", "status")


def watch_request_status_stream(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "watch_status")
    ids = stored_talks(stored_catalog(spark, root)).select("_id")
    run_until_drained(J.classify_watch_stream(_stream(spark, root, "watch_requests", WATCH_SCHEMA),
                                              ids, f"{run}/log", f"{run}/checkpoint"))
    return read_batches(spark, f"{run}/log", J.WATCH_STATUS_OUT).drop("batch")


def paths_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "paths_refresh")
    t = TalkTables(spark, root)
    run_until_drained(J.refresh_paths(_stream(spark, root, "tag_changes", CHANGE_SCHEMA),
                                      t.talks, t.details, t.tags,
                                      f"{run}/members", f"{run}/paths", f"{run}/checkpoint"))
    return J.read_paths(spark, f"{run}/paths")
