"""Streaming jobs survive a stop and a restart, and end equal to the batch result."""

import datetime as dt
import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lectern.operators.catalog import build_catalog
from lectern.operators.paths import learning_paths
from lectern.plans import streams
from lectern.sources.tables import TalkTables
from lectern.streaming import jobs as J
from lectern.streaming.common import CHANGE_SCHEMA, SEARCH_SCHEMA, WATCH_SCHEMA, read_batches, read_stream, run_until_drained
from tests.helpers import rows_of


def _split(src: str, folder: str, parts: int) -> list:
    """Copy a table into ``parts`` files, in row order, so a stream sees several batches."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    names = []
    for k in range(parts):
        name = f"{folder}/part-{k:03d}.parquet"
        pq.write_table(table.slice(k * step, step), name)
        names.append(name)
    return names


def test_paths_refresh_restarts_and_matches_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="paths-stream-")
    incoming = f"{work}/incoming"
    import os
    os.makedirs(incoming)
    table = pq.read_table(f"{sf001}/tag_changes.parquet")
    half = table.num_rows // 2
    # First run sees only the first half of the changes, one file per batch.
    pq.write_table(table.slice(0, half // 2), f"{incoming}/a.parquet")
    pq.write_table(table.slice(half // 2, half - half // 2), f"{incoming}/b.parquet")
    t = TalkTables(spark, sf001)
    args = (t.talks, t.details, t.tags, f"{work}/members", f"{work}/paths", f"{work}/ckpt")

    def run():
        stream = read_stream(spark, incoming, CHANGE_SCHEMA, max_files=1)
        run_until_drained(J.refresh_paths(stream, *args))

    run()
    # The rest arrives (including replayed change ids) and the job restarts.
    pq.write_table(table.slice(half, table.num_rows - half), f"{incoming}/c.parquet")
    pq.write_table(table.slice(0, 10), f"{incoming}/d.parquet")
    run()
    # Later batches store only the talks that are new to a theme.
    members = read_batches(spark, f"{work}/members", J.THEME_MEMBERS)
    assert members.where("batch > 0").count() < members.where("batch = 0").count()
    assert members.groupBy("theme", "_id").agg(F.count_distinct("batch").alias("n")).where("n > 1").isEmpty()
    got = rows_of(J.read_paths(spark, f"{work}/paths"))
    changes = t.tag_changes.where("tag is not null").dropDuplicates(["change_id"]).select("id", "tag")
    want = rows_of(learning_paths(build_catalog(t.talks, t.details, t.tags.select("id", "tag").unionByName(changes), None)))
    assert got == want


def test_late_rows_and_repeats_count_once(spark):
    """Made-up requests: repeats arrive in later batches, one of them months later, and some have no time."""
    work = tempfile.mkdtemp(prefix="watch-stream-")
    at = lambda day, hour=0: dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    batches = [[(1, at(0), "a"), (2, at(0, 23), "a"), (3, at(200), "b"), (3, at(200), "b"), (9, None, "c")],
               [(1, at(0), "a"), (4, at(201), "b"), (9, None, "c"), (10, None, "c")],
               [(5, at(0, 5), "a"), (3, at(200), "b"), (4, at(201), "b")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, WATCH_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/in")
        stream = read_stream(spark, f"{work}/in", WATCH_SCHEMA)
        run_until_drained(J.count_watch_requests(stream, f"{work}/log", f"{work}/counts"))
        stream = read_stream(spark, f"{work}/in", WATCH_SCHEMA)
        known = spark.createDataFrame([("a",)], "_id string")
        run_until_drained(J.classify_watch_stream(stream, known, f"{work}/status", f"{work}/classes"))
    landed = read_batches(spark, f"{work}/log", WATCH_SCHEMA)
    assert sorted(r.request_id for r in landed.collect()) == [1, 2, 3, 4, 5, 9, 10]
    assert landed.columns == ["request_id", "ts", "id", "batch"]
    found = {(r.request_id, r.status) for r in read_batches(spark, f"{work}/status", J.WATCH_STATUS_OUT).collect()}
    assert found == {(i, "ok" if i in (1, 2, 5) else "not_found") for i in (1, 2, 3, 4, 5, 9, 10)}
    assert Path(f"{work}/log/batch=0/day=2025-07-20").exists()


def test_search_counts_stream_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="search-stream-")
    import os
    os.makedirs(f"{work}/in")
    _split(f"{sf001}/search_requests.parquet", f"{work}/in", 3)
    stream = read_stream(spark, f"{work}/in", SEARCH_SCHEMA, max_files=1)
    run_until_drained(J.count_search_tags(stream, f"{work}/log", f"{work}/ckpt"))
    got = rows_of(J.search_tag_counts(spark, f"{work}/log"))
    want = rows_of(spark.sql(
        f"SELECT timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), 3600000000)) AS hour, "
        f"lower(trim(tag)) AS tag, count(*) AS requests FROM parquet.`{sf001}/search_requests.parquet` GROUP BY 1, 2"))
    assert got == want


@pytest.mark.parametrize("query, table", [
    ("login_resolution_stream", "login_requests"),
    ("signup_intake_stream", "signup_requests"),
    ("paths_refresh_stream", "tag_changes"),
    ("tag_change_dedupe_stream", "tag_changes"),
    ("trending_search_tags_stream", "search_requests"),
    ("watch_counts_stream", "watch_requests"),
    ("watch_request_status_stream", "watch_requests"),
])
def test_a_table_may_be_a_folder_of_files(spark, data_dir, query, table):
    source = f"{data_dir}/sf0.001"
    found = []
    for files in (1, 2):
        root = tempfile.mkdtemp(prefix="stream-tables-")
        for other in os.listdir(source):
            if other != f"{table}.parquet":
                os.symlink(f"{source}/{other}", f"{root}/{other}")
        rows = pq.read_table(f"{source}/{table}.parquet").slice(0, 40)
        if files == 1:
            pq.write_table(rows, f"{root}/{table}.parquet")
        else:
            os.makedirs(f"{root}/{table}.parquet")
            pq.write_table(rows.slice(0, 15), f"{root}/{table}.parquet/part-0.parquet")
            pq.write_table(rows.slice(15), f"{root}/{table}.parquet/part-1.parquet")
        found.append(rows_of(getattr(streams, query)(spark, root)))
    assert found[0] and found[0] == found[1]
