"""Collections changed in place, repairs, and sign-ups decided as they arrive."""

import datetime as dt
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lectern.operators.repair import repaired_accounts
from lectern.operators.sessions import signed_in_hourly
from lectern.plans import accounts as account_plans
from lectern.plans import upkeep
from lectern.plans.catalog import catalog_tag_change_merge, theme_filter
from lectern.sources.tables import TalkTables
from lectern.streaming import jobs as J
from lectern.streaming.common import REQUEST_SCHEMA, read_batches, read_stream, run_until_drained
from tests.helpers import norm, rows_of


def test_catalog_upsert_in_several_batches(spark, sf001, tmp_path):
    t, path = TalkTables(spark, sf001), str(tmp_path / "catalog")
    schema = upkeep.load_catalog(t, path)
    start = {r._id for r in theme_filter(spark, sf001).collect()}
    for part in (2, 0, 1):
        merged = upkeep.merge_into_catalog(t, path, schema, t.tag_changes.where(F.col("change_id") % 3 == part))
    names = schema.fieldNames()
    want = defaultdict(set)
    for r in catalog_tag_change_merge(spark, sf001).select(*names).collect():
        want[r._id].add(repr(norm(r)))
    got = merged.select(*names).collect()
    assert len(got) == len(want) and all(repr(norm(r)) in want[r._id] for r in got)
    again = upkeep.merge_into_catalog(t, path, schema, t.tag_changes)
    assert rows_of(again.drop("change")) == rows_of(merged.drop("change"))
    assert {r.change for r in again.collect()} == {"kept"}

    changed = {r.id for r in t.tag_changes.where("tag is not null").collect()}
    for r in upkeep.stored_catalog_upsert(spark, sf001).select("_id", "change").collect():
        assert r.change == ("inserted" if r._id not in start else "replaced" if r._id in changed else "kept")


def test_tag_repair(spark, tmp_path):
    rows = [("1", "mars"), ("1", " Mars "), ("2", "Mars"), ("3", "big bang"), ("4", "Robots"), ("5", "Robots "), ("6", "robots"),
            ("7", "b"), ("8", "B"), ("9", None), ("9", "  "), ("2", "Mars")]
    got = upkeep.run_tag_repair_job(spark.createDataFrame(rows, "id string, tag string"), str(tmp_path))
    want = [("1", "Mars", True), ("2", "Mars", False), ("3", "Big Bang", True), ("4", "Robots", False), ("5", "Robots", True),
            ("6", "Robots", True), ("7", "B", True), ("8", "B", False)]
    assert rows_of(got) == want
    again = upkeep.run_tag_repair_job(got.select("id", "tag"), str(tmp_path / "again"))
    assert rows_of(again) == [(i, tag, False) for i, tag, _ in want]
    assert rows_of(spark.read.parquet(f"{tmp_path}/spellings")) == sorted(
        [("mars", "Mars"), (" Mars ", "Mars"), ("big bang", "Big Bang"), ("Robots ", "Robots"), ("robots", "Robots"), ("b", "B")], key=repr)


def test_account_repair(spark, tmp_path):
    # Made-up accounts.
    rows = [("1", "Ann"), ("2", "ann"), ("3", "BOB"), ("4", "Bob"), ("5", None), ("6", ""), ("7", "Eve "), ("8", "ann")]
    stored = spark.createDataFrame([(i, n, f"hash{i}", "student") for i, n in rows], "_id string, username string, password string, userType string")
    got = upkeep.run_account_repair_job(stored, str(tmp_path))
    assert rows_of(got) == [("1", "Ann", "conflict"), ("2", "ann", "kept"), ("3", "bob", "renamed"), ("4", "Bob", "conflict"),
                            ("5", None, "missing"), ("6", "", "missing"), ("7", "eve ", "renamed"), ("8", "ann", "conflict")]
    repaired = spark.read.parquet(f"{tmp_path}/accounts")
    assert rows_of(repaired) == [(r._id, r.username, f"hash{r._id}", "student") for r in sorted(got.collect())]
    assert {r._id for r in repaired_accounts(repaired).where("status = 'conflict'").collect()} == {"1", "4", "8"}
    assert repaired_accounts(repaired).where("status = 'renamed'").isEmpty()


def test_signed_in_accounts_match_a_plain_count(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    logins = [(rng.choice("aaabcdefg"), start + dt.timedelta(minutes=10 * rng.randint(0, 400))) for _ in range(150)]
    logins += [("a", start), ("a", start + dt.timedelta(hours=3)), ("x", None)]
    sums = defaultdict(lambda: [set(), 0])
    for k in range(430):  # every time is a multiple of ten minutes, so these moments are enough
        now = start + dt.timedelta(minutes=10 * k)
        here = {u for u, ts in logins if ts and ts <= now < ts + dt.timedelta(hours=3)}
        if here:
            hour = sums[now.replace(minute=0)]
            hour[0] |= here
            hour[1] = max(hour[1], len(here))
    got = signed_in_hourly(spark.createDataFrame(logins, "userId string, ts timestamp"))
    assert rows_of(got) == sorted(((norm(h), len(who), peak) for h, (who, peak) in sums.items()), key=repr)


def test_signup_stream_equals_batch_after_restart_and_close(spark, sf001, tmp_path):
    incoming, log = tmp_path / "in", str(tmp_path / "log")
    incoming.mkdir()
    table = pq.read_table(f"{sf001}/signup_requests.parquet")
    accounts = TalkTables(spark, sf001).accounts
    step = -(-table.num_rows // 4)

    def run():
        stream = read_stream(spark, str(incoming), REQUEST_SCHEMA, max_files=1)
        run_until_drained(J.decide_signup_stream(stream, accounts, log, str(tmp_path / "checkpoint")))

    for parts in ((0, 1), (2, 3)):
        for k in parts:
            pq.write_table(table.slice(k * step, step), incoming / f"{k}.parquet")
            os.utime(incoming / f"{k}.parquet", (k + 1e9, k + 1e9))  # files arrive in the order of their times
        run()
    J.close_signup_stream(spark, accounts, log)
    J.close_signup_stream(spark, accounts, log)
    got = read_batches(spark, f"{log}/decided", J.SIGNUP_OUT).select("request_id", "username", "userType", "status")
    want = account_plans.signup_intake_job(spark, sf001)
    assert rows_of(got) == rows_of(want)
    added = spark.read.parquet(f"{log}/accounts")
    assert "password" not in added.columns
    assert rows_of(added.select("_id")) == rows_of(want.where("status = 'accepted'").select(F.col("request_id").cast("string")))
