"""Repairs of links and details, retention, and request logs without passwords."""

import datetime as dt
import json

from lectern.operators.accounts import monthly_retention
from lectern.operators.redaction import without_member
from lectern.plans import accounts, upkeep
from tests.helpers import rows_of


def test_links_reach_a_talk(spark, tmp_path):
    talks = spark.createDataFrame([("1", "Mars"), ("2", "Moon"), ("2", "Moon"), ("3", "Twice"), ("4", "Twice"), (" 5", None), (None, "No id")],
                                  "id string, title string")
    rows = [("1", "2", "old title"), ("1", " 2 ", None), ("1", "9", "Moon"),  # one link, found in three ways
            ("3", " 1", None), ("3", None, "Moon"), ("1", " 5", None), ("1", "1", None), ("77", "2", None),
            ("4", "9", "Twice"), ("4", "5", None), ("4", None, None), ("4", "9", "moon"), ("4", "9", "No id")]
    related = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "id string, related_id string, title string, target int")
    got = upkeep.run_link_repair_job(talks, related, str(tmp_path / "a"))
    assert rows_of(got) == sorted([("1", "2", "Moon", "kept"), ("3", "1", "Mars", "trimmed"), ("3", "2", "Moon", "by_title"),
                                   ("1", " 5", None, "kept"), ("1", "1", "Mars", "kept"), ("77", "2", "Moon", "kept")], key=repr)
    left = spark.read.parquet(f"{tmp_path}/a/unresolved")
    assert {r.target for r in left.collect()} == {8, 9, 10, 11, 12}
    again = upkeep.run_link_repair_job(talks, spark.read.parquet(f"{tmp_path}/a/related_talks.parquet"), str(tmp_path / "b"))
    assert rows_of(again) == sorted([(*r[:3], "kept") for r in rows_of(got)], key=repr)
    assert upkeep.run_link_repair_job(talks, related.limit(0), str(tmp_path / "c")).isEmpty()


def test_one_readable_details_row_per_talk(spark, tmp_path):
    schema = "id string, description string, duration string, publishedAt string, comprehend_analysis struct<KeyPhrases:array<string>>"
    details = spark.createDataFrame([
        ("1", "bb", "612.5", "2020-02-30", None), ("1", "aa", "PT10M13S", "02/29/2020", ([],)), ("1", "a", "-900", "2020-02-29T00:00:00Z", (None,)),
        ("2", None, "PT", "2020-01-01T24:00:00Z", (None,)), ("2", "", " 7 ", None, None),
        ("3", "x", "PT2H", "2019-12-31", (["p"],)), ("3", "x", "7200", "12/31/2019", None),
        ("4", None, "PT99999999999999999999S", "1/2/2020", None), ("4", None, "PT1M2H", "2020-01-01\n", None)], schema)
    talks = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "b"), ("2", None)], "id string, title string")
    got = upkeep.run_export_repair_job(talks, details, str(tmp_path / "a"))
    assert rows_of(got) == [("1", "aa", "613", "2020-02-29T00:00:00Z", ((),), True), ("2", "", "7", None, None, False),
                            ("3", "x", "7200", "2019-12-31T00:00:00Z", (("p",),), False), ("4", None, None, None, None, False)]
    assert rows_of(spark.read.parquet(f"{tmp_path}/a/talks.parquet")) == [("1", "a"), ("2", None)]
    assert rows_of(spark.read.parquet(f"{tmp_path}/a/unreadable")) == sorted([
        ("1", "publishedAt", "2020-02-30"), ("1", "duration", "-900"), ("2", "duration", "PT"), ("2", "publishedAt", "2020-01-01T24:00:00Z"),
        ("4", "duration", "PT99999999999999999999S"), ("4", "publishedAt", "1/2/2020"), ("4", "duration", "PT1M2H"),
        ("4", "publishedAt", "2020-01-01\n")], key=repr)
    again = upkeep.run_export_repair_job(talks, spark.read.parquet(f"{tmp_path}/a/talk_details.parquet"), str(tmp_path / "b"))
    assert rows_of(again) == [(*r[:5], False) for r in rows_of(got)]


def test_logs_without_passwords(spark, tmp_path):
    # Made-up requests and passwords.
    redacted = ['{"username":"a","password":"pw-1"}', ' {"PassWord": {"a": ["pw-1"]}, "n": 1.50, "big": 123456789012345678901234567890.5e3} ',
                '{"p\\u0061ssword":"pw-1","password":null,"x":{"password":"inner"},"y":[1,null,"\\ud83d\\ude00 é"],"z":" pw, \\"}{ "}',
                '{"password":"pw-1"}', '{"a":"b" , "password" :\n"pw-1\\\\" , "":""}']
    clean = ['{}', '{"username": "a", "passwords": 1}', '{"x": {"password": 1}}']
    dropped = ['{"password":"pw-1"} x', '["password","pw-1"]', '"pw-1"', '', '{"password":"pw-1"', '{"a":1}{"password":"pw-1"}', "{'password':'pw-1'}"]
    bodies = redacted + clean + dropped
    at = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame([(i, at, b, "extra") for i, b in enumerate(bodies)], "request_id bigint, ts timestamp, body string, status string")
    got = {r.request_id: r for r in accounts.run_request_redaction_job({"login": log.drop("status")}, str(tmp_path / "a")).collect()}
    for i, body in enumerate(bodies):
        row = got[i]
        if body in dropped:
            assert (row.status, row.body) == ("dropped", None)
        elif body in clean:
            assert (row.status, row.body) == ("clean", body)
        else:
            want = {k: v for k, v in json.loads(body, parse_float=str).items() if k.lower() != "password"}
            assert row.status == "redacted" and json.loads(row.body, parse_float=str) == want
        assert "pw-1" not in (row.body or "")
    stored = spark.read.parquet(f"{tmp_path}/a/login_requests.parquet")
    assert stored.columns == ["request_id", "ts", "body"]
    again = accounts.run_request_redaction_job({"login": stored}, str(tmp_path / "b"))
    assert {r.request_id: r.body for r in again.collect()} == {i: r.body for i, r in got.items()}


def test_deeply_nested_and_long_bodies():
    body = '{"password":' + "[" * 900 + "]" * 900 + ',"text":"' + "x" * 1_000_000 + '"}'
    assert json.loads(without_member(body, "password")) == {"text": "x" * 1_000_000}


def test_retention_counts_each_account_once_a_month(spark):
    # Made-up accounts and requests.
    day = lambda m, d: dt.datetime(2024, m, d, 12, tzinfo=dt.timezone.utc)
    opened = spark.createDataFrame([("ann", day(1, 10)), ("bob", day(1, 20)), ("eve", day(3, 1)), ("late", day(5, 1))], "username string, ts timestamp")
    body = lambda name, password="x": json.dumps({"username": name, "password": password})
    logins = [(body("ANN"), day(1, 10)), (body("ann"), day(1, 11)), (body("bob"), day(1, 19)), (body("bob"), day(3, 2)), (body("ann "), day(2, 2)),
              (body("eve", ""), day(3, 2)), ("no object", day(4, 30))]
    got = monthly_retention(opened, spark.createDataFrame([(i, t, b) for i, (b, t) in enumerate(logins)],
                                                          "request_id bigint, ts timestamp, body string"))
    assert [(r.signup_month.month, *r[1:]) for r in got.orderBy("signup_month", "months_later").collect()] == [
        (1, 0, 2, 1), (1, 1, 2, 0), (1, 2, 2, 1), (1, 3, 2, 0), (3, 0, 1, 0), (3, 1, 1, 0)]
    assert monthly_retention(opened, spark.createDataFrame([], "request_id bigint, ts timestamp, body string")).isEmpty()
