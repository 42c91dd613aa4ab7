"""Sign-up intake and login resolution on small made-up request logs."""

import datetime as dt

from lectern.operators.accounts import malformed_requests, resolve_logins, signup_intake

T0 = dt.datetime(2024, 1, 1)


def _requests(spark, bodies):
    # Made-up request bodies, including broken JSON on purpose.
    rows = [(i, T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, ts timestamp, body string")


def _accounts(spark, rows):
    return spark.createDataFrame(rows, "_id string, username string, password string, userType string")


def test_intake_statuses_follow_time_order(spark):
    reqs = _requests(spark, [
        '{"username": "Ada"}',
        '{"username": "Ada", "password": "p", "userType": "student"}',
        '{"username": "ADA", "password": "p"}',
        '{"username": "bob", "password": "p"}',
        '{broken',
        '{"username": "", "password": "p"}',
        '[1, 2]',
        '{"username": " eve", "password": " "}',
    ])
    stored = _accounts(spark, [("a1", "bob", "h", "teacher")])
    got = {r.request_id: (r.username, r.status) for r in signup_intake(reqs, stored).collect()}
    assert got[0] == ("ada", "invalid")
    assert got[1] == ("ada", "accepted")
    assert got[2] == ("ada", "duplicate")
    assert got[3] == ("bob", "conflict")
    assert got[4] == (None, "malformed")
    assert got[5][1] == "invalid"
    assert got[6] == (None, "malformed")
    assert got[7] == (" eve", "accepted")


def test_rerun_after_append_accepts_nothing(spark):
    reqs = _requests(spark, ['{"username": "Zed", "password": "p", "userType": "x"}'])
    stored = _accounts(spark, [("a1", "bob", "h", "teacher")])
    first = signup_intake(reqs, stored)
    accepted = first.where("status = 'accepted'").selectExpr(
        "cast(request_id as string) as _id", "username", "'h' as password", "userType")
    again = signup_intake(reqs, stored.unionByName(accepted))
    assert [r.status for r in again.collect()] == ["conflict"]


def test_login_matches_lowercase_request_against_stored_names(spark):
    stored = _accounts(spark, [("b2", "ada", "h", "student"), ("a1", "ada", "h", "admin"),
                               ("c3", "Bob", "h", "teacher")])
    reqs = _requests(spark, ['{"username": "ADA", "password": "x"}', '{"username": "Bob", "password": "x"}',
                             '{"username": "ada"}', 'user=ada'])
    got = {r.request_id: (r.status, r.userId, r.userType) for r in resolve_logins(reqs, stored).collect()}
    assert got[0] == ("matched", "a1", "admin")
    assert got[1] == ("unknown", None, None)
    assert got[2] == ("invalid", None, None)
    assert got[3] == ("malformed", None, None)
    assert "password" not in resolve_logins(reqs, stored).columns


def test_quarantine_keeps_only_non_objects(spark):
    reqs = _requests(spark, ['{"a": 1}', '', 'k=v', '"text"', '{"username": "x"'])
    got = sorted(r.request_id for r in malformed_requests(reqs, reqs.limit(0)).collect())
    assert got == [1, 2, 3, 4]
