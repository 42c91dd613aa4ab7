"""Bulk account intake and login resolution over request logs.

Requests carry a JSON body.  Statuses are decided for whole logs at once with
joins and aggregations; the outcome equals handling the requests one at a time
in ``(ts, request_id)`` order.  Names are matched after lower-casing the
*request* side only; stored names are compared as stored.  Passwords are only
checked for presence and never leave these functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import is_json_object, normal_form, present
from lectern.functions.time import utc_month
from lectern.operators.skew import salted_join

SIGNUP_BODY = "username string, password string, userType string"
LOGIN_BODY = "username string, password string"


def parse_bodies(requests: DataFrame, schema: str = SIGNUP_BODY) -> DataFrame:
    """Adds ``_object`` (is the body a JSON object) and ``_body`` (parsed fields)."""
    return (requests.withColumn("_object", is_json_object("body"))
            .withColumn("_body", F.from_json("body", schema)))


def _name_and_status(parsed: DataFrame):
    obj = F.col("_object")
    username = F.when(obj, F.lower(F.col("_body.username")))
    valid = obj & present(F.col("_body.username")) & present(F.col("_body.password"))
    status = F.when(~obj, F.lit("malformed")).when(~valid, F.lit("invalid"))
    return username, valid, status


def signup_claims(requests: DataFrame) -> DataFrame:
    """What a decision needs of each sign-up or login request; the password is not kept."""
    parsed = parse_bodies(requests, SIGNUP_BODY)
    username, valid, early = _name_and_status(parsed)
    return parsed.select("request_id", "ts", username.alias("username"),
                         F.when(F.col("_object"), F.col("_body.userType")).alias("userType"),
                         valid.alias("_valid"), early.alias("_early"))


def taken_names(accounts: DataFrame, status: str = "conflict") -> DataFrame:
    """The usernames of ``accounts`` with the status that a request for one of them gets."""
    return (accounts.where(F.col("username").isNotNull()).select("username").distinct()
            .withColumn("_taken", F.lit(status)))


def decide_signups(claims: DataFrame, taken: DataFrame) -> DataFrame:
    """``(request_id, ts, username, userType, status)`` for every row of :func:`signup_claims`.

    The first valid request per free name is found with a ``min`` aggregation
    (combined map-side, so a very popular name costs one row per partition) and
    joined back on the unique ``request_id``.
    """
    rows = salted_join(claims, taken, "username", how="left")
    open_rows = rows.where(F.col("_valid") & F.col("_taken").isNull())
    winners = (open_rows.groupBy("username")
               .agg(F.min(F.struct("ts", "request_id")).alias("_first"))
               .select(F.col("_first.request_id").alias("request_id"), F.lit("accepted").alias("_winner")))
    status = F.coalesce("_early", "_taken", "_winner", F.lit("duplicate"))
    return (rows.join(winners, "request_id", "left")
            .select("request_id", "ts", "username", "userType", status.alias("status")))


def signup_intake(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(request_id, ts, username, userType, status)`` for every sign-up request.

    Status by precedence: 'malformed', 'invalid', 'conflict' (the lower-cased
    name is a stored username), 'duplicate' (an earlier request for the name was
    accepted), 'accepted'.
    """
    return decide_signups(signup_claims(requests), taken_names(accounts))


def accepted_accounts(decisions: DataFrame) -> DataFrame:
    """Account rows for accepted sign-ups: ``_id`` is the request id as text."""
    return (decisions.where(F.col("status") == "accepted")
            .select(F.col("request_id").cast("string").alias("_id"), "username", "userType"))


def resolve_logins(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(request_id, ts, status, userId, username, userType)`` for every login request.

    Status: 'malformed', 'invalid', 'unknown' (no stored username equals the
    lower-cased name) or 'matched'.  Among accounts sharing a username the
    smallest ``_id`` wins.  This enriches the log; it does not authenticate.
    """
    parsed = parse_bodies(requests, LOGIN_BODY)
    username, valid, early = _name_and_status(parsed)
    rows = parsed.select("request_id", "ts", username.alias("_name"), early.alias("_early"))
    owners = (accounts.where(F.col("username").isNotNull())
              .groupBy("username")
              .agg(F.min(F.struct("_id", "userType")).alias("_owner"))
              .select(F.col("username").alias("_name"), F.col("username").alias("_stored"),
                      F.col("_owner._id").alias("_uid"), F.col("_owner.userType").alias("_utype")))
    rows = salted_join(rows, owners, "_name", how="left")
    status = (F.when(F.col("_early").isNotNull(), F.col("_early"))
              .when(F.col("_uid").isNull(), F.lit("unknown"))
              .otherwise(F.lit("matched")))
    matched = status == "matched"
    return rows.select("request_id", "ts", status.alias("status"),
                       F.when(matched, F.col("_uid")).alias("userId"),
                       F.when(matched, F.col("_stored")).alias("username"),
                       F.when(matched, F.col("_utype")).alias("userType"))


def monthly_retention(opened: DataFrame, logins: DataFrame) -> DataFrame:
    """``(signup_month, months_later, accounts, active)`` for accounts ``opened`` (a stored ``username, ts``).

    ``active`` counts the accounts with a valid login request for their name in that
    month, not before they were opened.  Every month up to that of the latest request in
    ``logins`` has a row.  Logins are first reduced to the last one of each name and month,
    so a name with very many of them is no hot key.
    """
    end = logins.agg(utc_month(F.max("ts"))).scalar()
    accounts = opened.select("username", F.col("ts").alias("_opened"), utc_month("ts").alias("signup_month"))
    monthly = (signup_claims(logins).where("_valid").groupBy("username", utc_month("ts").alias("month"))
               .agg(F.max("ts").alias("_last")))

    def later(month):
        return F.months_between(month, "signup_month").cast("int")

    active = (monthly.join(accounts, "username").where("_last >= _opened")
              .groupBy("signup_month", later("month").alias("months_later")).agg(F.count(F.lit(1)).alias("active")))
    cohorts = (accounts.groupBy("signup_month").agg(F.count(F.lit(1)).alias("accounts"))
               .withColumn("_months", later(end)).where("_months >= 0")
               .select("signup_month", "accounts", F.explode(F.sequence(F.lit(0), "_months")).alias("months_later")))
    return (cohorts.join(active, ["signup_month", "months_later"], "left")
            .select("signup_month", "months_later", "accounts", F.coalesce("active", F.lit(0)).cast("long").alias("active")))


def never_matched(accounts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Accounts no matched login resolves to, with the visible reason."""
    matched = (resolutions.where(F.col("status") == "matched")
               .select(F.col("userId").alias("_id")).distinct())
    idle = accounts.join(matched, "_id", "left_anti")
    first_owner = (accounts.where(F.col("username").isNotNull())
                   .groupBy("username").agg(F.min("_id").alias("_owner")))
    idle = salted_join(idle, first_owner, "username", how="left")
    name = F.col("username")
    reason = (F.when(name.isNull(), F.lit("null_name"))
              .when(name != F.lower(name), F.lit("not_lower"))
              .when(name != F.trim(name), F.lit("padded"))
              .when(F.col("_owner") < F.col("_id"), F.lit("shadowed"))
              .otherwise(F.lit("inactive")))
    return idle.select("_id", "username", reason.alias("reason"))


def username_collisions(accounts: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) held by two or more accounts."""
    named = accounts.where(F.col("username").isNotNull()).withColumn("normal_name", normal_form("username"))
    return (named.groupBy("normal_name")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sort_array(F.collect_list("_id")).alias("ids"),
                 F.count_distinct("username").alias("_spellings"))
            .where(F.col("accounts") >= 2)
            .select("normal_name", "accounts", "ids", (F.col("_spellings") < F.col("accounts")).alias("exact_repeats")))


def malformed_requests(signups: DataFrame, logins: DataFrame) -> DataFrame:
    """Sign-up and login requests whose body is not a JSON object."""
    def bad(df, source):
        return (df.where(~is_json_object("body"))
                .select(F.lit(source).alias("source"), "request_id", "ts", "body"))
    return bad(signups, "signup").unionByName(bad(logins, "login"))
