"""Account queries and jobs: bulk load, sign-up intake, login resolution, request logs without passwords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.time import utc_date
from lectern.operators.accounts import (
    accepted_accounts,
    malformed_requests,
    monthly_retention,
    never_matched,
    resolve_logins,
    signup_intake,
    username_collisions as _collisions,
)
from lectern.operators.redaction import redacted_requests
from lectern.operators.sessions import signed_in_hourly
from lectern.plans.jobs import JobReport, write_keyed
from lectern.session import materialize, run_folder
from lectern.sources.tables import TalkTables, read_text_table

ACCOUNT_COLUMNS = ("_id", "username", "password", "userType")


def run_account_load_job(spark: SparkSession, export_path: str, target: str, fmt: str = "parquet",
                         out_fmt: str = "parquet", log=print) -> JobReport:
    """Copy the exported user list into the account collection, unchanged."""
    rows = read_text_table(spark, export_path, fmt=fmt, required=["_id"])
    return write_keyed(rows, target, key="_id", fmt=out_fmt, log=log)


def account_load_job(spark: SparkSession, root: str) -> DataFrame:
    report = run_account_load_job(spark, f"{root}/accounts.parquet", run_folder(spark, "accounts"))
    return report.rows


def account_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return (TalkTables(spark, root).accounts.groupBy("userType")
            .agg(F.count(F.lit(1)).alias("accounts")))


def username_collisions(spark: SparkSession, root: str) -> DataFrame:
    return _collisions(TalkTables(spark, root).accounts)


def _decisions(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return signup_intake(t.signup_requests, t.accounts)


def run_signup_intake_job(spark: SparkSession, requests_path: str, accounts_path: str,
                          fmt: str = "parquet", log=print) -> DataFrame:
    """Decide every sign-up against the account collection and append the accepted ones.

    The collection at ``accounts_path`` is read as it stands and only appended
    to.  Appending happens in one committed write, so a rerun (after a stop or
    on purpose) sees the new accounts and accepts none of them again.
    """
    requests = spark.read.format(fmt).load(requests_path)
    stored = spark.read.format("parquet").load(accounts_path)
    decisions = signup_intake(requests, stored).select("request_id", "ts", "username", "userType", "status")
    # Materialize the decisions first: they read the collection that is about
    # to grow, and must not be recomputed against it after the append.
    decided = materialize(decisions)
    # Every column of the collection is written, with null for what a request does not give:
    # a file without a column can hide it from readers for all accounts.
    accepted = accepted_accounts(decided)
    new_rows = accepted.select(*[
        (F.col(f.name) if f.name in accepted.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in stored.schema.fields])
    new_rows.write.mode("append").format("parquet").save(accounts_path)
    log(f"appended {new_rows.count()} account(s) to {accounts_path}")
    return decided


def signup_intake_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the intake against a fresh copy of the account collection."""
    target = run_folder(spark, "accounts")
    TalkTables(spark, root).accounts.write.format("parquet").save(target)
    decided = run_signup_intake_job(spark, f"{root}/signup_requests.parquet", target)
    return decided.select("request_id", "username", "userType", "status")


def accounts_after_intake(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return (t.accounts.select("_id", "username", "userType")
            .unionByName(accepted_accounts(_decisions(spark, root))))


def signup_daily_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return (_decisions(spark, root).groupBy(utc_date("ts").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("requests")))


def _resolutions(spark: SparkSession, root: str) -> DataFrame:
    t = TalkTables(spark, root)
    return resolve_logins(t.login_requests, t.accounts)


def login_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    return _resolutions(spark, root).drop("ts")


def login_daily_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return (_resolutions(spark, root).groupBy(utc_date("ts").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("requests")))


def login_activity_per_account(spark: SparkSession, root: str) -> DataFrame:
    return (_resolutions(spark, root).where(F.col("status") == "matched")
            .groupBy("userId").agg(F.count(F.lit(1)).alias("logins"),
                                   F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def signed_in_accounts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Accounts signed in per hour and the most at one moment, with tokens of three hours."""
    return signed_in_hourly(_resolutions(spark, root).where(F.col("status") == "matched").select("userId", "ts"))


def accounts_never_matched(spark: SparkSession, root: str) -> DataFrame:
    return never_matched(TalkTables(spark, root).accounts, _resolutions(spark, root))


def malformed_request_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Requests whose body is not a JSON object, also written to a quarantine folder."""
    t = TalkTables(spark, root)
    bad = malformed_requests(t.signup_requests, t.login_requests)
    bad.write.mode("overwrite").parquet(target or run_folder(spark, "request_quarantine"))
    return bad


def signup_retention_monthly(spark: SparkSession, root: str) -> DataFrame:
    """How many of the accounts opened in each month log in during that month and each later one."""
    opened = _decisions(spark, root).where("status = 'accepted'").select("username", "ts")
    return monthly_retention(materialize(opened, "opened_accounts"), TalkTables(spark, root).login_requests)


def run_request_redaction_job(logs: dict[str, DataFrame], target: str) -> DataFrame:
    """Store each request log without passwords in ``target``/<name>_requests.parquet.

    Returns ``log, request_id, ts, status, body`` for the rows of all logs.  No password is written
    anywhere, not even to an intermediate table.
    """
    found = None
    for name, requests in logs.items():
        rows = materialize(redacted_requests(requests), "redacted_requests")
        rows.select(*requests.columns).write.parquet(f"{target}/{name}_requests.parquet")
        named = rows.select(F.lit(name).alias("log"), "request_id", "ts", "status", "body")
        found = named if found is None else found.unionByName(named)
    return found


def request_log_redaction_job(spark: SparkSession, root: str) -> DataFrame:
    """The sign-up and login logs without the passwords they hold."""
    t = TalkTables(spark, root)
    return run_request_redaction_job({"signup": t.signup_requests, "login": t.login_requests}, run_folder(spark, "redacted_logs"))
