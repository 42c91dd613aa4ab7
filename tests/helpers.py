"""Row normalisation shared by the tests: compare results as multisets."""

import datetime as dt
import math

import duckdb

TALK_TABLES = ("talks", "talk_details", "talk_tags", "related_talks", "accounts", "signup_requests",
               "login_requests", "watch_requests", "search_requests", "tag_changes")


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(df):
    return sorted((norm(r) for r in df.collect()), key=repr)


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TALK_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((norm(tuple(r)) for r in out), key=repr)
