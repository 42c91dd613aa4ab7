"""Takes the passwords out of logged request bodies."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lectern.functions.text import is_json_object

SECRET = "password"
_SPACE = " \t\r\n"
# Numbers stay text, so that their length does not matter.
_READER = json.JSONDecoder(parse_int=str, parse_float=str)


def without_member(body: str, name: str) -> str:
    """The JSON object ``body`` without its own members called ``name``, in any case; the others keep their very text."""
    def token(at: int) -> int:
        while body[at] in _SPACE:
            at += 1
        return at

    kept, at = [], token(body.index("{") + 1)
    while body[at] != "}":
        start = at
        key, at = _READER.raw_decode(body, start)
        _, at = _READER.raw_decode(body, token(token(at) + 1))
        if key.lower() != name:
            kept.append(body[start:at])
        at = token(at)
        if body[at] == ",":
            at = token(at + 1)
    return "{" + ", ".join(kept) + "}"


@F.pandas_udf(StringType())
def _without_password(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda body: without_member(body, SECRET), na_action="ignore")


def redacted_requests(requests: DataFrame) -> DataFrame:
    """``requests`` with bodies that hold no password, and a ``status``.

    'dropped': the body is not one JSON object, so a password could stand anywhere in it; it becomes null.
    'redacted': the object had a member called password.  'clean': the body is as it was.  Only
    bodies to redact go through Python: Spark's own functions would write numbers and nested values anew.
    """
    holds = F.exists(F.json_object_keys("body"), lambda key: F.lower(key) == SECRET)
    status = F.when(~is_json_object("body"), "dropped").when(holds, "redacted").otherwise("clean")
    rows = requests.withColumn("status", status)
    redacted = _without_password(F.when(F.col("status") == "redacted", F.col("body")))
    return rows.withColumn("body", F.when(F.col("status") == "redacted", redacted)
                           .when(F.col("status") == "clean", F.col("body")))
