"""Readers for the talk catalog's raw tables.

Every raw business column is text, as exported from a headed CSV.  Readers look
columns up by name, never by position, so extra columns pass through untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TALK_TABLES = (
    "talks",
    "talk_details",
    "talk_tags",
    "related_talks",
    "accounts",
    "signup_requests",
    "login_requests",
    "watch_requests",
    "search_requests",
    "tag_changes",
)


def require_columns(df: DataFrame, columns, table: str = "input") -> DataFrame:
    """Fail clearly when a column the job depends on is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required column(s) {missing}; found {df.columns}")
    return df


def as_text(df: DataFrame) -> DataFrame:
    """Cast every atomic column to string; nested columns keep their shape."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType, T.StringType)):
            cols.append(F.col(f"`{field.name}`"))
        else:
            cols.append(F.col(f"`{field.name}`").cast("string").alias(field.name))
    return df.select(*cols)


def read_text_table(spark: SparkSession, path: str, fmt: str = "parquet", required=(),
                    quote_escape: bool = True, multi_line: bool = False) -> DataFrame:
    """Read a table with all atomic columns as text.

    ``fmt='csv'`` reads a headed CSV without schema inference.  With
    ``quote_escape`` a doubled quote escapes a quote inside a quoted field (the
    export convention of the talk list and details); without it the reader keeps
    Spark's backslash escape.  ``multi_line`` lets quoted fields span lines.
    """
    if fmt == "csv":
        reader = spark.read.option("header", True).option("inferSchema", False)
        if quote_escape:
            reader = reader.option("quote", '"').option("escape", '"')
        if multi_line:
            reader = reader.option("multiLine", True)
        df = reader.csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    df = as_text(df)
    return require_columns(df, required, os.path.basename(str(path).rstrip("/")))


class TalkTables:
    """Named access to the raw tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(name))

    @property
    def talks(self) -> DataFrame:
        return require_columns(self.read("talks"), ["id"], "talks")

    @property
    def details(self) -> DataFrame:
        return require_columns(self.read("talk_details"), ["id"], "talk_details")

    @property
    def tags(self) -> DataFrame:
        return require_columns(self.read("talk_tags"), ["id", "tag"], "talk_tags")

    @property
    def related(self) -> DataFrame:
        return require_columns(self.read("related_talks"), ["id", "related_id", "title"], "related_talks")

    @property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @property
    def signup_requests(self) -> DataFrame:
        return self.read("signup_requests")

    @property
    def login_requests(self) -> DataFrame:
        return self.read("login_requests")

    @property
    def watch_requests(self) -> DataFrame:
        return self.read("watch_requests")

    @property
    def search_requests(self) -> DataFrame:
        return self.read("search_requests")

    @property
    def tag_changes(self) -> DataFrame:
        return self.read("tag_changes")
