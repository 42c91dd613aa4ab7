"""Document collections: one self-describing record per row, keyed by ``_id``.

A collection is a folder of JSON Lines (the shape a document store imports) or
Parquet files.  Writes check the key first and refuse to write when a key repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.session import run_folder


class DuplicateKeyError(ValueError):
    """Raised instead of writing a collection whose key repeats.

    ``repeats`` is the stored report at ``location``: every repeated key with its
    row count.
    """

    def __init__(self, key: str, repeats: DataFrame, location: str):
        self.key, self.repeats, self.location = key, repeats, location
        self.count = repeats.count()
        super().__init__(f"{self.count} repeated {key} value(s), nothing written; they are listed in {location}")


def duplicate_keys(df: DataFrame, key: str = "_id") -> DataFrame:
    """Every key value held by more than one row, with its row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def write_documents(df: DataFrame, path: str, key: str | None = "_id", fmt: str = "json",
                    mode: str = "overwrite", partition_by=None) -> int:
    """Write ``df`` as a document collection and return the number of rows written.

    When ``key`` is given, repeated keys are looked for first.  If there are any,
    all of them are stored with their counts in the shared folder, a
    :class:`DuplicateKeyError` names the place, and nothing is written.  Callers
    pass stored rows, since they are read for the check, the count and the write.
    """
    if key is not None:
        location = run_folder(df.sparkSession, "repeated_keys")
        duplicate_keys(df, key).write.parquet(location)
        repeats = df.sparkSession.read.parquet(location)
        if not repeats.isEmpty():
            raise DuplicateKeyError(key, repeats, location)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.count()


def read_documents(spark: SparkSession, path: str, schema, fmt: str = "json") -> DataFrame:
    """Read a collection back with an explicit schema (JSON omits null fields)."""
    return spark.read.schema(schema).format(fmt).load(path)
