"""Stream sources and batch-log sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
WATCH_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("id", T.StringType()),
])
SEARCH_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("tag", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("doc_per_page", T.IntegerType()),
])
CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("tag", T.StringType()),
])


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder``; ``pattern`` selects files by name."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def batch_path(target: str, batch_id: int) -> str:
    return f"{target}/batch={batch_id}"


def write_batch(df: DataFrame, target: str, batch_id: int, by: str | None = None) -> None:
    """Overwrite this batch's own folder: a replay of the batch rewrites the same rows.

    ``by`` names a column whose values get a folder each, so that readers can pick some of them.
    """
    writer = df.write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(batch_path(target, batch_id))


def with_batch(schema: T.StructType) -> T.StructType:
    """``schema`` plus the ``batch`` partition column of a batch log."""
    return T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])


def read_batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All batch folders of a batch log (``batch`` column included)."""
    wanted = with_batch(schema)
    return spark.read.schema(wanted).parquet(target).select(*wanted.fieldNames())


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
