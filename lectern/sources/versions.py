"""A document collection that is changed in place by adding versions of single documents.

``documents`` holds one folder per write, ``log`` one row per completed write with
its number.  The newest logged version of an ``_id`` is current.  A write that
stopped half-way has no log row and is never seen; a reader sees a write whole or
not at all.  Only one writer may work on a collection at a time.

Documents lie in buckets by their ``_id``, so that a lookup reads the buckets of its
ids only.  :func:`compact` writes the current documents once more as a whole version;
readers open nothing older than the last whole version.  Older folders are left for
readers that are still at work, and may be deleted once these have ended.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "version bigint, attempt string, buckets int, whole boolean"
# Buckets of a new collection.  One task writes a bucket: choose so many that each holds a few hundred megabytes at most.
BUCKETS = 16


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per completed write; empty for a new collection."""
    try:
        return spark.read.schema(LOG).parquet(f"{path}/log")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def live_writes(spark: SparkSession, path: str) -> list[Row]:
    """The log rows from the last whole version on, in their order: one short row per write since then."""
    log = read_log(spark, path)
    last = log.where("whole").agg(F.max("version")).first()[0]
    return log.where(F.col("version") >= F.lit(last or 0)).orderBy("version").collect()


def logged_rows(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """All rows that completed writes have added to the part ``name``, with their ``version``."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])).parquet(f"{path}/{name}")
    # One short row per write.
    return rows.join(F.broadcast(read_log(spark, path).select("attempt", "version")), "attempt").drop("attempt")


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def add_version(spark: SparkSession, path: str, documents: DataFrame, whole: bool = False, buckets: int = BUCKETS,
                **parts: DataFrame) -> int:
    """Write documents and rows of other parts, and log them together; returns the number of the version.

    ``whole`` says that ``documents`` are all that the collection holds from now
    on.  ``buckets`` counts for such versions and for the first one; others follow the last whole version.
    """
    live = live_writes(spark, path)
    if live and not whole:
        buckets = live[-1].buckets
    version, attempt = live[-1].version + 1 if live else 0, uuid.uuid4().hex
    (documents.withColumn("key_bucket", _bucket(F.col("_id"), buckets)).repartition("key_bucket")
     .write.partitionBy("key_bucket").parquet(f"{path}/documents/attempt={attempt}"))
    for name, rows in parts.items():
        rows.write.parquet(f"{path}/{name}/attempt={attempt}")
    (spark.createDataFrame([(version, attempt, buckets, whole or not live)], LOG).coalesce(1)
     .write.mode("append").parquet(f"{path}/log"))
    return version


def current_documents(spark: SparkSession, path: str, schema: T.StructType, ids: list[str] | None = None) -> DataFrame:
    """The newest version of every document, or of those with the given ids, with its ``version``."""
    live = live_writes(spark, path)
    if not live:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("version", T.LongType())]))
    stored = T.StructType([*schema.fields, T.StructField("attempt", T.StringType()), T.StructField("key_bucket", T.IntegerType())])
    rows = (spark.read.schema(stored).option("basePath", f"{path}/documents")
            .parquet(*[f"{path}/documents/attempt={w.attempt}" for w in live]))
    if ids is not None:
        buckets = [_bucket(F.lit(i), live[-1].buckets) for i in ids]
        rows = rows.where(F.col("key_bucket").isin(buckets) & F.col("_id").isin(ids))
    if len(live) == 1:
        return rows.select(*schema.fieldNames(), F.lit(live[0].version).cast("bigint").alias("version"))
    versions = F.broadcast(spark.createDataFrame([(w.attempt, w.version) for w in live], "attempt string, version bigint"))
    rows = rows.join(versions, "attempt").select(*schema.fieldNames(), "version")
    newer = rows.where(F.col("version") > live[0].version).select(F.col("_id").alias("_newer"), F.col("version").alias("_by"))
    return rows.join(newer, (F.col("_id") == F.col("_newer")) & (F.col("_by") > F.col("version")), "left_anti")


def compact(spark: SparkSession, path: str, schema: T.StructType, buckets: int | None = None) -> int:
    """Store the current documents as one whole version, in ``buckets`` buckets if given; returns its number."""
    live = live_writes(spark, path)
    return add_version(spark, path, current_documents(spark, path, schema).drop("version"), whole=True,
                       buckets=buckets or (live[-1].buckets if live else BUCKETS))
