"""Session helpers: where jobs may put intermediate and scratch tables.

On a cluster the shared folder comes from ``spark.checkpoint.dir`` (the folder
every executor can reach).  Jobs never fall back to a machine-local folder; a
caller that runs locally sets the checkpoint folder first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return str(root).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lectern/{job}/{uuid.uuid4().hex}"


def materialize(df, job: str = "intermediate"):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used for intermediate tables that several branches of one plan read (the
    stored catalog feeds links, the tag fallback and request lookups), so the
    upstream joins run once, each reader loads only the columns it needs, and a
    lost executor recomputes from the files, not from the raw tables.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
