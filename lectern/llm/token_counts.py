"""Token totals by source, language and tokenizer version, kept current by deltas.

A batch holds documents that came and documents that went; a revised document is
in both.  Their token counts are added with a sign and stored as one small delta
per group.  A log names the batches that are complete.  Committing a batch again
changes nothing, whether the first attempt failed, succeeded or still runs:
totals count one logged attempt per batch.
"""

from __future__ import annotations

import base64
import uuid

import pandas as pd
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How the tokenizers with rank files divide a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
DELTA = "source string, lang string, tokenizer string, docs bigint, tokens bigint, batch string, attempt string"
LOG = "batch string, attempt string"


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank per line (tens of thousands)."""
    lines = (row.value.split() for row in spark.read.text(path).collect())
    return {base64.b64decode(parts[0]): int(parts[1]) for parts in lines if parts}


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` for every row of ``docs``; null texts have 0 tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches):
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            tokens = [len(encoding.encode_ordinary(t)) if t else 0 for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "source": batch["source"], "lang": batch["lang"],
                                "tokenizer": tokenizer, "tokens": tokens})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "source", "lang", "text").mapInPandas(
        count, f"doc_id {kind}, source string, lang string, tokenizer string, tokens bigint")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commit(spark: SparkSession, folder: str, batch: str, added: DataFrame | None = None,
           removed: DataFrame | None = None) -> bool:
    """Add one batch to the totals in ``folder``; False if it was committed before.

    ``added`` and ``removed`` are counted documents as :func:`count_tokens` gives
    them.  A revised document is removed with its old count and added with its new
    one.  Rows may repeat; each counts.
    """
    if not _read(spark, f"{folder}/log", LOG).where(F.col("batch") == batch).isEmpty():
        return False
    signed = [df.select(*KEYS, F.lit(sign).alias("docs"), (F.col("tokens") * sign).alias("tokens"))
              for df, sign in ((added, 1), (removed, -1)) if df is not None]
    attempt = uuid.uuid4().hex
    if signed:
        rows = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
        (rows.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
         .withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
         .write.mode("append").parquet(f"{folder}/deltas"))
    spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(f"{folder}/log")
    return True


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """``source, lang, tokenizer, docs, tokens`` over all committed batches; groups without documents are left out."""
    counted = _read(spark, f"{folder}/log", LOG).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (_read(spark, f"{folder}/deltas", DELTA).join(counted, ["batch", "attempt"])
            .groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0"))
