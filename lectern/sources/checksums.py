"""Checksums of whole tables, to tell whether a copy lost or altered anything."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Checksum:
    rows: int
    total: int


def table_checksum(df: DataFrame, columns=None) -> Checksum:
    """The row count and the sum of two hashes of each row, over the named columns as text.

    The order of rows and files does not matter, repeated rows count each time, and null differs
    from ''.  Rows add up on the executors; one row comes back.
    """
    columns = sorted(columns or df.columns)
    # A null is told from text by the flag before it, and one value from the next by its length.
    parts = [part for c in columns for part in (F.col(f"`{c}`").isNull(), F.octet_length(F.col(f"`{c}`").cast("string")),
                                                F.col(f"`{c}`").cast("string"))]
    wide = lambda h: h.cast("decimal(38,0)")
    both = wide(F.xxhash64(*parts)) + wide(F.xxhash64(F.lit("second"), *parts)) * (1 << 32)
    rows, total = df.agg(F.count(F.lit(1)), F.sum(both)).first()
    return Checksum(rows, int(total or 0))
