"""Shared shape of the batch jobs that write keyed collections."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lectern.session import materialize
from lectern.sources.documents import DuplicateKeyError, write_documents


@dataclass
class JobReport:
    """What a job produced: its rows, what it wrote, and the keys that kept it from writing.

    ``repeated_keys`` holds every repeated key with its row count; None if no key repeats.
    """

    rows: DataFrame
    target: str | None = None
    written: int | None = None
    repeated_keys: DataFrame | None = None

    @property
    def blocked(self) -> bool:
        return self.repeated_keys is not None


def write_keyed(rows: DataFrame, target: str, key: str = "_id", fmt: str = "json",
                mode: str = "overwrite", partition_by=None, log=print) -> JobReport:
    """Write ``rows`` keyed by ``key``; on a repeated key report it and write nothing.

    The rows are computed once: the check, the write and the caller read the stored result.
    """
    rows = materialize(rows, "keyed_rows")
    try:
        written = write_documents(rows, target, key=key, fmt=fmt, mode=mode, partition_by=partition_by)
    except DuplicateKeyError as err:
        log(f"not written to {target}: {err}")
        return JobReport(rows, target, None, err.repeats)
    log(f"wrote {written} row(s) to {target}")
    return JobReport(rows, target, written)
