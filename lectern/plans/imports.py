"""Import of the CSV exports of the talk tables into stored tables, without losing or altering a value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.checksums import Checksum, table_checksum
from lectern.sources.tables import require_columns

# The columns that each export must have, and the character that escapes a quote in a quoted value.
EXPORTS = {
    "talks": (("id", "title"), '"'),
    "talk_details": (("id",), '"'),
    "talk_tags": (("id", "tag"), "\\"),
    "related_talks": (("id", "related_id", "title"), "\\"),
}
COLUMNS = ("id", "slug", "speakers", "title", "url", "description", "duration", "publishedAt", "tag", "related_id")


class ImportMismatch(Exception):
    """A stored table does not hold what its export was made from."""


def read_export(spark: SparkSession, path: str, escape: str, required=()) -> DataFrame:
    """A headed CSV file, or a folder of them with one header, with every value as text.

    Values keep their spaces, line breaks, quotes and backslashes.  An empty field is null, with quotes or
    without.  A quoted value may span lines, so a file is read by one task; large exports come in several files.
    Lines end with a line feed or with a carriage return and a line feed.  In the latter case a
    carriage return at the very end of a line's last value is taken for part of the line's end.
    """
    # With a set separator the reader leaves line ends within values alone, and each line's own carriage return too.
    header = spark.read.option("lineSep", "\n").text(path).first()
    returns = header is not None and header[0].endswith("\r")
    rows = (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
            .option("lineSep", "\n").option("encoding", "UTF-8").option("quote", '"').option("escape", escape)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", False).option("mode", "FAILFAST").csv(path))
    if returns:
        last = rows.columns[-1]
        rows = (rows.withColumn(last, F.regexp_replace(F.col(f"`{last}`"), r"\r\z", ""))
                .withColumnRenamed(last, last.removesuffix("\r")))
    require_columns(rows, required, path.rsplit("/", 1)[-1])
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def run_csv_import_job(spark: SparkSession, input_dir: str, output_dir: str,
                       expected: dict[str, Checksum] | None = None) -> dict[str, Checksum]:
    """Store ``input_dir``/<table>.csv as the new table ``output_dir``/<table>.parquet, for each of the four tables.

    All headers are checked before anything is written.  ``expected`` holds checksums that the exporting side took
    of its tables; a stored table that differs raises ``ImportMismatch``.  Returns the checksums of the stored tables.
    """
    exports = {name: read_export(spark, f"{input_dir}/{name}.csv", escape, required)
               for name, (required, escape) in EXPORTS.items()}
    sums = {}
    for name, rows in exports.items():
        rows.write.parquet(f"{output_dir}/{name}.parquet")
        sums[name] = table_checksum(spark.read.parquet(f"{output_dir}/{name}.parquet"))
        if expected and name in expected and sums[name] != expected[name]:
            raise ImportMismatch(f"{name}: stored {sums[name]}, exported {expected[name]}")
    return sums


def imported_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rows of all imported tables under each other: ``source`` and every column, null where a table has none."""
    found = None
    for name in EXPORTS:
        rows = spark.read.parquet(f"{output_dir}/{name}.parquet")
        named = rows.select(F.lit(name).alias("source"), *[
            F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in COLUMNS])
        found = named if found is None else found.unionByName(named)
    return found
