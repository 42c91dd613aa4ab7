"""Learning-path queries and the event-triggered path job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.catalog import build_catalog as _build
from lectern.operators.paths import (
    PATH_THEMES,
    learning_paths,
    path_membership,
    path_positions as _positions,
    theme_members,
)
from lectern.plans.catalog import catalog_rows
from lectern.plans.jobs import JobReport, write_keyed
from lectern.session import run_folder
from lectern.sources.tables import TalkTables, read_text_table


def path_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Paths only need talks, details and tags; edges are not read."""
    t = TalkTables(spark, root)
    return _build(t.talks, t.details, t.tags, None)


def run_learning_path_job(spark: SparkSession, input_dir: str, output_dir: str, fmt: str = "parquet",
                          out_fmt: str = "json", themes=PATH_THEMES, log=print) -> JobReport:
    """Rebuild every path and overwrite the collection keyed by theme.

    A repeated path ``_id`` (a theme listed twice) blocks the write; an empty
    result still overwrites the target with an empty collection.
    """
    ext = "csv" if fmt == "csv" else fmt

    def read(name, required, quote_escape=True):
        return read_text_table(spark, f"{input_dir}/{name}.{ext}", fmt=fmt, required=required,
                               quote_escape=quote_escape, multi_line=(fmt == "csv"))

    theme_list = list(themes)
    # Only tags that name a theme are read, and each once per talk.
    tags = (read("talk_tags", ["id", "tag"], quote_escape=False)
            .where(F.col("tag").isin(theme_list)).select("id", "tag").distinct())
    paths = learning_paths(_build(read("talks", ["id"]), read("talk_details", ["id"]), tags, None), theme_list)
    repeated = {t: theme_list.count(t) for t in theme_list if theme_list.count(t) > 1}
    if repeated:
        log(f"not written to {output_dir}: repeated theme(s) {sorted(repeated)}")
        return JobReport(paths, output_dir, None, spark.createDataFrame(sorted(repeated.items()), "_id string, count bigint"))
    return write_keyed(paths, output_dir, key="_id", fmt=out_fmt, log=log)


def learning_path_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the path job into a fresh folder and return the paths it stores."""
    return run_learning_path_job(spark, root, run_folder(spark, "learning_path_job")).rows


def learning_paths_seven(spark: SparkSession, root: str) -> DataFrame:
    return learning_paths(path_catalog(spark, root), PATH_THEMES)


def learning_paths_all_tags(spark: SparkSession, root: str) -> DataFrame:
    """A path for every tag value carried by at least three catalog rows."""
    return learning_paths(path_catalog(spark, root), None)


def path_positions(spark: SparkSession, root: str) -> DataFrame:
    return _positions(learning_paths_seven(spark, root), TalkTables(spark, root).talks)


def path_membership_counts(spark: SparkSession, root: str) -> DataFrame:
    return path_membership(learning_paths_seven(spark, root))


def approx_duration_quantiles_per_theme(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of member seconds per theme.

    ``percentile_approx`` keeps a bounded quantile sketch per theme and merges
    the map-side sketches, so a popular theme never gathers its values in one task.
    Relative rank error is at most ``1 / accuracy``.
    """
    members = theme_members(path_catalog(spark, root), PATH_THEMES).where(F.col("seconds").isNotNull())
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return (members.groupBy("theme").agg(q.alias("_q"))
            .select("theme", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))
