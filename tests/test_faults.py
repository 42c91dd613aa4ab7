"""Cases that once lost rows or columns: many repeated keys, late stream rows, repeated appends, odd bodies."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lectern.functions.text import is_json_object
from lectern.operators import similarity
from lectern.operators.catalog import edge_lists, theme_overlap
from lectern.operators.graph import linked_groups
from lectern.operators.models import description_text
from lectern.operators.similarity import near_duplicates
from lectern.operators.skew import ranks_within
from lectern.plans.accounts import run_signup_intake_job
from lectern.plans.catalog import read_talk_inputs
from lectern.plans.jobs import write_keyed
from lectern.plans.paths import run_learning_path_job
from lectern.session import materialize
from lectern.streaming import jobs as J
from lectern.streaming.common import CHANGE_SCHEMA, SEARCH_SCHEMA, WATCH_SCHEMA, read_batches, read_stream, run_until_drained
from tests.helpers import rows_of


def test_every_repeated_key_is_reported(spark, tmp_path):
    rows = spark.range(700).select((F.col("id") % 350).cast("string").alias("_id"), "id")
    report = write_keyed(rows, str(tmp_path / "out"), log=lambda _: None)
    assert report.blocked and report.written is None and not (tmp_path / "out").exists()
    assert {(r._id, r["count"]) for r in report.repeated_keys.collect()} == {(str(i), 2) for i in range(350)}
    fine = write_keyed(rows.limit(0), str(tmp_path / "empty"), log=lambda _: None)
    assert not fine.blocked and fine.written == 0


def test_intake_keeps_all_account_columns(spark, tmp_path):
    accounts, requests = str(tmp_path / "accounts"), str(tmp_path / "requests")
    old = spark.createDataFrame([("a1", "bob", "hash", "teacher")], "_id string, username string, password string, userType string")
    old.write.parquet(accounts)
    for k in range(4):
        # Made-up sign-ups.
        body = f'{{"username": "new{k}", "password": "p", "userType": "student"}}'
        spark.createDataFrame([(k, body)], "request_id long, body string").withColumn("ts", F.current_timestamp()).write.parquet(f"{requests}{k}")
        run_signup_intake_job(spark, f"{requests}{k}", accounts, log=lambda _: None)
    stored = spark.read.parquet(accounts)
    assert stored.columns == old.columns
    assert rows_of(stored) == sorted([("a1", "bob", "hash", "teacher")] + [(str(k), f"new{k}", None, "student") for k in range(4)], key=repr)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_do_not_depend_on_exchange_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(1_000_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"))
        ranks = ranks_within(df, ["g"], ["v"])
        bad = (ranks.withColumn("next", F.lead("v").over(_by_rank())).withColumn("n", F.row_number().over(_by_rank()))
               .where("next < v OR n <> rank"))
        assert ranks.count() == 1_000_000 and bad.isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def _by_rank():
    from pyspark.sql import Window

    return Window.partitionBy("g").orderBy("rank")


def test_json_objects(spark):
    # Deliberately broken bodies among sound ones.
    good = ['{}', '{"a":1}', ' \t{"a":1}\r\n', '{"a":{"b":[1,2]},"a":2}', '{"a":"} x"}']
    bad = ['{"a":1}{"b":2}', '{"a":1} x}', "{'a':1}", '{"a":1},{"b":2}', '[1]', '"{"', '{', '', None, '{"a":1}]', '{"a":NaN}', 'null']
    got = {r.b: r.ok for r in spark.createDataFrame([(b,) for b in good + bad], "b string").select("b", is_json_object("b").alias("ok")).collect()}
    assert {b for b, ok in got.items() if ok} == set(good)


def _shuffled(source, folder, parts=4):
    table = pq.read_table(source)
    order = list(range(table.num_rows))
    random.Random(8).shuffle(order)
    folder.mkdir()
    for k in range(parts):
        pq.write_table(table.take(order[k::parts]), folder / f"part-{k}.parquet")


def test_streams_count_rows_however_late(spark, sf001, tmp_path):
    def drained(start, name, schema, *args):
        _shuffled(f"{sf001}/{name}.parquet", tmp_path / name)
        run_until_drained(start(read_stream(spark, str(tmp_path / name), schema, max_files=1), *args,
                                f"{tmp_path}/{name}-log", f"{tmp_path}/{name}-checkpoint"))
        return f"{tmp_path}/{name}-log", spark.read.parquet(f"{sf001}/{name}.parquet")

    log, changes = drained(J.land_tag_changes, "tag_changes", CHANGE_SCHEMA)
    assert rows_of(read_batches(spark, log, CHANGE_SCHEMA).drop("batch")) == rows_of(changes.distinct())
    hour = F.date_trunc("hour", "ts").alias("hour")
    log, watched = drained(J.count_watch_requests, "watch_requests", WATCH_SCHEMA)
    assert rows_of(J.watch_counts(spark, log)) == rows_of(watched.distinct().where("id <> ''").groupBy("id", hour).count())
    log, searches = drained(J.count_search_tags, "search_requests", SEARCH_SCHEMA)
    assert rows_of(J.search_tag_counts(spark, log)) == rows_of(searches.groupBy(hour, F.lower(F.trim("tag")).alias("tag")).count())


def test_a_theme_listed_twice_writes_nothing(spark, sf001, tmp_path):
    report = run_learning_path_job(spark, sf001, str(tmp_path / "out"), themes=["Mars", "Mars", "moon"], log=lambda _: None)
    assert report.blocked and not (tmp_path / "out").exists()
    assert [tuple(r) for r in report.repeated_keys.collect()] == [("Mars", 2)]


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from lectern.operators import graph

    steps = []
    stored = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, job: steps.append(job) or stored(df, job))
    chain = spark.range(1, 400).select(F.format_string("%05d", F.col("id") * 7919 % 401).alias("src"),
                                       F.format_string("%05d", (F.col("id") + 1) * 7919 % 401).alias("dst"))
    groups = linked_groups(chain)
    assert groups.count() == 400 and groups.select("component").distinct().count() == 1
    assert len(steps) < 40


def test_small_departures(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert spark.sql("SELECT CAST(NULL AS array<string>) AS tags").select(theme_overlap()).first()[0] == 0
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    texts = spark.createDataFrame([("1", "  "), ("2", ""), ("3", None)], "id string, description string")
    assert [r.id for r in description_text(texts).collect()] == ["1"]
    prose = " ".join(f"w{i}" for i in range(60))
    same = spark.createDataFrame([("a", prose), ("b", "\n" + prose.upper()), ("c", prose), ("d", "other words here")], "id string, description string")
    assert rows_of(near_duplicates(same)) == [("a", "b", 1.0), ("a", "c", 1.0), ("b", "c", 1.0)]
    edges = spark.createDataFrame([("1", "2", "t", 1), ("1", "2", "t", 2), ("1", "2", "t", 2)], "id string, related_id string, title string, extra int")
    assert edge_lists(edges).first().WatchNext_id == ["2", "2"]


def test_both_jobs_read_the_same_tags_from_csv(spark, tmp_path):
    # Made-up exports with quotes, commas and backslashes.
    (tmp_path / "talks.csv").write_text('id,title\n1,"A ""quoted"", title"\n2,b\n3,c\n')
    (tmp_path / "talk_details.csv").write_text("id,duration,publishedAt\n1,60,2020\n2,60,2021\n3,60,2022\n")
    (tmp_path / "talk_tags.csv").write_text('id,tag\n' + "".join(f'{i},"say \\"Mars\\", now"\n{i},Mars\n' for i in (1, 2, 3)))
    (tmp_path / "related_talks.csv").write_text("id,related_id,title\n1,2,b\n")
    talks, _, tags, _ = read_talk_inputs(spark, str(tmp_path), "csv")
    assert talks.where("id = 1").first().title == 'A "quoted", title'
    theme = 'say "Mars", now'
    assert {r.tag for r in tags.collect()} == {theme, "Mars"}
    report = run_learning_path_job(spark, str(tmp_path), str(tmp_path / "out"), fmt="csv", themes=[theme], log=lambda _: None)
    assert [r._id for r in report.rows.collect()] == [theme] and report.written == 1


def test_only_candidates_keep_their_shingles(spark, monkeypatch):
    stored = {}

    def keep(df, job):
        stored[job] = materialize(df, job)
        return stored[job]

    monkeypatch.setattr(similarity, "materialize", keep)
    texts = [(f"{i}", " ".join(f"w{i} {j}" for j in range(30))) for i in range(20)]
    details = spark.createDataFrame([*texts, ("copy", texts[0][1] + " end")], "id string, description string")
    assert [(r.id_a, r.id_b) for r in near_duplicates(details).collect()] == [("0", "copy")]
    assert {job: df.count() for job, df in stored.items() if "s" in df.columns} == {"candidate_sets": 2}
