"""A nine-talk catalog whose expected results are worked out by hand.

All rows are made up for the test.
"""

import pytest
from lectern.operators.catalog import build_catalog, filter_by_theme
from lectern.operators.paths import PATH_THEMES, learning_paths
from lectern.operators.recommend import watch_next_all

DETAIL_SCHEMA = ("id string, description string, duration string, publishedAt string, "
                 "comprehend_analysis struct<KeyPhrases:array<string>>")


@pytest.fixture(scope="module")
def golden(spark):
    talks = spark.createDataFrame(
        [(str(i), f"slug{i}", f"S{i}", f"T{i}", f"u/{i}") for i in range(1, 10)],
        "id string, slug string, speakers string, title string, url string")
    details = spark.createDataFrame([
        ("1", "The red planet and deep space.", "600", "2020-01-01", None),
        ("2", "Water on the red planet.", "300", "2018-01-01", None),
        ("3", "Deep space, water.", "90.9", "2018-01-01", None),
        ("5", None, "n/a", "2021-01-01", None),
        ("6", "", "120", "2019-01-01", None),
    ], DETAIL_SCHEMA)
    tags = spark.createDataFrame([
        ("1", "Mars"), ("1", "space"), ("1", "NASA"),
        ("2", "Mars"), ("2", "space"), ("2", "NASA"),
        ("3", "Mars"), ("3", "space"), ("3", "Moon"),
        ("4", "Mars"), ("4", "space"), ("4", "Universe"),
        ("5", "Mars"), ("5", "space"), ("5", "Sun"),
        ("6", "Mars"), ("6", "Mars"), ("6", "space"), ("6", "universe"),
        ("7", "quantum"), ("7", "aliens"), ("7", "evolution"),
        ("8", "Universe")], "id string, tag string")
    related = spark.createDataFrame([
        ("1", "2", "T2"), ("1", "2", "T2"), ("1", "2", "old title"), ("1", "3", None),
        ("1", "4", "T4"), ("1", "5", "T5"),
        ("2", "6", "T6"), ("2", "99", "gone"),
        ("3", "3", "T3")], "id string, related_id string, title string")
    return talks, details, tags, related


def test_catalog_edges_are_aligned_and_sorted(golden):
    cat = build_catalog(*golden)
    row = cat.where("_id = '1'").first()
    assert row.WatchNext_id == ["2", "2", "3", "4", "5"]
    assert row.WatchNext_title == ["T2", "old title", None, "T4", "T5"]
    assert cat.where("_id = '9'").first().tags is None
    assert cat.count() == 9


def test_theme_filter_counts_distinct_exact_keywords(golden):
    kept = sorted(r._id for r in filter_by_theme(build_catalog(*golden)).collect())
    assert kept == ["1", "2", "3", "4", "5", "7"]


def test_raising_the_threshold_only_removes_rows(golden):
    cat = build_catalog(*golden)
    for k in range(0, 5):
        low = {r._id for r in filter_by_theme(cat, min_overlap=k).collect()}
        high = {r._id for r in filter_by_theme(cat, min_overlap=k + 1).collect()}
        assert high <= low


def test_mars_path(golden):
    talks, details, tags, _ = golden
    paths = learning_paths(build_catalog(talks, details, tags, None), list(PATH_THEMES) + ["rare"])
    rows = {r._id: r for r in paths.collect()}
    assert list(rows) == ["Mars"]
    mars = rows["Mars"]
    assert mars.talk_ids == ["4", "2", "3", "6", "1", "5"]
    assert mars.total_duration_minutes == 19.0
    assert mars.path_description == "A path of 6 talk (19.0 min) to explore the theme of 'Mars'."
    assert mars.path_title == "Explore: Mars"


def test_path_titles_and_null_minutes(spark):
    talks = spark.createDataFrame([(str(i), "t") for i in range(3)], "id string, title string")
    details = spark.createDataFrame([(str(i), "n/a", None) for i in range(3)],
                                    "id string, duration string, publishedAt string")
    tags = spark.createDataFrame([(str(i), t) for i in range(3) for t in ("NASA", "women's health")],
                                 "id string, tag string")
    rows = {r._id: r for r in learning_paths(build_catalog(talks, details, tags, None), None).collect()}
    assert rows["NASA"].path_title == "Explore: Nasa"
    assert rows["women's health"].badge_to_unlock == "Expert in Women's Health"
    assert rows["NASA"].total_duration_minutes is None and rows["NASA"].path_description is None


def test_watch_next(golden):
    stored = filter_by_theme(build_catalog(*golden))
    got = {}
    for r in watch_next_all(stored).collect():
        got.setdefault(r.source_id, []).append((r._id, r.via))
    assert sorted(got["1"]) == [("2", "link"), ("3", "link"), ("4", "link"), ("5", "link")]
    assert sorted(got["2"]) == [("1", "tag"), ("3", "tag"), ("4", "tag")]
    assert sorted(got["3"]) == [("3", "link")]
    assert sorted(got["4"]) == [("1", "tag"), ("2", "tag"), ("3", "tag")]
    assert sorted(got["5"]) == [("1", "tag"), ("2", "tag"), ("3", "tag")]
    assert "7" not in got


def test_catalog_renames_clashing_detail_columns(spark):
    talks = spark.createDataFrame([("1", "A")], "id string, title string")
    details = spark.createDataFrame([("1", "B")], "id string, title string")
    tags = spark.createDataFrame([("1", "x")], "id string, tag string")
    row = build_catalog(talks, details, tags, None).first()
    assert row.title == "A" and row.details_title == "B"
