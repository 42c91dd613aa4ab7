"""Stored collections: lookups by bucket, compaction, and pages read from an index."""

import random

import pytest
from lectern.session import materialize
from lectern.sources import versions
from tests.helpers import rows_of

SCHEMA = "_id string, n int"


def test_newest_documents_before_and_after_compaction(spark, tmp_path):
    rng, path, want = random.Random(5), str(tmp_path / "c"), {}
    schema = spark.createDataFrame([], SCHEMA).schema
    assert versions.current_documents(spark, path, schema).isEmpty()
    for write in range(4):
        rows = {f"id{rng.randrange(60)}": write for _ in range(40)}
        assert versions.add_version(spark, path, spark.createDataFrame(list(rows.items()), SCHEMA), buckets=5) == write
        want |= rows
    everything = lambda: {r["_id"]: r.n for r in versions.current_documents(spark, path, schema).collect()}
    assert everything() == want
    known = sorted(want)[:3]
    found = lambda: {r["_id"]: r.n for r in versions.current_documents(spark, path, schema, [*known, "absent"]).collect()}
    assert found() == {i: want[i] for i in known}

    assert versions.compact(spark, path, schema, buckets=7) == 4
    assert len(versions.live_writes(spark, path)) == 1
    assert everything() == want and found() == {i: want[i] for i in known}
    one = versions.current_documents(spark, path, schema, known[:1])
    assert "key_bucket" in one._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]

    assert versions.add_version(spark, path, spark.createDataFrame([(known[0], 99), ("new", 1)], SCHEMA)) == 5
    want |= {known[0]: 99, "new": 1}
    assert versions.live_writes(spark, path)[-1].buckets == 7
    assert everything() == want and found() == {i: want[i] for i in known}


def test_a_write_without_documents_changes_nothing(spark, tmp_path):
    path, empty = str(tmp_path / "c"), spark.createDataFrame([], SCHEMA)
    versions.add_version(spark, path, spark.createDataFrame([("a", 1), (None, 2)], SCHEMA))
    versions.add_version(spark, path, empty)
    versions.compact(spark, path, empty.schema)
    assert rows_of(versions.current_documents(spark, path, empty.schema).drop("version")) == [("a", 1), (None, 2)]
