"""Phrase statistics, document export and streams against plain Python over whole tables."""

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import regex
from lectern.operators.paths import PATH_THEMES, theme_members
from lectern.plans import accounts, catalog, paths, streams
from tests.helpers import norm, rows_of


def test_login_stream_equals_the_batch_job(spark, sf001):
    want = accounts.login_resolution_job(spark, sf001)
    assert rows_of(streams.login_resolution_stream(spark, sf001).select(*want.columns)) == rows_of(want)


def test_exported_documents_hold_every_value(spark, sf001, tmp_path):
    def given(value):
        if isinstance(value, dict):
            return {k: given(v) for k, v in value.items() if v is not None}
        return [given(v) for v in value] if isinstance(value, list) else value

    key = lambda doc: json.dumps(doc, sort_keys=True)
    stored = catalog.theme_filter(spark, sf001)
    want = sorted(key(given(r.asDict(recursive=True))) for r in stored.collect())
    got = catalog.export_catalog_documents(spark, sf001, str(tmp_path / "documents")).collect()
    assert sorted(key(json.loads(r.document)) for r in got) == want
    assert all(json.loads(r.document)["_id"] == r._id for r in got)
    assert sorted(repr(norm(r)) for r in spark.read.schema(stored.schema).json(f"{tmp_path}/documents").collect()) == sorted(
        repr(norm(r)) for r in stored.collect())


def test_duration_quantiles_lie_near_their_rank(spark, sf001):
    values = defaultdict(list)
    for r in theme_members(paths.path_catalog(spark, sf001), PATH_THEMES).where("seconds IS NOT NULL").collect():
        values[r.theme].append(r.seconds)
    got = paths.approx_duration_quantiles_per_theme(spark, sf001).collect()
    assert {r.theme for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.theme])
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            rank, slack = math.ceil(share * len(ordered)), 0.01 * len(ordered)
            assert ordered.index(value) + 1 <= rank + slack and len(ordered) - ordered[::-1].index(value) >= rank - slack
