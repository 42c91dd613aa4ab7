"""Near-duplicate embeddings against all pairs."""

import math

import numpy as np
import pytest

from lectern.llm import embedding_duplicates as ed

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string"


def all_pairs(rows):
    """Links and groups of the usable rows, by comparing each with each."""
    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, dtype=np.float32).astype(float)
        return v / np.linalg.norm(v)

    units = [unit(v) if label is not None else None for _, v, label, _ in rows]
    links, group = [0] * len(rows), list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(units):
        for j in range(i):
            b = units[j]
            if a is None or b is None or rows[i][2] != rows[j][2] or len(a) != len(b) or a @ b < ed.SIMILARITY:
                continue
            links[i] += 1
            links[j] += 1
            group[top(i)] = top(j)
    least = {}
    for i, row in enumerate(rows):
        least[top(i)] = min(least.get(top(i), row[0]), row[0])
    return sorted((row[0], links[i], least[top(i)], row[0] == least[top(i)]) for i, row in enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    vectors = []
    for base in rng.normal(size=(60, 6)):  # groups around a direction, some of them chains
        vectors += list(base / np.linalg.norm(base) * 3 + rng.normal(scale=0.25, size=(12, 6)))
    found = [(1000 - i, [float(x) for x in v], i % 3, "x") for i, v in enumerate(vectors)]
    copies = [(2000 + i, found[5][1], found[5][2], None) for i in range(30)]
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [1.0] * 5, [1.0, 2.0], [2.0, 4.0]]
    return found + copies + [(3000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(3100, found[0][1], None, "x"), found[7], found[7]]


@pytest.mark.parametrize("block", [2048, 25])
def test_groups_equal_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(ed, "BLOCK", block)  # 25 spreads every cell over several blocks
    got = ed.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(tuple(r) for r in got.collect()) == all_pairs(rows)


def test_vectors_visit_every_cell_with_a_similar_vector():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    home, visits = ed.assign(vectors, ed.fit_centres(vectors, 12), 0.98)
    for i, j in zip(*np.nonzero(vectors @ vectors.T >= 0.98)):
        if home[i] < home[j]:
            assert visits[i, home[j]]


def test_no_vectors(spark):
    assert ed.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
