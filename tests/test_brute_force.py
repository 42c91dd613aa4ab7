"""Queries without a SQL statement, checked against plain-Python brute force."""

import math
from collections import defaultdict, deque

import duckdb
import regex
from lectern.plans import graph


def _table(root, name, cols="*"):
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{root}/{name}.parquet')").fetchall()


def _edges(root):
    return {(a, b) for a, b in _table(root, "related_talks", "id, related_id") if b is not None}


def test_components_match_union_find(spark, sf001):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (t,) in _table(sf001, "talks", "id"):
        find(t)
    for a, b in _table(sf001, "related_talks", "id, related_id"):
        find(a)
        if b is not None:
            find(b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {x: (min(m), len(m)) for m in members.values() for x in m}
    got = {r.id: (r.component, r.size) for r in graph.related_components(spark, sf001).collect()}
    assert got == want


def test_hops_match_breadth_first_search(spark, sf001):
    out = defaultdict(set)
    for a, b in _edges(sf001):
        out[a].add(b)
    dist, todo = {"40003": 0}, deque(["40003"])
    while todo:
        u = todo.popleft()
        for v in out[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    got = {r.id: r.hops for r in graph.hops_from_hot_talk(spark, sf001).collect()}
    assert got == dist


def test_rank_matches_power_iteration(spark, sf001):
    nodes = sorted({t for (t,) in _table(sf001, "talks", "id")})
    known = set(nodes)
    edges = {(a, b) for a, b in _edges(sf001) if a in known and b in known and a != b}
    outs = defaultdict(list)
    for a, b in edges:
        outs[a].append(b)
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(400):
        dangling = sum(rank[v] for v in nodes if not outs[v])
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a, bs in outs.items():
            for b in bs:
                nxt[b] += 0.85 * rank[a] / len(bs)
        rank = nxt
    got = {r.id: r.rank for r in graph.talk_rank(spark, sf001).collect()}
    assert set(got) == set(rank)
    worst = max(abs(got[v] - rank[v]) / rank[v] for v in nodes)
    assert worst < 1e-6
