"""The Merkle manifest against a tree built by hand, and the checks it allows."""

import hashlib
from collections import defaultdict

from lectern.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, place string"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    doc, text, lang, source, n, _ = row
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n, text)])


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [H(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def plain_tree(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: plain_root([leaf for *_, leaf in sorted(sources[s])]) for s in order}
    return plain_root([subroots[s] for s in order]), subroots


def documents():
    rows = [(i * 7 % 1009 - 300, f"text {i}\nline", "en", "web", i, "x") for i in range(1009)]
    rows += [(5000 + 64 * i, "é" * i, None, "Zoo", None, None) for i in range(82)]
    rows += [(2 ** 62 + 63, "far", "en", "books", 3, "x"), (-1, "null source", "en", None, 3, "x"), (-2, None, "en", None, 3, "x")]
    rows += [(7000, "one", "en", "twice", 1, "x"), (7000, "one", "en", "twice", 1, "x"), (7000, "two", "en", "twice", 1, "x")]
    rows += [(None, "no id", "en", "twice", 1, "x"), (7001, "long " * 200_000, "en", "twice", 1, "x"), (7002, "", "en", "ünder", 0, "x")]
    return rows


def test_roots_and_proofs(spark):
    rows = documents()
    root, subroots = plain_tree(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    built = manifest.build(docs)
    assert built.root == root
    got = manifest.verify(built, docs).collect()
    assert sorted(r.leaf for r in got) == sorted(map(plain_leaf, rows))
    assert {r.subroot for r in got} == set(subroots.values())
    assert all(r.verified and r.folded_root == root for r in got)


def test_changes_are_found(spark):
    rows = documents()
    changed = [(r[0], (r[1] or "") + " ", *r[2:]) if r[0] in (10, -2) else r for r in rows if r[0] != 11]
    built = manifest.build(spark.createDataFrame(rows, SCHEMA))
    bad = {r.doc_id: r.folded_root for r in manifest.verify(built, spark.createDataFrame(changed, SCHEMA)).where("NOT verified").collect()}
    assert set(bad) == {10, -2, 11} and bad[11] is None and bad[10] != built.root


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "a", "en", "web", 1, "x")], SCHEMA)
    built = manifest.build(one)
    row = manifest.verify(built, one).first()
    assert row.leaf == row.subroot == row.root == built.root and row.proof is None and row.verified
    none = one.limit(0)
    assert manifest.build(none).root is None and manifest.verify(manifest.build(none), one).collect() == []
