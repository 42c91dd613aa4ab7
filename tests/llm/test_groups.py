"""Near-duplicate groups and benchmark leaks against brute force."""

import random

import pytest
import xxhash

from lectern.llm import decontamination, near_duplicates as nd

SCHEMA = "doc_id bigint, text string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 2:
                group[top(i)] = top(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc), doc)
    return {(doc, prints[i], least[top(i)]) for i, (doc, _) in enumerate(rows)}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(12):
        words = rng.choices(vocabulary, k=150)
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "One", "one", "Two words", rows[0].upper(), rows[0].replace(" ", "\n"), "é É ß"]
    return [(100 - i, t) for i, t in enumerate(rows)] + [(100, rows[0])]


@pytest.mark.parametrize("pairwise", [64, 1])
def test_groups_equal_all_pairs(spark, texts, monkeypatch, pairwise):
    monkeypatch.setattr(nd, "PAIRWISE_BUCKET", pairwise)  # 1 sends every bucket through midpoints
    got = nd.near_duplicate_groups(spark.createDataFrame(texts, SCHEMA)).collect()
    assert len(got) == len(texts)
    assert {(r.doc_id, r.fp % (1 << 64), r.component_id) for r in got} == plain_groups(texts)


def test_masks_find_every_pair_within_the_radius():
    import numpy as np

    rng = random.Random(5)
    prints = [rng.getrandbits(64) & rng.getrandbits(64) for _ in range(300)]
    bits = np.array([[p >> b & 1 for b in range(64)] for p in prints], dtype=float)
    for n in (300, 10 ** 9):
        masks = nd.signature_masks(n, bits.T @ bits / 300 * n, 2)
        for p in prints:
            other = p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
            assert any((p ^ other) & m % (1 << 64) == 0 for m in masks)


def test_one_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in texts] + [(100, texts[0][1], "x", 7), (None, "a b", "x", 7)],
                                 SCHEMA + ", kept string, _row int")
    got = nd.keep_one_of_each(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect() if r.doc_id is not None) == sorted({g[2] for g in plain_groups(texts)})


def test_leaks(spark, monkeypatch):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [[word() for _ in range(n)] for n in (12, 30, 60, 3)]
    noise = lambda n: [word() for _ in range(n)]
    edited = list(items[2])
    edited[0] = "changed"
    half = items[1][:12]
    docs = [(1, " ".join(noise(50) + items[0] + noise(20))), (2, ", ".join(items[1]).upper()),
            (3, " ".join(noise(5) + edited + noise(900))), (4, " ".join(noise(40) + half + noise(40))),
            (5, " ".join(noise(300))), (6, None), (7, ""), (8, " ".join(items[3])),
            (9, " ".join(items[0] + noise(3) + items[1])), (9, " ".join(items[0] + noise(3) + items[1]))]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (None, "a"), (0, " ".join(items[0]))],
                                  "item_id bigint, text string")
    frame = spark.createDataFrame(docs, SCHEMA)
    expected = {(1, 0, 50), (2, 1, 0), (3, 2, 5), (9, 0, 0), (9, 1, 15)}
    for size in (500_000, 20):  # the second handles the benchmark in parts
        monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", size)
        got = decontamination.contaminated(frame, bench).collect()
        assert {(r.doc_id, r.item_id, r.start_word) for r in got} == expected and len(got) == len(expected)
    assert {r.doc_id for r in decontamination.remove_contaminated(frame, bench).collect()} == {4, 5, 6, 7, 8}


def test_altered_items_are_found_down_to_the_least_similarity(spark):
    rng = random.Random(12)
    items = [["".join(rng.choices("abcdefgh", k=6)) for _ in range(49)] for _ in range(600)]
    altered = [" ".join(t[:20] + ["changed"] + t[21:]) for t in items]  # 40 of 50 shingles are shared
    frame = lambda texts, key: spark.createDataFrame(list(enumerate(texts)), f"{key} bigint, text string")
    got = decontamination.contaminated(frame(altered, "doc_id"), frame([" ".join(t) for t in items], "item_id")).collect()
    found = {(r.doc_id, r.item_id, r.similarity) for r in got}
    # Fingerprints of so different texts lie too far apart in fewer than 1 of 1,000 cases.
    assert found <= {(i, i, 0.8) for i in range(600)} and len(found) >= 597


def test_large_benchmarks_equal_all_windows(spark):
    """Thousands of items, against the exact similarity of every window of every document."""
    rng = random.Random(21)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    items = {i: [word() for _ in range(rng.randrange(25, 40))] for i in range(4000)}
    docs = {}
    for d in range(60):
        text = [word() for _ in range(30)]
        for i in rng.sample(range(4000), 2):
            copy = list(items[i])
            copy[rng.choice([0, 1, 2, len(copy) - 1])] = "changed"
            text += copy + [word() for _ in range(10)]
        docs[d] = text
    grams = lambda t: [tuple(t[k:k + 5]) for k in range(len(t) - 4)]
    want = set()
    for i, item in items.items():
        own = set(grams(item))
        for d, text in docs.items():
            shingles = grams(text)
            if own.isdisjoint(shingles):
                continue
            for k in range(len(shingles)):
                window = set(shingles[k:k + len(own)])
                if len(own & window) >= 0.8 * len(own | window):
                    want.add((d, i))
    frame = lambda texts, key: spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], f"{key} bigint, text string")
    got = decontamination.contaminated(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(want) > 100
