"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from lectern.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(texts):
    small = str.maketrans(spelling.CAPITALS, spelling.SMALL)
    counts = Counter(w.translate(small) for t in texts for w in re.findall(spelling.WORD, t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    beside = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in beside.items() if vs}
    forms = {w: f for w, f in forms.items() if counts[f] >= 5 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n, len(beside[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("aeinorst", k=rng.randrange(6, 10))) for _ in range(25)] + ["señales", "ÉCLAIRS", "straße"]
    texts = [None, "", "12 34", "short a b", "Planet " * 200, "plante planets, planed;" * 6, "planes Plane " * 30, "planer " * 6]
    for w in words:
        texts.append(f"{w} " * rng.choice([5, 30, 200, 900]))
        for _ in range(8):  # made-up misspellings of misspellings
            k = rng.randrange(len(w))
            w = rng.choice([w[:k] + w[k + 1:], w[:k] + rng.choice("aeß") + w[k:], w[:k] + rng.choice("xyz") + w[k + 1:]])
            texts.append(f"{w}. " * rng.choice([4, 5, 6, 30, 170]))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n int, near string")
    got = {tuple(r) for r in spelling.spelling_variants(spelling.words_of(docs)).collect()}
    assert got == plain_variants(texts)
    assert any(r[1] and r[1] != r[2] for r in got)  # some chains are longer than one step


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
