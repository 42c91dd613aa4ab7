"""Mixing, quality rules, token totals and sharding against plain Python."""

import random
import re
from collections import Counter, defaultdict

from lectern.llm import mixing, quality_rules, sharding, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 3 * sizes[s]}
        if not over:
            return target | {s: level * weights[s] for s in free}
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1)), rng.choice(["a", "a", "a", "a", "b", "c", "Z", None]))
            for i in range(900)]
    rows += [(1000 + i, "same text here", "b") for i in range(60)] + [(1, None, "a"), (2, "", "empty"), (None, "x y", "a"), (3, "w", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.copies_of(docs).collect()
    assert len(got) == len(rows)
    size, taken = Counter(), Counter()
    for r in got:
        assert r["size"] == len(WORD.findall(r.doc.text or "")) and 0 <= r.copies <= 3
        size[r.doc.source] += r["size"]
        taken[r.doc.source] += r["size"] * r.copies
    for source, target in plain_targets(size).items():
        seen = {(r.source_size, round(r.target, 6)) for r in got if r.doc.source == source}
        assert seen == {(size[source], round(target, 6))}
        assert abs(taken[source] - target) <= max(5, 0.002 * target)
    again = {(r.doc.doc_id, r.doc.text, r.copies) for r in mixing.copies_of(docs).collect()}
    assert again == {(r.doc.doc_id, r.doc.text, r.copies) for r in got}
    assert mixing.mixed(docs).count() == sum(r.copies for r in got)


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = defaultdict(list)
    for i in range(len(words) - 7):
        runs[tuple(words[i:i + 8])].append(i)
    repeated = {p + k for places in runs.values() if len(places) > 1 for p in places for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_and_limits(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(n))
    line = prose(12)
    texts = [prose(rng.randint(20, 200)) for _ in range(300)]
    odd = [None, "", " \n\t", "one", "a b c d e f g h " * 9, f"{line}\n{prose(60)}\n{line}\n\n \n", "😀 é #*$ | <x>" * 3,
           "x " * 20, " ".join(w + "***" for w in prose(80).split()), prose(8) + " " + prose(9), "a b c d e f g " * 2 + "z"]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts + odd)] + [(900, texts[0], None, None)]
    got = {r.doc_id: r for r in quality_rules.verdicts(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        r = got[i]
        n = plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n, text
        assert r.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0])
        assert not (r.base_failed and r.kept)
    assert all(got[i].kept for i in range(300))
    assert not got[308].kept and not got[308].base_failed  # a symbol after every word, unlike the rest


def test_limits_follow_the_group(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefg", k=rng.randint(3, 6)))
    line = lambda n: " ".join(word() for _ in range(n))

    def repeating(percent):  # of 20 lines with 7 words, too short for a repeated run
        same, n = line(7), percent // 5
        return "\n".join(x for i in range(20) for x in ([line(7), same] if i < n else [line(7)]))

    rows = [(100 + i, line(rng.randint(100, 300)), "en", "prose") for i in range(150)]
    rows += [(1000 + i, repeating(rng.randrange(20, 100)), "en", "lists") for i in range(150)]
    passage = line(50)
    rows += [(1, repeating(100), "en", "prose"), (2, repeating(100), "en", "lists"), (3, f"{passage} {line(300)} {passage}", "en", "prose"),
             (4, f"{line(7)}\n{line(60)}\n" + line(30), "en", "prose")]
    got = {r.doc_id: r for r in quality_rules.verdicts(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {i for i, r in got.items() if not r.kept} == {1, 3}


def test_totals_follow_batches(spark, tmp_path):
    folder = str(tmp_path / "totals")
    frame = lambda rows: spark.createDataFrame(rows, "doc_id int, source string, lang string, tokenizer string, tokens bigint")
    first = frame([(1, "a", "en", "t1", 10), (2, "a", "en", "t1", 5), (3, None, None, "t1", 0), (3, None, None, "t1", 0)])
    read = lambda: {tuple(r) for r in token_counts.totals(spark, folder).collect()}
    assert read() == set()
    assert token_counts.commit(spark, folder, "1", first)
    assert not token_counts.commit(spark, folder, "1", first)
    assert read() == {("a", "en", "t1", 2, 15), (None, None, "t1", 2, 0)}
    # An attempt that died before its log entry, and one that raced with the logged one, change nothing.
    spark.read.parquet(f"{folder}/deltas").selectExpr("* except(attempt)", "'lost' AS attempt").write.mode("append").parquet(f"{folder}/deltas")
    spark.sql("SELECT '1' AS batch, 'zz' AS attempt").write.mode("append").parquet(f"{folder}/log")
    assert read() == {("a", "en", "t1", 2, 15), (None, None, "t1", 2, 0)}
    assert token_counts.commit(spark, folder, "2", added=frame([(1, "b", "en", "t1", 12)]),
                               removed=frame([(1, "a", "en", "t1", 10), (3, None, None, "t1", 0), (3, None, None, "t1", 0)]))
    assert read() == {("a", "en", "t1", 1, 5), ("b", "en", "t1", 1, 12)}


def test_tokens_of_a_byte_vocabulary(spark, tmp_path):
    import base64

    ranks = [bytes([i]) for i in range(256)] + [b"ab", b"abab"]
    path = tmp_path / "ranks.txt"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(ranks)))
    docs = spark.createDataFrame([(1, "abab ab", "s", "en"), (2, None, None, None), (3, "", "s", "en")],
                                 "doc_id bigint, text string, source string, lang string")
    got = token_counts.count_tokens(docs, token_counts.read_ranks(spark, str(path)), "bytes").collect()
    assert {r.doc_id: r.tokens for r in got} == {1: 3, 2: 0, 3: 0}


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(20)]
    full, fewer = sharding.fill_slots(names, 4099), sharding.fill_slots(names[:-1], 4099)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    moved = sum(a != b for a, b in zip(full, fewer) if a != 19)
    assert moved < 0.1 * 4099  # nearly all slots of the remaining shards stay
    docs = spark.createDataFrame([(i % 4000, "t", 1) for i in range(5000)] + [(None, "t", 1)], "doc_id bigint, Shard string, slot int")
    got = sharding.place(docs, 10).collect()
    assert len(got) == 5001 and len({(r.doc_id, r.shard) for r in got}) == 4001
    assert max(Counter(r.shard for r in got).values()) < 620
