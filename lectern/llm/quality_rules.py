"""Quality rules whose limits follow the documents of each language and source.

A few base rules are fixed.  For the rest, four measures of each document are
compared with limits taken from the quantiles of its own language and source.  The
quantiles come from sketches, which can be merged: a group with few documents uses
the merged sketch of its language, or that of the whole corpus.  Documents that fail
the base rules do not count for the limits.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import SPACE, small_or_not, words
from lectern.session import materialize

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A measure is out of bounds this many times the distance of the two quantiles beyond them.
# Up to a fifth of a group may be odd without moving its limits.
LOW, HIGH = 0.2, 0.8
REACH = 4.0
# Documents a group needs for limits of its own.
MIN_GROUP = 100
# Measures, and how far beyond the quantiles a document may always lie.  This decides where
# nearly all documents of a group are alike, say without any symbol.
MEASURES = {"word_length": 0.4, "symbol_share": 0.1, "line_share": 0.3, "repeat_share": 0.15}
# Repeats are divided by at least so many lines or words: one repeated line is a large share of a short text.
LEAST_LINES, LEAST_WORDS = 10, 200


def measure(docs: DataFrame, carry=()) -> DataFrame:
    """``doc_id``, the columns of ``carry`` and the counts of every row.

    Null texts count as empty.  ``n_repeat_words`` counts the words that lie in
    some run of eight words which occurs twice or more in the text.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    keep = ["doc_id", *carry]
    rows = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(*keep, words(F.col("text")).alias("words"), lines.alias("lines"),
                       (F.length("text") - F.regexp_count("text", F.lit(SPACE))).cast("long").alias("word_chars"),
                       F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    n = F.size("words")
    runs = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), n - WINDOW + 1),
                                           lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    keep += ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    rows = rows.select("*", n.cast("long").alias("n_words"), runs.alias("runs"), F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    # Most texts repeat no run; only the others are sorted, so that equal runs become neighbours.
    sorted_runs = F.when(F.size("runs") > F.size(F.array_distinct("runs")),
                         F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.select(*keep, sorted_runs.alias("s"))
    twice = F.expr("filter(s, (x, k) -> x.h = get(s, k - 1).h OR x.h = get(s, k + 1).h)")
    covered = F.expr(f"""aggregate(p, named_struct('words', 0L, 'end', 0L),
        (a, x) -> named_struct('words', a.words + x + {WINDOW} - greatest(a.end, CAST(x AS BIGINT)), 'end', CAST(x + {WINDOW} AS BIGINT)),
        a -> a.words)""")
    return (rows.select(*keep, F.sort_array(twice["i"]).alias("p"))
            .select(*keep, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")))


def _shares() -> dict[str, Column]:
    n = F.greatest("n_words", F.lit(1))
    return {"word_length": F.col("word_chars") / n, "symbol_share": F.col("n_symbols") / n,
            "line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(LEAST_LINES)),
            "repeat_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(LEAST_WORDS))}


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def limits(measured: DataFrame) -> DataFrame:
    """``lang, source`` and for each measure its ``low`` and ``high`` limit, one row per group, stored."""
    shares = _shares()
    groups = materialize(measured.where(~_base_failed()).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(c).alias(m) for m, c in shares.items()]), "rule_sketches")
    merged = lambda df: df.agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])
    by_lang, overall = merged(groups.groupBy("lang")), merged(groups.groupBy())
    joined = (groups.alias("g").join(by_lang.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
              .join(F.broadcast(overall).alias("o")))  # one row
    out = []
    for m, least in MEASURES.items():
        sketch = (F.when(F.col("g.n") >= MIN_GROUP, F.col(f"g.{m}"))
                  .when(F.col("l.n") >= MIN_GROUP, F.col(f"l.{m}")).otherwise(F.col(f"o.{m}")))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (LOW, HIGH))
        reach = F.greatest(REACH * (high - low), F.lit(least))
        out += [(low - reach).alias(f"{m}_low"), (high + reach).alias(f"{m}_high")]
    return materialize(joined.select("g.lang", "g.source", *out), "rule_limits")


def verdicts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    Null languages and sources are groups of their own.  Null and empty texts fail
    the base rules.  A document on a limit is kept.
    """
    measured = materialize(measure(docs, ["lang", "source"]), "rule_measures")
    bounds = small_or_not(limits(measured))
    within = F.lit(True)
    for m, share in _shares().items():
        within = within & share.between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    failed = _base_failed()
    same = measured["lang"].eqNullSafe(bounds["lang"]) & measured["source"].eqNullSafe(bounds["source"])
    return measured.join(bounds, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(True))).alias("kept"))
