"""Groups the spellings of a word: misspelt forms point to the common form next to them.

Two words are near if they differ by one inserted, deleted or replaced letter.  As
multisets of letters, near words differ in at most two places: a replaced letter is
one taken out and one put in.  The letters are dealt into five parts, so near
words agree on at least three parts in full.  Every choice of three parts is
therefore written down as a signature of the word (partition and enumerate), and
near words meet at an equal signature.  One edit also leaves the first or the last
three letters as they are, so each signature is written once with either; this keeps the
number of words that meet by chance small.  What meets is then compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import materialize

WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS, MIN_COUNT = 6, 5
# How often a form must occur for each occurrence of its variant.
RATIO = 5
# Parts that the letters are dealt into, and parts that two edits can change.
PARTS, CHANGED = 5, 2
END = 3


def words_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every word of every text, with A-Z in lower case; nothing for null texts."""
    found = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word")).withColumn("word", F.translate("word", CAPITALS, SMALL))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of the words that are long and frequent enough."""
    return (words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def signatures(word: str = "word"):
    """The signatures of a word as an array of hashes."""
    letters = F.array_sort(F.split(word, ""))
    part = lambda i: F.array_join(F.filter(letters, lambda c: F.ascii(c) % PARTS == i), "")
    parts = F.struct(*[part(i).alias(f"p{i}") for i in range(PARTS)])
    ends = [F.substring(word, 1, END), F.substring(word, -END, END)]
    hashes = lambda p: F.array(*[
        F.xxhash64(F.lit(f"{side} {kept}"), end, *[p[f"p{i}"] for i in kept])
        for kept in combinations(range(PARTS), PARTS - CHANGED) for side, end in enumerate(ends)])
    return F.transform(F.array(parts), hashes)[0]


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: both directions of every pair of words one edit apart.

    Words need at least six letters, so that one edit spares one of their ends.
    """
    signed = materialize(counts.select("word", "n", F.explode(signatures()).alias("signature")), "word_signatures")
    other = signed.select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (signed.join(other, "signature")
            .where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
            .select("word", "near", "near_n").distinct())


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where a chain of ``(word, form)`` rows ends, for every word that has a form.

    Each round doubles the length of the steps, and forms grow ever more frequent, so there are few rounds.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")), "word_forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")),
                            "word_forms")


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the vocabulary.

    ``words`` has a row with a ``word`` for each occurrence.  ``form`` is the most
    frequent near word if it occurs at least ``ratio`` times as often, of equally frequent ones
    the first in code-point order; else null.  ``root`` is the last word that
    forms lead to, the word itself without one.  Null and short words are left out;
    without words the result is empty.  Further columns are ignored.
    """
    if min_letters < 2 * END:
        raise ValueError(f"words need at least {2 * END} letters")
    counts = materialize(vocabulary(words, min_letters, min_count), "vocabulary")
    # The least of (-n, word) is the most frequent word, and the first one of those.
    best = (near_words(counts).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    found = materialize(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")), "near_words")
    roots = last_forms(found.where("form IS NOT NULL"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
