"""Language prediction by compression.

For each language a zstandard dictionary holds raw text of that language.  A text
is encoded with every dictionary, piece by piece, and the language that needs the
fewest bytes is chosen.  When the runner-up needs hardly more, the prediction is
marked as rejected.
"""

from __future__ import annotations

import pandas as pd
import zstandard as zstd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.common import copy_key, fold, is_held_out, letters_only

# Documents per language, characters from the middle of each, and bytes of a dictionary, at most.
SAMPLE_DOCS = 400
PASSAGE = 80
DICTIONARY_BYTES = 32768
# The documents of a language are chosen from this many groups, each of which offers an equal part of four times as many.
CHOICE_GROUPS = 64
# Text is encoded in pieces of this size, which bounds the memory for a very long text.
PIECE = 16384
# A runner-up within this share of the best length makes the choice uncertain.
NARROW = 0.005


def train(docs: DataFrame, folds: int = 3, held: int = 1) -> dict[str, bytes]:
    """One dictionary per language, from at most ``SAMPLE_DOCS`` documents each outside the held-out fold.

    Copies and near copies count once.  Documents without a language or without
    text teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0) & (fold("doc_id", folds) != held))
    one = (known.select("lang", "doc_id", copy_key(F.col("text")).alias("_copy"))
           .groupBy("lang", "_copy").agg(F.min("doc_id").alias("doc_id")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    group = F.pmod(F.xxhash64(F.lit("group"), "doc_id"), F.lit(CHOICE_GROUPS))
    offered = (one.withColumn("n", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order)))
               .where(F.col("n") <= 4 * SAMPLE_DOCS // CHOICE_GROUPS))
    chosen = (offered.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
              .where(F.col("n") <= SAMPLE_DOCS).select("lang", "doc_id"))
    middle = F.substring("text", F.greatest(F.lit(1), F.length("text") / 2).cast("int"), F.lit(PASSAGE))
    rows = known.select("lang", "doc_id", middle.alias("text")).join(chosen, ["lang", "doc_id"])
    texts: dict[str, list[bytes]] = {}
    for lang, _, text in rows.orderBy("lang", F.xxhash64("doc_id"), "text").collect():
        texts.setdefault(lang, []).append(letters_only(text))
    return {lang: b" ".join(t)[:DICTIONARY_BYTES] or b" " for lang, t in texts.items()}


def _compressor(dictionary: bytes) -> zstd.ZstdCompressor:
    params = zstd.ZstdCompressionParameters(
        window_log=16, hash_log=14, chain_log=14, search_log=3, min_match=4, strategy=zstd.STRATEGY_GREEDY,
        target_length=16, write_content_size=0, write_checksum=0, write_dict_id=0)
    raw = zstd.ZstdCompressionDict(dictionary, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    raw.precompute_compress(compression_params=params)
    return zstd.ZstdCompressor(dict_data=raw, compression_params=params)


def choose(text: str | None, coders: dict[str, zstd.ZstdCompressor]) -> tuple[str, float]:
    """The language whose dictionary encodes ``text`` shortest, and how clear the choice is (0 to 1)."""
    raw = letters_only(text or "")
    if not raw or not coders:
        return "und", 0.0
    pieces = [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in coders.items())
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    margin = (sizes[1][0] - sizes[0][0]) / sizes[0][0]
    return sizes[0][1], margin / (margin + NARROW)


def predict(docs: DataFrame, dictionaries: dict[str, bytes], folds: int = 3, held: int = 1) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, rejected`` for every row of ``docs``.

    ``lang_pred`` is the nearest language, or ``und`` for a text that is null or
    has no letter.  ``score`` is 0.5 where the margin over the runner-up is just
    wide enough; ``rejected`` marks narrower ones and ``und``.  Languages that
    tie are taken in the order of their names.
    """
    def guess(batches):
        coders = {lang: _compressor(d) for lang, d in sorted(dictionaries.items())}
        for batch in batches:
            found = [choose(t, coders) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [float(f[1]) for f in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInPandas(guess, f"doc_id {kind}, lang_pred string, score double")
            .select("doc_id", is_held_out("doc_id", folds, held).alias("held_out"), "lang_pred", "score",
                    (F.col("score") < 0.5).alias("rejected")))
