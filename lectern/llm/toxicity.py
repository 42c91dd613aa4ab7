"""A toxicity score from compression lengths.

Two zstandard dictionaries are trained: one on ordinary text, one on the same
text together with the word beginnings that mark toxic documents, so that inflected
and compound forms are found too.  A window of words that holds toxic language
compresses to fewer bytes with the second; on any other window the two come out
alike.  What a document saves over all its windows is turned into a probability
that is calibrated on labelled documents.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import is_held_out, labelled_sample, letters_only

# Documents of the training sample, at most.
SAMPLE_LIMIT = 8000
WINDOW_WORDS = 16
DICTIONARY_BYTES = 32768
# The first letters of a word are written as capitals, so that a word beginning matches no other part of a word.
CAPITALS = 6
# A word beginning marks toxic text if toxic documents hold it this many times as often as their share of all words ...
EXCESS = 2.0
# ... and if this likelihood ratio says that it is no accident.
EVIDENCE = 60.0


@dataclass
class Model:
    """Two dictionaries and the weights of the calibration; ``weights`` is None if nothing could be learned."""

    ordinary: bytes = b""
    toxic: bytes = b""
    weights: tuple | None = None


def _words(text: str | None) -> list[str]:
    """The distinct words of a text in their order; a repeated line says nothing new."""
    return list(dict.fromkeys(letters_only(text or "").decode("utf-8", "surrogatepass").split()))


def _encoded(words: list[str]) -> bytes:
    return "".join(f" {w[:CAPITALS].upper()}{w[CAPITALS:]}" for w in words).encode("utf-8", "surrogatepass") + b" "


def _windows(words: list[str]) -> list[bytes]:
    return [_encoded(words[i:i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]


def _compressor(dictionary: bytes) -> zstd.ZstdCompressor:
    # The fast strategy with a target length leaves letters without a match as they are, one byte each.
    params = zstd.ZstdCompressionParameters(
        window_log=17, hash_log=17, chain_log=16, search_log=1, min_match=5, strategy=zstd.STRATEGY_FAST,
        target_length=1, write_content_size=0, write_checksum=0, write_dict_id=0)
    raw = zstd.ZstdCompressionDict(dictionary, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    raw.precompute_compress(compression_params=params)
    return zstd.ZstdCompressor(dict_data=raw, compression_params=params)


def _with_marks(marks: list[str], ordinary: bytes) -> bytes:
    """The ordinary dictionary after the marks.

    The compressor prefers every third position of a dictionary, so the marks fill a
    multiple of three bytes; otherwise ordinary words would find other matches.
    """
    added = _encoded(marks[::-1])
    return b" " * (-len(added) % 3) + added + ordinary


def _savings(words: list[str], ordinary: zstd.ZstdCompressor, toxic: zstd.ZstdCompressor) -> tuple:
    """The bytes that the windows of a document save, and the number of windows, both as logarithms."""
    windows = _windows(words)
    saved = sum(max(0, len(ordinary.compress(w)) - len(toxic.compress(w))) for w in windows)
    return math.log2(1 + saved), math.log2(1 + len(windows))


def _marks(rows: list[tuple[list, int]]) -> list[str]:
    """Word beginnings of four letters or more that toxic documents hold far more often than others, strongest first."""
    counts, holders, sizes = (Counter(), Counter()), Counter(), [0, 0]
    for words, label in rows:
        found = Counter(w[:k] for w in words for k in range(4, len(w) + 1))
        sizes[label] += len(words)
        counts[label].update(found)
        if label:
            holders.update(found.keys())
    ranked = []
    for start, a in counts[1].items():
        b = counts[0][start]
        expected = (a + b) * sizes[1] / sum(sizes)
        if holders[start] >= 5 and a > EXCESS * expected:
            evidence = 2 * (a * math.log(a / expected) + (b * math.log(b / (a + b - expected)) if b else 0))
            ranked.append((evidence, start))
    ranked.sort(key=lambda r: (-r[0], -len(r[1]), r[1]))
    chosen = []
    for evidence, start in ranked:
        if evidence >= EVIDENCE and not any(start.startswith(c) or c.startswith(start) for c in chosen):
            chosen.append(start)
    return chosen or [start for _, start in ranked[:10]]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
    return w


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 4, held: int = 2,
          limit: int = SAMPLE_LIMIT) -> Model:
    """Learn dictionaries and calibration from at most ``limit`` labelled documents outside the held-out fold.

    Two thirds of the sample give the dictionaries, the rest the calibration, so
    that the thresholds fit texts that the dictionaries have not seen.
    """
    sample = labelled_sample(docs, labels, label, folds, held, limit).orderBy("doc_id").collect()
    rows = [(_words(r.text), r.label) for r in sample]
    random.Random(7).shuffle(rows)
    first, second = rows[len(rows) // 3:], rows[:len(rows) // 3]
    if {y for _, y in first} != {0, 1} or {y for _, y in second} != {0, 1}:
        return Model()
    marks = _marks(first)
    plain = [w for words, y in first if not y
             for w in _windows([w for w in words if not w.startswith(tuple(marks))])]
    try:
        ordinary = zstd.train_dictionary(DICTIONARY_BYTES, plain).as_bytes()
    except zstd.ZstdError:  # too little text to choose from: all of it is the dictionary
        ordinary = b"".join(plain)[-DICTIONARY_BYTES:] or b" "
    toxic = _with_marks(marks, ordinary)
    pair = _compressor(ordinary), _compressor(toxic)
    x = np.array([_savings(words, *pair) for words, _ in second])
    return Model(ordinary, toxic, tuple(_logistic(x, np.array([y for _, y in second], dtype=float))))


def score(docs: DataFrame, model: Model, folds: int = 4, held: int = 2) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` is the probability of toxic text.  Null and empty texts have no
    window and get the score of a document that saves nothing.  Repeated rows get
    equal scores.  If nothing could be learned, every score is 0.
    """
    def rate(batches):
        pair = (_compressor(model.ordinary), _compressor(model.toxic)) if model.weights else None
        for batch in batches:
            scores = [0.0] * len(batch)
            if pair:
                x = np.array([(1, *_savings(_words(t), *pair)) for t in batch["text"]]).reshape(-1, 3)
                scores = 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInPandas(rate, f"doc_id {kind}, score double")
            .select("doc_id", is_held_out("doc_id", folds, held).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
