"""A text quality score from a factorisation machine.

The inputs of a document are its hashed words, a few statistics of its structure
(symbols, capitals, repeated words and lines, length) and its metadata column
``n_chars``.  The machine gives each input a weight and a short vector; the inner
product of two vectors is the effect of meeting both inputs in one document.  All
pairs are summed in linear time, since the sum over pairs is half of the squared
sum minus the sum of squares, per factor.  Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import SPACE, WORD, is_held_out, labelled_sample
from lectern.session import materialize

# Documents of the training sample, at most.
SAMPLE_LIMIT = 8000
HASHED_WORDS = 4096
FACTORS = 4


def _structure(text: Column, tokens: Column, n_chars: Column) -> dict[str, Column]:
    """Statistics between 0 and 1 that describe the form of a text."""
    chars = F.greatest(F.length(text), F.lit(1))
    n = F.greatest(F.size(tokens), F.lit(1))
    lines = F.split(text, "\n")
    steps = [5, 20, 100, 1000]
    return {
        "symbols": F.least(F.lit(1.0), 8 * F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")) / chars),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
        "digits": F.regexp_count(text, F.lit(r"\p{N}")) / chars,
        "distinct_words": F.size(F.array_distinct(tokens)) / n,
        "same_next_word": F.regexp_count(text, F.lit(rf"(?<!\S)({WORD})(?={SPACE}+\1(?!\S))")) / n,
        "repeated_lines": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
        "word_length": F.least(F.lit(1.0), chars / n / 20),
        "n_chars": F.least(F.lit(1.0), F.log1p(F.greatest(F.coalesce(n_chars, F.lit(0)), F.lit(0)).cast("double")) / 12),
        **{f"under_{k}_words": (F.size(tokens) < k).cast("double") for k in steps},
    }


def features(docs: DataFrame, carry=()) -> DataFrame:
    """``doc_id``, the columns of ``carry``, ``tokens`` and the structure statistics of every row."""
    n_chars = F.col("n_chars") if "n_chars" in docs.columns else F.lit(None).cast("long")
    base = docs.select("doc_id", *carry, F.coalesce("text", F.lit("")).alias("text"), n_chars.alias("_chars"))
    base = base.withColumn("tokens", F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    stats = _structure(F.col("text"), F.col("tokens"), F.col("_chars"))
    return base.select("doc_id", *carry, "tokens", *[c.cast("double").alias(f"s_{k}") for k, c in stats.items()])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 5, held: int = 0,
          limit: int = SAMPLE_LIMIT) -> PipelineModel | None:
    """Fit the machine on at most ``limit`` labelled documents outside the held-out fold.

    Returns None when the labelled documents do not show both labels.
    """
    sample = labelled_sample(docs, labels, label, folds, held, limit)
    sample = sample.join(docs.select("doc_id", "n_chars").dropDuplicates(["doc_id"]), "doc_id") \
        if "n_chars" in docs.columns else sample
    # Few partitions, since every step of the fit runs one short task for each.
    rows = materialize(features(sample, ["label"]), "quality_sample").coalesce(6)
    if rows.select("label").distinct().count() < 2:
        return None
    stats = [c for c in rows.columns if c.startswith("s_")]
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=HASHED_WORDS, binary=True),
        Normalizer(inputCol="counts", outputCol="hashed"),
        VectorAssembler(inputCols=["hashed", *stats], outputCol="features"),
        FMClassifier(factorSize=FACTORS, maxIter=100, stepSize=0.05, regParam=1e-4, initStd=0.05, seed=7),
    ]).fit(rows)


def score(docs: DataFrame, model: PipelineModel | None, folds: int = 5, held: int = 0) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` is the probability of label 1.  Null texts count as empty and get
    the score of an empty text.  Repeated rows get equal scores.  Without a model
    every score is 0.5.
    """
    held_out = is_held_out("doc_id", folds, held).alias("held_out")
    if model is None:
        return docs.select("doc_id", held_out, F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    value = vector_to_array("probability")[1]
    return (model.transform(features(docs))
            .select("doc_id", held_out, value.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, with their columns."""
    model = train(docs, labels)
    if model is None:
        return docs
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text",
                       (F.col("n_chars") if "n_chars" in docs.columns else F.lit(None).cast("long")).alias("n_chars"))
    return (model.transform(features(rows, ["doc"]))
            .where(vector_to_array("probability")[1] >= threshold).select("doc.*"))
