"""Text models over talk descriptions, trained and scored with Spark ML.

Descriptions are tokenised, hashed into term-frequency vectors and IDF
weighted; a logistic regression learns whether the theme filter keeps a talk.
Training and scoring are distributed Spark ML stages; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 18


def description_text(details: DataFrame) -> DataFrame:
    """``(id, text)``: an id's distinct non-empty descriptions joined in sorted order."""
    docs = (details.where(F.col("description") != "")
            .select("id", "description").distinct())
    return docs.groupBy("id").agg(F.concat_ws("\n", F.sort_array(F.collect_list("description"))).alias("text"))


def text_pipeline(label: str = "label", reg: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        LogisticRegression(featuresCol="_features", labelCol=label, regParam=reg, maxIter=50),
    ])


def theme_classifier(examples: DataFrame, train_mask, score_mask) -> DataFrame:
    """Fit on ``train_mask`` rows of ``(id, text, label)`` and score ``score_mask`` rows.

    Returns ``(id, score)`` with the predicted probability of the positive class.
    """
    model = text_pipeline().fit(examples.where(train_mask))
    scored = model.transform(examples.where(score_mask))
    return scored.select("id", vector_to_array("probability")[1].alias("score"))
