"""A sentence classifier learned from labelled sentences."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Buckets that words, and word pairs, are hashed to.
FEATURES = 1 << 13


def fit_classifier(labelled: DataFrame) -> PipelineModel:
    """A model of ``label`` (0..4) from the lower-cased words and word pairs of ``sentence``.

    Case and surrounding white space change no word, so they change no class.
    """
    if labelled.isEmpty():
        raise ValueError("there are no labelled sentences to learn from")
    return Pipeline(stages=[
        RegexTokenizer(inputCol="sentence", outputCol="_words", pattern=r"[^\p{L}\p{N}']+"),
        NGram(inputCol="_words", outputCol="_pairs"),
        HashingTF(inputCol="_words", outputCol="_word_counts", numFeatures=FEATURES),
        HashingTF(inputCol="_pairs", outputCol="_pair_counts", numFeatures=FEATURES),
        VectorAssembler(inputCols=["_word_counts", "_pair_counts"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", predictionCol="_class", probabilityCol="",
                           rawPredictionCol="", family="multinomial", regParam=0.01, maxIter=50),
    ]).fit(labelled)


def classify(sentences: DataFrame, model: PipelineModel, out_col: str) -> DataFrame:
    """Adds the model's class 0..4 of each ``sentence`` as ``out_col``."""
    return model.transform(sentences).select(*sentences.columns, F.col("_class").cast("int").alias(out_col))
