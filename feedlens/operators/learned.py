"""A sentiment classifier learnt from posts that another model has labelled."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import model_input_text
from feedlens.operators.enrich import non_blank

MODEL_TEXT = "_model_text"
LABELS = ("negative", "positive")


def training_rows(posts: DataFrame) -> DataFrame:
    """Model text, ``label`` (1 for positive) and ``held_out`` of posts labelled positive or negative.

    A fifth is held out by a hash of the text, so equal texts are on one side in every run.
    """
    text = model_input_text(F.col("text")).alias(MODEL_TEXT)
    rows = non_blank(posts).where(F.col("sentiment").isin(*LABELS))
    rows = rows.select(text, (F.col("sentiment") == LABELS[1]).cast("double").alias("label"))
    return rows.withColumn("held_out", F.pmod(F.xxhash64(MODEL_TEXT), F.lit(5)) == 0)


def learn_sentiment(rows: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the words of the model text; None without both labels."""
    rows = rows.where("not held_out").persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        words = RegexTokenizer(inputCol=MODEL_TEXT, outputCol="_words", pattern=r"[^\p{L}\p{N}]+")
        counts = HashingTF(inputCol="_words", outputCol="_features", binary=True)
        judge = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=50)
        return Pipeline(stages=[words, counts, judge]).fit(rows)
    finally:
        rows.unpersist()


def _positive(posts: DataFrame, model: PipelineModel | None) -> tuple[DataFrame, Column]:
    """``posts`` with what the model adds, and the probability that one is positive."""
    if model is None:
        return posts, F.lit(0.5)
    return model.transform(posts), vector_to_array("probability")[1]


def label_posts(posts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``posts`` with ``sentiment`` and its probability ``confidence``; 0.5 without a model."""
    columns = [c for c in posts.columns if c not in ("sentiment", "confidence")]
    rows, positive = _positive(posts.select(*columns, model_input_text(F.col("text")).alias(MODEL_TEXT)), model)
    return rows.select(
        *columns,
        F.when(positive >= 0.5, LABELS[1]).otherwise(LABELS[0]).alias("sentiment"),
        F.round(F.greatest(positive, 1 - positive), 4).alias("confidence"),
    )


def held_out_accuracy(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """One row: held-out ``posts``, the model's ``accuracy`` and that of the more frequent label."""
    judged, positive = _positive(rows.where("held_out"), model)
    share = F.avg("label")
    right = ((positive >= 0.5) == (F.col("label") == 1)).cast("double")
    return judged.agg(F.count("*").alias("posts"), F.avg(right).alias("accuracy"), F.greatest(share, 1 - share).alias("commoner"))
