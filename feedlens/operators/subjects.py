"""News subjects for posts that have none, learnt from headlines filed under one."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import model_input_text
from feedlens.operators.ingest import HEADLINE_CATEGORIES
from feedlens.operators.learned import MODEL_TEXT

#: The model knows this many of the commonest words of the headlines.
VOCABULARY = 1 << 16
PENALTY = 0.005


def training_rows(headlines: DataFrame) -> DataFrame:
    """Model text, ``topic`` and ``held_out`` of the ``headlines`` filed under a tracked category.

    A fifth is held out by a hash of the text, so equal texts are on one side in every run.
    """
    rows = headlines.where(F.col("topic").isin(*HEADLINE_CATEGORIES))
    rows = rows.select(model_input_text(F.col("text")).alias(MODEL_TEXT), "topic")
    return rows.withColumn("held_out", F.pmod(F.xxhash64(MODEL_TEXT), F.lit(5)) == 0)


def learn_subjects(rows: DataFrame) -> PipelineModel | None:
    """Fit a multinomial logistic regression on the words of the model text; None without two topics.

    The penalty on absolute weights leaves weight only on words that tell subjects apart, so that a word
    found under one subject alone decides, whatever stands around it.
    """
    rows = rows.where("not held_out").persist()
    try:
        if rows.select("topic").distinct().count() < 2:
            return None
        topics = StringIndexer(inputCol="topic", outputCol="_topic", stringOrderType="alphabetAsc").fit(rows)
        words = RegexTokenizer(inputCol=MODEL_TEXT, outputCol="_words", pattern=r"[^\p{L}\p{N}]+")
        found = CountVectorizer(inputCol="_words", outputCol="_features", binary=True, minDF=2, vocabSize=VOCABULARY)
        judge = LogisticRegression(
            featuresCol="_features", labelCol="_topic", predictionCol="_best", probabilityCol="_shares",
            family="multinomial", standardization=False, regParam=PENALTY, elasticNetParam=1.0, maxIter=30,
        )
        named = IndexToString(inputCol="_best", outputCol="subject", labels=topics.labels)
        return Pipeline(stages=[words, found, judge, named]).fit(topics.transform(rows))
    finally:
        rows.unpersist()


def name_subjects(posts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``posts`` with ``subject`` and the model's probability of it, ``confidence``; null without a model."""
    columns = [c for c in posts.columns if c not in ("subject", "confidence")]
    if model is None:
        return posts.select(*columns, F.lit(None).cast("string").alias("subject"), F.lit(None).cast("double").alias("confidence"))
    judged = model.transform(posts.select(*columns, model_input_text(F.col("text")).alias(MODEL_TEXT)))
    return judged.select(*columns, "subject", F.round(F.array_max(vector_to_array("_shares")), 4).alias("confidence"))


def held_out_accuracy(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """One row: held-out ``posts``, the model's ``accuracy`` and that of always giving the ``commonest`` topic."""
    judged = name_subjects(rows.where("held_out").withColumnRenamed(MODEL_TEXT, "text"), model)
    topics = judged.groupBy("topic").agg(F.count("*").alias("n"), F.count_if(F.col("subject") == F.col("topic")).alias("right"))
    total = F.sum("n")
    return topics.agg(
        F.coalesce(total, F.lit(0)).alias("posts"),
        F.try_divide(F.sum("right"), total).alias("accuracy"),
        F.try_divide(F.max("n"), total).alias("commonest"),
    )
