"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where docs is what the stage before kept and folder holds
the corpus tables, and returns a DataFrame. Every stage's result is written to the shared folder and
read again, so a lost executor never repeats an earlier stage. Rows with repeated or missing ids are
judged by their own text, and an empty table passes every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import decontaminate, packing, pii, simhash, toxicity
from feedlens.llm.tables import read
from feedlens.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold; null and empty texts stay."""
    rows = docs.select("text", F.struct("*").alias("document"))
    scored = toxicity.score_toxicity(rows, toxicity.learn_from_tables(spark, folder, docs))
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; all null and empty texts are one group."""
    return simhash.drop_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a copy of a benchmark item.

    Texts are judged, not ids, so a leak never takes another document of the same id with it.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = decontaminate.find_benchmark_copies(texts, read(spark, folder, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("leaking text")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leaking text"], "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and ``n_chars`` counted anew; null texts stay null."""
    return pii.pseudonymise(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of binary lengths; a null or empty text is one closing token."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns the packed sequences."""
    docs, out = read(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
