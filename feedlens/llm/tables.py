"""Reading the corpus tables and choosing labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """Fold 0 to ``folds`` - 1 of a row: the CRC-32 of its key's text, so it never moves."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, those whose hashed key is smallest: the same rows in every run."""
    return rows.orderBy(F.xxhash64(F.lit(7), F.col(key)), *rows.columns).limit(size)


def with_labels(
    documents: DataFrame, labels: DataFrame, label: str, learn: Column, size: int, more: tuple[str, ...] = ()
) -> DataFrame:
    """Texts, and the columns of ``more``, with a 0 or 1 label, for at most ``size`` labelled rows for which ``learn`` holds.

    The labels are cut to ``size`` short rows before the join, so broadcasting them is safe at any
    corpus size and the texts are not shuffled.
    """
    wanted = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & learn)
    wanted = bounded_sample(wanted.select("doc_id", F.col(label).alias("label")), "doc_id", size)
    return documents.select("doc_id", "text", *more).join(F.broadcast(wanted), "doc_id")
