"""Idempotent micro-batch sinks and readers of what they wrote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.files import is_file, names, partition_values


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch under ``folder/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every micro-batch written by ``write_batch``, with its ``batch_id``."""
    return spark.read.parquet(folder)


def last_per_key(changes: DataFrame, key: Sequence[str], order: str = "batch_id") -> DataFrame:
    """The latest row of every key of a changelog (greatest ``order``); nulls are key values.

    A partial ``max_by`` aggregate: a key changed in every batch is reduced before the shuffle.
    """
    value_cols = [c for c in changes.columns if c not in key and c != order]
    best = changes.groupBy(*key).agg(F.max_by(F.struct(*value_cols), F.col(order)).alias("_v"))
    return best.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def upsert_by_key(
    spark: SparkSession,
    folder: str,
    changed: DataFrame,
    batch_id: int,
    key: Sequence[str],
    part: Column,
    writer: str,
    gone: Column | None = None,
) -> None:
    """Merge ``changed`` rows into the table under ``folder/table`` by ``key``; where ``gone`` holds,
    the stored row is deleted instead.

    The table is partitioned by ``part`` (for window metrics, the window's date). Only the
    partitions the batch touches are read, merged (stored rows minus the changed keys, plus the
    changed rows; keys compare null-safely, so a null label is a key of its own), staged under
    the batch id, and written back with dynamic partition overwrite, so the cost follows the
    batch, not the table. A batch of the same ``writer`` that runs again after its merge was staged
    applies that copy, so a crash while partitions are being replaced loses no stored row.

    A deleted row stays as a mark, which ``read_upserted`` leaves out, until its partition is next
    written: a partition without rows could not be overwritten.
    """
    table = f"{folder}/table"
    staged = f"{folder}/staging/{writer}/batch_id={batch_id}"
    if not is_file(spark, f"{staged}/_SUCCESS"):
        _merged(spark, table, changed.withColumns({"_part": part, "_gone": F.lit(False) if gone is None else gone}), key).write.mode("overwrite").parquet(staged)
    (
        spark.read.parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_part")
        .parquet(table)
    )


def _merged(spark: SparkSession, table: str, changed: DataFrame, key: Sequence[str]) -> DataFrame:
    """The stored rows of the partitions that ``changed`` touches, with the changed rows in place."""
    touched = [r["_part"] for r in changed.select("_part").distinct().collect()]
    merged = changed
    if partition_values_exist(spark, table):
        stored = spark.read.parquet(table).filter(F.col("_part").isin(touched) & ~F.col("_gone"))
        cond = [stored[k].eqNullSafe(changed[k]) for k in key]
        kept = stored.join(changed.select(*key), cond, "left_anti")
        merged = kept.unionByName(changed.select(*kept.columns))
    return merged


def partition_values_exist(spark: SparkSession, table: str) -> bool:
    return bool(names(spark, f"{table.rstrip('/')}/_part=*"))


def read_upserted(spark: SparkSession, folder: str) -> DataFrame | None:
    """The upserted table under ``folder`` without its partition column, or None if empty."""
    table = f"{folder}/table"
    if not partition_values_exist(spark, table):
        return None
    return spark.read.parquet(table).where("not _gone").drop("_part", "_gone")


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Version numbers present under ``folder`` (listed by name, no data read)."""
    return partition_values(spark, f"{folder.rstrip('/')}/v=*", "v")
