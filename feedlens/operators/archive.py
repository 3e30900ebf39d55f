"""What an archive of the message log holds, and which of the log's offsets never reached it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.trends import utc_day

PARTITION = ("topic", "partition")
#: Offsets whose neighbours are compared together.
BLOCK = 1_000_000


def holdings(records: DataFrame) -> DataFrame:
    """Number, size and offsets of log records per topic, partition and UTC day; a null value has no bytes."""
    return records.groupBy(*PARTITION, utc_day(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def merged_holdings(parts: DataFrame) -> DataFrame:
    """``holdings`` of several disjoint sets of records as those of all of them."""
    return parts.groupBy(*PARTITION, "day").agg(
        F.sum("records").alias("records"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )


def stretches(records: DataFrame) -> DataFrame:
    """Unbroken stretches of offsets in the records of each topic and partition, from ``first`` to ``last``.

    Offsets are compared within blocks, so a partition's records are never sorted in one task; a
    stretch ends with its block.
    """
    rows = records.select(*PARTITION, "offset", F.floor(F.col("offset") / BLOCK).alias("block"))
    place = F.row_number().over(Window.partitionBy(*PARTITION, "block").orderBy("offset"))
    runs = rows.withColumn("run", F.col("offset") - place).groupBy(*PARTITION, "block", "run")
    return runs.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).select(*PARTITION, "first", "last")


def missing_offsets(parts: DataFrame) -> DataFrame:
    """What lies between the ``stretches`` of a partition: topic, partition, ``first_missing``, ``last_missing``."""
    before = F.max("last").over(Window.partitionBy(*PARTITION).orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    gaps = parts.select(*PARTITION, (before + 1).alias("first_missing"), (F.col("first") - 1).alias("last_missing"))
    return gaps.where("first_missing <= last_missing")
