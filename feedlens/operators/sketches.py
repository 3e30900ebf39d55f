"""Distinct counts over any range of days from one small summary per day.

A HyperLogLog sketch estimates how many different values a day has, and sketches of several days merge
into the one of all of them. So posts are read once, on their own day. With 2^14 counters the standard
error is 0.8 %, whatever the number of values or days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's number of counters.
PRECISION = 14


def daily_sketches(rows: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """A sketch of the non-null ``value`` of each group and ``day`` (a date)."""
    sketch = F.hll_sketch_agg(value, F.lit(PRECISION)).alias("sketch")
    return rows.where(F.col(value).isNotNull()).groupBy(*groups, "day").agg(sketch)


def store_days(sketches: DataFrame, folder: str) -> None:
    """Keep the sketches, one folder per day; days that are there already are replaced."""
    writer = sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(folder)


def read_days(spark: SparkSession, folder: str, groups: str) -> DataFrame:
    """Stored sketches, where ``groups`` is the schema of their group columns."""
    return spark.read.schema(f"{groups}, sketch binary, day date").parquet(folder)


def distinct_between(sketches: DataFrame, groups: Sequence[str], first: dt.date, last: dt.date) -> DataFrame:
    """Estimated number of different values of each group from day ``first`` to ``last``, both included."""
    days = sketches.where(F.col("day").between(first, last)).groupBy(*groups)
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_values"))


def trailing_counts(sketches: DataFrame, groups: Sequence[str], name: str, lengths: Sequence[int]) -> DataFrame:
    """For each group and day with a sketch, the values in each of the ``lengths`` of days ending with it.

    A day's sketch goes to the days that it counts for; days without a sketch of their own are left out.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(lengths) - 1))).alias("age")
    spread = sketches.select(*groups, "sketch", "day", ahead).withColumn("day", F.expr("date_add(day, age)"))
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("sketch")))).cast("double").alias(f"{name}_{n}d")
        for n in lengths
    ]
    return spread.groupBy(*groups, "day").agg(*counts, F.min("age").alias("youngest")).where("youngest = 0").drop("youngest")
