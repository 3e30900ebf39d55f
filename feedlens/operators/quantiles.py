"""Exact percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    rows: DataFrame, groups: Sequence[str], value: str, percents: Mapping[str, int], width: int = 1_000_000
) -> DataFrame:
    """For each column name in ``percents``, the smallest value that so many percent of a group don't exceed.

    ``value`` is a whole number that isn't null. Equal values are counted first, then the values in each
    range of ``width``. Only the ranges that hold a percentile are looked into, so no task ever holds the
    values of a whole group.
    """
    span = F.floor(F.col(value) / width).alias("_range")
    counts = rows.groupBy(*groups, span, value).agg(F.count("*").alias("_n")).checkpoint()
    ranges = counts.groupBy(*groups, "_range").agg(F.sum("_n").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_range"))
    total = F.sum("_n").over(Window.partitionBy(*groups))
    # The place of a percentile among the sorted values, rounded up in whole numbers.
    places = {name: F.expr(f"(_total * {percent} + 99) div 100") for name, percent in percents.items()}
    ranges = ranges.select(*groups, "_range", (upto - F.col("_n")).alias("_before"), upto.alias("_upto"), total.alias("_total"))
    holds = [(place > F.col("_before")) & (place <= F.col("_upto")) for place in places.values()]
    held = ranges.where(F.exists(F.array(*holds), lambda x: x)).drop("_upto")
    within = F.sum("_n").over(Window.partitionBy(*groups, "_range").orderBy(value))
    found = counts.join(held, [*groups, "_range"]).withColumn("_upto", F.col("_before") + within)
    return found.groupBy(*groups).agg(*[F.min(F.when(F.col("_upto") >= place, F.col(value))).alias(name) for name, place in places.items()])
