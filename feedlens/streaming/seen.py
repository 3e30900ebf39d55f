"""Ids that were published before, stored so that checking a few new ones reads next to nothing.

Ids lie in buckets by their hash, and each bucket has a Bloom filter: bits set by the hashes of its ids.
An id with a bit missing was never seen, which is so for nearly all new posts. Only buckets that may
hold one of the others are read. Additions are generations of their own, each with its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.files import folders_with

IDS_PER_BUCKET = 100_000
#: Ten bits per id of a full bucket, four of them set: about 1 in 80 unseen ids has its bucket read.
BITS_PER_ID, HASHES = 10, 4


def _set_bits(ids: DataFrame, buckets: int, bits: int) -> DataFrame:
    """``id``, ``bucket``, and the ``word`` of its filter and the ``flag`` in it for each bit that an id sets."""
    places = F.array(*(F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(bits)) for seed in range(HASHES)))
    placed = ids.select("id", _bucket(buckets), F.explode(places).alias("at"))
    return placed.select("id", "bucket", F.shiftright("at", 6).alias("word"), F.expr("shiftleft(1L, int(at % 64))").alias("flag"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket")


def add_generation(ids: DataFrame, folder: str, generation: int, ids_per_bucket: int = IDS_PER_BUCKET) -> None:
    """Store ``ids`` (column ``id``) under ``folder``; the same generation written again is replaced."""
    ids = ids.select("id").where("id is not null").distinct().checkpoint()
    buckets = 1 + ids.count() // ids_per_bucket
    stored = ids.select("id", _bucket(buckets))
    stored.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/ids/generation={generation}")
    flags = _set_bits(ids, buckets, BITS_PER_ID * ids_per_bucket).groupBy("bucket", "word").agg(F.bit_or("flag").alias("flags"))
    # Written last: a generation counts from here on.
    flags.withColumn("buckets", F.lit(buckets).cast("long")).write.mode("overwrite").parquet(f"{folder}/filters/generation={generation}")


def generations(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the complete generations under ``folder``."""
    return sorted(int(x.partition("=")[2]) for x in folders_with(spark, f"{folder}/filters/generation=*/_SUCCESS"))


def seen_among(ids: DataFrame, folder: str, before: int, ids_per_bucket: int = IDS_PER_BUCKET) -> DataFrame:
    """Those of ``ids`` (column ``id``) that a generation under ``before`` holds."""
    spark, found = ids.sparkSession, ids.select("id").limit(0)
    for generation in (g for g in generations(spark, folder) if g < before):
        filters = spark.read.schema("bucket long, word long, flags long, buckets long").parquet(f"{folder}/filters/generation={generation}")
        buckets = filters.agg(F.max("buckets")).first()[0]
        if buckets is None:
            continue
        bits = _set_bits(ids.select("id").distinct(), buckets, BITS_PER_ID * ids_per_bucket)
        hits = bits.join(filters, ["bucket", "word"]).where(F.col("flags").bitwiseAND(F.col("flag")) != 0)
        maybe = hits.groupBy("bucket", "id").count().where(F.col("count") == HASHES).checkpoint()
        touched = [row.bucket for row in maybe.select("bucket").distinct().collect()]
        if touched:
            stored = spark.read.schema("id string, bucket long").parquet(f"{folder}/ids/generation={generation}").where(F.col("bucket").isin(touched))
            found = found.unionByName(maybe.select("id").join(stored.select("id"), "id", "left_semi"))
    return found
