"""A lasting table of enriched posts, fed by a stream.

Each micro-batch adds the newest version of the posts it brings, in a folder of its own that a retry
replaces. Readers take the newest version over all batches, so a record that arrives late never
replaces a newer one, and a batch costs what it brings, however large the table is. Now and then the
current versions are written out, so that readers need only those and the batches since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.messages import decode_posts
from feedlens.operators.history import latest_posts
from feedlens.operators.quality import rejection_reason
from feedlens.schemas import ENRICHED_POST, ENRICHED_TOPIC
from feedlens.sources.files import folders_with, partition_values
from feedlens.streaming.jobs import Trigger
from feedlens.streaming.sinks import write_batch

VERSION = T.StructType(
    [
        *ENRICHED_POST.fields,
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


#: Batches between two writings of all current versions.
COMPACT_AFTER = 50


def run_post_store(envelopes: DataFrame, folder: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Follow the enriched topic into ``folder/posts``; rejected records go to ``folder/quarantine``."""
    records = decode_posts(envelopes.where(F.col("topic") == ENRICHED_TOPIC), keep_flag=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(latest_posts(batch.select(VERSION.names)), f"{folder}/posts", batch_id)
            rejected = rejection_reason(batch).where("reason is not null")
            write_batch(rejected.select("topic_name", "partition", "offset", "reason"), f"{folder}/quarantine", batch_id)
        finally:
            batch.unpersist()
        if (batch_id + 1) % COMPACT_AFTER == 0:
            compact_posts(batch.sparkSession, folder)

    return trigger.apply(records.writeStream.foreachBatch(sink).option("checkpointLocation", f"{folder}/checkpoint")).start()


def _snapshots(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """Written-out versions in order: the last batch that each includes, and how often it was revised."""
    found = folders_with(spark, f"{folder}/current/upto=*/_SUCCESS")
    return sorted((int(upto), int(revision or 0)) for upto, _, revision in (x.partition("=")[2].partition(".") for x in found))


def _snapshot_path(folder: str, upto: int, revision: int) -> str:
    return f"{folder}/current/upto={upto}" + (f".{revision}" if revision else "")


def _current(spark: SparkSession, folder: str) -> tuple[DataFrame | None, int]:
    """Newest versions in the store, None for an empty one, and the last batch that they include."""
    written = _snapshots(spark, folder)[-1:]
    upto = written[0][0] if written else -1
    since = [batch for batch in partition_values(spark, f"{folder}/posts/batch_id=*", "batch_id") if batch > upto]
    paths = [_snapshot_path(folder, *x) for x in written] + [f"{folder}/posts/batch_id={batch}" for batch in since]
    if not paths:
        return None, upto
    return latest_posts(spark.read.schema(VERSION).parquet(*paths)), max([upto, *since])


def compact_posts(spark: SparkSession, folder: str) -> None:
    """Write out the current version of every post, from which later reads start."""
    posts, upto = _current(spark, folder)
    if posts is not None and not any(written == upto for written, _ in _snapshots(spark, folder)):
        posts.select(VERSION.names).write.mode("overwrite").parquet(_snapshot_path(folder, upto, 0))


def revise_posts(spark: SparkSession, folder: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Replace the current version of every post by what ``change`` makes of them; None for an empty store.

    The new versions are written out as a whole before any reader sees them. Columns that ``change`` adds
    are kept beside them and returned, but are no part of the posts. No stream may feed the store meanwhile.
    """
    posts, upto = _current(spark, folder)
    if posts is None:
        return None
    revision = max((r for written, r in _snapshots(spark, folder) if written == upto), default=0) + 1
    path = _snapshot_path(folder, upto, revision)
    change(posts.select(VERSION.names)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every post in the store under ``folder``."""
    posts, _ = _current(spark, folder)
    return spark.createDataFrame([], VERSION) if posts is None else posts
