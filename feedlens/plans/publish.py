"""Publishing new posts: stage them once, append them to the log, extend the seen history.

The posts are written once to the run folder and every later step reads that copy, so the
lineage from the payloads is cut and no step recomputes the dedup. The history is never
changed in place: a run adds a delta folder holding only its new pairs (they are absent from
the history by construction), and the history is the base table plus every delta. No run
rewrites the whole history; ``merge_history`` compacts it.

A post counts as published once the log has it. A run names its segment of the log like its delta, so
the next run sees which deltas are missing and makes them from the log: a run that stops between the
two repeats and loses nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.messages import decode_posts, encode_json
from feedlens.operators.ingest import new_history_rows
from feedlens.schemas import ENVELOPE, POST_FIELDS, RAW_TOPICS, SEEN_POSTS
from feedlens.sources.files import folders_with
from feedlens.sources.topics import FileTransport, Log, transport


@dataclass(frozen=True)
class RunPaths:
    """Where one ingest run keeps its staged posts, published records and history delta."""

    posts: str
    log: Log
    history_out: str

    @property
    def writer(self) -> str | None:
        """Name of the run's log segment, if its history delta has one to share."""
        name = self.history_out.rpartition("/run=")[2]
        return name if name.startswith("ingest-") else None

    @staticmethod
    def under(folder: str) -> "RunPaths":
        return RunPaths(f"{folder}/posts", f"{folder}/log", f"{folder}/seen_posts")


def post_records(posts: DataFrame, *more: Column) -> DataFrame:
    """One keyless record per post for the raw topic of its source, nulls written as null.

    ``more`` columns of the posts come along.
    """
    return posts.select(
        "source",
        "id",
        F.concat(F.lit("raw."), F.col("source")).alias("topic"),
        encode_json(POST_FIELDS, keep_nulls=True).alias("value"),
        *more,
    )


def read_history(spark: SparkSession, *paths: str) -> DataFrame:
    """The seen history stored as a base table plus delta folders."""
    return spark.read.schema(SEEN_POSTS).parquet(*paths)


def history_delta(history: str) -> str:
    """A folder for the history delta of a new run."""
    return f"{history}/run=ingest-{uuid.uuid4().hex}"


def complete_history(spark: SparkSession, log: Log, history: str) -> None:
    """Add what runs published without recording it to the history deltas under ``history``.

    A file log tells these runs by their segments' names. A broker keeps no names, so there such a
    run's posts are published again.
    """
    log = transport(log)
    if not isinstance(log, FileTransport):
        return
    published = {name.removeprefix("writer=") for name in folders_with(spark, f"{log.path}/topic=raw.*/writer=ingest-*/*")}
    recorded = {name.removeprefix("run=") for name in folders_with(spark, f"{history}/run=*/_SUCCESS")}
    for run in sorted(published - recorded):
        records = spark.read.schema(f"{ENVELOPE.toDDL()}, writer string").parquet(log.path).where(F.col("writer") == run)
        posts = decode_posts(records.where(F.col("topic").isin(*RAW_TOPICS)), fields=["id", "source"])
        new_history_rows(posts.withColumnRenamed("ingest_ts", "polled_at")).write.mode("overwrite").parquet(f"{history}/run={run}")


def publish_posts(
    spark: SparkSession,
    new_posts: DataFrame,
    paths: RunPaths,
    segment: int | None = None,
    writer: str = "batch",
) -> DataFrame:
    """Stage ``new_posts`` (post fields plus polled_at), publish them, write the history delta.

    ``new_posts`` must already exclude the history. With ``segment`` (a micro-batch id) every
    output is replaced when the same ``writer`` writes that segment again, so a retried batch
    publishes nothing twice. In a file log, the poll that a post comes from gives its record time.
    Returns the staged posts.
    """
    mode = "errorifexists" if segment is None else "overwrite"
    new_posts.write.mode(mode).parquet(paths.posts)
    staged = spark.read.parquet(paths.posts)
    records = post_records(staged, F.col("polled_at").alias("timestamp")).drop("source", "id")
    if segment is None:
        transport(paths.log).write(records, paths.writer)
    else:
        transport(paths.log).write_batch(records, segment, writer)
    new_history_rows(staged).write.mode(mode).parquet(paths.history_out)
    return staged
