"""Loading helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.messages import decode_posts
from feedlens.operators.quality import valid_posts
from feedlens.schemas import ENRICHED_TOPIC
from feedlens.sources.landing import read_table, table_path
from feedlens.sources.topics import Log, Start, read_log, transport

LOG_TABLE = "topic_messages"


def log_path(root: str) -> str:
    return table_path(root, LOG_TABLE)


def envelopes(
    spark: SparkSession,
    root: str,
    topics: Iterable[str] | None = None,
    log: Log | None = None,
    start: Start | None = None,
) -> DataFrame:
    """Records of ``log`` from ``start`` on, or of the log landed under ``root`` when none is given."""
    if topics is None:
        return read_log(spark, log_path(root))
    return transport(log or log_path(root)).read(spark, list(topics), start)


def decoded(
    spark: SparkSession,
    root: str,
    topics: Iterable[str],
    keep_flag: bool = False,
    fields: Sequence[str] | None = None,
    log: Log | None = None,
    start: Start | None = None,
) -> DataFrame:
    return decode_posts(envelopes(spark, root, topics, log, start), keep_flag, fields)


def valid_enriched(
    spark: SparkSession,
    root: str,
    fields: Sequence[str] | None = None,
    log: Log | None = None,
    start: Start | None = None,
) -> DataFrame:
    return valid_posts(decoded(spark, root, [ENRICHED_TOPIC], fields=fields, log=log, start=start))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)
