"""Jobs that keep the message log for good and watch the format of what it carries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.profile import field_profile
from feedlens.plans.common import envelopes, log_path
from feedlens.schemas import ENRICHED_TOPIC, RAW_TOPICS
from feedlens.session import new_run_dir
from feedlens.sources.topics import stream_log
from feedlens.streaming.archive import read_holdings, read_lost, run_archive
from feedlens.streaming.jobs import drain


def log_archive(spark: SparkSession, root: str, folder: str | None = None, log: DataFrame | None = None) -> DataFrame:
    """Archive the records that the archive under ``folder`` lacks; returns what it holds then.

    ``log`` is a stream of records, such as ``KafkaTransport.read_stream`` gives; without it the landed
    log is followed. The archived records are a file log in ``records_path(folder)``, from which other
    jobs can read. The offsets missing between them are written to ``folder/lost``.
    """
    folder = folder or new_run_dir(spark, "archive")
    drain([run_archive(stream_log(spark, log_path(root)) if log is None else log, folder)])
    read_lost(spark, folder).write.mode("overwrite").parquet(f"{folder}/lost")
    return read_holdings(spark, folder)


def field_drift(spark: SparkSession, root: str) -> DataFrame:
    """JSON fields of the post topics by type, with the values that the fixed schema loses."""
    return field_profile(envelopes(spark, root, [*RAW_TOPICS, ENRICHED_TOPIC]))
