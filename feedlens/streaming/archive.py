"""A lasting copy of the message log, for brokers that delete records after a while.

A stream follows the log, so each run reads only what no run before it has archived. The copy is laid
out by topic and day and reads like any file log: ``FileTransport(records_path(folder))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.archive import holdings, merged_holdings, missing_offsets, stretches
from feedlens.operators.trends import utc_day
from feedlens.streaming.jobs import Trigger
from feedlens.streaming.sinks import write_batch

HOLDINGS = "topic string, partition int, day date, records long, value_bytes long, first_offset long, last_offset long"
STRETCHES = "topic string, partition int, first long, last long"


def records_path(folder: str) -> str:
    """Where the archive under ``folder`` keeps its records."""
    return f"{folder}/records"


def run_archive(log: DataFrame, folder: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Follow the stream ``log`` into the archive under ``folder``.

    A micro-batch has files of its own within each topic and day, which a retry replaces, and summaries
    of what it added. They are counted from the stored copy, not from the log.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = batch.withColumns({"day": utc_day(F.col("timestamp")), "batch": F.lit(batch_id)})
        writer = stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("topic", "day", "batch").parquet(records_path(folder))
        added = spark.read.schema(stored.schema).parquet(records_path(folder)).where(F.col("batch") == batch_id)
        write_batch(holdings(added), f"{folder}/holdings", batch_id)
        write_batch(stretches(added), f"{folder}/stretches", batch_id)

    return trigger.apply(log.writeStream.foreachBatch(sink).option("checkpointLocation", f"{folder}/checkpoint")).start()


def read_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes and offsets in the archive per topic, partition and day; no record is read."""
    return merged_holdings(spark.read.schema(HOLDINGS).parquet(f"{folder}/holdings"))


def read_lost(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets missing between archived records: those that the broker deleted before they were read.

    Only a broker numbers the records of a partition without gaps. In a file log they are no loss.
    """
    return missing_offsets(spark.read.schema(STRETCHES).parquet(f"{folder}/stretches"))
