"""The message log between the stages, as Kafka topics or as a Parquet log.

Both transports expose the same envelope columns (topic, partition, offset, timestamp, value),
so every job above this module is unaware of which one it runs on.

The file log stores one folder per topic (``<root>/topic=<name>/``) so that reading one topic
prunes the others at listing time. A flat Parquet table with a ``topic`` column reads the same.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.schemas import ENVELOPE
from feedlens.sources.files import create_file, listed, partition_values
from feedlens.sources.landing import stream_path


ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE.fields)
# Offsets are segment * OFFSET_STRIDE + the row's index within its writer task.
OFFSET_STRIDE = 1 << 31
SEGMENT_MASK = (1 << 33) - 1
#: Header of a record published by a stream: the stream and its micro-batch.
BATCH_HEADER = "batch"
#: Hidden folder of a file log with an empty file per segment, whose name tells its last record time.
TIMES = "_times"

#: Where a read begins: at a record time, or at an offset per topic and partition. A partition that
#: isn't named is read from its first record.
Start = dt.datetime | Mapping[str, Mapping[int, int]]


def starts_at(start: Start | None) -> Column:
    """Whether a record of the log lies at or after ``start``; None is the first record."""
    if start is None:
        return F.lit(True)
    if isinstance(start, dt.datetime):
        return F.col("timestamp") >= F.lit(start)
    before = [
        (F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") < offset)
        for topic, partitions in start.items()
        for partition, offset in partitions.items()
    ]
    return ~reduce(Column.__or__, before, F.lit(False))


def read_log(spark: SparkSession, path: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Bounded read of every record in the file log, optionally of some topics only."""
    df = spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def stream_log(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow the file log as a stream; each new file is read once, tracked by the checkpoint.

    Files removed by retention before they are read are skipped instead of failing the query,
    as a Kafka source with failOnDataLoss=false skips offsets that are gone.
    """
    reader = spark.readStream.schema(ENVELOPE).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(stream_path(spark, path)).select(*ENVELOPE_COLUMNS)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def next_segment(spark: SparkSession, path: str) -> int:
    """One more than the greatest segment number in the file log (0 for a new log).

    Only the names of the segment folders are listed; no record is read.
    """
    found = partition_values(spark, f"{path.rstrip('/')}/topic=*/writer=*/segment=*", "segment")
    return found[-1] + 1 if found else 0


def writer_name(checkpoint: str) -> str:
    """Name of the stream that keeps its progress in ``checkpoint``, the same after a restart."""
    return hashlib.md5(checkpoint.encode()).hexdigest()


def first_partition(writer: str) -> int:
    """Number of the log partition that a writer's first task writes."""
    return int(hashlib.md5(writer.encode()).hexdigest()[:15], 16) % (1 << 31)


def write_segment(
    records: DataFrame, path: str, segment: int, timestamp: Column | None = None, writer: str = "batch"
) -> None:
    """Write ``records`` (``topic``, ``value``) as segment ``segment`` of the file log.

    Each task of a writer is one log partition, numbered from a hash of the writer's name on, and
    offsets are segment * 2^31 plus the row's index in its task, so they are unique in a writer, grow with every segment, and need no global sort.
    Writing the same segment again replaces it, which makes a retried micro-batch idempotent;
    segments of other ``writer`` names are never touched.
    Records carry no key.
    """
    out = records.select(
        F.col("topic"),
        F.pmod(F.lit(first_partition(writer)) + F.spark_partition_id(), F.lit(1 << 31)).cast("int").alias("partition"),
        (F.lit(segment).cast("long") * F.lit(OFFSET_STRIDE) + F.pmod(F.monotonically_increasing_id(), F.lit(SEGMENT_MASK + 1))).alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
        F.lit(writer).alias("writer"),
        F.lit(segment).alias("segment"),
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "writer", "segment")
        .parquet(path)
    )


def segment_times(spark: SparkSession, path: str) -> dict[tuple[str, int], int]:
    """The last record time, in microseconds, of every (writer, segment) of the file log.

    It is looked up once per segment, in its time column alone, and then kept as the name of an empty
    file. A segment that was written again since is looked up again.
    """
    path = path.rstrip("/")
    found, kept = {}, {}
    for name, modified in listed(spark, f"{path}/{TIMES}/*"):
        writer, segment, last = name.rpartition("/")[2].rsplit(".", 2)
        kept[writer, int(segment), modified] = int(last)
    newest = {(writer, segment): (modified, last) for (writer, segment, modified), last in sorted(kept.items(), key=lambda x: x[0][2])}
    missing = set()
    for name, modified in listed(spark, f"{path}/topic=*/writer=*/segment=*"):
        writer, segment = (part.partition("=")[2] for part in name.split("/")[-2:])
        read_at, last = newest.get((writer, int(segment)), (-1, 0))
        if read_at < modified:
            missing.add(f"{writer}.{segment}")
        found[writer, int(segment)] = last
    if missing:
        wanted = F.concat_ws(".", "writer", "segment").isin(sorted(missing))
        ends = _segments(spark, path).where(wanted).groupBy("writer", "segment").agg(F.max(F.unix_micros("timestamp")))
        for writer, segment, last in ends.collect():
            create_file(spark, f"{path}/{TIMES}/{writer}.{segment}.{last or 0}")
            found[writer, segment] = last or 0
    return found


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """All records of the file log with their ``writer`` and ``segment``."""
    return spark.read.schema(f"{ENVELOPE.toDDL()}, writer string, segment long").parquet(path)


def append_records(
    spark: SparkSession,
    records: DataFrame,
    path: str,
    timestamp: Column | None = None,
    writer: str | None = None,
) -> int:
    """Append ``records`` (``topic``, ``value``) to the file log as a new segment; returns it."""
    segment = next_segment(spark, path)
    write_segment(records, path, segment, timestamp, writer or uuid.uuid4().hex)
    return segment


def record_time(records: DataFrame) -> Column | None:
    """The column ``timestamp`` of records that bring their time along."""
    return F.col("timestamp") if "timestamp" in records.columns else None


class FileTransport:
    """The message log as Parquet files under ``path``, one folder per topic.

    Same interface and envelope columns as ``KafkaTransport``, so jobs can switch between
    them. Writes append a new segment; a stream writer keys its segments by micro-batch id,
    so a retried batch replaces its own records.
    """

    def __init__(self, path: str):
        self.path = path

    def read(self, spark: SparkSession, topics: Sequence[str], start: Start | None = None) -> DataFrame:
        """Bounded read of ``topics`` from ``start`` to their last stored record.

        From a record time on, segments that end before it are not opened, so the records are dealt out
        evenly to the tasks however long the log is.
        """
        records = read_log(spark, self.path, topics)
        times = segment_times(spark, self.path) if isinstance(start, dt.datetime) else {}
        if times:
            since = (start.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
            later = [f"{writer}.{segment}" for (writer, segment), last in times.items() if last >= since]
            records = _segments(spark, self.path).where(F.col("topic").isin(list(topics)) & F.concat_ws(".", "writer", "segment").isin(later))
        return records.select(*ENVELOPE_COLUMNS).where(starts_at(start))

    def newest_first(self, spark: SparkSession, topics: Sequence[str]) -> Iterator[tuple[DataFrame, int | None]]:
        """Ever longer reads of ``topics`` from the end of the log, for jobs that need its last records.

        Each comes with the last record time (microseconds) of the segments that it leaves out, or None
        if it is the whole log.
        """
        times = segment_times(spark, self.path)
        order, count = sorted(times, key=times.get, reverse=True), 4
        while count < len(order):
            newest = F.concat_ws(".", "writer", "segment").isin([f"{writer}.{segment}" for writer, segment in order[:count]])
            records = _segments(spark, self.path).where(F.col("topic").isin(list(topics)) & newest)
            yield records.select(*ENVELOPE_COLUMNS), times[order[count]]
            count *= 4
        yield self.read(spark, topics), None

    def read_stream(self, spark: SparkSession, topics: Sequence[str], max_files_per_trigger: int | None = None) -> DataFrame:
        """Follow ``topics``; files lost to retention are skipped."""
        return stream_log(spark, self.path, topics, max_files_per_trigger)

    def write(self, records: DataFrame, writer: str | None = None) -> None:
        """Append ``records`` (``topic``, ``value``) without keys as a new segment.

        A column ``timestamp`` gives their record time; without one it is the time of writing.
        """
        append_records(records.sparkSession, records, self.path, record_time(records), writer)

    def write_batch(self, records: DataFrame, batch_id: int, writer: str) -> None:
        """Publish one micro-batch of the stream ``writer``; a retry replaces its records."""
        write_segment(records, self.path, batch_id, record_time(records), writer)

    def write_stream(
        self, records: DataFrame, checkpoint: str, output_mode: str = "append", available_now: bool = False
    ):
        """Start a query publishing a stream of (``topic``, ``value``) records; with
        ``available_now`` it stops once the input present at start is published."""

        def sink(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(batch.select("topic", "value"), batch_id, writer_name(checkpoint))

        writer = records.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def in_batch(records: DataFrame, batch_id: int, writer: str) -> DataFrame:
    """``records`` as a broker takes them, with the stream and its micro-batch in a header."""
    name = F.lit(f"{writer}.{batch_id}").cast("binary")
    headers = F.array(F.struct(F.lit(BATCH_HEADER).alias("key"), name.alias("value")))
    return records.select("topic", F.col("value").cast("binary").alias("value"), headers.alias("headers"))


def without_retries(records: DataFrame) -> DataFrame:
    """The envelope columns of ``records`` with ``headers``, each record of a micro-batch once.

    Records of one batch are the same if topic and value are; the first in its partition stays.
    Records without the header all stay.
    """
    named = F.filter("headers", lambda header: header["key"] == BATCH_HEADER)
    records = records.withColumn("batch", F.get(named, F.lit(0))["value"])
    plain = records.where("batch is null").select(*ENVELOPE_COLUMNS)
    first = F.min_by(F.struct("partition", "offset", "timestamp"), F.struct("partition", "offset")).alias("first")
    once = records.where("batch is not null").groupBy("topic", "batch", "value").agg(first)
    return plain.unionByName(once.select("topic", "first.*", "value"))


class KafkaTransport:
    """Options for reading and writing the log on a Kafka cluster.

    ``username`` and ``password`` switch the connection to SASL_SSL with the PLAIN mechanism,
    as managed Kafka services require; with either missing the connection is plain.
    Needs the spark-sql-kafka package on the classpath.
    """

    def __init__(self, bootstrap_servers: str, username: str | None = None, password: str | None = None):
        self.bootstrap_servers = bootstrap_servers
        self.username = username
        self.password = password

    def connection_options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        if self.username and self.password:
            username, password = (x.replace("\\", "\\\\").replace('"', '\\"') for x in (self.username, self.password))
            jaas = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{username}" password="{password}";'
            )
            opts.update(
                {
                    "kafka.security.protocol": "SASL_SSL",
                    "kafka.sasl.mechanism": "PLAIN",
                    "kafka.sasl.jaas.config": jaas,
                }
            )
        return opts

    def source_options(
        self, topics: Sequence[str], starting: str | Start = "earliest", ending: str | None = None
    ) -> dict[str, str]:
        """``starting`` is "earliest", "latest", offsets in the connector's JSON, or a ``Start``."""
        opts = self.connection_options()
        opts.update({"subscribe": ",".join(topics), "failOnDataLoss": "false"})
        if isinstance(starting, dt.datetime):
            opts["startingTimestamp"] = str(round(starting.timestamp() * 1000))
            opts["startingOffsetsByTimestampStrategy"] = "latest"
        elif isinstance(starting, Mapping):
            opts["startingOffsets"] = json.dumps({topic: {str(p): at for p, at in of.items()} for topic, of in starting.items()})
        else:
            opts["startingOffsets"] = starting
        if ending is not None:
            opts["endingOffsets"] = ending
        return opts

    def read(self, spark: SparkSession, topics: Sequence[str], start: Start | None = None) -> DataFrame:
        """Bounded read of ``topics`` from ``start`` to their last available record.

        Offsets must be given for every partition of ``topics``; -2 is a partition's first record.
        What a stream published again after a failure is read once.
        """
        records = (
            spark.read.format("kafka")
            .options(includeHeaders="true", **self.source_options(topics, "earliest" if start is None else start, "latest"))
            .load()
        )
        return without_retries(records)

    def newest_first(self, spark: SparkSession, topics: Sequence[str]) -> Iterator[tuple[DataFrame, int | None]]:
        """Reads of the last hour, the last day and the whole log, each with the time it begins."""
        for hours in (1, 24):
            start = dt.datetime.now(dt.timezone.utc) - dt.timedelta(hours=hours)
            yield self.read(spark, topics, start), int(start.timestamp() * 1_000_000)
        yield self.read(spark, topics), None

    def read_stream(self, spark: SparkSession, topics: Sequence[str], starting: str | Start = "earliest") -> DataFrame:
        """Follow ``topics``; lost offsets (retention) do not fail the query."""
        return (
            spark.readStream.format("kafka")
            .options(**self.source_options(topics, starting))
            .load()
            .select(*[f.name for f in ENVELOPE.fields])
        )

    def sink_options(self, checkpoint: str | None = None) -> dict[str, str]:
        opts = self.connection_options()
        if checkpoint is not None:
            opts["checkpointLocation"] = checkpoint
        return opts

    def write(self, records: DataFrame, writer: str | None = None) -> None:
        """Append ``records`` (``topic``, ``value``) without keys; each row goes to its topic.

        The record time is the time of writing. ``writer`` is not kept.
        """
        self._save(records.select("topic", F.col("value").cast("binary").alias("value")))

    def write_batch(self, records: DataFrame, batch_id: int, writer: str) -> None:
        """Publish one micro-batch of the stream ``writer``.

        A retry publishes it again, so each record names its batch in a header, by which
        ``without_retries`` knows the repeats.
        """
        self._save(in_batch(records, batch_id, writer))

    def _save(self, records: DataFrame) -> None:
        records.write.format("kafka").options(includeHeaders="true", **self.sink_options()).save()

    def write_stream(self, records: DataFrame, checkpoint: str, output_mode: str = "append"):
        """Start a query publishing a stream of (``topic``, ``value``) records without keys.

        Delivery is at least once; readers of changelog topics keep the last row per key.
        """
        return (
            records.select("topic", F.col("value").cast("binary").alias("value"))
            .writeStream.format("kafka")
            .outputMode(output_mode)
            .options(**self.sink_options(checkpoint))
            .start()
        )


Log = str | FileTransport | KafkaTransport


def transport(log: Log) -> FileTransport | KafkaTransport:
    """The transport of a message log that may be named by the folder of a file log."""
    return FileTransport(log) if isinstance(log, str) else log
