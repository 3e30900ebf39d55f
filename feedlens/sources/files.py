"""Folder listings through the cluster's file system (local, HDFS, object stores alike).

Finding the newest segment or version of a table needs only the names of its partition
folders; listing them is a metadata call on the driver and never reads a data file.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def listed(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Path and modification time (milliseconds) of the files or folders matching the glob ``pattern``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(conf).globStatus(path)
    return [] if statuses is None else [(st.getPath().toString(), st.getModificationTime()) for st in statuses]


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files or folders matching the glob ``pattern``."""
    return [path.rpartition("/")[2] for path, _ in listed(spark, pattern)]


def partition_values(spark: SparkSession, pattern: str, key: str) -> list[int]:
    """Integer values of partition folders ``<key>=<n>`` matching the glob ``pattern``."""
    out = []
    for name in names(spark, pattern):
        if name.startswith(f"{key}="):
            try:
                out.append(int(name[len(key) + 1:]))
            except ValueError:
                continue
    return sorted(out)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def create_file(spark: SparkSession, path: str) -> None:
    """Make an empty file, whose name is all that matters, with the folders above it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).create(p, True).close()


def folders_with(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that hold a file matching the glob ``pattern``."""
    return [path.split("/")[-2] for path, _ in listed(spark, pattern)]
