"""The landing folder: one Parquet dataset per table, read with a fixed schema.

A landing root holds ``<root>/<table>.parquet`` (a file or a folder of files). Reading with the
declared schema instead of inferring it keeps every job's input types stable and lets Parquet
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.schemas import TABLES
from feedlens.sources.files import is_file


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read landed table ``name`` as a file stream; new files in its folder are new rows."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, table_path(root, name)))


def stream_path(spark: SparkSession, path: str) -> str:
    """Path a file stream can follow: a folder or glob as is, a single file as a one-file glob.

    The file stream source infers partitions from its base path, which must be a folder. A glob
    that matches exactly the one file avoids that and still follows only that file.
    """
    if not any(ch in path for ch in "*?[{") and is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path
