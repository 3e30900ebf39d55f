"""Session-level helpers: where jobs keep their outputs, checkpoints and published records."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Every executor must reach it, so it is never a machine-local temporary folder. The jobs
    refuse to guess one.
    """
    try:
        sc = spark.sparkContext
        d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    except Exception:  # sessions without a local SparkContext expose only the SQL conf
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/feedlens/{name}-{uuid.uuid4().hex}"
