"""Builders of small log records for tests."""

from __future__ import annotations

import datetime as dt
import json

from feedlens.schemas import ENVELOPE


def envelope_rows(records):
    """(topic, partition, offset, timestamp, value) rows; dict values are JSON-encoded."""
    out = []
    for topic, part, off, ts, value in records:
        if isinstance(value, (dict, list)):
            value = json.dumps(value).encode("utf-8")
        elif isinstance(value, str):
            value = value.encode("utf-8")
        out.append((topic, part, off, ts, value))
    return out


def log_frame(spark, records):
    return spark.createDataFrame(envelope_rows(records), ENVELOPE)


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)
