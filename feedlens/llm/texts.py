"""Adding columns computed from whole texts, and splitting texts into the words between white space."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.words import portions, text_bytes

#: Space, tab, line feed, vertical tab, form feed and carriage return part words; nothing else does.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def with_text_columns(
    documents: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], columns: dict[str, str]
) -> DataFrame:
    """All columns of ``documents`` and the new ``columns`` (types by name) that ``compute`` gives for
    a batch of texts. Columns of the same names are replaced."""
    row = F.struct(*[F.col(f"`{name}`") for name in documents.columns if name not in columns]).alias("row")
    rows = documents.select(row, F.col("text").alias("text"))

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in portions(frames):
            yield pa.record_batch([frame.column("row"), *compute(frame.column("text"))], ["row", *columns])

    new = T.StructType.fromDDL(", ".join(f"{name} {type_}" for name, type_ in columns.items()))
    schema = T.StructType([rows.schema["row"], *new.fields])
    return rows.mapInArrow(batches, schema).select("row.*", *columns)


def split_words(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The words of all texts end to end, as bytes, and where each text's words begin (one entry more
    than texts). Null texts have no words."""
    data, bounds = text_bytes(texts)
    inside = ~IS_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    begins = bounds[:-1][np.diff(bounds) > 0]
    opens[begins] = inside[begins]
    starts = np.flatnonzero(opens)
    ends = np.append((np.cumsum(inside) - 1)[starts], np.count_nonzero(inside)).astype(np.int64)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(data[inside])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers), np.searchsorted(starts, bounds)
