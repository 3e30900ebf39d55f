"""Text quality by a factorisation machine over words, structure and metadata."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.tables import fold, read, with_labels
from feedlens.llm.words import hash_words, portions, text_bytes

FIT_ROWS = 8_000
THRESHOLD = 0.3
SLOTS = 1 << 13
RANK = 4

#: Bytes counted as shares of a text.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,;:'\"()-?", "!", "#$%&*+/<=>@[\\]^_`{|}~")


@dataclass
class Features:
    """Sparse rows: row i holds ``index[start[i]:start[i + 1]]`` with the values beside them."""

    start: np.ndarray
    index: np.ndarray
    value: np.ndarray


@dataclass
class FactorisationMachine:
    """score = bias + sum of w x + sum over pairs of (v_i . v_j) x_i x_j, as log-odds."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray


def structure(texts: pa.Array, first: np.ndarray, distinct: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Structure statistics of each text, one row per text."""
    data, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    length = np.maximum(1, sizes)
    columns = [np.log1p(sizes)]
    for letters in CLASSES:
        table = np.zeros(256, bool)
        table[[ord(x) for x in letters]] = True
        places = np.flatnonzero(table[data])
        columns.append(np.diff(np.searchsorted(places, bounds)) / length)
    words = np.diff(first)
    columns += [length / np.maximum(1, words), distinct / np.maximum(1, words), most / np.maximum(1, words)]
    columns += [np.log1p(words), sizes == 0]
    return np.stack(columns, 1).astype(float)


def extract(texts: pa.Array, metadata: np.ndarray) -> tuple[Features, np.ndarray]:
    """Hashed word shares of every text, and its structure statistics beside ``metadata``.

    A word's value is the square root of its share of the text's words, so that each text's values
    have length one.
    """
    n = len(texts)
    words = hash_words(texts)
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(n, dtype=np.int64), counts)
    pairs, times = np.unique(owner * SLOTS + (words.hashes % np.uint64(SLOTS)).astype(np.int64), return_counts=True)
    rows = pairs // SLOTS
    start = np.searchsorted(rows, np.arange(n + 1))
    most = np.zeros(n, np.int64)
    np.maximum.at(most, rows, times)
    dense = np.concatenate([structure(texts, words.first, np.diff(start), most), metadata], 1)
    return Features(start, pairs % SLOTS, np.sqrt(times / np.maximum(1, counts)[rows])), dense


def _sums(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Sum of each row's values; rows may be empty."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, 0)])
    return total[start[1:]] - total[start[:-1]]


def predict(features: Features, dense: np.ndarray, model: FactorisationMachine) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds, and the sums of v x that training needs again.

    All pairs cost one pass: the sum over pairs is half of the squared sum less the sum of squares.
    """
    x = features.value[:, None]
    parts = model.factors[features.index] * x
    linear = _sums(model.weights[features.index] * features.value, features.start) + dense @ model.weights[SLOTS:]
    sums = _sums(parts, features.start) + dense @ model.factors[SLOTS:]
    squares = _sums(parts**2, features.start) + dense**2 @ model.factors[SLOTS:] ** 2
    return model.bias + linear + 0.5 * (sums**2 - squares).sum(1), sums


def train(features: Features, dense: np.ndarray, labels: np.ndarray, epochs: int = 12) -> FactorisationMachine:
    """Fit by Adagrad on the logistic loss."""
    rng = np.random.default_rng(3)
    centre, scale = dense.mean(0), dense.std(0) + 1e-6
    dense = np.clip((dense - centre) / scale, -5, 5)
    size = SLOTS + dense.shape[1]
    model = FactorisationMachine(0.0, np.zeros(size), rng.normal(0, 0.02, (size, RANK)), centre, scale)
    square, squares = np.full(size, 1e-2), np.full((size, RANK), 1e-2)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            counts = np.diff(features.start)[batch]
            start = np.concatenate([[0], np.cumsum(counts)])
            at = np.repeat(features.start[batch] - start[:-1], counts) + np.arange(start[-1])
            part, rest = Features(start, features.index[at], features.value[at]), dense[batch]
            score, sums = predict(part, rest, model)
            error = (1 / (1 + np.exp(-score)) - labels[batch]) / len(batch)
            model.bias -= 0.5 * error.sum()
            owner, x = np.repeat(np.arange(len(batch)), counts), part.value
            slope, slopes = 1e-5 * model.weights, 1e-4 * model.factors
            np.add.at(slope, part.index, error[owner] * x)
            pull = x[:, None] * (sums[owner] - model.factors[part.index] * x[:, None])
            np.add.at(slopes, part.index, error[owner, None] * pull)
            slope[SLOTS:] += error @ rest
            slopes[SLOTS:] += (error[:, None] * rest).T @ sums - model.factors[SLOTS:] * (error @ rest**2)[:, None]
            square += slope**2
            squares += slopes**2
            model.weights -= 0.1 * slope / np.sqrt(square)
            model.factors -= 0.02 * slopes / np.sqrt(squares)
    return model


def _metadata(frame: pa.RecordBatch, names: tuple[str, ...]) -> np.ndarray:
    """Numeric metadata columns on a log scale; null and not-a-number count as zero."""
    columns = [frame.column(name).to_numpy(zero_copy_only=False).astype(float) for name in names]
    values = np.nan_to_num(np.stack(columns, 1)) if columns else np.zeros((frame.num_rows, 0))
    return np.sign(values) * np.log1p(np.abs(values))


def fit(labelled: DataFrame, metadata: tuple[str, ...]) -> FactorisationMachine | None:
    """Train on ``text``, the columns of ``metadata`` and ``label`` of a bounded number of rows.

    Tasks turn the texts into features; only those reach the driver. None without both labels.
    """

    def featured(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in portions(frames):
            sparse, dense = extract(frame.column("text"), _metadata(frame, metadata))
            offsets = pa.array(sparse.start, pa.int32())
            columns = {
                "index": pa.ListArray.from_arrays(offsets, pa.array(sparse.index, pa.int32())),
                "value": pa.ListArray.from_arrays(offsets, pa.array(sparse.value, pa.float32())),
                "dense": pa.array(dense.tolist(), pa.list_(pa.float64())),
            }
            yield pa.record_batch({"doc_id": frame.column("doc_id"), "label": frame.column("label"), **columns})

    schema = "doc_id long, label int, index array<int>, value array<float>, dense array<double>"
    rows = labelled.withColumn("label", F.col("label").cast("int")).mapInArrow(featured, schema).toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    labels = rows["label"].to_numpy().astype(float)
    if len(set(labels.tolist())) < 2:
        return None
    lists = {name: rows[name].combine_chunks() for name in ("index", "value", "dense")}
    start = np.concatenate([[0], np.cumsum(lists["index"].value_lengths().to_numpy())])
    index = lists["index"].flatten().to_numpy().astype(np.int64)
    value = lists["value"].flatten().to_numpy().astype(float)
    return train(Features(start, index, value), lists["dense"].flatten().to_numpy().reshape(len(labels), -1), labels)


def score_quality(documents: DataFrame, model: FactorisationMachine | None, metadata: tuple[str, ...]) -> DataFrame:
    """``documents`` with ``quality_score``, the probability from 0 to 1 that a text is good.

    Every column and row is kept; a column of that name is replaced. Null and empty texts are scored
    by their structure and metadata alone. Without a model every score is 0.5.
    """
    documents = documents.drop("quality_score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for frame in portions(frames):
            result = np.full(frame.num_rows, 0.5)
            if model is not None:
                sparse, dense = extract(frame.column("text"), _metadata(frame, metadata))
                dense = np.clip((dense - model.centre) / model.scale, -5, 5)
                result = 1 / (1 + np.exp(-np.clip(predict(sparse, dense, model)[0], -30, 30)))
            yield pa.RecordBatch.from_arrays([*frame.columns, pa.array(result)], [*frame.schema.names, "quality_score"])

    new = StructType.fromDDL("quality_score double").fields
    return documents.mapInArrow(scored, StructType(documents.schema.fields + new))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learnt from at most FIT_ROWS labelled ones outside the held-out fifth."""
    documents, metadata = read(spark, folder, "documents"), ("n_chars",)
    learn = fold(F.col("doc_id"), 5) != 0
    labelled = with_labels(documents, read(spark, folder, "labels"), "quality", learn, FIT_ROWS, metadata)
    scored = score_quality(documents.select("doc_id", "text", *metadata), fit(labelled, metadata), metadata)
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
