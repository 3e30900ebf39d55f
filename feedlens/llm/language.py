"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import bounded_sample, fold, read
from feedlens.llm.words import portions, text_bytes

FIT_ROWS = 6_000
WINDOW = 256
WINDOWS_PER_TEXT = 4
WIDTHS = (2, 3, 4)
FILTERS = 8
SLICE = 512


@dataclass
class ByteNetwork:
    """``filters[i][j]`` scores the byte at place j of a filter of width WIDTHS[i]; softmax on top."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as rows of WINDOW lower-case bytes, the last row of each filled up with zeros.

    Also returns each row's text and how many bytes of it are text.
    """
    data, bounds = text_bytes(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    rows = np.zeros((firsts[-1], WINDOW), np.uint8)
    flat = rows.reshape(-1)
    for i in np.flatnonzero(sizes):
        at = firsts[i] * WINDOW
        flat[at : at + sizes[i]] = data[bounds[i] : bounds[i + 1]]
    used = np.minimum(WINDOW, sizes[owner] - WINDOW * (np.arange(len(owner)) - firsts[owner]))
    return rows, owner, used


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(1, keepdims=True))
    return values / values.sum(1, keepdims=True)


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6) -> ByteNetwork:
    """Fit the network by Adagrad on windows and the index of each one's language.

    Max pooling passes a filter's gradient to one place per window, so a step touches few entries.
    """
    rng = np.random.default_rng(5)
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    n = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, filters, np.zeros(n, np.float32), *(
        rng.normal(0, 0.3, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    ))
    squares = [np.full_like(x, 1e-3) for x in (*net.filters, net.bias, net.output, net.output_bias)]
    values = [*net.filters, net.bias, net.output, net.output_bias]
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            x, best, places = rows[batch], [], []
            for table, width in zip(net.filters, WIDTHS):
                score = sum(table[j][x[:, j : WINDOW - width + 1 + j]] for j in range(width))
                places.append(score.argmax(1))
                best.append(score.max(1))
            pooled = np.concatenate(best, 1) + net.bias
            hidden = np.maximum(pooled, 0)
            delta = _softmax(hidden @ net.output + net.output_bias)
            delta[np.arange(len(batch)), labels[batch]] -= 1
            delta /= len(batch)
            back = (delta @ net.output.T) * (pooled > 0)
            slopes = [np.zeros_like(table) for table in net.filters]
            for i, width in enumerate(WIDTHS):
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                for j in range(width):
                    byte = np.take_along_axis(x, places[i] + j, 1)
                    np.add.at(slopes[i][j], (byte, np.arange(FILTERS)[None, :]), part)
            slopes += [back.sum(0), hidden.T @ delta, delta.sum(0)]
            for value, slope, square in zip(values, slopes, squares):
                square += slope * slope
                value -= 0.1 * slope / np.sqrt(square)
    return net


def classify(rows: np.ndarray, net: ByteNetwork) -> np.ndarray:
    """Probability of each language for every window.

    Two neighbouring bytes are looked up at once, in tables of all 65,536 pairs.
    """
    two, three, four = net.filters
    pair = lambda a, b: (a[:, None] + b[None, :]).reshape(-1, FILTERS)
    tables = pair(*two), pair(three[0], three[1]), three[2], pair(four[0], four[1]), pair(four[2], four[3])
    out = np.zeros((len(rows), len(net.languages)), np.float32)
    for at in range(0, len(rows), SLICE):
        x = rows[at : at + SLICE].astype(np.intp)
        pairs = x[:, :-1] * 256 + x[:, 1:]
        best = [
            tables[0].take(pairs, 0).max(1),
            (tables[1].take(pairs[:, :-1], 0) + tables[2].take(x[:, 2:], 0)).max(1),
            (tables[3].take(pairs[:, :-2], 0) + tables[4].take(pairs[:, 2:], 0)).max(1),
        ]
        hidden = np.maximum(np.concatenate(best, 1) + net.bias, 0)
        out[at : at + SLICE] = _softmax(hidden @ net.output + net.output_bias)
    return out


def fit(labelled: DataFrame) -> ByteNetwork | None:
    """Train on ``doc_id``, ``text`` and ``lang`` of a bounded number of rows.

    At most WINDOWS_PER_TEXT windows of each text reach the driver, spread evenly over the text.
    Returns None where there is nothing to learn from.
    """

    def cut(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in portions(frames):
            rows, owner, used = windows(frame.column("text"))
            count = np.bincount(owner, minlength=frame.num_rows)
            place = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
            keep = np.flatnonzero((place % -(-count[owner] // WINDOWS_PER_TEXT) == 0) & (used >= min(32, WINDOW)))
            texts = pa.array([rows[i].tobytes() for i in keep], pa.binary())
            yield pa.record_batch({"lang": frame.column("lang").take(pa.array(owner[keep])), "bytes": texts})

    found = labelled.select("lang", "text").mapInArrow(cut, "lang string, bytes binary").toPandas()
    if found.empty:
        return None
    found = found.sort_values(["lang", "bytes"], ignore_index=True)
    languages, labels = np.unique(found["lang"].to_numpy(str), return_inverse=True)
    rows = np.frombuffer(b"".join(found["bytes"]), np.uint8).reshape(-1, WINDOW)
    return train(rows, labels, languages.tolist())


def identify_language(documents: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every document.

    Every window of the text is classified; the document's probabilities are their mean, weighted
    by the bytes in each. A text that is null, has no letter, or meets an untrained network is
    ``und`` with score 0. Repeated rows and null ids are kept and other columns ignored; an empty
    table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def predicted(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for frame in portions(frames):
            names, scores = np.full(frame.num_rows, "und", object), np.zeros(frame.num_rows)
            letters = frame.column("letters").to_numpy(zero_copy_only=False)
            if net and letters.any():
                rows, owner, used = windows(frame.column("text"))
                sums = np.zeros((frame.num_rows, len(net.languages)))
                np.add.at(sums, owner, classify(rows, net) * used[:, None])
                best = sums[letters]
                names[letters] = np.array(net.languages, object)[best.argmax(1)]
                scores[letters] = best.max(1) / best.sum(1)
            columns = {"doc_id": frame.column("doc_id"), "lang_pred": pa.array(names, pa.string())}
            yield pa.record_batch({**columns, "score": pa.array(np.clip(scores, 0, 1))})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    rows = documents.select(F.col("doc_id").cast("long"), "text", letters)
    return rows.mapInArrow(predicted, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all ``documents``, learnt from at most FIT_ROWS outside the held-out third."""
    documents = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    known = documents.where(~held_out & F.col("lang").isNotNull()).select("doc_id", "lang")
    chosen = bounded_sample(known, "doc_id", FIT_ROWS).select("doc_id")
    labelled = documents.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
    result = identify_language(documents, fit(labelled))
    return result.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
