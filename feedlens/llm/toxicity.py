"""Toxic passages: maximum-scoring runs of words, judged by extreme-value statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.tables import fold, read, with_labels
from feedlens.llm.words import Words, hash_words, portions

FIT_ROWS = 20_000
THRESHOLD = 0.7
#: A word that is no known term is judged by its first bytes, the longer beginning first.
PREFIXES = (6, 5, 4)
MIN_DOCUMENTS = 8
#: Taken off every word's log-odds, so that ordinary text adds up to less than nothing.
DRIFT = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of known terms, and what turns a document's passages into a probability.

    By chance, ``rate`` x words x exp(-``decay`` x s) passages of score s or more are expected in a
    clean document. ``offset`` and ``slope`` map the evidence against chance to log-odds.
    """

    terms: np.ndarray
    weights: np.ndarray
    decay: float = 1.0
    rate: float = 0.01
    offset: float = -4.0
    slope: float = 1.0


def _levels(words: Words) -> list[np.ndarray]:
    """Term hashes of each word: the word itself, then its beginnings."""
    return [hashes + np.uint64(level) for level, hashes in enumerate([words.hashes, *words.prefixes])]


def term_documents(labelled: DataFrame) -> DataFrame:
    """``term``, and in how many toxic and clean texts it stands."""

    def counted(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in portions(frames):
            words = hash_words(frame.column("text"), PREFIXES)
            label = frame.column("label").to_numpy(zero_copy_only=False).astype(bool)
            found = {True: [], False: []}
            for row, toxic in enumerate(label):
                span = slice(words.first[row], words.first[row + 1])
                found[bool(toxic)].append(np.unique(np.concatenate([x[span] for x in _levels(words)])))
            for toxic, terms in found.items():
                if terms:
                    terms, counts = np.unique(np.concatenate(terms), return_counts=True)
                    counts = counts.astype(np.int64)
                    columns = {"toxic": counts * toxic, "clean": counts * (not toxic)}
                    yield pa.record_batch({"term": terms.view(np.int64), **columns})

    rows = labelled.select("text", "label").mapInArrow(counted, "term long, toxic long, clean long")
    return rows.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of terms in toxic against clean texts, with a Dirichlet prior from both together.

    The prior weighs as much as all toxic texts: it adds to either side what a term would have in
    them if it meant nothing. Two standard deviations are taken off, towards zero, so that rare
    terms need more evidence.
    """
    sums = toxic.sum(), clean.sum()
    prior = sums[0] * (toxic + clean) / sum(sums)
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (2 * sums[0] - a)) - np.log(b / (sums[1] + sums[0] - b))
    return np.sign(odds) * np.maximum(0, np.abs(odds) - 2 * np.sqrt(1 / a + 1 / b))


def word_scores(words: Words, model: ToxicityModel) -> np.ndarray:
    """Score of every word: the log-odds of its most specific known term, less DRIFT."""
    scores = np.full(len(words.hashes), -DRIFT)
    if len(model.terms):
        open_ = np.arange(len(scores))
        for hashes in _levels(words):
            wanted = hashes[open_]
            at = np.minimum(np.searchsorted(model.terms, wanted), len(model.terms) - 1)
            known = model.terms[at] == wanted
            scores[open_[known]] += model.weights[at[known]]
            open_ = open_[~known]
    return scores


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of ``scores``, each as start, end and score.

    No segment can be made better by growing or cutting it, and none overlap. Only words with a
    positive score open a segment; what lies between them enters as a difference of running sums.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Start, end, their running sums, and the last segment before it with a smaller sum at its start.
    kept: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, left, right = at, at + 1, sums[at], sums[at + 1]
        back = len(kept) - 1
        while back >= 0 and kept[back][2] >= left:
            back = kept[back][4]
        while back >= 0 and kept[back][3] < right:
            start, _, left, _, earlier = kept[back]
            del kept[back:]
            back = earlier
        kept.append((start, end, left, right, back))
    return [(start, end, float(right - left)) for start, end, left, right, _ in kept]


def evidence(segments: list[tuple[int, int, float]], n_words: int, model: ToxicityModel) -> float:
    """How unlikely a clean text of this length has such passages: minus the log of the chance.

    The best r passages are judged together by the distribution of the sum of r extreme values;
    the r that chance explains least counts.
    """
    best, total, factorials = 0.0, 0.0, 0.0
    ranked = sorted((score for _, _, score in segments), reverse=True)
    for r, score in enumerate(ranked, 1):
        normal = model.decay * score - np.log(max(model.rate * n_words, 1e-9))
        if normal <= 0:
            break
        total += normal
        factorials += np.log(r) + np.log(max(1, r - 1))
        best = max(best, total - (r - 1) * np.log(total) + factorials)
    return best


def _passages(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and toxic passages of each text."""
    words = hash_words(texts, PREFIXES)
    scores = word_scores(words, model)
    hits = np.concatenate([[0], np.cumsum(scores > 0)])[words.first]
    for row in range(len(texts)):
        low, high = words.first[row], words.first[row + 1]
        yield int(high - low), best_segments(scores[low:high]) if hits[row + 1] > hits[row] else []


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and ``label`` (0 or 1) of a bounded number of rows.

    Four fifths give the terms, the rest sets the statistics, so that these hold for unseen text.
    Copies of a text count once, or its ordinary words would look telling, and as toxic if any copy
    is. Without rows of both labels, as in an empty table, nothing is toxic.
    """
    labelled = labelled.groupBy("text").agg(F.max("label").alias("label"), F.min("doc_id").alias("doc_id")).checkpoint()
    fifth = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(5))
    terms = term_documents(labelled.where(fifth > 0)).where(F.col("toxic") + F.col("clean") >= MIN_DOCUMENTS)
    terms = terms.toPandas()
    keys = terms["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    toxic, clean = terms["toxic"].to_numpy(float)[order], terms["clean"].to_numpy(float)[order]
    if not toxic.sum() or not clean.sum():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    model = ToxicityModel(keys[order], log_odds(toxic, clean))

    def passages(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in portions(frames):
            found = [(n, [s for _, _, s in best]) for n, best in _passages(frame.column("text"), model)]
            sizes, scores = zip(*found) if found else ((), ())
            scores = pa.array(scores, pa.list_(pa.float64()))
            yield pa.record_batch({"label": frame.column("label"), "n": pa.array(sizes, pa.int64()), "scores": scores})

    rest = labelled.where(fifth == 0).select("text", F.col("label").cast("int").alias("label"))
    return _calibrate(model, rest.mapInArrow(passages, "label int, n long, scores array<double>").collect())


def _calibrate(model: ToxicityModel, rows: list) -> ToxicityModel:
    clean = [row for row in rows if not row.label]
    scores = np.array([score for row in clean for score in row.scores])
    if not len(scores) or len(clean) == len(rows):
        decay, rate = 1.0, 1 / max(1, sum(row.n for row in clean))
    else:
        floor = np.median(scores)
        tail = scores[scores >= floor]
        decay = 1 / max(0.1, (tail - floor).mean())
        rate = len(tail) * np.exp(decay * floor) / max(1, sum(row.n for row in clean))
    model = ToxicityModel(model.terms, model.weights, float(decay), float(rate))
    x = np.array([evidence([(0, 0, s) for s in row.scores], row.n, model) for row in rows])
    y = np.array([row.label for row in rows], float)
    if not len(set(y)) == 2:
        return model
    design, beta = np.stack([np.ones_like(x), np.minimum(x, 50)], 1), np.zeros(2)
    for _ in range(50):  # Newton steps of a logistic regression with a slight ridge
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (y - p) - 0.1 * beta
        beta += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    return ToxicityModel(model.terms, model.weights, model.decay, model.rate, float(beta[0]), float(max(0, beta[1])))


def probability(value: float, model: ToxicityModel) -> float:
    return float(1 / (1 + np.exp(-model.offset - model.slope * min(value, 50))))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) and ``passages``, each a span of words and its score.

    Every column and row is kept, whatever the columns are called; a column named like one of the
    two new ones is replaced. A null or empty text has no passages and the score of no evidence.
    """
    columns = [name for name in documents.columns if name not in ("toxicity", "passages")]
    documents = documents.select(*(F.col(f"`{name}`") for name in columns))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kind = pa.struct([("start_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64())])
        for frame in portions(frames):
            values, spans = [], []
            for n, best in _passages(frame.column("text"), model):
                values.append(probability(evidence(best, n, model), model))
                spans.append([{"start_word": i, "end_word": j, "score": score} for i, j, score in best])
            arrays = [*frame.columns, pa.array(values, pa.float64()), pa.array(spans, pa.list_(kind))]
            yield pa.RecordBatch.from_arrays(arrays, [*frame.schema.names, "toxicity", "passages"])

    new = "toxicity double, passages array<struct<start_word:bigint,end_word:bigint,score:double>>"
    return documents.mapInArrow(scored, StructType(documents.schema.fields + StructType.fromDDL(new).fields))


def learn_from_tables(spark: SparkSession, folder: str, documents: DataFrame) -> ToxicityModel:
    """Fit on at most FIT_ROWS labelled documents outside the held-out third."""
    learn = fold(F.col("doc_id"), 3) != 1
    return fit(with_labels(documents, read(spark, folder, "labels"), "toxic", learn, FIT_ROWS))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, with who was held out from learning."""
    documents = read(spark, folder, "documents")
    scored = score_toxicity(documents.select("doc_id", "text"), learn_from_tables(spark, folder, documents))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
