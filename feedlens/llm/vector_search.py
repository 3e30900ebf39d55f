"""Exact top-k search by inner product over an index of pivots and distances.

Inner products become distances by one more coordinate that gives all vectors the same length: then
the nearest vector is the one with the highest product, and the triangle inequality holds. Vectors
are kept by their nearest pivot in order of distance, in blocks that are thin rings around it. What
a query finds in its home ring bounds how far it has to look, and only rings that reach into that
distance are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import bounded_sample, read

PIVOTS = 32
PIVOT_SAMPLE = 2048
BLOCK_ROWS = 1024


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of the sample that lie far apart: each next one is the farthest from those chosen."""
    chosen = [0]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Rows of ``size`` numbers; shorter vectors are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), size))
    out[np.arange(size)[None, :] < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _distances(vectors: np.ndarray, last: np.ndarray, pivots: np.ndarray, pivots_last: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1) + last**2
    products = vectors @ pivots.T + last[:, None] * pivots_last[None, :]
    return np.sqrt(np.maximum(0, squares[:, None] + (pivots**2).sum(1) + pivots_last**2 - 2 * products))


def top_scores(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best per row: highest score first, then smallest id."""
    if scores.shape[1] > 4 * k:
        floor = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        columns = np.flatnonzero((scores >= floor[:, None]).any(0))
    else:
        columns = np.arange(scores.shape[1])
    part = scores[:, columns]
    return columns[np.lexsort((np.broadcast_to(ids[columns], part.shape), -part))[:, :k]]


class Rings:
    """Geometry shared by all tasks: vector size, common squared length and the pivots."""

    def __init__(self, vectors: DataFrame):
        square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
        size, top = vectors.agg(F.max(F.size("vector")), F.max(square)).first()
        self.size, self.top = size or 0, top or 0.0
        sample = bounded_sample(vectors.select("vec_id", "vector"), "vec_id", PIVOT_SAMPLE).toArrow()["vector"]
        self.pivots = choose_pivots(_matrix(sample.combine_chunks(), self.size), PIVOTS) if len(sample) else np.zeros((1, self.size))
        self.last = self.filler(self.pivots)

    def filler(self, vectors: np.ndarray) -> np.ndarray:
        """The coordinate that brings each vector to the common length."""
        return np.sqrt(np.maximum(0, self.top - (vectors**2).sum(1)))

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest pivot and distance to it; a query's added coordinate is zero."""
        distances = _distances(vectors, np.where(is_query, 0, self.filler(vectors)), self.pivots, self.last)
        return distances.argmin(1), distances.min(1)

    def reach(self, queries: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Between which distances from each pivot the vectors lie that can score ``floors``."""
        distances = _distances(queries, np.zeros(len(queries)), self.pivots, self.last)
        radius = np.sqrt(np.maximum(0, (queries**2).sum(1) + self.top - 2 * floors)) + 1e-6 * (1 + np.sqrt(self.top))
        return (distances - radius[:, None]).min(0), (distances + radius[:, None]).max(0)


def _blocks(frame: pa.RecordBatch) -> Iterator[slice]:
    """Runs of at most BLOCK_ROWS rows with the same pivot."""
    pivots = frame.column("pivot").to_numpy()
    cuts = np.flatnonzero(np.diff(pivots)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(pivots)]):
        for at in range(low, high, BLOCK_ROWS):
            yield slice(int(at), int(min(high, at + BLOCK_ROWS)))


def build_rings(vectors: DataFrame, queries: DataFrame, rings: Rings, k: int) -> DataFrame:
    """The index: blocks of vectors around each pivot, and the queries with how far they must look.

    Vectors and queries are sorted by pivot, distance and id over all partitions, so even equal
    vectors without number spread out. Each block tells its ring, ``low`` to ``high``. Queries found
    in a block take its k-th best score as their floor, and a group of them appears once for every
    pivot, with the ring around that pivot outside of which nothing can reach their floors.
    """

    def keyed(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            rows = _matrix(frame.column("vector"), rings.size)
            pivot, distance = rings.keys(rows, frame.column("query").to_numpy(zero_copy_only=False))
            packed = pa.array([row.tobytes() for row in rows], pa.binary())
            columns = {name: frame.column(name) for name in ("vec_id", "query")}
            yield pa.record_batch({"pivot": pivot, "distance": distance, **columns, "vector": packed})

    def blocks(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            out = []
            for part in _blocks(frame):
                rows = frame.slice(part.start, part.stop - part.start)
                asks = rows.column("query").to_numpy(zero_copy_only=False)
                ids, distance = rows.column("vec_id").to_numpy(), rows.column("distance").to_numpy()
                packed = np.array(rows.column("vector").to_pylist(), object)
                pivot = rows.column("pivot")[0].as_py()
                new = np.append(True, (ids[1:] != ids[:-1]) | (packed[1:] != packed[:-1]) | asks[1:])
                own = np.flatnonzero(~asks & new)
                data = np.frombuffer(b"".join(packed), float).reshape(len(ids), rings.size)
                if len(own):
                    ring = float(distance[own].min()), float(distance[own].max())
                    out.append((False, pivot, *ring, ids[own].tobytes(), data[own].tobytes(), b""))
                if asks.any():
                    scores = np.where(ids[asks][:, None] == ids[own], -np.inf, data[asks] @ data[own].T)
                    floors = np.sort(scores, 1)[:, -k] if len(own) > k else np.full(asks.sum(), -np.inf)
                    load = ids[asks].tobytes(), data[asks].tobytes(), floors.tobytes()
                    for pivot, (low, high) in enumerate(zip(*rings.reach(data[asks], floors))):
                        out.append((True, pivot, float(low), float(high), *load))
            yield pa.RecordBatch.from_pylist([dict(zip(kind.names, row)) for row in out], kind)

    kind = pa.schema(
        [("query", pa.bool_()), ("pivot", pa.int64()), ("low", pa.float64()), ("high", pa.float64())]
        + [(name, pa.binary()) for name in ("ids", "vectors", "floors")]
    )
    rows = vectors.select("vec_id", "vector", F.lit(False).alias("query"))
    rows = rows.union(queries.select("vec_id", "vector", F.lit(True)))
    rows = rows.mapInArrow(keyed, "pivot long, distance double, vec_id long, query boolean, vector binary")
    order = ("pivot", "distance", "query", "vec_id", "vector")
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "query boolean, pivot long, low double, high double, ids binary, vectors binary, floors binary"
    return rows.mapInArrow(blocks, schema)


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, exactly.

    Both sides have ``vec_id`` and ``vector``, an array of finite doubles; other columns are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a
    query with fewer than ``k`` others gets all. A row with the query's own id is no candidate.
    Repeated rows count once. Rows with a null id or vector are left out. Shorter vectors are taken
    as ending in zeros. Products of whole numbers are exact below 2^53. Empty tables give no rows.
    """
    there = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    vectors, queries = vectors.where(there), queries.where(there)
    rings = Rings(vectors.union(queries.select(vectors.columns)))
    index = build_rings(vectors, queries, rings, k).checkpoint()
    asked = index.where("query").select("pivot", *(F.col(x).alias(f"query_{x}") for x in ("low", "high", "ids", "vectors", "floors")))
    near = (F.col("low") <= F.col("query_high")) & (F.col("high") >= F.col("query_low"))
    pairs = index.where("not query").drop("query", "floors").join(asked, "pivot").where(near)

    def scored(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            found = []
            for row in frame.to_pylist():
                ids, asks = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                data = np.frombuffer(row["vectors"], float).reshape(len(ids), rings.size)
                scores = np.frombuffer(row["query_vectors"], float).reshape(len(asks), rings.size) @ data.T
                scores = np.where(asks[:, None] == ids, -np.inf, scores)
                best = top_scores(scores, ids, k)
                values = np.take_along_axis(scores, best, 1)
                good = (values >= np.frombuffer(row["query_floors"], float)[:, None]) & np.isfinite(values)
                found.append((np.broadcast_to(asks[:, None], best.shape)[good], ids[best][good], values[good]))
            columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(scored, "query_id long, vec_id long, score double").distinct()
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the 5 others with the highest product, in steps of 1/256."""
    x = F.col("embedding")
    sound = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    steps = F.transform(x, lambda v: F.floor(v.cast("double") * 256).cast("double"))
    vectors = read(spark, folder, "embeddings").where(sound).select("vec_id", steps.alias("vector"))
    found = nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"))
    return found.withColumn("score", F.col("score").cast("long"))
