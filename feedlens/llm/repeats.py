"""Stretches in which a text says the same words again and again, and texts without the repeats.

A run is a stretch of words that repeats a shorter one (its period) at least three times and can't
be extended. Comparing a text with itself at every distance would take quadratic time. Instead, at
each scale of 4, 8, 16 and so on words, positions are selected by hashes of the words that follow
them, so equal stretches have the same positions selected. Two selected positions with equal words
after them propose their distance as a period, and only proposed periods are compared. Stretches
with a period far below the scale have no selected positions; their runs are known from before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.texts import ranges, split_words, with_text_columns
from feedlens.llm.words import mix

REPEATS = 3
SHORTEST = 24
FIRST_SCALE = 4
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def runs_of_period(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of the longest stretches that repeat at ``period``."""
    same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
    same[1:-1] = words[period:] == words[: len(words) - period] if len(words) > period else 0
    edges = np.flatnonzero(np.diff(same))
    starts, ends = edges[::2], edges[1::2]
    enough = ends - starts >= (REPEATS - 1) * period
    return starts[enough], ends[enough] + period


def _synchronised(hashes: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions that the words of the next two ``scale`` select: there, the smallest hash of a stretch
    of ``scale`` words is the first or the last one. ``periodic`` stretches don't compete."""
    none = np.iinfo(np.uint64).max
    open_ = np.where(periodic, none, hashes)
    lowest, width = open_, 1
    while width < scale:
        lowest, width = np.minimum(lowest, np.roll(lowest, -width)), 2 * width
    lowest = np.minimum(lowest, np.roll(open_, -scale))
    return np.flatnonzero((lowest != none) & ((open_ == lowest) | (np.roll(open_, -scale) == lowest)))


def _proposed(positions: np.ndarray, context: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and distances, from 2 to 4 times ``scale``, of selected positions with equal context.

    Equal contexts lie more than a third of the scale apart, or their stretch would be periodic. So a
    position has no more than twelve partners in reach.
    """
    order = np.argsort(context, kind="stable")
    positions, context = positions[order], context[order]
    for step in range(1, len(positions)):
        distance = positions[step:] - positions[:-step]
        near = (context[step:] == context[:-step]) & (distance < 4 * scale)
        if not near.any():
            break
        near &= distance >= 2 * scale
        yield positions[:-step][near], distance[near]


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs in the texts that begin at ``first``.

    ``words`` has a number for each word, equal for equal words. Between texts it is given marks that
    occur once, which no run can hold.
    """
    sizes = np.diff(first)
    texts = np.arange(len(sizes))
    line = np.zeros(len(words) + len(sizes), np.int64)
    line[np.arange(len(words)) + np.repeat(texts, sizes)] = words
    bounds = first + np.arange(len(first))
    line[bounds[1:] - 1] = -1 - texts
    found = []
    for period in range(1, 2 * FIRST_SCALE):
        starts, ends = runs_of_period(line, period)
        found.append(np.stack([starts, ends, np.full(len(starts), period)]))
    place, hashes, scale = np.arange(len(line)), mix(line.astype(np.uint64) + np.uint64(1 << 40)), 1
    while True:
        if scale >= FIRST_SCALE:
            long = np.flatnonzero(np.diff(bounds) > 2 * REPEATS * scale)
            if not len(long):
                break
            kept = ranges(bounds[long], np.diff(bounds)[long])
            line, place, hashes = line[kept], place[kept], hashes[kept]
            bounds = np.concatenate([[0], np.cumsum(np.diff(bounds)[long])])
        double = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, -scale))
        if scale >= FIRST_SCALE:
            found.append(_runs_at(scale, line, place, bounds, hashes, double, np.concatenate(found, axis=1)))
        hashes, scale = double, 2 * scale
    starts, ends, periods = np.concatenate(found, axis=1)
    order = np.lexsort([periods, ends, starts])
    starts, ends, periods = starts[order], ends[order], periods[order]
    smallest = (np.diff(starts, prepend=-1) != 0) | (np.diff(ends, prepend=-1) != 0)
    starts, ends, periods = starts[smallest], ends[smallest], periods[smallest]
    text = np.searchsorted(first[1:] + texts, starts)
    return starts - text, ends - text, periods


def _runs_at(
    scale: int, line: np.ndarray, place: np.ndarray, bounds: np.ndarray, hashes: np.ndarray, context: np.ndarray, known: np.ndarray
) -> np.ndarray:
    """Runs with periods from 2 to 4 times ``scale``, given all ``known`` ones with smaller periods."""
    starts, ends, periods = known[:, (3 * known[2] <= scale) & (known[1] - known[0] >= scale)]
    at = np.minimum(np.searchsorted(place, starts), len(place) - 1)
    there = place[at] == starts
    change = np.zeros(len(line) + 1, np.int64)
    np.add.at(change, at[there], 1)
    np.add.at(change, (at + ends - starts - scale + 1)[there], -1)
    positions = _synchronised(hashes, scale, np.cumsum(change[:-1]) > 0)
    proposals = [
        np.stack([np.searchsorted(bounds, near, "right") - 1, distance])
        for near, distance in _proposed(positions, context[positions], scale)
    ]
    found = [np.zeros((3, 0), np.int64)]
    for text, period in np.unique(np.concatenate(proposals, axis=1), axis=1).T if proposals else ():
        starts, ends = runs_of_period(line[bounds[text] : bounds[text + 1]], period)
        found.append(np.stack([starts, ends, np.full(len(starts), period)]) + [[place[bounds[text]]], [place[bounds[text]]], [0]])
    return np.concatenate(found, axis=1)


def _repeats(texts: pa.Array) -> list[pa.Array]:
    words, first = split_words(texts)
    starts, ends, periods = find_runs(words.dictionary_encode().indices.to_numpy(), first)
    enough = ends - starts >= SHORTEST
    starts, ends, periods = starts[enough], ends[enough], periods[enough]
    text = np.searchsorted(first, starts, "right") - 1
    order = np.lexsort([periods, starts])
    runs = pa.StructArray.from_arrays(
        [pa.array(x[order]) for x in (starts - first[text], ends - starts, periods)], ["start", "length", "period"]
    )
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts + periods, 1)
    np.add.at(change, ends, -1)
    kept = np.cumsum(change[:-1]) == 0
    bounds = np.concatenate([[0], np.cumsum(kept)])[first]
    lines = pa.LargeListArray.from_arrays(bounds, words.filter(pa.array(kept)).cast(pa.large_string()))
    collapsed = pc.binary_join(lines.cast(pa.list_(pa.string())), " ")
    return [
        pa.array(np.bincount(text, minlength=len(texts)), pa.int64()),
        pa.ListArray.from_arrays(np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32), runs),
        collapsed,
    ]


def collapse_repeats(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` with the runs of repeated words in ``text``.

    A run is a stretch of at least SHORTEST words that consists of REPEATS or more copies of its first
    ``period`` words (the last copy may be cut short), and that can't be extended; periods are the
    smallest possible. New columns: ``n_runs``; ``runs`` with ``start`` (number of the first word),
    ``length`` and ``period``, by start, then period; ``strongest``, the run with most copies (ties: the
    first); and ``collapsed``, the words joined by single spaces, without those that any run holds
    after its first ``period`` words.

    Null and empty texts have no runs and collapse to an empty text. Repeated rows and null ids are
    kept as they are, and an empty table gives an empty result. Columns named like the new ones are
    replaced.
    """
    found = with_text_columns(documents, _repeats, {"n_runs": "long", "runs": RUNS, "collapsed": "string"})

    def stronger(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    strongest = F.aggregate("runs", F.get("runs", F.lit(0)), stronger)
    return found.withColumn("strongest", strongest)
