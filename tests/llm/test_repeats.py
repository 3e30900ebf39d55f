"""Runs of repeated words against a comparison of every text with itself at every distance."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from feedlens.llm import repeats


def plain_runs(words, shortest=0):
    """Start, end and smallest period of every run, found by trying all periods."""
    runs = {}
    for period in range(1, len(words) // repeats.REPEATS + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at >= (repeats.REPEATS - 1) * period and end + period - at >= shortest:
                runs.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end, period) for (start, end), period in runs.items())


def made_up(rng, size):
    """Words with repeats of all kinds, nested ones and near misses included."""
    kinds, words = rng.choice([2, 2, 3, 5, 50, 1000]), []
    while len(words) < size:
        choice = rng.random()
        if choice < 0.4 or not words:
            words += [rng.randrange(kinds) for _ in range(rng.randrange(1, 20))]
        elif choice < 0.8:
            period = rng.randrange(1, min(len(words), rng.choice([3, 10, 100])) + 1)
            for _ in range(rng.randrange(1, 6 * period + 2)):
                words.append(words[-period])
        else:
            begin = rng.randrange(len(words))
            words += words[begin : begin + rng.randrange(1, 60)]
    return words[:size]


def test_runs_equal_plain_ones():
    rng = random.Random(3)
    for _ in range(40):
        texts = [made_up(rng, rng.choice([0, 1, 5, 30, 100, 400, 700])) for _ in range(8)]
        first = np.cumsum([0] + [len(words) for words in texts])
        found = repeats.find_runs(np.array(sum(texts, []), np.int64), first)
        want = [(a + at, b + at, p) for words, at in zip(texts, first.tolist()) for a, b, p in plain_runs(words)]
        assert sorted(zip(*(x.tolist() for x in found))) == sorted(want)


def test_collapsed_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "a", "b " * 23, "b " * 24, "x\ty\n" * 40, "x" * 300_000]
    texts += [" ".join(f"w{x}" for x in made_up(rng, 300)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as more")
    rows = repeats.collapse_repeats(docs).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        words = (texts[row["doc_id"]] or "").split()
        runs = plain_runs(words, repeats.SHORTEST)
        assert sorted((r["start"], r["start"] + r["length"], r["period"]) for r in row["runs"]) == runs
        assert row["n_runs"] == len(runs) and row["more"] == 2
        dropped = {at for start, end, period in runs for at in range(start + period, end)}
        assert row["collapsed"] == " ".join(word for at, word in enumerate(words) if at not in dropped)
        best = min(runs, key=lambda r: (-(r[1] - r[0]) / r[2], r[0], r[2]), default=None)
        assert row["strongest"] == (None if best is None else (best[0], best[1] - best[0], best[2]))


def test_very_long_texts():
    texts = ["a " * 2_000_000, "the cat sat on " * 50_000]
    counts, _, collapsed = repeats._repeats(pa.array(texts))
    assert counts.to_pylist() == [1, 1] and collapsed.to_pylist() == ["a", "the cat sat on"]


def test_empty_table(spark):
    assert repeats.collapse_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
