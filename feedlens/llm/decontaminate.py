"""Benchmark passages in training documents: shared n-grams, then local alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import read
from feedlens.llm.words import Words, hash_words, mix, portions

SEED_WORDS = 3
MIN_SCORE = 0.6
#: Shorter items are ordinary phrases, found in any text, and match nothing.
SHORTEST_ITEM = 4
#: An edited copy must still be worth this many words in a row; a whole one need not.
EDITED_WORDS = 5
#: No more than this many seeds of an item are taken for shared by all its copies.
SURE_SEEDS = 8
#: Part of a longer item counts as copied if it is worth this many words in a row.
PART_WORDS = 30
#: Worth of a matching word, and cost of a changed, added or missing one: in whole items and in parts,
#: where unrelated long texts must not add up to a copy.
MATCH, COST, PART_COST = 2, 1, 3
FILTER_BITS = 24
#: Words that make a seed of a document: three in a row, or with one word between them that was put in.
SPACINGS = ((0, 1, 2), (0, 2, 3), (0, 1, 3))

#: Letters of scripts written without spaces, each a word of its own, and signs beyond ASCII that part words.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*)"
SIGNS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"


def split_words(texts: pa.Array) -> Words:
    """Hashed words of texts in any script."""
    texts = pc.replace_substring_regex(texts.cast(pa.large_string()), SIGNS, " ")
    return hash_words(pc.replace_substring_regex(texts, UNSPACED, r" \1 "))


def seeds(hashes: np.ndarray, first: np.ndarray, places: tuple[int, ...] = SPACINGS[0]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the words at ``places`` from each word on, and whether they lie within one text."""
    n = max(0, len(hashes) - places[-1])
    out = np.zeros(n, np.uint64)
    for place in places:
        out = mix(out * np.uint64(31) + hashes[place : place + n])
    last = np.repeat(first[1:], np.diff(first))[:n]
    return out, np.arange(n) + places[-1] < last


def _slots(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for a seed in the filter."""
    return values >> np.uint64(64 - FILTER_BITS), values & np.uint64((1 << FILTER_BITS) - 1)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``words`` (64-bit hashes as binary), ``n`` and ``seeds`` of each test item."""

    def parsed(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in portions(frames):
            words = split_words(frame.column("text"))
            values, whole = seeds(words.hashes, words.first)
            rows, found = [], []
            for low, high in zip(words.first[:-1], words.first[1:]):
                rows.append(words.hashes[low:high].tobytes())
                at = np.arange(low, min(high, len(values))) if high - low >= SHORTEST_ITEM else np.arange(0)
                found.append([(int(values[i].view(np.int64)), int(i - low)) for i in at[whole[at]]])
            pair = pa.struct([("seed", pa.int64()), ("place", pa.int64())])
            found = pa.array([[{"seed": s, "place": p} for s, p in x] for x in found], pa.list_(pair))
            columns = {"item_id": frame.column("item_id"), "words": pa.array(rows, pa.binary())}
            yield pa.record_batch({**columns, "n": pa.array(np.diff(words.first), pa.int64()), "seeds": found})

    schema = "item_id long, words binary, n long, seeds array<struct<seed:long,place:long>>"
    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(parsed, schema)


def rare_seeds(documents: DataFrame, items: DataFrame, min_score: float) -> DataFrame:
    """The seeds of each item, its most common ones left out: ``item``, ``n``, ``seed``, ``item_place``.

    An edit spoils three seeds at most, so a copy that is good enough for ``min_score`` keeps a certain
    number. As long as fewer are left out, the copy still has one of the others. How common a seed is
    is counted over all ``documents``.
    """
    every = items.select("item", "n", F.inline("seeds")).withColumnRenamed("place", "item_place")
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(seed_filter(every)))

    def counted(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.unpackbits(shared.value).astype(bool)
        for frame in portions(frames):
            words = split_words(frame.column("text"))
            values, whole = seeds(words.hashes, words.first)
            high, low = _slots(values)
            found, counts = np.unique(values[present[high] & present[low] & whole], return_counts=True)
            yield pa.record_batch({"seed": found.view(np.int64), "times": counts.astype(np.int64)})

    times = documents.select("text").mapInArrow(counted, "seed long, times long").groupBy("seed").agg(F.sum("times").alias("times"))
    edits = F.floor((1 - min_score) * F.col("n") * MATCH / (MATCH + COST))
    sure = F.least(F.lit(SURE_SEEDS), F.greatest(F.lit(1), F.col("n") - SEED_WORDS + 1 - SEED_WORDS * edits))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("times").desc(), "item_place"))
    return every.join(times, "seed", "left").withColumn("rank", rank).where(F.col("rank") >= sure).drop("times", "rank")


def seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """A bitmap of fixed size, 2 MB, that holds two bits of every seed.

    It only spares the join rows that cannot match; with very many items it lets more rows pass,
    and the join stays exact.
    """
    top = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    bits = item_seeds.select(F.explode(F.array(top, F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1))).alias("bit"))
    flag = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    rows = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(flag).alias("flags")).toPandas()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[rows["at"].to_numpy(np.int64)] = rows["flags"].to_numpy(np.int64)
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)


def passages(documents: DataFrame, bitmap: np.ndarray, margin: int) -> DataFrame:
    """Stretches of documents around words that may begin a seed of a benchmark item.

    A stretch has ``doc_id``, ``at`` (its first word), ``words`` and its ``hits``; seeds within
    ``margin`` words of each other share one, and it reaches ``margin`` words beyond both ends.
    """
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(bitmap))

    def found(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.unpackbits(shared.value).astype(bool)
        for frame in portions(frames):
            words = split_words(frame.column("text"))
            places, kept = [], []
            for spacing in SPACINGS:
                values, whole = seeds(words.hashes, words.first, spacing)
                high, low = _slots(values)
                places.append(np.flatnonzero(present[high] & present[low] & whole))
                kept.append(values[places[-1]])
            hits, values = np.concatenate(places), np.concatenate(kept)
            order = np.argsort(hits, kind="stable")
            hits, values = hits[order], values[order]
            owner = np.searchsorted(words.first, hits, "right") - 1
            new = np.ones(len(hits), bool)
            new[1:] = (np.diff(hits) > margin) | (np.diff(owner) > 0)
            begins = np.flatnonzero(new)
            ends = np.append(begins[1:], len(hits))
            at, rows, seen = [], [], []
            for i, j in zip(begins.tolist(), ends[: len(begins)].tolist()):
                first, last = words.first[owner[i]], words.first[owner[i] + 1]
                start = max(first, hits[i] - margin)
                at.append(start - first)
                rows.append(words.hashes[start : min(last, hits[j - 1] + SEED_WORDS + margin)].tobytes())
                places = (hits[i:j] - start).tolist()
                seen.append([{"seed": s, "place": p} for s, p in zip(values[i:j].view(np.int64).tolist(), places)])
            pair = pa.struct([("seed", pa.int64()), ("place", pa.int64())])
            yield pa.record_batch(
                {
                    "doc_id": frame.column("doc_id").take(pa.array(owner[begins], pa.int64())),
                    "at": pa.array(at, pa.int64()),
                    "words": pa.array(rows, pa.binary()),
                    "hits": pa.array(seen, pa.list_(pair)),
                }
            )

    schema = "doc_id long, at long, words binary, hits array<struct<seed:long,place:long>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, schema)


def align(item: np.ndarray, text: np.ndarray, cost: int = COST) -> tuple[int, int]:
    """Best local alignment of two word sequences: its score and where it ends in ``text``."""
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    slope = cost * np.arange(len(text) + 1)
    for word in item:
        step = row - cost
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(text == word, MATCH, -cost))
        row = np.maximum.accumulate(np.maximum(step, 0) + slope) - slope
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def copies(item: np.ndarray, text: np.ndarray, min_score: float = MIN_SCORE) -> Iterator[tuple[float, int, int]]:
    """Score, start and end of every copy of ``item`` in ``text``, the best first and none overlapping."""
    parts = [(0, len(text))]
    while parts:
        low, high = parts.pop()
        words, least = text[low:high], min_score * MATCH * len(item)
        if MATCH * np.isin(item, words).sum() < min(least, MATCH * PART_WORDS):
            continue
        cost, (best, end) = COST, align(item, words)
        if MATCH * PART_WORDS <= best < least:
            cost, least = PART_COST, MATCH * PART_WORDS
            best, end = align(item, words, cost)
        if best < least or best < min(EDITED_WORDS, len(item)) * MATCH:
            continue
        start = end - align(item[::-1], words[:end][::-1], cost)[1]
        yield best / (MATCH * len(item)), low + start, low + end
        parts += [(low, low + start), (low + end, high)]


def find_benchmark_copies(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Copies of benchmark items in documents, exact, edited or partly reworded.

    The rarer runs of three words of an item link documents to it, also where a word was put in
    between. Each linked stretch is aligned with the item word by word, equal stretches once; the
    score is the alignment's share of a perfect one, from 0 to 1.

    One row per copy from ``min_score`` on, or with a copied part worth PART_WORDS words in a row,
    whatever its share of the item: ``doc_id``, ``item_id``, ``score``, ``start_word`` and ``end_word``.
    Items of fewer than SHORTEST_ITEM words match nothing, and an edited copy must be worth EDITED_WORDS
    words. In scripts without spaces each letter counts as a word. Texts without words match nothing.
    Repeated documents and items are each reported; null ids stay null; other columns are ignored; an
    empty table on either side gives an empty result.
    """
    items = benchmark_items(benchmark).withColumn("item", F.monotonically_increasing_id()).checkpoint()
    item_seeds = rare_seeds(documents, items, min_score).checkpoint()
    margin = items.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    found = passages(documents, seed_filter(item_seeds), margin).withColumn("content", F.sha2("words", 256)).checkpoint()
    distinct = found.select("content", "words", "hits").dropDuplicates(["content"])
    distinct = distinct.withColumn("passage", F.monotonically_increasing_id()).checkpoint()

    place = F.col("place") - F.col("item_place")
    pairs = distinct.select("passage", F.inline("hits")).join(item_seeds, "seed").groupBy("passage", "item", "n")
    pairs = pairs.agg(F.greatest(F.min(place) - F.col("n"), F.lit(0)).alias("low"), F.max(place).alias("high"))
    near = F.expr("substring(words, cast(8 * low + 1 as int), cast(8 * (high + 2 * n - low) as int))")
    pairs = pairs.join(distinct.select("passage", "content", "words"), "passage").select("content", "item", "low", near.alias("words"))
    pairs = pairs.join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")

    def aligned(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            rows = []
            for i, (words, item_words) in enumerate(zip(frame.column("words"), frame.column("item_words"))):
                text, item = (np.frombuffer(x.as_buffer(), np.uint64) for x in (words, item_words))
                rows += [(i, *copy) for copy in copies(item, text, min_score)]
            at, score, start, end = list(zip(*rows)) or [()] * 4
            kept = frame.select(["content", "item_id", "low"]).take(pa.array(at, pa.int64()))
            columns = [pa.array(score, pa.float64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())]
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], [*kept.schema.names, "score", "start", "end"])

    matches = pairs.mapInArrow(aligned, "content string, item_id long, low long, score double, start long, end long")
    first = F.col("at") + F.col("low")
    places = [(first + F.col("start")).alias("start_word"), (first + F.col("end")).alias("end_word")]
    return found.select("doc_id", "at", "content").join(matches, "content").select("doc_id", "item_id", "score", *places)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of all ``benchmark`` items in all ``documents``."""
    return find_benchmark_copies(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
