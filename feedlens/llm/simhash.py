"""Near-duplicate documents: SimHash fingerprints linked through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.components import connected_components
from feedlens.llm.golay import fingerprint_keys
from feedlens.llm.tables import read

MAX_BITS = 4
BLOCK = 2048
PIECE = 1 << 16


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's overlapping word shingles, repeats counted.

    Words are what ASCII white space separates, with A-Z in lower case; shingles are hashed with
    XXH64, seed 42. A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1]
    ends = ends[width - 1 :]
    totals = np.zeros(64, np.int64)
    for at in range(0, len(starts), PIECE):
        spans = zip(starts[at : at + PIECE].tolist(), ends[at : at + PIECE].tolist())
        hashes = b"".join([xxhash.xxh64_digest(line[i:j], 42) for i, j in spans])
        totals += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * totals > len(starts)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``fingerprint`` (the 64 bits as a signed long) of every document, in place of its ``text``."""
    others = [name for name in documents.columns if name != "text"]

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            values = np.array([simhash(text.as_py(), shingle_words) for text in frame.column("text")], np.uint64)
            yield pa.record_batch({**{name: frame.column(name) for name in others}, "fingerprint": values.view(np.int64)})

    fields = [documents.schema[name] for name in others]
    return documents.mapInArrow(batches, T.StructType([*fields, T.StructField("fingerprint", T.LongType())]))


def _dense_links(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in one large bucket: to each group's first member."""
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= MAX_BITS
    left = np.ones(len(values), bool)
    links = []
    for root in range(len(values)):
        if left[root]:
            left[root] = False
            reached = np.flatnonzero(close[root] & left)
            while len(reached):
                left[reached] = False
                links.append((np.full(len(reached), values[root]), values[reached]))
                reached = np.flatnonzero(close[reached].any(0) & left)
    return links


def _verified_links(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of at most MAX_BITS differing bits within each row's bucket of fingerprints.

    Small buckets are compared all at once, each fingerprint with the ones that follow it.
    """
    small = 16
    for frame in frames:
        buckets = frame.column("bucket")
        values = buckets.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        sizes = np.diff(buckets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        links = [(values[:0], values[:0])]
        for lag in range(1, small):
            a, b = values[:-lag], values[lag:]
            hit = (owner[:-lag] == owner[lag:]) & (np.bitwise_count(a ^ b) <= MAX_BITS) & (sizes[owner[lag:]] <= small)
            links.append((a[hit], b[hit]))
        ends = np.cumsum(sizes)
        for row in np.flatnonzero(sizes > small):
            links += _dense_links(values[ends[row] - sizes[row] : ends[row]])
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
        yield pa.record_batch({"a": a, "b": b})


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints with at most MAX_BITS differing bits.

    Fingerprints meet under their Golay-code keys. A key's fingerprints are cut into blocks of
    BLOCK; each block, and each pair of blocks of one key, is compared in its own row, so a group
    of any number of near copies is spread over tasks. A bucket yields links that keep its
    connected fingerprints connected, not all its pairs.
    """

    def keyed(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            values = frame.column("fingerprint").to_numpy()
            keys, owners = fingerprint_keys(values.view(np.uint64))
            yield pa.record_batch({"key": keys, "fingerprint": values[owners]})

    by_key = Window.partitionBy("key").orderBy("fingerprint")
    rows = distinct.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    rows = rows.select(
        "key",
        "fingerprint",
        F.floor((F.row_number().over(by_key) - 1) / BLOCK).alias("block"),
        (F.lag("key").over(by_key).isNull() & F.lead("key").over(by_key).isNull()).alias("alone"),
    ).where("not alone")
    blocks = rows.groupBy("key", "block").agg(F.collect_list("fingerprint").alias("bucket")).checkpoint()
    later = blocks.where("block > 0").select("key", F.col("block").alias("later"), F.col("bucket").alias("more"))
    pairs = later.join(blocks, "key").where("block < later").select(F.concat("bucket", "more").alias("bucket"))
    return blocks.select("bucket").union(pairs).mapInArrow(_verified_links, "a long, b long")


def _with_roots(distinct: DataFrame) -> DataFrame:
    """``distinct`` fingerprints with ``root``, the same for all that links connect."""
    roots = connected_components(link_fingerprints(distinct))
    linked = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    return linked.select(*distinct.columns, F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most four differing bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links. Equal fingerprints are handled once, so exact
    copies cost nothing further. A null text counts as empty and has fingerprint zero. Repeated
    rows return as often as they come; a null ``doc_id`` is grouped but names no group, unless no
    member has an id. Other columns are ignored, and an empty table gives an empty result.
    """
    prints = fingerprints(documents.select(F.col("doc_id").cast("long"), "text"), shingle_words).checkpoint()
    distinct = _with_roots(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    smallest = distinct.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = distinct.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_copies(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One document of each near-duplicate group, all columns kept: the one with the smallest ``doc_id``.

    Rows are told apart by id and text, so documents that share an id or have none are judged like
    any others; one with an id goes before one without. Of rows with the same id and text, one stays.
    """
    own = F.concat_ws("|", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    key = F.unhex(F.md5(own.cast("binary"))).alias("key")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").cast("long").alias("doc_id"), key)
    prints = fingerprints(documents.select(rank.alias("rank"), "text"), shingle_words).checkpoint()
    firsts = _with_roots(prints.groupBy("fingerprint").agg(F.min("rank").alias("rank")))
    kept = firsts.groupBy("root").agg(F.min("rank").alias("rank")).select("rank.key")
    rows = documents.select(F.struct("*").alias("document"), key).join(kept, "key", "left_semi")
    return rows.dropDuplicates(["key"]).select("document.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all ``documents``."""
    return near_duplicates(read(spark, folder, "documents"))
