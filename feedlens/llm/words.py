"""Words of Arrow text columns as 64-bit hashes, computed without a Python loop over words.

A word is a run of ASCII letters and digits and of bytes beyond ASCII, in lower case. Its hash is
a polynomial in its bytes, read off one running sum per chunk of text, so the cost is a few array
passes and the memory is bounded by the chunk, not by the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
PORTION_BYTES = 1 << 22
BASE = 0x9E3779B97F4A7C15
IS_WORD = np.array([code >= 128 or chr(code).isalnum() for code in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of BASE and of its inverse modulo 2^64, grown when a longer chunk comes."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
        return cls.up, cls.down


@dataclass
class Words:
    """Words of a batch of texts; ``first[i]:first[i + 1]`` are the words of text i."""

    hashes: np.ndarray
    first: np.ndarray
    prefixes: list[np.ndarray]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and where each begins (one more entry than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def portions(frames: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``frames`` in batches of about PORTION_BYTES of text, one row at least."""
    for frame in frames:
        ends = text_bytes(frame.column(column))[1][1:]
        at = 0
        while at < frame.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + PORTION_BYTES)))
            yield frame.slice(at, end - at)
            at = end


def hash_words(texts: pa.Array, prefixes: tuple[int, ...] = ()) -> Words:
    """Hash the lower-case words of every text, and each word's first bytes for every length in
    ``prefixes``. Null and empty texts have no words."""
    data, bounds = text_bytes(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
    parts: list[list[np.ndarray]] = []
    low = 0
    while low < len(data):
        high = min(low + CHUNK_BYTES, len(data))
        while high < len(data) and IS_WORD[data[high]] and IS_WORD[data[high - 1]]:
            high += 1
        parts.append(_chunk(data[low:high], bounds, low, prefixes))
        low = high
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.uint64)] * (2 + len(prefixes))
    return Words(columns[0], np.searchsorted(columns[1].astype(np.int64), bounds), columns[2:])


def _chunk(data: np.ndarray, bounds: np.ndarray, low: int, prefixes: tuple[int, ...]) -> list[np.ndarray]:
    up, down = _Powers.upto(len(data) + 1)
    inside = IS_WORD[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = bounds[np.searchsorted(bounds, low, "right") : np.searchsorted(bounds, low + len(data))] - low
    begins[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    shift = down[start]
    hashes = [mix((sums[np.minimum(end, start + n)] - sums[start]) * shift + np.uint64(n)) for n in prefixes]
    return [mix((sums[end] - sums[start]) * shift), start + low, *hashes]
