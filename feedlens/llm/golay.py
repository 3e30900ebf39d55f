"""Keys under which nearly equal bit strings meet, from the perfect binary Golay code.

The code has 4,096 words of 23 bits, and every 23-bit string lies within 3 bits of exactly one. A
string at distance 3 has five more code words at distance 4, any other string none. So if two
strings differ in one bit, the nearest code word of either is among the (one or six) code words
within 4 bits of the other.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and the high 11 bits, and per syndrome the up to six error patterns
    of at most 4 bits, lightest first (-1: no further one)."""
    unit, value = [], 1
    for _ in range(LENGTH):
        unit.append(value)
        value <<= 1
        value ^= GENERATOR * (value >> CHECK_BITS)
    low, high = np.zeros(1, np.int32), np.zeros(1, np.int32)
    for bit in range(12):
        low = np.concatenate([low, low ^ unit[bit]])
    for bit in range(12, LENGTH):
        high = np.concatenate([high, high ^ unit[bit]])
    errors, found = np.full((1 << CHECK_BITS, 6), -1, np.int32), np.zeros(1 << CHECK_BITS, np.int32)
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            syndrome = int(np.bitwise_xor.reduce([unit[b] for b in bits])) if bits else 0
            errors[syndrome, found[syndrome]] = sum(1 << b for b in bits)
            found[syndrome] += 1
    return low, high, errors


def near_words(strings: np.ndarray) -> np.ndarray:
    """12-bit indices of the code words within 4 bits of each 23-bit string, the nearest first.

    One row of six per string; -1 where there is no further one.
    """
    low, high, errors = _tables()
    strings = strings.astype(np.int32)
    patterns = errors[low[strings & 4095] ^ high[strings >> 12]]
    return np.where(patterns < 0, -1, (strings[:, None] ^ patterns) >> CHECK_BITS)


SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that any two 64-bit fingerprints with at most 4 differing bits share one.

    A fingerprint has three segments. If one segment is free of errors, the whole segment is a
    shared key. Else each has an error, and as there are at most four in all, two segments have
    exactly one each: there, both code words meet, the nearest in one segment paired with every
    one near in the other, and the reverse. Returns the keys and the position of each one's
    fingerprint.
    """
    segments = [(fingerprints >> np.uint64(at)) & np.uint64((1 << size) - 1) for at, size in SEGMENTS]
    near = [near_words(x).astype(np.int64) for x in segments]
    rows = np.arange(len(fingerprints))
    keys, owners = [], []
    for family, segment in enumerate(segments):
        keys.append(segment.astype(np.int64) | (family << 24))
        owners.append(rows)
    for family, (i, j) in enumerate(combinations(range(3), 2), 3):
        for slot in range(6):
            for first, second in {(0, slot), (slot, 0)}:
                x, y = near[i][:, first], near[j][:, second]
                there = (x >= 0) & (y >= 0)
                keys.append((x[there] << 12 | y[there]) | (family << 24))
                owners.append(rows[there])
    return np.concatenate(keys), np.concatenate(owners)
