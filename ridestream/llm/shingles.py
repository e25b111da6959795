"""Hashed word shingles of whole texts, computed for many texts at a time.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A text's set holds one 64-bit hash per distinct run of ``width`` words; a
shorter text has its whole word sequence as its only shingle, and a text without
words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # of text hashed at once; a longer text is a chunk of its own

_random = np.random.Generator(np.random.PCG64(20240229))
_odd = lambda n: _random.integers(0, 1 << 64, n, dtype=np.uint64) | np.uint64(1)
BYTE_CODES = _odd(256)
BYTE_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# The base is 3 modulo 4, so differences of its powers keep nearly all of their bits.
BASE = (int(_odd(1)[0]) & ~3) | 3
PLACES = _odd(64)
MIX = _odd(2)


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * MIX[0]
    h = (h ^ (h >> np.uint64(29))) * MIX[1]
    return h ^ (h >> np.uint64(32))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a byte array, from differences of one running sum."""
    n = 1 << max(20, int(len(data)).bit_length())
    edges = np.diff(np.concatenate(([False], ~IS_SPACE[data], [False])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * _powers(BASE, n)[:len(data)])))
    return starts, mix((sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), n)[starts])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; a null text has none."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        # a space after each text keeps the last word of one apart from the first of the next
        sizes = np.diff(offsets[first:last + 1])
        own = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
        at = np.cumsum(sizes + 1) - sizes - 1
        keep = np.ones(len(own), bool)
        keep[at + sizes] = False
        own[keep] = data[offsets[first]:offsets[last]]
        starts, words = _word_hashes(own)
        bounds = np.searchsorted(starts, np.append(at, len(own)))
        runs = sum((words[i:len(words) - width + 1 + i] * PLACES[i] for i in range(width)), np.uint64(0)) \
            if len(words) >= width else words[:0]
        runs = mix(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                found = np.sort(runs[a:b - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield mix((words[a:b] * PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else words[:0]
        first = last
