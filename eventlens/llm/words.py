"""Vectorised word and shingle hashing over whole Arrow text batches.

Words are runs of bytes outside a separator set. All words of a batch are found and
hashed with a few numpy passes over the texts' shared byte buffer, with no Python step
per word. A word's hash is a 64-bit polynomial in its bytes, so equal words have equal
hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer single text is still handled whole.
BLOCK_BYTES = 1 << 20
#: Odd multiplier of the polynomial, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 3
BASE_INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
CODES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, BASE_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (every input bit reaches every output bit)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span [start, end)."""
    size = max(BLOCK_BYTES, 1 << int(len(data)).bit_length()) + 1
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Some whole texts in one buffer. Text i has bytes offsets[i]:offsets[i + 1]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, hashes, bounds): text i has words bounds[i]:bounds[i + 1]."""
        data, offsets = self.data, self.offsets
        inside = ~SPACE[data]
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[offsets < len(data)]] = False
        after[offsets[offsets > 0] - 1] = False
        opens, closes = inside & ~before, inside & ~after
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        hashes = span_hashes(LOWER[data] if lower else data, starts, ends)
        return starts, ends, hashes, np.searchsorted(starts, offsets)


def blocks(texts: pa.Array) -> Iterator[Block]:
    """Consecutive groups of whole texts of about BLOCK_BYTES each; null counts as empty."""
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    texts = texts.fill_null(b"") if texts.null_count else texts
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1)
        yield Block(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def text_groups(texts: pa.Array, most_bytes: int = 4 * BLOCK_BYTES) -> Iterator[list[str]]:
    """The texts of a batch as strings, some ``most_bytes`` at a time; null counts as empty."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(texts):
        done = sizes[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(sizes, done + most_bytes, "right")))
        yield [t or "" for t in texts[i:j].to_pylist()]
        i = j


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of ``width`` words that lies in one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + hashes[k:k + n]
    whole = np.ones(n, bool)
    for k in range(1, width):
        cut = bounds[1:-1] - k
        whole[cut[(cut >= 0) & (cut < n)]] = False
    first = np.flatnonzero(whole)
    return first, mix(total[first])


def shingle_sets(block: Block, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct ``width``-word shingles, letters
    A-Z lower-cased. A text of fewer words has its whole sequence as one; one without words none."""
    _, _, hashes, bounds = block.words(lower=True)
    first, shingles = windows(hashes, bounds, width)
    cuts = np.searchsorted(first, bounds)
    for i in range(len(bounds) - 1):
        n = bounds[i + 1] - bounds[i]
        if n >= width:
            yield np.unique(shingles[cuts[i]:cuts[i + 1]])
        elif n:
            total = np.uint64(n)
            for h in hashes[bounds[i]:bounds[i + 1]]:
                total = mix(np.array([total ^ h], np.uint64))[0]
            yield np.array([total], np.uint64)
        else:
            yield np.zeros(0, np.uint64)
