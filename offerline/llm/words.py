"""Words and five-word shingles of whole Arrow text columns, in numpy.

A word is a maximal run of ASCII letters and digits and of any non-ASCII
characters, with A-Z lower-cased. Every non-ASCII character takes only bytes
of 0x80 and above in UTF-8, so words can be cut on bytes without decoding.
Texts are handled in blocks of about ``BLOCK_BYTES``; one longer text is a
block of its own, so no text is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
# One fixed random 64-bit value for each byte, and an odd multiplier for positions.
_BYTE_VALUES = np.random.default_rng(20260901).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return _LOWER[data]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column without copying; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body, at


@dataclass
class Block:
    """Consecutive texts of a batch: rows ``first`` to ``last`` (exclusive)."""

    first: int
    last: int
    raw: np.ndarray      # bytes of these texts
    bounds: np.ndarray   # where each text starts in raw, and the end of the last


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts."""
    data, at = utf8(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(at, at[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, last, data[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


@dataclass
class Words:
    """The words of a block, in order."""

    hashes: np.ndarray   # 64-bit hash of each lower-cased word
    starts: np.ndarray   # its first byte in the block
    ends: np.ndarray     # one past its last byte
    bounds: np.ndarray   # index of each text's first word, and the total


def words(block: Block) -> Words:
    """Find and hash every word of a block."""
    low = _LOWER[block.raw]
    inside = _IN_WORD[low]
    edge = np.zeros(len(low) + 1, dtype=bool)
    edge[block.bounds] = True
    before = np.zeros(len(low), dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(low), dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    bounds = np.searchsorted(starts, block.bounds)
    if len(starts) == 0:
        return Words(np.zeros(0, np.uint64), starts, ends, bounds)
    lengths = ends - starts
    at = np.flatnonzero(inside)
    first = np.zeros(len(starts), np.int64)
    np.cumsum(lengths[:-1], out=first[1:])
    place = np.arange(len(at)) - np.repeat(first, lengths)
    powers = np.ones(int(lengths.max()), np.uint64)
    np.cumprod(np.full(len(powers) - 1, _STEP), out=powers[1:])
    hashes = np.add.reduceat(_BYTE_VALUES[low[at]] * powers[place], first)
    return Words(mix(hashes + lengths.astype(np.uint64)), starts, ends, bounds)


def hash_words(text: str | None) -> np.ndarray:
    """The word hashes of a single text."""
    column = pa.array([text or ""])
    return np.concatenate([words(b).hashes for b in blocks(column)])


def shingles(found: Words, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): a hash for each run of ``k`` words within a text.

    A text of fewer than ``k`` words, but not none, has one shingle: all of it.
    """
    n = len(found.hashes)
    counts = np.diff(found.bounds)
    keep = np.maximum(counts - k + 1, (counts > 0).astype(np.int64))
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(keep, out=bounds[1:])
    starts = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], keep)
    limit = np.repeat(found.bounds[1:], keep)
    out = np.zeros(len(starts), np.uint64)
    for i in range(k):
        at = starts + i
        value = np.where(at < limit, found.hashes[np.minimum(at, n - 1)] if n else 0, np.uint64(i + 1))
        out = mix(out * _STEP + value)
    return out, bounds
