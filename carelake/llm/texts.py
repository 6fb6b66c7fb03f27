"""Vectorised word finding and hashing over the UTF-8 bytes of many texts at once.

Every function works on one contiguous byte buffer and the offsets that cut it
into texts, so a batch of documents costs a few array passes, not a Python loop
per word. Word classes are byte classes: all bytes of a non-ASCII character are
128 or above, so a class that holds all of them or none treats characters whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, whose arrays fit a processor's cache; one longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_RNG = np.random.default_rng(20240607)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

#: Everything but space and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: ASCII letters and digits, and every non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Lower-cases A-Z and keeps every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut an array of texts into runs of about ``limit`` bytes: their bytes, and the offsets of each text. A null text has no bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
        part = pc.fill_null(texts.slice(row, stop - row), "")
        width = np.int64 if pa.types.is_large_string(part.type) else np.int32
        _, places, data = part.buffers()
        offsets = np.frombuffer(places, width)[part.offset : part.offset + len(part) + 1].astype(np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        yield whole[offsets[0] : offsets[-1]], offsets - offsets[0]
        row = stop


def find_runs(marked: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values that don't cross an offset."""
    inside = np.zeros(len(marked) + 2, bool)
    inside[1:-1] = marked
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(marked))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):  # a run goes on over the border between two texts: it ends there, and another starts
        edges = np.sort(np.concatenate([edges, cuts, cuts]), kind="stable")
    return edges[0::2], edges[1::2]


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes of ``kind`` within each text: starts, ends, and the word index at which each text begins."""
    starts, ends = find_runs(kind[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``n`` positions."""
    have = _powers.get(0)
    if have is None or len(have) < n:
        size = 1 << max(20, int(n).bit_length())
        for key, base in ((0, _BASE), (1, _BASE_INVERSE)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[key] = np.multiply.accumulate(row)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit ``values``, from which :func:`span_hashes` hashes any span."""
    up, _ = _power_table(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span's values, the same wherever the span stands."""
    _, down = _power_table(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def gram_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """:func:`span_hashes` of all spans of ``size`` values."""
    _, down = _power_table(len(sums))
    return mix((sums[size:] - sums[:-size]) * down[: len(sums) - size])


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTE_VALUES[data])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word's bytes."""
    return span_hashes(byte_sums(data), starts, ends)
