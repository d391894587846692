"""Words of whole Arrow columns as 64-bit hashes, without a Python loop over words.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D. Every byte of a UTF-8 sequence beyond ASCII is at least 0x80, so splitting
bytes gives the same words as splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

# Texts are hashed in slices of about this many bytes, so that the temporary
# arrays of a task stay small whatever an Arrow batch holds. Passes that reduce
# each slice to what is distinct in it can ask for larger ones.
SLICE_BYTES = 512 << 10
LARGE_SLICE_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def byte_values(lower: bool, between: bytes = b" \t\n\v\f\r") -> np.ndarray:
    """A value for every byte: 0 for those that stand between words; with ``lower``, A to Z count as a to z."""
    values = mix(np.arange(1, 257, dtype=_U64)) | _U64(1)
    values[list(between)] = 0
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {lower: byte_values(lower) for lower in (False, True)}
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``, kept between calls."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = 1 << max(12, int(n - 1).bit_length())
        have = np.full(size, base, dtype=_U64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size <= 2 * LARGE_SLICE_BYTES:
            _POWERS[base] = have
    return have[:n]


def slices(texts: pa.Array, size: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts: (first row, bytes, text offsets in them).

    A run has about ``size`` bytes. Null texts are empty. A text longer than a
    run gets one of its own. After the last one, memory that Arrow holds in
    reserve goes back to the system, since workers outlive their tasks.
    """
    size = size or SLICE_BYTES
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield at, raw[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end
    pa.default_memory_pool().release_unused()


def word_starts(raw: np.ndarray, offsets: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Byte position of every word's first byte."""
    inside = (_VALUES[False][raw] if values is None else values) != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = inside[edges]
    return np.flatnonzero(first)


def hash_words(raw: np.ndarray, offsets: np.ndarray, lower: bool = False, values: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the position of each text's first word among them (one more at the end).

    ``values`` are other byte values than the usual ones, see ``byte_values``.
    """
    if not len(raw):
        return np.zeros(0, _U64), np.zeros(len(offsets), np.int64)
    values = (_VALUES[lower] if values is None else values)[raw]
    starts = word_starts(raw, offsets, values)
    if not len(starts):
        return np.zeros(0, _U64), np.zeros(len(offsets), np.int64)
    values *= _powers(_BASE, len(raw))
    words = np.add.reduceat(values, starts) * _powers(_INVERSE, len(raw))[starts]
    return mix(words), np.searchsorted(starts, offsets)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; run i starts at word i."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, _U64)
    sums = np.zeros(len(words) + 1, _U64)
    np.cumsum(words * _powers(_BASE, len(words)), out=sums[1:])
    return mix((sums[length:] - sums[:n]) * _powers(_INVERSE, len(words))[:n] + _U64(length))
