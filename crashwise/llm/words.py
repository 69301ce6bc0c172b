"""Words of a column of texts as numpy arrays, and fingerprints of word runs.

The functions work on the UTF-8 bytes of a whole Arrow column at once.  Every
word class used here treats all bytes from 0x80 on alike, so splitting bytes
gives the same words as splitting characters.  Fingerprints are 64-bit
polynomial hashes over random byte values; a second `seed` gives an
independent one where 64 bits are not enough.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

#: Bytes that separate words when words are kept unchanged: space and the ASCII controls tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def word_table(separators: bytes) -> np.ndarray:
    """Which byte values belong to words, given the separating ones."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


@lru_cache(maxsize=4)
def _hash_base(seed: int) -> tuple[np.ndarray, int, int]:
    rng = np.random.default_rng(0xC0FFEE + seed)
    values = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    factor = int(rng.integers(1 << 61, 1 << 63)) | 1
    factor += 8 - factor % 8 - 3  # 5 modulo 8: the longest cycle of powers
    return values, factor, pow(factor, -1, 1 << 64)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash factor and of its inverse, modulo 2**64."""
    known = _POWERS.get(seed)
    if known is None or len(known[0]) < n:
        _, factor, inverse = _hash_base(seed)
        size = max(n, 1 << 16)
        both = []
        for base in (factor, inverse):
            row = np.full(size, np.uint64(base), dtype=np.uint64)
            row[0] = 1
            both.append(np.cumprod(row, dtype=np.uint64))
        known = (both[0], both[1])
        if size <= 2 * SLICE_BYTES:
            _POWERS[seed] = known
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """Fingerprints of the runs values[first:end] of a uint64 array; runs may overlap."""
    power, inverse = _powers(len(values) + 1, seed)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[end] - sums[first]) * inverse[first] + (end - first).astype(np.uint64))


def byte_column(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A text or binary column as (bytes, offsets); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    if at[-1] == at[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]: at[-1]], at - at[0]


def text_slices(column: pa.Array, size: int = SLICE_BYTES):
    """Cut a column into (first row, bytes, offsets) of about `size` bytes of whole texts."""
    data, offsets = byte_column(column)
    row, last = 0, len(offsets) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (one entry more than texts)."""
    inside = table[data]
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A fingerprint for each word, from its bytes."""
    out = np.empty(len(starts), dtype=np.uint64)
    values = _hash_base(seed)[0]
    row = 0
    while row < len(starts):
        end = max(row + 1, int(np.searchsorted(ends, starts[row] + SLICE_BYTES, side="right")))
        base = starts[row]
        out[row:end] = run_hashes(values[data[base: ends[end - 1]]], starts[row:end] - base, ends[row:end] - base, seed)
        row = end
    return out


def windows(first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every run of `size` words within one text, and each text's first run."""
    count = np.maximum(np.diff(first_word) - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(count)])
    return np.arange(first[-1]) + np.repeat(first_word[:-1] - first[:-1], count), first


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def byte_run_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """Fingerprints of the byte strings data[first:end]; they may overlap."""
    return run_hashes(_hash_base(seed)[0][data], first, end, seed)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of `size` bytes."""
    values = _hash_base(0)[0]
    power, inverse = _powers(len(data) + 1, 0)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * power[: len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[: len(data) - size + 1])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach:]) if reach < width else values
