"""Removal of byte strings that an earlier text already has, with suffix arrays.

A window is 50 bytes.  Its anchor is the smallest fingerprint of its 24-byte
strings, so texts meet only where they may share a window (see `passages`).
Each bucket sorts the suffixes of its distinct pieces with the difference-cover
algorithm: it sorts and names the triples at positions 1 and 2 modulo 3,
recurses on the names until they differ, orders the remaining suffixes by
their first byte and the rank of what follows, and merges both.  Equal windows
are then neighbours, which a comparison of adjacent prefixes shows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashwise.llm.passages import NO_ANCHORS, Method, Pieces, mark_repeats, uncrowded, with_new_text
from crashwise.llm.words import byte_column, byte_run_hashes, gram_hashes, sliding_least
from crashwise.sources.tables import read_table

WINDOW_BYTES = 50
GRAM_BYTES = 24
SLICE = 1 << 18


def _cut(column: pa.Array, crowded: np.ndarray = NO_ANCHORS) -> Iterator[Pieces]:
    data, offsets = byte_column(column)
    if len(data) < WINDOW_BYTES:
        return
    edge = np.zeros(len(data) + 1, dtype=np.int8)  # where windows stop or start to fit into their text
    starts, ends = offsets[:-1], offsets[1:]
    filled = ends > starts
    np.add.at(edge, np.maximum(ends - WINDOW_BYTES + 1, starts)[filled], 1)
    np.add.at(edge, ends[filled], -1)
    fits = np.cumsum(edge[:-1], dtype=np.int8) == 0
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[starts] = True
    for at in range(0, len(data) - WINDOW_BYTES + 1, SLICE):
        part = data[at: at + SLICE + WINDOW_BYTES - 1]
        least = sliding_least(gram_hashes(part, GRAM_BYTES), WINDOW_BYTES - GRAM_BYTES + 1)
        least = uncrowded(least, crowded, lambda at, part=part: byte_run_hashes(part, at, at + WINDOW_BYTES))
        fit = fits[at: at + len(least)]
        new = begins[at: at + len(least)].copy()
        new[0] = True
        new[1:] |= (least[1:] != least[:-1]) | (fit[1:] != fit[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(least)))
        first, count = first[fit[first]], count[fit[first]]
        row = np.searchsorted(offsets, first + at, side="right") - 1
        yield Pieces(row, least[first], first + at - offsets[row], count, first, first + count + WINDOW_BYTES - 1, part)


def _names(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Ranks from 1 of the values, equal for equal values, and their number."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), dtype=np.int64)
    new[1:] = ordered[1:] != ordered[:-1]
    ranks = np.cumsum(new)
    out = np.empty(len(keys), dtype=np.int64)
    out[order] = ranks
    return out, int(ranks[-1])


def _pairs(high: np.ndarray, low: np.ndarray, size: int) -> np.ndarray:
    """Numbers that order like (high, low), for low < size."""
    if int(high.max(initial=0)) >= (1 << 62) // size:
        high = _names(high)[0]
    return high * size + low


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an array of positive integers, in lexicographic order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), dtype=np.int64)
    t = np.concatenate([text.astype(np.int64), np.zeros(3, dtype=np.int64)])
    size = int(t.max()) + 1
    sampled = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    names, distinct = _names(_pairs(_pairs(t[sampled], t[sampled + 1], size), np.append(t, 0)[sampled + 2], size))
    if distinct < len(names):
        names[suffix_array(names)] = np.arange(1, len(names) + 1)
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sampled] = names
    ordered = np.empty(len(sampled), dtype=np.int64)
    ordered[names - 1] = sampled
    ordered = ordered[ordered < n]
    ranks = len(sampled) + 1
    rest = np.arange(0, n, 3)
    keys = _pairs(t[rest], rank[rest + 1], ranks)
    order = np.argsort(keys)  # no two are equal
    rest, keys = rest[order], keys[order]
    one, two = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    both = np.concatenate([rest, two])
    longer = _pairs(_pairs(t[both], t[both + 1], size), rank[both + 2], ranks)
    at = (np.arange(len(rest)) + np.searchsorted(_pairs(t[one], rank[one + 1], ranks), keys)
          + np.searchsorted(longer[len(rest):], longer[: len(rest)]))
    out = np.empty(n, dtype=np.int64)
    left = np.ones(n, dtype=bool)
    left[at] = False
    out[at] = rest
    out[left] = ordered
    return out


def _equal(data: np.ndarray, offsets: np.ndarray, piece: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the pieces' windows by their suffixes and mark where the first 50 bytes change."""
    sizes = np.diff(offsets)
    text = np.ones(len(data) + len(sizes), dtype=np.int64)  # 1 ends a piece
    text[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = data.astype(np.int64) + 2
    window = np.full(len(text), -1, dtype=np.int64)
    window[offsets[piece] + piece + offset] = np.arange(len(piece))
    order = window[suffix_array(text)]
    order = order[order >= 0]
    start = offsets[piece[order]] + offset[order]
    data = np.ascontiguousarray(data)
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    new = np.ones(len(order), dtype=bool)
    new[1:] = False
    for at in (*range(0, WINDOW_BYTES - 8, 8), WINDOW_BYTES - 8):
        values = eight[start + at]
        new[1:] |= values[1:] != values[:-1]
    return order, new


METHOD = Method(WINDOW_BYTES, lambda text: len(text.encode()), _cut,
                lambda data, offsets: np.diff(offsets) - WINDOW_BYTES + 1, _equal)


def _remaining(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    at, kept = 0, []
    for first, end in spans:
        kept.append(raw[at:first])
        at = end
    return b"".join([*kept, raw[at:]])


def _digest(key: int, text: str | None, spans: list[tuple[int, int]]) -> tuple:
    raw = (text or "").encode()
    return (key, len(raw), sum(b - a for a, b in spans), len(spans), hashlib.sha256(_remaining(raw, spans)).hexdigest())


def _clean(text: str, spans: list[tuple[int, int]]) -> str:
    return _remaining(text.encode(), spans).decode(errors="ignore")


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of `docs`, their texts without bytes that a 50-byte string of a smaller key covers.

    `key` is an integer column.  Strings never cross texts, and are judged on
    the input.  Where a removed span splits a character, what is left of the
    character goes too.  Null and short texts are unchanged; a row with a null
    key is unchanged and removes nothing; rows with the same key don't remove
    each other's text.  Other columns stay as they
    are, whatever their names.
    """
    return with_new_text(docs, text, _clean, partial(mark_repeats, docs, key, text, METHOD))


def repeated_string_removal(spark, tables_dir: str) -> DataFrame:
    """For every document, how many bytes repeat an earlier document, and a digest of the rest."""
    return mark_repeats(read_table(spark, tables_dir, "documents"), "doc_id", "text", METHOD, _digest,
                        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
