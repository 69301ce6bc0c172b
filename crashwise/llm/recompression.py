"""Removal of word runs that an earlier text already has, found by recompression.

A window is 13 words.  Rounds rewrite every text's word sequence: a run of one
name becomes a new name, and so does each pair of a "left" and a "right" name,
where a coin that the name itself determines decides its side.  A new name is a
fingerprint of the names it replaces, so all tasks name alike without asking
each other, and equal word runs get the same names inside.  Each name also
knows the words that it depends on: its own and those of the neighbours that
could have changed it.

A window is known by the highest symbols that depend on its words alone.  Texts
go through three exchanges, all of them packed and free of text:

1. Chunks of texts send 32 bits for each different group of such symbols and
   learn which ones other texts have.
2. Of the windows with shared symbols, chunks send 128-bit fingerprints of the
   words, each once with the smallest key that has it.
3. Chunks learn which of these windows a smaller key has.

Both kinds of messages are spread by fingerprints, so neither a passage that
very many texts share nor one in many different surroundings fills a bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashwise.llm.passages import (CHUNK_BYTES, apply_spans, chunk_of, marked_texts, packed_keys, result_fields, return_shared,
                                    send_anchors, shared_keys, sources_of, whole_copies, with_new_text, with_rows)
from crashwise.llm.words import WHITE_SPACE, find_words, mix, run_hashes, text_slices, windows, word_hashes, word_table
from crashwise.sources.tables import read_table

WINDOW_WORDS = 13
ROUNDS = 2
SEPARATED = word_table(WHITE_SPACE)


def _reach_left(low, text, at, needed):
    """Bounds that take in the name before, where needed; at a text's start, a place outside the text."""
    before = np.maximum(at - 1, 0)
    return np.where(needed, np.where((at > 0) & (text[before] == text[at]), low[before], low[at] - 1), low[at])


def _reach_right(high, text, at, needed):
    after = np.minimum(at + 1, len(text) - 1)
    return np.where(needed, np.where((after > at) & (text[after] == text[at]), high[after], high[at] + 1), high[at])


def _rewrite(name, low, high, text, step: int):
    """One round: names of runs, then of pairs.  low and high bound the words that a name depends on."""
    n = len(name)
    same = np.zeros(n + 1, dtype=bool)
    same[1:n] = (name[1:] == name[:-1]) & (text[1:] == text[:-1])
    first = np.flatnonzero(~same[:n])
    size = np.diff(np.append(first, n))
    last = first + size - 1
    # A run ends where a neighbour differs, so it depends on that neighbour too.
    low, high = _reach_left(low, text, first, first > -1), _reach_right(high, text, last, last > -1)
    text = text[first]
    name = np.where(size > 1, mix(name[first] * np.uint64(2 * step + 3) + size.astype(np.uint64)), name[first])

    coin = (mix(name + np.uint64(step)) & np.uint64(1)).astype(bool)
    m = len(name)
    joined = np.zeros(m + 1, dtype=bool)  # with the name before
    joined[1:m] = ~coin[:-1] & coin[1:] & (text[1:] == text[:-1])
    head = np.flatnonzero(~joined[:m])
    pair = joined[head + 1]
    tail = head + pair
    # A name that stays alone does so because of the neighbour on its open side.
    low = _reach_left(low, text, head, ~pair & coin[head])
    high = _reach_right(high, text, tail, ~pair & ~coin[head])
    new = np.where(pair, mix(name[head] * np.uint64(0x9E3779B97F4A7C15) + name[tail] + np.uint64(step)), name[head])
    return new, low, high, text[head]


def window_symbols(hashes: np.ndarray, first_word: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For the windows that start at the words `begin`, a fingerprint of the highest symbols inside.

    Inside are those that depend on the window's words alone, so equal windows
    have the same ones wherever they stand.  A window without any, such as one
    word repeated, has a fingerprint of its words.
    """
    text = np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))
    name, low, high = mix(hashes), np.arange(len(hashes)), np.arange(len(hashes)) + 1
    for step in range(1, ROUNDS + 1):
        name, low, high, text = _rewrite(name, low, high, text, step)
    first, end = np.searchsorted(low, begin), np.searchsorted(high, begin + WINDOW_WORDS, side="right")
    none = end <= first
    symbols = run_hashes(name, first, np.maximum(first, end))
    symbols[none] = run_hashes(hashes, begin[none], begin[none] + WINDOW_WORDS)
    return symbols


@dataclass
class _Windows:
    """All windows of some texts: each one's text row, first word in the text, and symbols (`anchor`)."""

    row: np.ndarray
    first: np.ndarray
    anchor: np.ndarray
    begin: np.ndarray
    words: Callable[[int], np.ndarray]

    def fingerprints(self, some: np.ndarray, seed: int = 0) -> np.ndarray:
        return run_hashes(self.words(seed), self.begin[some], self.begin[some] + WINDOW_WORDS, seed)


def _windows(column: pa.Array) -> Iterator[_Windows]:
    for row, data, offsets in text_slices(column):
        starts, ends, first_word = find_words(data, offsets, SEPARATED)
        begin, first = windows(first_word, WINDOW_WORDS)
        if len(begin):
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            words = partial(word_hashes, data, starts, ends)
            yield _Windows(text + row, begin - first_word[text], window_symbols(words(), first_word, begin), begin, words)


def _send_windows(buckets: int):
    """Send 128-bit fingerprints of a chunk's windows whose symbols other texts have too, each once."""

    def send(texts: pa.Table, shared: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        if len(texts) and len(shared):
            column, keys, _ = sources_of(texts, shared.filter(pa.compute.is_valid(shared.column("copy"))))
            known = shared_keys(shared.filter(pa.compute.is_null(shared.column("copy"))))
            for w in _windows(column) if len(known) else ():
                packed = packed_keys(w.anchor, buckets)
                some = np.flatnonzero(known[np.minimum(np.searchsorted(known, packed), len(known) - 1)] == packed)
                found.append((w.fingerprints(some), w.fingerprints(some, 1), keys[w.row[some]]))
        one, two, owner = (np.concatenate(x) for x in zip(*found, strict=True))
        _, at, place = np.unique(one, return_index=True, return_inverse=True)
        least, most = np.full(len(at), np.iinfo(np.int64).max), np.full(len(at), np.iinfo(np.int64).min)
        np.minimum.at(least, place, owner)
        np.maximum.at(most, place, owner)
        bucket = mix(one[at]) % np.uint64(buckets)
        order = np.lexsort((at, bucket))  # neighbours in the text stay together, which packs well
        used, cut = np.unique(bucket[order], return_index=True)
        columns = {"one": one[at], "two": two[at], "owner": least, "more": most - least}
        chunk = texts.column("chunk")[0].as_py() if len(texts) else None
        return pa.table({"bucket": pa.array(used.astype(np.int32)), "chunk": pa.array([chunk] * len(used), pa.int32())} | {
            name: pa.array([x.tobytes() for x in np.split(values[order], cut[1:])][: len(used)], pa.binary())
            for name, values in columns.items()})

    return send


def _first_owners(table: pa.Table) -> pa.Table:
    """Return to each chunk those of its windows that a smaller key has, with the smallest such key."""
    parts = {name: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
             for name, kind in (("one", np.uint64), ("two", np.uint64), ("owner", np.int64), ("more", np.int64))}
    one, two, owner, more = (np.concatenate(x) for x in parts.values())
    order = np.lexsort((two, one))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
    groups = np.flatnonzero(new)
    held = np.empty(len(order), dtype=np.int64)
    held[order] = np.repeat(np.minimum.reduceat(owner[order], groups), np.diff(np.append(groups, len(order))))
    useful = held < owner + more
    cuts = np.cumsum([len(x) for x in parts["one"]])[:-1]
    some = np.split(useful, cuts)
    return pa.table({"chunk": table.column("chunk")} | {
        name: pa.array([x[s].tobytes() for x, s in zip(np.split(values, cuts), some, strict=True)], pa.binary())
        for name, values in (("one", one), ("held", held))})


def _repeated_spans(column: pa.Array, keys: np.ndarray, found: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    one, held = (np.frombuffer(b"".join(found.column(name).to_pylist()), kind) for name, kind in (("one", np.uint64), ("held", np.int64)))
    order = np.argsort(one)
    one, held = one[order], held[order]
    for w in _windows(column) if len(one) else ():
        own = w.fingerprints(np.arange(len(w.begin)))
        at = np.minimum(np.searchsorted(one, own), len(one) - 1)
        hit = np.flatnonzero((one[at] == own) & (held[at] < keys[w.row]))
        new = np.ones(len(hit) + 1, dtype=bool)  # windows that follow one another are one span
        new[1:-1] = (np.diff(hit) > 1) | (w.row[hit[1:]] != w.row[hit[:-1]])
        edge = np.flatnonzero(new)
        first, last = hit[edge[:-1]], hit[edge[1:] - 1]
        yield w.row[first], w.first[first], w.first[last] + WINDOW_WORDS


def mark_repeated_runs(docs: DataFrame, key: str, text: str, result: Callable, schema: str, carry: list[str] | None = None) -> DataFrame:
    """One row per text: `result(key, text, spans)` gives its values; the columns in `carry` follow unchanged.

    `spans` are the words covered by windows that also start in a text with a
    smaller key, as separate (first, end) pairs in order.
    """
    carry = carry or []
    texts, size = with_rows(docs, key, text, carry)
    chunks = size // CHUNK_BYTES + 1
    dealt = texts.select(chunk_of(chunks), "row", "id", "text", "others")
    copies = whole_copies(texts)
    copies = copies.select(chunk_of(chunks, "copy"), "copy")
    sent = dealt.groupBy("chunk").cogroup(copies.groupBy("chunk")).applyInArrow(
        send_anchors(_windows, chunks), "bucket int, chunk int, keys binary")
    shared = sent.groupBy("bucket").applyInArrow(return_shared, "chunk int, bucket int, keys binary")
    compared = dealt.groupBy("chunk").cogroup(
        shared.unionByName(copies, allowMissingColumns=True).groupBy("chunk")).applyInArrow(
        _send_windows(chunks), "bucket int, chunk int, one binary, two binary, owner binary, more binary")
    found = compared.groupBy("bucket").applyInArrow(_first_owners, "chunk int, one binary, held binary")
    apply = apply_spans(_repeated_spans, lambda value: len(value.encode().split()), WINDOW_WORDS, result, result_fields(schema))
    return marked_texts(dealt, found, copies, apply, schema, carry)


def _kept_words(text: str, spans: list[tuple[int, int]]) -> tuple[int, list[bytes]]:
    words = text.encode().split()  # bytes split at the same ASCII white space
    at, kept = 0, []
    for first, end in spans:
        kept += words[at:first]
        at = end
    return len(words), kept + words[at:]


def _digest(key: int, text: str | None, spans: list[tuple[int, int]]) -> tuple:
    words, kept = _kept_words(text or "", spans)
    return key, words, words - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def _clean(text: str, spans: list[tuple[int, int]]) -> str:
    return b" ".join(_kept_words(text, spans)[1]).decode()


def remove_repeated_word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of `docs`, their texts without words that a 13-word run of a smaller key covers.

    `key` is an integer column.  Words are separated by ASCII white space and
    compared unchanged; runs are judged on the input.  A changed text has its
    kept words joined by single spaces.  Null and short texts are unchanged; a
    row with a null key is unchanged and removes nothing; rows with the same key
    don't remove each other's words.  Other columns stay as they
    are, whatever their names.
    """
    return with_new_text(docs, text, _clean, partial(mark_repeated_runs, docs, key, text))


def repeated_word_removal(spark, tables_dir: str) -> DataFrame:
    """For every document, how many words repeat an earlier document, and a digest of the rest."""
    return mark_repeated_runs(read_table(spark, tables_dir, "documents"), "doc_id", "text", _digest,
                              "doc_id long, n_words long, n_removed long, kept_sha256 string")
