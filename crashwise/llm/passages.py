"""Windows of text that also start in a text with a smaller key, found without comparing texts pairwise.

A method cuts every text into pieces: neighbouring windows that agree on an
anchor, a fingerprint which depends on the window's content alone.  Equal
windows thus have equal anchors, and only pieces whose anchor occurs in
several texts go on:

1. Of texts that are equal as a whole only the one with the smallest key goes
   on; the others repeat it from end to end.
2. Tasks holding a chunk of texts send each chunk's distinct anchors, packed
   into binary rows by bucket, and learn which occur elsewhere.
3. Each chunk sends its distinct pieces with such anchors, again packed, to
   their anchors' buckets.  However many copies of a passage a chunk holds, it
   sends one.
4. The method finds equal windows within a bucket, and every window gets the
   smallest key that holds it.
5. The bucket tells each chunk which windows of its pieces a smaller key has.

A phrase that very many texts have in different surroundings gives a new piece
for each of them, all with one anchor.  The windows of such crowded anchors
have a fingerprint of the whole window as their anchor instead, which spreads
them over all buckets; those that only one text has then stay where they are.

All steps that read the texts share one shuffle of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashwise.llm.joins import join_owners
from crashwise.llm.words import byte_column, byte_run_hashes, mix

#: Text that one task holds at a time.
CHUNK_BYTES = 4 << 20
#: Buckets of pieces for each chunk of texts.
PIECE_BUCKETS = 2
#: Pieces with one anchor, about 80 bytes each, that a bucket takes.
CROWD_PIECES = 2_000
#: One text in so many is read to find the crowded anchors.
CROWD_SAMPLE = 64
NO_ANCHORS = np.empty(0, np.uint64)
FOUND = ("ids", "offset", "run", "held")
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


@dataclass
class Pieces:
    """Runs of windows with one anchor: text row, anchor, first window in the text, windows, and the bytes they span."""

    row: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    count: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray


@dataclass
class Method:
    """How to compare windows of `width` units.

    `units` counts a text's units, `cut` makes pieces of texts, given the sorted
    crowded anchors as `crowded`, and `windows` counts each piece's windows.  `equal` orders all windows of a bucket's
    pieces and marks where, in that order, a new group of equal ones begins.
    """

    width: int
    units: Callable[[str], int]
    cut: Callable[..., Iterator[Pieces]]
    windows: Callable[[np.ndarray, np.ndarray], np.ndarray]
    equal: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def uncrowded(anchors: np.ndarray, crowded: np.ndarray, fingerprints: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The windows' anchors, the crowded ones replaced by `fingerprints` of the whole windows at these places."""
    if len(crowded):
        at = np.flatnonzero(crowded[np.minimum(np.searchsorted(crowded, anchors), len(crowded) - 1)] == anchors)
        if len(at):
            anchors = anchors.copy()
            anchors[at] = fingerprints(at)
    return anchors


def _crowded_anchors(texts: DataFrame, method: Method) -> np.ndarray:
    """Anchors of too many different pieces for one bucket, estimated from a share of the texts.

    The estimate decides where windows are compared, not which ones are equal.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in method.cut(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(p.anchor.view(np.int64)), pa.array(_piece_ids(p).view(np.int64))],
                                                 names=["anchor", "piece"])

    counts = (texts.where(F.pmod(F.hash("row"), F.lit(CROWD_SAMPLE)) == 0).select("text")
              .mapInArrow(pieces, "anchor long, piece long").distinct().groupBy("anchor").count())
    found = counts.where(F.col("count") * CROWD_SAMPLE >= CROWD_PIECES).select("anchor").collect()
    return np.sort(np.array([row["anchor"] for row in found], dtype=np.int64).view(np.uint64))


def with_rows(docs: DataFrame, key: str, text: str, carry: list[str]) -> tuple[DataFrame, int]:
    """Columns id, text, others and row (a fingerprint of key and text), and the bytes of all texts."""
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"),
                        F.struct(F.lit(0).alias("_"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(carry))).alias("others"))
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return named.withColumn("row", F.xxhash64("id", "text")), total


def chunk_of(chunks: int, row: str = "row") -> Column:
    return F.pmod(row, F.lit(chunks)).cast("int").alias("chunk")


def whole_copies(texts: DataFrame) -> DataFrame:
    """Rows whose whole text a smaller key has too."""
    prints = texts.where("id is not null and text is not null").select(
        "row", "id", F.xxhash64("text").alias("one"), F.hash("text").alias("two"), F.octet_length("text").alias("size"))
    owners = prints.groupBy("one", "two", "size").agg(F.min("id").alias("owner"), F.max("id").alias("last"))
    return (join_owners(prints, owners.where("owner < last"), ["one", "two", "size"]).where("owner < id")
            .select(F.col("row").alias("copy")))


def sources_of(texts: pa.Table, copies: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts, keys and fingerprints of the rows of a chunk that take part."""
    some = pa.compute.and_(pa.compute.is_valid(texts.column("id")), pa.compute.invert(
        pa.compute.is_in(texts.column("row"), value_set=copies.column("copy").combine_chunks())))
    texts = texts.filter(some)
    return (texts.column("text").combine_chunks(), texts.column("id").to_numpy().astype(np.int64),
            texts.column("row").to_numpy().astype(np.int64))


def packed_runs(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The runs of an array that stop at `ends` as one binary value each."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * values.itemsize
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), data]).cast(pa.binary())


def unpacked_runs(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed runs, and where each run starts (one entry more than runs)."""
    data, offsets = byte_column(column)
    return np.frombuffer(data.tobytes(), kind), offsets // np.dtype(kind).itemsize


def packed_keys(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 further bits of an anchor, in one number."""
    spread = mix(anchors)
    return ((spread >> HALF) % np.uint64(buckets) << HALF) | (spread & LOW)


def send_anchors(cut: Callable[[pa.Array], Iterator], buckets: int):
    """Send a chunk's different anchors, packed by bucket; `cut` yields text rows (`row`) and their anchors (`anchor`)."""

    def send(table: pa.Table, copies: pa.Table) -> pa.Table:
        texts, ids, _ = sources_of(table, copies)
        found = [(ids[p.row], packed_keys(p.anchor, buckets)) for p in cut(texts)]
        owner = np.concatenate([np.empty(0, np.int64), *(x for x, _ in found)])
        packed = np.concatenate([np.empty(0, np.uint64), *(x for _, x in found)])
        order = np.lexsort((owner, packed))
        packed, owner = packed[order], owner[order]
        new = np.ones(len(packed), dtype=bool)
        new[1:] = packed[1:] != packed[:-1]
        second = np.zeros(len(packed), dtype=bool)  # an anchor of two texts of this chunk is sent twice
        second[1:] = ~new[1:] & (owner[1:] != owner[:-1])
        twice = np.unique(packed[second])
        packed = np.sort(np.concatenate([packed[new], twice]))
        used, at = np.unique(packed >> HALF, return_index=True)
        keys = (packed & LOW).astype(np.uint32)
        chunk = table.column("chunk")[0].as_py() if len(table) else None
        return pa.table({"bucket": pa.array(used.astype(np.int32)), "chunk": pa.array([chunk] * len(used), pa.int32()),
                         "keys": packed_runs(keys, np.append(at[1:], len(keys))[: len(used)])})

    return send


def return_shared(table: pa.Table) -> pa.Table:
    """Of a bucket's anchors, return to each chunk those that were sent more than once."""
    keys, begin = unpacked_runs(table.column("keys"), np.uint32)
    part = np.repeat(np.arange(len(table), dtype=np.uint64), np.diff(begin))
    sent = np.sort(keys.astype(np.uint64) << HALF | part)
    first = np.flatnonzero(np.append(True, sent[1:] >> HALF != sent[:-1] >> HALF)[: len(sent)])
    count = np.diff(np.append(first, len(sent)))
    kept = np.unique(sent[np.repeat(count > 1, count)])
    kept = np.sort((kept & LOW) << HALF | kept >> HALF)  # by chunk, then by anchor
    ends = np.searchsorted(kept >> HALF, np.arange(len(table), dtype=np.uint64), side="right")
    return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"),
                     "keys": packed_runs((kept & LOW).astype(np.uint32), ends)})


def shared_keys(shared: pa.Table) -> np.ndarray:
    """The packed anchors that `return_shared` returned to a chunk, sorted."""
    keys, begin = unpacked_runs(shared.column("keys"), np.uint32)
    return np.sort(np.repeat(shared.column("bucket").to_numpy().astype(np.uint64), np.diff(begin)) << HALF | keys)


def _piece_prints(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return byte_run_hashes(data, begin, end, seed=1)


def _piece_ids(p: Pieces) -> np.ndarray:
    """Fingerprints of the pieces' bytes and anchors."""
    return _piece_prints(p.data, p.begin, p.end) ^ p.anchor


def _send_pieces(method: Method, buckets: int):
    """Send a chunk's distinct pieces that other texts may share, one packed row for each bucket."""

    def send(texts: pa.Table, shared: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        pieces: list[bytes] = []
        if len(texts) and len(shared):
            column, keys, _ = sources_of(texts, shared.filter(pa.compute.is_valid(shared.column("copy"))))
            shared = shared.filter(pa.compute.is_null(shared.column("copy")))
            known = shared_keys(shared)
            for p in method.cut(column) if len(known) else ():
                packed = packed_keys(p.anchor, buckets)
                some = known[np.minimum(np.searchsorted(known, packed), len(known) - 1)] == packed
                p = Pieces(*(x[some] for x in (p.row, p.anchor, p.first, p.count, p.begin, p.end)), p.data)
                found.append((mix(p.anchor) % np.uint64(PIECE_BUCKETS * buckets), _piece_ids(p), keys[p.row]))
                raw = p.data.tobytes()
                pieces.extend(raw[a:b] for a, b in zip(p.begin.tolist(), p.end.tolist(), strict=True))
        bucket, ids, owner = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((owner, ids, bucket))
        bucket, ids, owner = bucket[order], ids[order], owner[order]
        new = np.ones(len(ids), dtype=bool)
        new[1:] = ids[1:] != ids[:-1]
        head = np.flatnonzero(new)
        last = owner[np.append(head[1:], len(ids)) - 1] if len(ids) else owner
        used, at = np.unique(bucket[head], return_index=True)
        ends = np.append(at[1:], len(head))[: len(used)]
        own = [pieces[i] for i in order[head].tolist()]
        size = np.fromiter(map(len, own), np.int32, len(own))
        data = np.frombuffer(b"".join(own), np.uint8)
        chunk = texts.column("chunk")[0].as_py() if len(texts) else None
        return pa.table({
            "bucket": pa.array(used.astype(np.int32)), "chunk": pa.array([chunk] * len(used), pa.int32()),
            "ids": packed_runs(ids[head], ends), "owner": packed_runs(owner[head], ends), "last": packed_runs(last, ends),
            "size": packed_runs(size, ends), "data": packed_runs(data, np.append(0, np.cumsum(size, dtype=np.int64))[ends])})

    return send


def _first_owners(method: Method):
    """For each chunk's pieces, the windows that a smaller key has, and the smallest such key."""

    def find(table: pa.Table) -> pa.Table:
        sent, begins = unpacked_runs(table.column("ids"), np.uint64)
        last, size = (unpacked_runs(table.column(name), kind)[0] for name, kind in (("last", np.int64), ("size", np.int32)))
        ids, at, piece_of = np.unique(sent, return_index=True, return_inverse=True)
        owner = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(owner, piece_of, unpacked_runs(table.column("owner"), np.int64)[0])
        size = size.astype(np.int64)
        begin = np.cumsum(size) - size
        raw = b"".join(table.column("data").to_pylist())
        data = np.frombuffer(b"".join(raw[a:a + n] for a, n in zip(begin[at].tolist(), size[at].tolist(), strict=True)),
                             np.uint8)
        offsets = np.concatenate([[0], np.cumsum(size[at])])

        counts = method.windows(data, offsets)
        piece = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        held = owner[piece]
        # A piece that alone has its anchor shares no window with another one.
        _, anchor, pieces = np.unique(ids ^ _piece_prints(data, offsets[:-1], offsets[1:]), return_inverse=True, return_counts=True)
        met = pieces[anchor] > 1
        if met.any():
            some = np.flatnonzero(met[piece])
            sizes = np.diff(offsets)
            order, new = method.equal(data[np.repeat(met, sizes)], np.concatenate([[0], np.cumsum(sizes[met])]),
                                      (np.cumsum(met) - 1)[piece[some]], offset[some])
            order, groups = some[order], np.flatnonzero(new)
            held[order] = np.repeat(np.minimum.reduceat(held[order], groups), np.diff(np.append(groups, len(order))))
        cut = np.ones(len(piece), dtype=bool)
        cut[1:] = (piece[1:] != piece[:-1]) | (held[1:] != held[:-1])
        start = np.flatnonzero(cut)
        run = np.diff(np.append(start, len(piece)))
        first_run = np.searchsorted(piece[start], np.arange(len(ids) + 1))

        which, runs = expanded(first_run[piece_of], first_run[piece_of + 1])
        useful = held[start[runs]] < last[which]
        which, runs = which[useful], runs[useful]
        ends = np.searchsorted(which, begins[1:])
        return pa.table({"chunk": table.column("chunk")} | {name: packed_runs(values, ends) for name, values in zip(
            FOUND, (sent[which], offset[start[runs]], run[runs], held[start[runs]]), strict=True)})

    return find


def expanded(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges begin[i]:end[i], with each one's i."""
    size = end - begin
    which = np.repeat(np.arange(len(size)), size)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + begin[which]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same units in separate spans, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _piece_spans(method: Method):
    """The spans of a chunk's texts that the buckets found in smaller keys: text rows, first units and ends."""

    def spans(column: pa.Array, keys: np.ndarray, found: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        ids, offset, run, held = (
            np.frombuffer(b"".join(found.column(k).to_pylist()), np.uint64 if k == "ids" else np.int64) for k in FOUND)
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        for p in method.cut(column) if len(ids) else ():
            own = _piece_ids(p)
            which, at = expanded(np.searchsorted(ids, own), np.searchsorted(ids, own, side="right"))
            at = order[at]
            earlier = held[at] < keys[p.row[which]]
            which, at = which[earlier], at[earlier]
            first = p.first[which] + offset[at]
            yield p.row[which], first, first + run[at] + method.width - 1

    return spans


def apply_spans(find: Callable, units_of: Callable[[str], int], width: int, result: Callable, fields: list[tuple[str, pa.DataType]]):
    """Hand each text's repeated spans, as `find` gives them, to `result`."""

    def apply(texts: pa.Table, found: pa.Table) -> pa.Table:
        copies = found.filter(pa.compute.is_valid(found.column("copy")))
        found = found.filter(pa.compute.is_null(found.column("copy")))
        spans: dict[int, list[tuple[int, int]]] = {}
        if len(found):
            column, keys, rows = sources_of(texts, copies)
            for at, first, end in find(column, keys, found):
                for row, a, b in zip(rows[at].tolist(), first.tolist(), end.tolist(), strict=True):
                    spans.setdefault(row, []).append((a, b))
        whole = set(copies.column("copy").to_pylist())
        out = []
        for row, key, text in zip(texts.column("row").to_pylist(), texts.column("id").to_pylist(), texts.column("text"),
                                  strict=True):
            text = text.as_py()
            if row in whole:
                units = units_of(text)
                out.append(result(key, text, [(0, units)] if units >= width else []))
            else:
                out.append(result(key, text, _merged(spans[row]) if row in spans else []))
        columns = list(zip(*out, strict=True)) or [[]] * len(fields)
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(fields, columns, strict=True)}
                        | {"others": texts.column("others")})

    return apply


def mark_repeats(docs: DataFrame, key: str, text: str, method: Method, result: Callable, schema: str,
                 carry: list[str] | None = None) -> DataFrame:
    """One row per text: `result(key, text, spans)` gives its values; the columns in `carry` follow unchanged.

    `spans` are the units covered by windows that also start in a text with a
    smaller key, as separate (first, end) pairs in order.  Rows with a null key
    or text take no part and have none; rows with the same key don't count
    against each other.
    """
    carry = carry or []
    texts, size = with_rows(docs, key, text, carry)
    chunks = size // CHUNK_BYTES + 1
    if size >= CROWD_PIECES:  # a piece takes more than a byte
        method = replace(method, cut=partial(method.cut, crowded=_crowded_anchors(texts, method)))
    dealt = texts.select(chunk_of(chunks), "row", "id", "text", "others")
    copies = whole_copies(texts)
    copies = copies.select(chunk_of(chunks, "copy"), "copy")
    sent = dealt.groupBy("chunk").cogroup(copies.groupBy("chunk")).applyInArrow(
        send_anchors(method.cut, chunks), "bucket int, chunk int, keys binary")
    shared = sent.groupBy("bucket").applyInArrow(return_shared, "chunk int, bucket int, keys binary")
    pieces = dealt.groupBy("chunk").cogroup(
        shared.unionByName(copies, allowMissingColumns=True).groupBy("chunk")).applyInArrow(
        _send_pieces(method, chunks),
        "bucket int, chunk int, ids binary, owner binary, last binary, size binary, data binary")
    found = pieces.groupBy("bucket").applyInArrow(
        _first_owners(method), "chunk int, " + ", ".join(f"{k} binary" for k in FOUND))
    find = apply_spans(_piece_spans(method), method.units, method.width, result, result_fields(schema))
    return marked_texts(dealt, found, copies, find, schema, carry)


def result_fields(schema: str) -> list[tuple[str, pa.DataType]]:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return [(x.split()[0], kinds[x.split()[1]]) for x in schema.split(", ")]


def marked_texts(dealt: DataFrame, found: DataFrame, copies: DataFrame, apply: Callable, schema: str, carry: list[str]) -> DataFrame:
    """Bring what was found back to the texts' chunks; the columns in `carry` follow the results."""
    out = T.StructType([*T.StructType.fromDDL(schema).fields, dealt.schema["others"]])
    marked = dealt.groupBy("chunk").cogroup(
        found.unionByName(copies, allowMissingColumns=True).groupBy("chunk")).applyInArrow(apply, out)
    return marked.select(*(name for name, _ in result_fields(schema)), *(F.col("others")[f"c{i}"].alias(c) for i, c in enumerate(carry)))


def with_new_text(docs: DataFrame, text: str, cut: Callable, mark: Callable[..., DataFrame]) -> DataFrame:
    """All rows and columns of `docs` with the text that `cut(text, spans)` leaves where `mark` finds spans."""
    others = [c for c in docs.columns if c != text]
    marked = mark(lambda _, value, spans: (cut(value, spans) if spans else value,), "new_text string", others)
    places = {c: i + 1 for i, c in enumerate(others)} | {text: 0}
    return marked.toDF(*(f"_{i}" for i in range(len(docs.columns)))).select(
        *(F.col(f"_{places[c]}").alias(c) for c in docs.columns))
