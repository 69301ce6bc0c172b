"""SentencePiece encoding and decoding: the most probable split of a text into pieces.

Pieces lie in a double-array trie: a node's child for byte b is
`base[node] + b`, and `check` there names the node.  Viterbi finds the split
with the highest sum of piece scores.  A new piece can only begin at a
white-space marker that follows other characters, so units between such places
are independent: the distinct units of a batch are solved together, one
position of all units at a time.  A character that no piece covers becomes its
UTF-8 bytes.  Decoding joins the pieces, turns bytes back and markers into
spaces, and gives back every text exactly.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashwise.llm.words import byte_column, byte_run_hashes
from crashwise.sources.tables import read_table

MARKER = "▁"
#: In the arrays a marker is one byte that UTF-8 never uses.
MARK = 0xFF
SLICE = 1 << 18
#: Units of more bytes are split one by one.
LONG_UNIT = 1_000
#: Score of a character that is written as bytes, per byte; below that of any piece.
BYTE_SCORE = -50.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces (with byte `MARK` for the marker) with log scores, the 256 byte pieces, and the trie over them."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece_at: np.ndarray

    @cached_property
    def lists(self) -> tuple[list[int], list[int], list[int], list[float]]:
        """The trie and the scores for single steps, which are faster on lists."""
        return self.base.tolist(), self.check.tolist(), self.piece_at.tolist(), self.scores.tolist()


def _marked(piece: str) -> bytes:
    return b"\xff".join(part.encode() for part in piece.split(MARKER))


def _double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for piece, number in pieces.items():
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = number
    size = 4096 + 4 * len(children)
    base, check, piece_at = np.zeros(size, np.int64), np.full(size, -1, np.int64), np.full(size, -1, np.int64)
    taken = bytearray(size)
    taken[0] = 1
    waiting, lowest, roomy = [(0, 0)], 1, 1
    for node, place in waiting:  # grows while it is read: breadth first
        own = sorted(children[node])
        if not own:
            continue
        lowest = taken.index(0, lowest)
        # Single children fill gaps; larger families look on from where the last one found room.
        free = lowest if len(own) == 1 else taken.index(0, max(lowest, roomy))
        while free <= own[0] or any(taken[free - own[0] + byte] for byte in own):
            free = taken.index(0, free + 1)
        if len(own) > 1:
            roomy = free
        at = free - own[0]
        base[place] = at
        for byte in own:
            taken[at + byte] = 1
            check[at + byte] = place
            piece_at[at + byte] = ends[children[node][byte]]
            waiting.append((children[node][byte], at + byte))
    used = taken.rindex(1) + 257
    return base[:used], check[:used], piece_at[:used]


def build_vocabulary(pieces: list[tuple[str, float]], byte_ids: list[int], usable: list[bool]) -> Vocabulary:
    """A vocabulary from (piece, log score) by id.  `usable` leaves out control and byte pieces."""
    named = {_marked(p): i for i, ((p, _), good) in enumerate(zip(pieces, usable, strict=True)) if good and p}
    if any(MARK in p.lstrip(b"\xff") for p in named):
        raise ValueError("pieces with a white-space marker after other characters are not supported")
    return Vocabulary([_marked(p) for p, _ in pieces], np.array([s for _, s in pieces]), np.array(byte_ids),
                      *_double_array(named))


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces of a SentencePiece model file.

    Unigram models bring log scores.  Other models rank their pieces, with
    whole negative scores; the rank r then gives the score -log(r + 2), as
    frequencies fall with the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = [model.get_score(i) for i in ids]
    usable = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
    if all(scores[i] <= 0 and scores[i] == int(scores[i]) for i in ids if usable[i]):
        scores = [-float(np.log(2 - s)) if s <= 0 else s for s in scores]
    return build_vocabulary([(model.id_to_piece(i), s) for i, s in zip(ids, scores, strict=True)],
                            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], usable)


def _best_splits(data: np.ndarray, first: np.ndarray, size: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi over many units at once: token ids of all units, and each unit's first token."""
    order = np.argsort(-size, kind="stable")  # units that reach a position are then a prefix
    first, size = first[order], size[order]
    longest = int(size[0]) if len(size) else 0
    place = np.cumsum(size + 1) - size - 1
    best = np.full(int((size + 1).sum()), -np.inf)
    back = np.zeros(len(best), dtype=np.int32)
    token = np.full(len(best), -1, dtype=np.int32)
    best[place] = 0
    lead = np.array([1 if b < 0xC0 or b == MARK else 2 if b < 0xE0 else 3 if b < 0xF0 else 4 for b in range(256)])
    for at in range(longest):
        live = np.arange(np.searchsorted(-size, -at, side="left"))
        live = live[np.isfinite(best[place[live] + at])]
        start = best[place[live] + at]
        char = lead[data[first[live] + at]]
        node, depth, unit = np.zeros(len(live), np.int64), 0, live
        score, width = start, char
        uncovered = np.ones(len(live), dtype=bool)
        index = np.arange(len(live))
        while len(unit):
            inside = at + depth < size[unit]
            node, unit, score, width, index = (x[inside] for x in (node, unit, score, width, index))
            step = v.base[node] + data[first[unit] + at + depth]
            fits = (v.check[step] == node) & (v.base[node] > 0)
            node, unit, score, width, index = step[fits], unit[fits], score[fits], width[fits], index[fits]
            depth += 1
            piece = v.piece_at[node]
            full = piece >= 0
            to = place[unit[full]] + at + depth
            value = score[full] + v.scores[piece[full]]
            better = value > best[to]
            to = to[better]
            best[to], back[to], token[to] = value[better], depth, piece[full][better]
            uncovered[index[full & (width == depth)]] = False
        to = place[live[uncovered]] + at + char[uncovered]
        value = start[uncovered] + BYTE_SCORE * char[uncovered]
        better = value > best[to]
        to = to[better]
        best[to], back[to], token[to] = value[better], char[uncovered][better], -1
    # Walk back from the ends of all units at once; bytes count one token each.
    owners, spots, tokens = [], [], []
    unit, at = np.arange(len(size)), size.copy()
    while len(unit):
        more = at > 0
        unit, at = unit[more], at[more]
        cell = place[unit] + at
        owners.append(unit)
        tokens.append(token[cell].astype(np.int64))
        spots.append(at - back[cell])
        at = at - back[cell]
        raw = np.flatnonzero(tokens[-1] < 0)
        if len(raw):
            width = back[cell[raw]]
            which = np.repeat(raw, width)
            offset = np.arange(len(which)) - np.repeat(np.cumsum(width) - width, width)
            bytes_ = data[first[unit[which]] + at[which] + offset]
            keep = tokens[-1] >= 0
            owners[-1] = np.concatenate([unit[keep], unit[which]])
            spots[-1] = np.concatenate([spots[-1][keep], at[which] + offset])
            tokens[-1] = np.concatenate([tokens[-1][keep], v.byte_ids[bytes_]])
    owner, spot, found = (np.concatenate([np.empty(0, np.int64), *x]) for x in (owners, spots, tokens))
    owner = order[owner]
    sort = np.lexsort((spot, owner))
    return found[sort], np.searchsorted(owner[sort], np.arange(len(size) + 1))


def _best_split(unit: bytes, v: Vocabulary) -> list[int]:
    """Viterbi over one unit, with the same result as `_best_splits`."""
    base, check, piece_at, scores = v.lists
    best, back, token = [-math.inf] * (len(unit) + 1), [0] * (len(unit) + 1), [-1] * (len(unit) + 1)
    best[0] = 0.0
    for at, byte in enumerate(unit):
        start = best[at]
        if start == -math.inf:
            continue
        char = 1 if byte < 0xC0 or byte == MARK else 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
        node, covered = 0, False
        for end in range(at + 1, len(unit) + 1):
            step = base[node] + unit[end - 1]
            if base[node] <= 0 or check[step] != node:
                break
            node = step
            piece = piece_at[node]
            if piece >= 0:
                covered |= end == at + char
                if start + scores[piece] > best[end]:
                    best[end], back[end], token[end] = start + scores[piece], end - at, piece
        if not covered and start + BYTE_SCORE * char > best[at + char]:
            best[at + char], back[at + char], token[at + char] = start + BYTE_SCORE * char, char, -1
    found, at = [], len(unit)
    while at:
        before = at - back[at]
        found += [token[at]] if token[at] >= 0 else [int(v.byte_ids[b]) for b in reversed(unit[before:at])]
        at = before
    return found[::-1]


def _all_splits(data: np.ndarray, first: np.ndarray, size: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """`_best_splits`, which takes a step for each byte of the longest unit, with long units handled one by one."""
    long = np.flatnonzero(size > LONG_UNIT)
    if not len(long):
        return _best_splits(data, first, size, v)
    short = np.flatnonzero(size <= LONG_UNIT)
    tokens, start = _best_splits(data, first[short], size[short], v)
    own = dict(zip(short.tolist(), np.split(tokens, start[1:-1]) if len(short) else [], strict=True))
    own |= {i: np.array(_best_split(data[first[i]: first[i] + size[i]].tobytes(), v), dtype=np.int64) for i in long.tolist()}
    parts = [own[i] for i in range(len(size))]
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def encode_column(column: pa.Array, v: Vocabulary) -> pa.Array:
    """Token ids of every text; null stays null and an empty text has none.

    As in SentencePiece, a text starts with one added marker.  A marker
    character in the text itself is written as bytes, so that it stays apart from a space.
    """
    out = []
    for at in range(0, len(column), 512):
        out.extend(_encode(column.slice(at, 512), v))
    lists = pa.chunked_array(out, pa.list_(pa.int32())).combine_chunks() if out else pa.array([], pa.list_(pa.int32()))
    return lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists


def _encode(column: pa.Array, v: Vocabulary) -> list[pa.Array]:
    raw, ends = byte_column(column)
    texts = np.diff(ends)
    # A marker before each text that is not empty, and one for every space.
    begin = ends[:-1] + np.cumsum(texts > 0) - (texts > 0)
    data = np.empty(len(raw) + int((texts > 0).sum()), dtype=np.uint8)
    added = np.zeros(len(data), dtype=bool)
    added[begin[texts > 0]] = True
    data[~added] = np.where(raw == 0x20, MARK, raw)
    data[added] = MARK
    new = added.copy()
    new[1:] |= (data[1:] == MARK) & (data[:-1] != MARK)
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(data)))
    one = np.concatenate([np.empty(0, np.uint64), *(
        byte_run_hashes(data[first[a]: first[b - 1] + size[b - 1]], first[a:b] - first[a], first[a:b] + size[a:b] - first[a])
        for a, b in _groups(first, size))])
    _, sample, unit = np.unique(one, return_index=True, return_inverse=True)
    tokens, start = _all_splits(data, first[sample], size[sample], v)
    count = np.diff(start)[unit]
    which = np.repeat(np.arange(len(unit)), count)
    flat = tokens[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + start[unit][which]]
    units_before = np.searchsorted(first, np.append(begin, len(data)))
    offsets = np.concatenate([[0], np.cumsum(count)])[units_before]
    lists = pa.ListArray.from_arrays(
        pa.array(offsets.astype(np.int32), mask=np.append(np.asarray(column.is_null()), False)),
        pa.array(flat.astype(np.int32)))
    return [lists]


def _groups(first: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, int]]:
    row = 0
    while row < len(first):
        end = max(row + 1, int(np.searchsorted(first, first[row] + SLICE)))
        yield row, end
        row = end


def decode_column(column: pa.Array, v: Vocabulary) -> pa.Array:
    """The texts of lists of token ids; null stays null."""
    text = np.frombuffer(b"".join(_spelled(v)), dtype=np.uint8)
    size = np.array([len(p) for p in _spelled(v)])
    begin = np.cumsum(size) - size
    out = []
    for at in range(0, len(column), 512):
        part = column.slice(at, 512)
        ids = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        lengths = pa.compute.fill_null(pa.compute.list_value_length(part), 0).to_numpy(zero_copy_only=False)
        width = size[ids]
        which = np.repeat(np.arange(len(ids)), width)
        data = text[np.arange(len(which)) - np.repeat(np.cumsum(width) - width, width) + begin[ids][which]]
        data = np.where(data == MARK, np.uint8(0x20), data).tobytes()
        ends = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(lengths)])].tolist()
        for a, b, valid in zip(ends[:-1], ends[1:], part.is_valid().to_pylist(), strict=True):
            out.append(data[a + 1: b].decode(errors="replace") if valid else None)
    return pa.array(out, pa.string())


@lru_cache(maxsize=4)
def _spelling(key: tuple[int, ...], pieces: tuple[bytes, ...]) -> list[bytes]:
    spelled = list(pieces)
    for byte, number in enumerate(key):
        spelled[number] = bytes([byte])
    return spelled


def _spelled(v: Vocabulary) -> list[bytes]:
    return _spelling(tuple(v.byte_ids.tolist()), tuple(v.pieces))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per row of `docs`: `key`, `n_tokens`, `token_ids` and
    `round_trip` (decoding gives the text back).  A null text has null ids, no
    tokens and a true round trip; an empty one has an empty list.  Null keys
    and repeated rows are kept as they are, other columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as its file, whatever the data

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = encode_column(part.column(1), v)
                same = pa.compute.equal(decode_column(ids, v), part.column(1).cast(pa.string()))
                counts = pa.compute.fill_null(pa.compute.list_value_length(ids), 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), counts.cast(pa.int64()), ids, pa.compute.fill_null(same, True)],
                    names=["id", "n_tokens", "token_ids", "round_trip"])

    schema = T.StructType([
        T.StructField("id", docs.schema[key].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())])
    return (docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(encode, schema).withColumnRenamed("id", key))


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """`encode_texts` with the pieces in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(docs, read_vocabulary(os.path.join(folder, "piece_bpe_32k.model")))


def encoded_documents(spark, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(read_table(spark, tables_dir, "documents"))
