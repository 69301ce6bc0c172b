"""BPE encoding that reuses the chunks that texts share.

A rolling hash over 16 bytes picks the cuts, so a passage is cut alike in
whatever text it stands.  Chunks that occur more than once are counted over
all texts, and the ones that save most are encoded once, before the texts are.
Each task remembers further chunks, and the words in them, as it meets them.

A cut may run through a word, so both sides of a join don't simply add up.
Joins are repaired: the text around a cut is encoded again as a whole, widened
to the next white space on both sides.  From there on both encodings agree,
because the tokenizer splits at white space before it merges, and nothing it
does to a text (composing characters, lower case, special tokens) reaches
across.  Text without white space is thus encoded as one piece.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashwise.llm.words import WHITE_SPACE, byte_run_hashes, gram_hashes, text_slices, word_table
from crashwise.sources.tables import read_table

HASHED_BYTES = 16
#: One place in so many is a cut.
CHUNK_BYTES = 512
#: The shared chunks encoded beforehand: at most this many, each at most this long, so 32 MB in all.
SHARED_CHUNKS = 8_192
LONGEST_SHARED = 4_096
#: What a task remembers at most: bytes of different words, and chunks.
REMEMBERED_BYTES = 6 << 20
REMEMBERED_CHUNKS = 8_192

IN_WORD = word_table(WHITE_SPACE)
SPARK_TYPES = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.int32()): "array<int>"}


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into chunks and joins: the pieces' limits, and whether a piece is a chunk.

    Every piece within a text begins at white space, and joins hold the cuts.
    """
    if len(data) < HASHED_BYTES:
        return np.unique(offsets), np.ones(max(len(np.unique(offsets)) - 1, 0), dtype=bool)
    cuts = np.flatnonzero(gram_hashes(data, HASHED_BYTES) % np.uint64(CHUNK_BYTES) == 0) + HASHED_BYTES
    text = np.searchsorted(offsets, cuts, side="right") - 1
    inside = (cuts < len(data)) & (cuts - offsets[text] >= HASHED_BYTES)
    cuts, text = cuts[inside], text[inside]
    white = np.flatnonzero(~IN_WORD[data])
    place = np.searchsorted(white, cuts)
    padded = np.concatenate([[-1], white, [len(data)]])
    first = np.maximum(padded[place], offsets[text])  # the join's limits: the white space before the cut, and from it on
    end = np.minimum(padded[place + 1], offsets[text + 1])
    limits = np.unique(np.concatenate([offsets, first, end]))
    joins = np.zeros(len(limits), dtype=np.int64)
    np.add.at(joins, np.searchsorted(limits, first), 1)
    np.add.at(joins, np.searchsorted(limits, end), -1)
    return limits, np.cumsum(joins)[:-1] == 0


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_slices(batch.column("text")):
            limits, chunk = _pieces(data, offsets)
            first, end = limits[:-1][chunk], limits[1:][chunk]
            short = end - first <= LONGEST_SHARED
            first, end = first[short], end[short]
            found, at, copies = np.unique(byte_run_hashes(data, first, end), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array((end - first)[at]), pa.array(copies)],
                                             names=["chunk", "size", "copies"])


def _find_chunks(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text of each wanted chunk, once for each task that has it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = np.ones(len(wanted), dtype=bool)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                limits, chunk = _pieces(data, offsets)
                first, end = limits[:-1][chunk], limits[1:][chunk]
                found = byte_run_hashes(data, first, end).view(np.int64)
                place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                some = np.flatnonzero((wanted[place] == found) & open_[place])
                open_[place[some]] = False
                if len(some):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([data[a:b].tobytes() for a, b in zip(first[some], end[some], strict=True)], pa.binary())], names=["text"])

    return find


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ChunkEncoder:
    """Encodes texts by pieces and remembers what it has encoded, as token ids in little-endian 32-bit integers."""

    def __init__(self, tokenizer_file: str, shared: dict[bytes, bytes]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merges = self.tokenizer.model.tokenize
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokens = [self.tokenizer.decode([i], skip_special_tokens=False) for i in range(self.tokenizer.get_vocab_size())]
        self.shared = shared
        self.words: dict[bytes, bytes] = {}
        self.size = 0
        self.chunks: dict[bytes, bytes] = {}

    def encode(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """Encode pieces by their words, as white space ends every token."""
        split = {piece: piece.split() for piece in pieces}
        words = set().union(*split.values())
        new = list(words - self.words.keys())
        if new:
            self.size += sum(map(len, new))
            if self.size > REMEMBERED_BYTES:
                self.words, new = {}, list(words)
                self.size = sum(map(len, new))
            # Words of ASCII letters are one token run each, in lower case, and need no other step before the merges.
            self.words.update((w, _packed([t.id for t in self.merges(w.lower().decode())])) for w in new if w.isalpha())
            others = [w for w in new if not w.isalpha()]
            codes = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
            self.words.update((w, _packed(c.ids)) for w, c in zip(others, codes, strict=True))
        return {piece: b"".join(map(self.words.__getitem__, words)) for piece, words in split.items()}

    def decode(self, ids: bytes) -> str:
        """The tokens, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def texts(self, column: pa.Array) -> Iterator[bytes]:
        """The token ids of each text; null counts as empty."""
        for _, data, offsets in text_slices(column):
            limits, chunk = _pieces(data, offsets)
            whole = data.tobytes()
            pieces = [whole[a:b] for a, b in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True)]
            known = [self.shared.get(p, self.chunks.get(p)) for p in pieces]
            new = self.encode(p for p, ids in zip(pieces, known, strict=True) if ids is None)
            parts = [new[p] if ids is None else ids for p, ids in zip(pieces, known, strict=True)]
            if len(self.chunks) + len(new) > REMEMBERED_CHUNKS:
                self.chunks = {}
            self.chunks.update((p, new[p]) for p, again in zip(pieces, chunk.tolist(), strict=True)
                               if again and p in new and len(p) <= LONGEST_SHARED)
            cuts = np.searchsorted(limits, offsets).tolist()
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield b"".join(parts[a:b])


def shared_chunks(docs: DataFrame, tokenizer_file: str, text: str = "text") -> dict[bytes, bytes]:
    """The chunks whose reuse saves most over all texts, encoded once."""
    texts = docs.select(F.col(text).alias("text"))
    counted = texts.mapInArrow(_count_chunks, "chunk long, size long, copies long").groupBy("chunk").agg(
        F.max("size").alias("size"), F.sum("copies").alias("copies"))
    best = counted.where("copies > 1").orderBy(F.desc((F.col("copies") - 1) * F.col("size")), "chunk").limit(SHARED_CHUNKS).collect()
    if not best:
        return {}
    wanted = np.sort(np.array([r["chunk"] for r in best], dtype=np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_file, {})
        for batch in batches:
            found = encoder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.binary())],
                                             names=["text", "ids"])

    once = texts.mapInArrow(_find_chunks(wanted), "text binary").distinct()
    return {bytes(r["text"]): bytes(r["ids"]) for r in once.mapInArrow(encode, "text binary, ids binary").collect()}


def _encoded(docs: DataFrame, key: str, text: str, tokenizer_file: str, columns: Callable[[bytes, str], tuple],
             schema: dict[str, pa.DataType]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(shared_chunks(docs, tokenizer_file, text))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_file, shared.value)
        for batch in batches:
            row, codes, size = 0, [], 0
            for ids in encoder.texts(batch.column("text")):
                codes.append(columns(ids, encoder.decode(ids)))
                size += len(ids)
                if size > 1 << 22:
                    yield rows(batch.column("key").slice(row, len(codes)), codes)
                    row, codes, size = row + len(codes), [], 0
            yield rows(batch.column("key").slice(row), codes)

    def rows(keys: pa.Array, codes: list[tuple]) -> pa.RecordBatch:
        made = [pa.array([c[i] for c in codes], kind) for i, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays([keys, *made], names=["key", *names])

    names, kinds = [*schema], [*schema.values()]
    kind = docs.schema[key].dataType.simpleString()
    fields = ", ".join(f"{name} {SPARK_TYPES[kind]}" for name, kind in schema.items())
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(encode, f"key {kind}, {fields}").withColumnRenamed("key", key))


def word_bpe_file(tokenizer_dir: str | None = None) -> str:
    """The word BPE vocabulary in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's `key`, the `token_ids` of its text, and the text `decoded` from them.

    Both equal what the tokenizers library gives for the whole text, without
    added special tokens; special tokens standing in the text are recognised.
    The tokenizer must write lower case, split at white space and drop it, and
    have no decoder of its own, so that decoding joins the tokens by spaces.  A null text counts
    as empty, and an empty one has no tokens.  Keys can be of any type, null
    and repeated; other columns are ignored.
    """
    return _encoded(docs, key, text, tokenizer_file, lambda ids, decoded: (np.frombuffer(ids, dtype="<i4"), decoded),
                    {"token_ids": pa.list_(pa.int32()), "decoded": pa.string()})


def encoded_digests(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """As `encode_texts`, but `n_tokens` and SHA-256 digests of the ids (little-endian, 32 bits each) and the decoded text."""

    def columns(ids: bytes, decoded: str) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    return _encoded(docs, key, text, tokenizer_file, columns,
                    {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()})


def encoded_document_digests(spark, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document under the word BPE vocabulary."""
    return encoded_digests(read_table(spark, tables_dir, "documents"), word_bpe_file())
