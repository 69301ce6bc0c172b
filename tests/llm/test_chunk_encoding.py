"""Encoding by chunks equals encoding whole texts with the library."""

import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from crashwise.llm import chunk_encoding
from crashwise.llm.chunk_encoding import encode_texts, encoded_digests, encoded_document_digests, word_bpe_file


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared passages at other places, odd characters, and text without spaces."""
    rng = random.Random(11)
    words = ["Harbor's", "don't", "ÉTÉ", "école", "ΣΑΣ", "İstanbul", "a1b22", "<|endoftext|>", "x<|startoftext|>y", "日本語の", "...", "it'S",
             "́alone", "ﬁn", "naïve", "👩‍👩‍👧", "don", "'t", "re", "-", "Q"]
    gaps = [" ", "  ", "\n", "\t", " ", " ", "\r\n", "\x0b", "\x1c", "\x85", ""]

    def passage(size):
        return "".join(rng.choice(words) + rng.choice(gaps) for _ in range(size))

    common = [passage(400) for _ in range(4)]
    texts = [passage(rng.randint(0, 50)) + rng.choice(common) + passage(rng.randint(0, 300)) for _ in range(40)]
    texts += [None, "", " ", "\n\n", "a", " a", "a ", "漢字" * 3000, "the " * 5000, "'" * 40, "<|endoftext|>" * 60, texts[0], texts[0]]
    return [(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, "null key", 0, "x")]


def test_equals_library(spark, rows, monkeypatch):
    monkeypatch.setattr(chunk_encoding, "REMEMBERED_BYTES", 60)
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, token_ids string").repartition(3)
    library = Tokenizer.from_file(word_bpe_file())
    found = {r["doc_id"]: r for r in encode_texts(docs, word_bpe_file()).collect()}
    digests = {r["doc_id"]: r for r in encoded_digests(docs, word_bpe_file()).collect()}
    assert len(found) == len(digests) == len(rows)
    for key, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[key]["token_ids"] == ids
        assert found[key]["decoded"] == decoded
        assert tuple(digests[key])[1:] == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                                           hashlib.sha256(decoded.encode()).hexdigest())


def test_shared_chunks_are_found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, token_ids string").repartition(3)
    shared = chunk_encoding.shared_chunks(docs, word_bpe_file())
    texts = [r[1].encode() for r in rows if r[1]]
    assert shared and all(sum(t.count(chunk) for t in texts) > 1 for chunk in shared)


def test_few_words_are_remembered(rows, monkeypatch):
    monkeypatch.setattr(chunk_encoding, "REMEMBERED_BYTES", 60)
    monkeypatch.setattr(chunk_encoding, "REMEMBERED_CHUNKS", 2)
    encoder, library = chunk_encoding.ChunkEncoder(word_bpe_file(), {}), Tokenizer.from_file(word_bpe_file())
    texts = [r[1] or "" for r in rows]
    expected = [struct.pack(f"<{len(c.ids)}I", *c.ids) for c in library.encode_batch(texts, add_special_tokens=False)]
    assert [*encoder.texts(chunk_encoding.pa.array(texts))] == expected


def test_without_rows(spark, no_docs):
    assert encode_texts(no_docs, word_bpe_file()).count() == 0


def test_documents_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    library = Tokenizer.from_file(word_bpe_file())
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in encoded_document_digests(spark, folder).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
