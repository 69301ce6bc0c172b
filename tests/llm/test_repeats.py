"""Repeated strings, word runs, near-duplicates and benchmark passages against brute force."""

import hashlib
import re
import time
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from crashwise.llm import near_duplicates, passages, recompression, suffix_arrays
from crashwise.llm.decontamination import find_benchmark_passages
from crashwise.llm.near_duplicates import comparison_cells, near_duplicate_groups
from crashwise.llm.recompression import remove_repeated_word_runs
from crashwise.llm.suffix_arrays import remove_repeated_strings, suffix_array


def _covered(units, rows, size):
    """Which units of each row a window covers that a smaller key has too."""
    owner = {}
    for key, row in sorted((k, r) for k, r in rows if k is not None):
        for i in range(len(row) - size + 1):
            owner.setdefault(tuple(row[i:i + size]), key)
    out = {}
    for key, row in rows:
        hit = [False] * len(row)
        for i in range(len(row) - size + 1) if key is not None else ():
            if owner[tuple(row[i:i + size])] < key:
                hit[i:i + size] = [True] * size
        out[key] = units(u for u, h in zip(row, hit, strict=True) if not h), any(hit)
    return out


def test_suffix_array():
    rng = np.random.default_rng(1)
    for n in range(40):
        text = rng.integers(1, 4, n)
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


@pytest.fixture(params=["as usual", "all crowded"])
def crowding(request, monkeypatch):
    if request.param == "all crowded":
        monkeypatch.setattr(passages, "CROWD_PIECES", 1)
        monkeypatch.setattr(passages, "CROWD_SAMPLE", 1)


def test_common_phrase_in_different_surroundings_fills_no_bucket(spark):
    method, phrase = suffix_arrays.METHOD, "read more about this on our page"

    def equal(data, offsets, piece, offset):
        assert len(piece) < 60_000, "one task compares too many windows"
        return method.equal(data, offsets, piece, offset)

    words = lambda i: " ".join(str(i * 7919 + k * 104729) for k in range(6))
    rows = [(i, f"{words(i)} {phrase} {words(-i)}") for i in range(1, 20_000)]
    docs = spark.createDataFrame([*rows, (20_000, rows[4][1] + " end")], "doc_id long, text string")
    found = passages.mark_repeats(docs, "doc_id", "text", replace(method, equal=equal),
                                  lambda key, text, spans: (key, len(spans)), "doc_id long, n long")
    assert [r["doc_id"] for r in found.where("n > 0").collect()] == [20_000]


def test_common_phrase_spreads_over_all_word_buckets(spark):
    """All texts share an 11-word phrase between words of their own, and every second one a 13-word run."""
    rows = [(i, f"{i * 7919} {i % 2 * i} read more about this and all other news on our page {i % 2 * -i}") for i in range(20_000)]
    texts = pa.table({"row": [r[0] for r in rows], "id": [r[0] for r in rows], "text": [r[1] for r in rows], "chunk": [0] * len(rows)})
    none = pa.table({"copy": pa.array([], pa.int64())})
    sent = passages.send_anchors(recompression._windows, 8)(texts, none)
    back = pa.concat_tables([passages.return_shared(sent.slice(i, 1)) for i in range(len(sent))])
    shared = back.append_column("copy", pa.nulls(len(back), pa.int64()))
    sizes = [len(x) // 8 for x in recompression._send_windows(8)(texts, shared).column("one").to_pylist()]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)
    found = remove_repeated_word_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    changed = {r["doc_id"]: r["text"] for r in found.where("length(text) < 20").collect()}
    assert changed == {i: str(i * 7919) for i in range(2, 20_000, 2)}


def test_sharing_an_anchor_costs_no_more_with_many_chunks():
    """Each of many chunks gets back what others have too, in time that grows with the anchors alone."""
    rng = np.random.default_rng(3)
    anchors = rng.integers(0, 1 << 32, 200_000, dtype=np.uint32)
    sent = [np.unique(rng.choice(anchors, 100)) for _ in range(2_000)]
    sent[0] = np.sort(np.append(sent[0], [7, 7]).astype(np.uint32))  # two texts of one chunk have it
    table = pa.table({"bucket": pa.array([0] * len(sent), pa.int32()), "chunk": pa.array(range(len(sent)), pa.int32()),
                      "keys": pa.array([x.tobytes() for x in sent], pa.binary())})
    began = time.process_time()
    back = passages.return_shared(table)
    assert time.process_time() - began < 2
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    shared = set(values[counts > 1].tolist())
    assert [np.frombuffer(x, np.uint32).tolist() for x in back.column("keys").to_pylist()] == [
        sorted(shared & set(x.tolist())) for x in sent]


def test_counts_and_digests_of_removed_text(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    words = [(k, re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode())) for k, t, _ in texts]
    kept = _covered(lambda left: b" ".join(left), words, 13)
    for row in recompression.repeated_word_removal(spark, str(tmp_path)).collect():
        left, own = kept[row["doc_id"]][0], dict(words)[row["doc_id"]]
        assert tuple(row)[1:] == (len(own), len(own) - len(left.split()), hashlib.sha256(left).hexdigest())
    raw = [(k, (t or "").encode()) for k, t, _ in texts]
    kept = _covered(bytes, raw, 50)
    for row in suffix_arrays.repeated_string_removal(spark, str(tmp_path)).collect():
        left, own = kept[row["doc_id"]][0], dict(raw)[row["doc_id"]]
        assert (row["n_bytes"], row["n_removed"], row["kept_sha256"]) == (len(own), len(own) - len(left), hashlib.sha256(left).hexdigest())
        assert (row["n_spans"] > 0) == (len(left) < len(own))


def test_repeated_strings(docs, texts, no_docs, crowding):
    found = remove_repeated_strings(docs)
    assert found.columns == docs.columns
    expected = _covered(bytes, [(k, (t or "").encode()) for k, t, _ in texts], 50)
    kept = {k: (t, i) for k, t, i in texts}
    for row in found.collect():
        left, cut = expected[row["doc_id"]]
        assert row["text"] == (left.decode(errors="ignore") if cut else kept[row["doc_id"]][0])
        assert row["id"] == kept[row["doc_id"]][1]
    assert remove_repeated_strings(no_docs).count() == 0


def test_repeated_word_runs(docs, texts, no_docs):
    expected = _covered(" ".join, [(k, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t, _ in texts], 13)
    kept = {k: t for k, t, _ in texts}
    for row in remove_repeated_word_runs(docs).collect():
        left, cut = expected[row["doc_id"]]
        assert row["text"] == (left if cut else kept[row["doc_id"]])
    assert remove_repeated_word_runs(no_docs).count() == 0


def _similar_groups(texts):
    """Each key's shingle count and the smallest key that links of similarity 0.75 reach, from all pairs."""
    sets = {}
    for key, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(s), group[k]) for k, s in sets.items()}


def test_near_duplicates(docs, texts, no_docs):
    found = near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _similar_groups([t[:2] for t in texts])
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found if r["doc_id"] is not None)
    assert near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("block", [3, 4096])
def test_near_duplicates_that_no_star_links(spark, monkeypatch, block):
    """Texts that drift away from each other share buckets with many that they aren't similar to."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    words = [f"w{i}" for i in range(400)]
    texts = [((i * 37) % 101, " ".join(words[i * step: i * step + 60])) for i, step in enumerate([3] * 40 + [6] * 40)]
    found = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _similar_groups(texts)


def test_copies_in_a_large_bucket_are_sent_once(spark):
    members = spark.range(20_003).selectExpr("7L AS bucket", "id", "IF(id < 20000, 0L, id) AS component")
    cells = comparison_cells(members).toPandas()
    assert (cells[cells["id"] < 20_000].groupby("id").size() == 1).all()
    assert (cells[cells["id"] >= 20_000].groupby("id").size() == 6).all()
    outliers = cells[cells["id"] >= 20_000].merge(cells, on=["low", "high"])
    assert len(outliers[["id_x", "id_y"]].drop_duplicates()) == 3 * 20_003


def test_corpus_keeps_documents_with_a_short_benchmark_item(spark, tmp_path):
    spark.createDataFrame([("a", "river")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "The river bends", "en", "s", 15), (None, "No stone", "en", "s", 8), (3, "River!", "en", "s", 6),
                                  (4, None, "en", None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.cut_benchmark_passages(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert {tuple(r) for r in found.collect()} == {(1, "The  bends", "en", "s", 10), (None, "No stone", "en", "s", 8),
                                                   (4, None, "en", None, None)}


@pytest.mark.parametrize("limit", [200_000, 3])
def test_benchmark_passages(spark, docs, texts, no_docs, monkeypatch, limit):
    monkeypatch.setattr("crashwise.llm.decontamination.MAX_BROADCAST_RUNS", limit)
    words = texts[4][1].split()
    items = spark.createDataFrame([("a", " ".join(words[5:17]).upper()), ("b", "word!"), ("c", None), ("d", "")],
                                  "item_id string, text string")
    found = {r["doc_id"]: r for r in find_benchmark_passages(docs, items).collect()}
    assert (found[5]["n_hit"], found[5]["items"]) == (12, ["a"])
    assert found[5]["clean_text"].split() == words[:5] + words[17:]
    assert {k for k, r in found.items() if "b" in r["items"]} == {22, 23}
    assert found[20]["n_words"] == 0 and found[20]["clean_text"] is None
    assert find_benchmark_passages(no_docs, items).count() == 0
    assert find_benchmark_passages(docs, items.where("false")).where("n_hit > 0").count() == 0
