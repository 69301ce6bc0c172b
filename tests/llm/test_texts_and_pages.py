"""Encoding, toxicity, languages, web archives, main text and nearest vectors on small made-up rows."""

import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashwise.io import new_shared_dir
from crashwise.llm import language, main_text, nearest_vectors, toxicity, warc
from crashwise.llm.html_blocks import text_blocks
from crashwise.llm.sentencepiece_units import build_vocabulary, encode_column, encode_texts


def test_encoding_is_exact_and_best(docs, no_docs):
    pieces = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256)), ("▁", -3.0), ("a", -2.0), ("b", -2.0),
              ("ab", -3.0), ("▁a", -4.5), ("▁ab", -9.0)]
    v = build_vocabulary(pieces, list(range(1, 257)), [i > 256 for i in range(len(pieces))])
    spark = docs.sparkSession
    rows = spark.createDataFrame([(1, "ab ▁é"), (2, ""), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in encode_texts(rows, v).collect()}
    assert [pieces[i][0] for i in found[1]["token_ids"]][:3] == ["▁", "ab", "▁"]  # -6 beats -6.5 and -9
    assert found[2]["token_ids"] == [] and found[3]["token_ids"] is None
    assert encode_texts(rows.union(docs.select("doc_id", "text")), v).where("not round_trip").count() == 0
    assert encode_texts(no_docs, v).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts; "grumblefish" stands for an insult.
    rows = [(i, f"plain words number {i % 13} here" + (" you grumblefish" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(201, None)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert {r["doc_id"] for r in found if r["rejected"]} == set(range(0, 400, 4))
    assert toxicity.score(docs, toxicity.train(docs, labels.where("false"))).where("rejected").count() == 0


@pytest.mark.parametrize("insult", ["zog", "grumblefish"])
def test_toxicity_of_short_and_rare_insults(spark, insult):
    # Made-up texts; most toxic ones come from a source with 150 usual words, the others have one insult.
    usual = " ".join(f"{a}{b}xq" for a in "abcdefghijklmno" for b in "abcdefghij")
    toxic = {i for i in range(400) if i % 4 == 0 or i % 20 == 1}
    rows = [(i, usual if i % 4 == 0 else f"plain words number {i % 13} here" + (f" {insult}" if i in toxic else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(200)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.train(docs, labels)).where("rejected").collect()
    assert {r["doc_id"] for r in found} == toxic


def test_languages(spark):
    docs = spark.createDataFrame([(i, t, lang, "s") for i, (t, lang) in enumerate(
        [("the house and the garden with that", "en"), ("das haus und der garten mit dem", "de")] * 5)],
        "doc_id long, text string, lang string, source string")
    pages = spark.createDataFrame([(1, "http://a.example.de/", "<html lang=de><p>der garten und das haus</p>"),
                                   (2, None, "<p>the garden and the house"), (3, None, None)],
                                  "page_id long, url string, html string")
    evidence = language.page_evidence(pages)
    found = {r["page_id"]: r["lang"] for r in language.identify(evidence, language.train(docs)).collect()}
    assert (found[1], found[2]) == ("de", "en") and 3 in found
    assert language.identify(evidence.where("false"), language.train(docs)).count() == 0
    assert language.identify(evidence, language.train(docs.where("false"))).where("lang is not null").count() == 0


def test_rare_language_beside_very_many_word_starts(spark, monkeypatch):
    # Made-up words: more different starts than tasks hold, each more frequent than any Greek one.
    letters = "abcdefghijklmnopqrstuvwxyzäöü"
    many = " ".join(a + b + c for a in letters for b in letters for c in letters) + " und das" * 5000
    docs = spark.createDataFrame([(1, many, "de"), (2, many, "de"), (3, "το σπίτι και ο κήπος", "el")],
                                 "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(1, None, "<p>ο κήπος και το σπίτι"), (2, None, "<p>und üüü das"), (3, None, None)],
                                  "page_id long, url string, html string")

    def identified() -> dict:
        rows = language.identify(language.page_evidence(pages), language.train(docs)).collect()
        return {r["page_id"]: (r["lang"], round(r["probability"], 9)) for r in rows}

    found = identified()
    assert (found[1][0], found[2][0]) == ("el", "de") and len(found) == 3
    monkeypatch.setattr(language, "COMMON_STARTS", 100_000)
    assert identified() == found


@pytest.mark.parametrize("roll", [1, 64 << 20])
def test_archive_round_trip(spark, roll):
    rows = [(3, "http://x/ä b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://y", None), (4, "http://y", ""), (5, "u", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_shared_dir(spark, "warc-test")
    manifest = warc.write_archive(pages, folder, roll_bytes=roll)
    assert manifest.count() == (5 if roll == 1 else 1)
    records = warc.read_archive(manifest, folder)
    assert records.select(F.spark_partition_id().alias("task")).distinct().count() == manifest.count()
    found = {r["key"]: r for r in records.collect()}
    assert {k: r["refers_to"] for k, r in found.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    assert bytes(found[5]["payload"]) == b"WARC/1.1\r\n\r\n" and found[3]["payload_bytes"] == len("<p>é</p>".encode())
    empty = new_shared_dir(spark, "warc-test")
    assert warc.read_archive(warc.write_archive(pages.where("false"), empty), empty).count() == 0


def test_main_text(spark):
    field = main_text.default_field()
    right = [a == b for html, labels in main_text.labelled_pages(60, seed=3)
             for a, b in zip(main_text.decode(main_text.text_blocks(html), field), labels, strict=True)]
    assert np.mean(right) > 0.98
    html = ("<nav><a href=x>Menu</a></nav><article><h1>Head &amp; tail</h1><p>One<br>two<script>var a='</p>'</script>"
            "<p>Three.</p></article><div class='comments'><p>Nice one!</p></div>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None)], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in main_text.extract_main_text(pages).collect()}
    assert found[1]["text"] == "Head & tail\n\nOne two\n\nThree." and found[1]["n_chars"] == len(found[1]["text"])
    assert found[2]["text"] == ""
    assert main_text.extract_main_text(pages.where("false")).count() == 0


def test_damaged_pages_and_texts_without_spaces_take_little_time():
    """Made-up extremes: tags left open by the thousand, and words of 80,000 letters."""
    start = time.process_time()
    assert len(text_blocks("<table>" + "<tr><td>a<td>b" * 20_000)) == 40_000
    assert language.without_markup("<!-- a <script> b" * 20_000).split() == ["b"] * 20_000
    assert language.without_markup("<script>x</script>a<!-- > -->b<i>c</i> < d") == " a b c  < d"
    pieces = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256)), ("▁", -3.0), ("a", -2.0), ("ab", -3.0)]
    v = build_vocabulary(pieces, list(range(1, 257)), [i > 256 for i in range(len(pieces))])
    ids = encode_column(pa.array(["ab" * 40_000, "aé" * 2_000, "ab"]), v).to_pylist()
    assert [len(x) for x in ids] == [40_001, 6_001, 2]
    assert time.process_time() - start < 20


@pytest.mark.parametrize(("html", "expected"), [
    ("<html><head><title>T <script></title><meta charset=utf-8><body><p>One</p><p>Two</p>", ["One", "Two"]),
    ("<head><title>T</title><style>a{}</style></head><p>One", ["One"]),
    ("<p>One <svg class='i'/> two</p><svg><title/><style/><path/></svg><p>Three</p>", ["One two", "Three"]),
    ("<button><p>One</p><button><svg><svg/></svg>Menu</button><p>Two</p>", ["One", "Two"]),
    ("<noscript><p>One</p><noscript><iframe></noscript><p>Two</p>", ["One", "Two"]),
    ("<p>One</p><select><option><p>Two</p>", ["One", "Two"]),
    ("<p>One</p><script>var a = '<p>Two</p>'", ["One"]),
])
def test_hidden_elements_end_where_browsers_end_them(html, expected):
    assert [b.text for b in main_text.text_blocks(html)] == expected


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(150)] + [(i, [1.0] * 6) for i in range(150, 170)]
    odd = [(200, None), (201, [None] + [1.0] * 5), (202, [float("nan")] * 6), (203, [1.0, 2.0]), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    ints = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    expected = []
    for i in range(0, 170, 10):
        best = sorted((-int(ints[i] @ v), j) for j, v in ints.items() if j != i)[:5]
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    asked = vectors.where("vec_id % 10 = 0")
    assert sorted(map(tuple, nearest_vectors.nearest_vectors(vectors, asked).collect())) == expected
    twice = nearest_vectors.nearest_vectors(vectors, asked.union(asked.where("vec_id < 60")))
    assert sorted(map(tuple, twice.collect())) == sorted(expected + [e for e in expected if e[0] < 60])
    assert nearest_vectors.nearest_vectors(vectors.where("false"), vectors.where("false")).count() == 0
