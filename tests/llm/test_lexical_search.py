"""Ranked search against scores of every document."""

import math
import random
import re
from collections import Counter

import pytest

from crashwise.llm import lexical_search
from crashwise.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def ranked(docs, queries, k=10):
    """All answers by scoring every document."""
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    n, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for q, text in queries:
        scores = []
        for i, c in held:
            if i is None or not c:
                continue
            m = 100 - 90 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms_of(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents over a vocabulary with common and rare words; item 8 repeats a document."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Été", "naïve", "x-y"]
    weight = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weight, k=rng.randint(1, 60)))) for i in range(900)]
    docs += [(900, None), (901, ""), (902, "  ., "), (903, "W1 w1, W1"), (None, "w1 w2 w399"), (904, "w399 " * 4000)]
    docs += [(905 + i, docs[5][1]) for i in range(30)] + docs[:3]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(8)]
    items += [(8, docs[5][1]), (9, None), (10, "nowhere else"), (None, "w7 w8"), (3, "w1"), (3, "w1"), (11, "w398 " * 2000)]
    return docs, items


@pytest.mark.parametrize("group", [500, 4])
def test_equals_scores_of_every_document(spark, corpus, monkeypatch, group):
    monkeypatch.setattr(lexical_search, "GROUP_QUERIES", group)
    docs, items = corpus
    found = search_documents(spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, id int, query string").repartition(3),
                             spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == ranked(docs, items)


def test_without_rows(spark, no_docs):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_documents(no_docs, items).count() == 0
    assert search_documents(no_docs, items.where("false")).count() == 0
    assert search_documents(items.withColumnRenamed("item_id", "doc_id"), items.where("false")).count() == 0
