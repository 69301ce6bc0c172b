"""Ranked search of texts by the words of queries, exact, over blocks of similar documents.

A document's vector holds one number for each query term in it.  A task reads
its documents in segments and lists, for every term, the documents holding it.
Long lists are cut into blocks of similar documents, each summarised by the
greatest number of every term (the coordinatewise maximum).  A query's score
with a summary bounds its score with every document of the block, so a block
is skipped only when that bound can't reach the query's best results so far.

Terms are taken by falling weight, for all queries at once.  A document in an
earlier list of a query has been scored there; the bounds of later lists thus
leave earlier terms out, and lists of common words are mostly skipped whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashwise.io import new_shared_dir, write_table
from crashwise.llm.words import find_words, lower_ascii, text_slices, word_hashes, word_table
from crashwise.sources.tables import read_table

BLOCK_DOCUMENTS = 128
#: Queries are answered in groups of about so many; each group reads the documents once.
GROUP_TERMS = 10_000
GROUP_QUERIES = 500
#: Letters, digits and everything beyond ASCII form terms.
TERM = word_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def _terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The fingerprints of a column's terms, and each text's first one, for a slice of texts at a time."""
    for _, data, offsets in text_slices(column):
        data = lower_ascii(data)
        starts, ends, first = find_words(data, offsets, TERM)
        yield word_hashes(data, starts, ends), first


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [np.unique(found[a:b]).view(np.int64) for found, first in _terms(batch.column("text"))
                 for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("query"), pa.array(terms, pa.list_(pa.int64()))], names=["query", "terms"])


def _vectors(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's number of terms, and how often it holds each term of the sorted `vocabulary`."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for found, first in _terms(batch.column("text")):
                size = len(first) - 1
                at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                text = np.repeat(np.arange(size), np.diff(first))
                known = vocabulary[at] == found
                pairs, times = np.unique(text[known] * len(vocabulary) + at[known], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(size + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, size), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(cuts, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                     pa.ListArray.from_arrays(cuts, pa.array(times))], names=["id", "size", "terms", "times"])
                row += size

    return vectors


class _Best:
    """The k best documents found so far for each query."""

    def __init__(self, queries: int, k: int) -> None:
        self.scores = np.zeros((queries, k), dtype=np.int64)
        self.ids = np.zeros((queries, k), dtype=np.int64)

    def least(self) -> np.ndarray:
        """The score that a document needs to enter."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        some = scores >= max(self.scores[query, -1], 1)
        if some.any():
            scores, ids = (np.concatenate(x) for x in ((self.scores[query], scores[some]), (self.ids[query], ids[some])))
            order = np.lexsort((ids, -scores))[: self.scores.shape[1]]
            self.scores[query], self.ids[query] = scores[order], ids[order]


def _ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges first:end, one after another, and where each range begins."""
    size = end - first
    begin = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(first - begin, size), begin


class _Segment:
    """Documents with their vectors, and the list of documents of every term.

    Terms are numbered by falling weight; `worth` is what an entry adds to a score.
    """

    def __init__(self, ids: np.ndarray, first: np.ndarray, terms: np.ndarray, worth: np.ndarray) -> None:
        self.ids, self.first, self.terms, self.worth = ids, first, terms, worth
        document = np.repeat(np.arange(len(ids)), np.diff(first))
        order = np.argsort(terms, kind="stable")
        self.listed = document[order]
        self.held, self.begin = np.unique(terms[order], return_index=True)
        self.most = np.maximum.reduceat(worth[order], self.begin) if len(order) else worth
        self.places: np.ndarray | None = None

    def documents(self, place: int) -> np.ndarray:
        end = self.begin[place + 1] if place + 1 < len(self.begin) else len(self.listed)
        return self.listed[self.begin[place]: end]

    def blocks(self, documents: np.ndarray) -> list[np.ndarray]:
        """The documents in groups of similar ones: each goes to the likest of a few documents spread over the list."""
        if self.places is None:  # vectors of 16 numbers whose products are about those of the full ones
            signs = np.random.default_rng(7).choice([-1.0, 1.0], (int(self.terms.max()) + 1, 16))
            filled = np.flatnonzero(np.diff(self.first))
            self.places = np.zeros((len(self.ids), 16))
            self.places[filled] = np.add.reduceat(signs[self.terms] * self.worth[:, None], self.first[filled])
            self.places /= np.maximum(np.linalg.norm(self.places, axis=1, keepdims=True), 1e-9)
        centres = documents[:: BLOCK_DOCUMENTS]
        nearest = (self.places[documents] @ self.places[centres].T).argmax(1)
        order = np.argsort(nearest, kind="stable")
        return np.split(documents[order], np.flatnonzero(np.diff(nearest[order])) + 1)

    def summary(self, block: np.ndarray, terms: int) -> np.ndarray:
        """The greatest entry of each term over the block's documents."""
        entries, _ = _ranges(self.first[block], self.first[block + 1])
        most = np.zeros(terms)
        np.maximum.at(most, self.terms[entries], self.worth[entries])
        return most

    def scores(self, documents: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Scores of documents (all with some term) for the query whose terms `asked` marks."""
        entries, begin = _ranges(self.first[documents], self.first[documents + 1])
        return np.add.reduceat(self.worth[entries] * asked[self.terms[entries]], begin)


def _search(segment: _Segment, asked: np.ndarray, best: _Best) -> None:
    """Add a segment's documents to the best ones; `asked` marks each query's terms, one row for each query."""
    if not len(segment.terms):
        return
    scored = np.zeros((len(asked), len(segment.ids)), dtype=bool)
    # What the terms from each list on can add at most, for each query.
    rest = np.cumsum((asked[:, segment.held] * segment.most)[:, ::-1], axis=1)[:, ::-1]
    for place, term in enumerate(segment.held.tolist()):
        open_ = np.flatnonzero(asked[:, term] & (rest[:, place] >= best.least()))
        if not len(open_):
            continue
        documents = segment.documents(place)
        whole = len(documents) <= BLOCK_DOCUMENTS
        for block in [documents] if whole else segment.blocks(documents):
            within = open_
            if not whole:
                later = segment.summary(block, asked.shape[1])
                later[:term] = 0
                within = open_[asked[open_] @ later >= best.least()[open_]]
            for query in within.tolist():
                new = block[~scored[query, block]]
                if len(new):
                    scored[query, new] = True
                    best.add(query, segment.scores(new, asked[query]), segment.ids[new])


def _answer(queries: list[np.ndarray], weights: np.ndarray, documents: int, length: int, k: int):
    """The k best documents of a task for each query; `queries` and `weights` go by the terms' numbers in the vectors."""
    order = np.argsort(-weights, kind="stable")
    number = np.empty_like(order)
    number[order] = np.arange(len(order))

    def mean_length_share(size: np.ndarray) -> np.ndarray:
        """90 times a document's length in mean lengths, rounded down."""
        if 90 * documents * int(size.max(initial=0)) < 1 << 63:
            return 90 * size * documents // length
        return np.array([90 * int(n) * documents // length for n in size], dtype=np.int64)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(queries), k)
        asked = np.zeros((len(queries), len(weights)), dtype=bool)
        for query, terms in enumerate(queries):
            asked[query, number[terms]] = True
        asked &= weights[order] > 0
        for batch in batches:
            terms = batch.column("terms")
            first = terms.offsets.to_numpy() - terms.offsets[0].as_py()
            times = batch.column("times").flatten().to_numpy()
            slack = np.repeat(10 + mean_length_share(batch.column("size").to_numpy()), np.diff(first))
            terms = terms.flatten().to_numpy()
            worth = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * slack))
            _search(_Segment(batch.column("id").to_numpy(), first, number[terms], worth), asked, best)
        query, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])],
                                         names=["query", "id", "score"])

    return answer


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                     query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """For every row of `queries`, the k documents with the highest scores above 0.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, A-Z in lower case.  With N documents that hold a term, L terms in
    them and df documents that hold this one, a term weighs
    floor(1000 ln((2N + 2) / (2df + 1))).  A document of n terms that holds
    it tf times scores weight * (10^9 tf div (1000 tf + 8m)), summed over the
    query's different terms, with m = 10 + 90nN div L.

    Returns `query_key`, `rank` from 1, `key` (an integer) and `score`; equal
    scores go by ascending key, and a query with fewer matches gets all.  Null
    and empty texts hold no terms.  A document with a null key counts in N, L
    and df but can't be returned.  Repeated rows count each for itself, among
    the queries too.  Other columns are ignored.  Terms are compared by 64-bit
    fingerprints.
    """
    root = new_shared_dir(docs.sparkSession, "lexical-search")
    asked = write_table(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_key), F.col(query_text).alias("text")),
                        f"{root}/queries")
    terms = write_table(asked.select("query", "text").mapInArrow(_query_terms, "query long, terms array<long>"), f"{root}/terms")
    size, count = terms.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0)), F.count("*")).first()
    groups = max(1, -(-size // GROUP_TERMS), -(-count // GROUP_QUERIES))
    found = []
    for group in range(groups):
        rows = terms.where((F.pmod(F.xxhash64("query"), F.lit(groups)) == group) & (F.size("terms") > 0)).collect()  # bounded, see above
        if not rows:
            continue
        vocabulary = np.unique(np.concatenate([np.array(r["terms"], dtype=np.int64) for r in rows]).view(np.uint64))
        vectors = write_table(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
            _vectors(vocabulary), "id long, size long, terms array<int>, times array<long>"), f"{root}/vectors-{group}")
        documents, length = vectors.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
        holding = np.zeros(len(vocabulary), dtype=np.int64)
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one for each query term
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)
        numbers = [np.searchsorted(vocabulary, np.array(r["terms"], dtype=np.int64).view(np.uint64)) for r in rows]
        names = docs.sparkSession.createDataFrame([(i, r["query"]) for i, r in enumerate(rows)], "place long, number long")
        best = vectors.where("id is not null").mapInArrow(
            _answer(numbers, weights, documents, length, k), "query long, id long, score long")
        found.append(best.join(F.broadcast(names), F.col("query") == F.col("place")).select(F.col("number").alias("query"), "id", "score"))
    if not found:
        found = [asked.where("false").select("query", F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score"))]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(asked.select("query", F.col(query_key)), "query")
            .select(query_key, "rank", F.col("id").alias(key), "score"))


def documents_like_benchmark(spark, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
