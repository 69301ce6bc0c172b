"""Language of texts by Bayesian fusion of what they say, declare and where they come from.

Text: words' first three letters, with probabilities from counts over all texts
of known language.  The commonest starts' probabilities go to every task, and
a text's other starts are joined to their counts.  Declaration: the language that the markup names, right in
`DECLARED_RIGHT` of cases.  Address: the language shares of a host, smoothed
towards those of its suffix, and these towards all texts'.  Shares count what
text and declaration say, by grouped aggregation over all rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwise.io import new_shared_dir, write_table
from crashwise.sources.tables import read_table

START = re.compile(r"(?<![^\W\d_])[^\W\d_]{1,3}")
HIDDEN = {tag: (re.compile(rf"<{tag}\b", re.I), re.compile(rf"</{tag}\s*>", re.I)) for tag in ("script", "style")}
HIDDEN["comment"] = re.compile("<!--"), re.compile("-->")
#: Word starts whose probabilities every task holds; the counts of the others stay in a table.
COMMON_STARTS = 20_000
DECLARED_RIGHT = 0.9
#: How many texts' worth of trust the wider group's shares have.
SMOOTHING = 5.0
#: Neighbouring words aren't independent, so each counts for less than one.
WORD_WEIGHT = 0.5
KEYS = ("doc_id", "page_id")


@dataclass
class TextModel:
    """Languages, log probabilities of the common word starts and of an unseen one, and all other starts' counts."""

    langs: list[str]
    common: dict[str, np.ndarray]
    unseen: np.ndarray
    others: DataFrame | None


def without_markup(html: str) -> str:
    """The page with a space for each tag, comment, script and style.

    One that isn't closed hides its opening tag only.  The page is read once: what wasn't closed isn't looked for again.
    """
    parts, at, unclosed = [], 0, set()
    while (start := html.find("<", at)) >= 0:
        end = -1
        for kind, (opening, closing) in HIDDEN.items():
            if kind not in unclosed and (head := opening.match(html, start)):
                if found := closing.search(html, head.end()):
                    end = found.end()
                else:
                    unclosed.add(kind)
        if end < 0:
            end = html.find(">", start) + 1
            if not end:
                break
        parts.append(html[at:start])
        at = end
    return " ".join([*parts, html[at:]])


def word_starts(text: str | None) -> Counter:
    return Counter(START.findall(text.lower())) if text else Counter()


def train(texts: DataFrame, text: str = "text", lang: str = "lang") -> TextModel:
    """The text model of all languages that `lang` names.

    Counts cover every text with a known language; null texts and languages are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[str, Counter] = {}
            for value, own in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                total.setdefault(own, Counter()).update(word_starts(value.as_py()))
            rows = [(own, start, n) for own, counts in total.items() for start, n in counts.items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                              pa.array(columns[2], pa.int64())], names=["lang", "start", "n"])

    known = texts.select(F.col(text).cast("string").alias("text"), F.lower(F.col(lang)).alias("lang")).where(
        "text is not null and lang is not null")
    counts = write_table(
        known.mapInArrow(count, "lang string, start string, n long").groupBy("lang", "start").agg(F.sum("n").alias("n")),
        new_shared_dir(texts.sparkSession, "word-starts"))
    totals = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    langs = sorted(totals)
    by_start = counts.groupBy("start").agg(F.sum("n").alias("total"), F.map_from_entries(
        F.collect_list(F.struct("lang", "n"))).alias("n"))  # as many entries as there are languages
    rows = by_start.orderBy(F.desc("total"), "start").limit(COMMON_STARTS).collect()
    distinct, others = len(rows), None
    if distinct == COMMON_STARTS:
        distinct = counts.select("start").distinct().count()
        common = texts.sparkSession.createDataFrame([(row["start"],) for row in rows], "start string")
        others = counts.join(F.broadcast(common), "start", "left_anti")
    table = np.array([[row["n"].get(own, 0) for own in langs] for row in rows], dtype=float).reshape(len(rows), len(langs))
    sums = np.array([totals[own] for own in langs], dtype=float) + 0.5 * (distinct + 1)
    return TextModel(langs, {row["start"]: line for row, line in zip(rows, np.log((table + 0.5) / sums), strict=True)},
                     np.log(0.5 / sums), others)


def _with_other_starts(weighed: DataFrame, model: TextModel) -> DataFrame:
    """Scores that also count the word starts which tasks don't hold.

    So far these have an unseen start's probability, 0.5 / sum.  With n
    mentions in a language it is (n + 0.5) / sum, which is 2n + 1 times that.
    """
    place = {own: i for i, own in enumerate(model.langs)}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array(batch.column("score").to_pylist()).reshape(batch.num_rows, len(place))
            for i, gains in enumerate(batch.column("gains").to_pylist()):
                for gain in gains or ():
                    scores[i, place[gain["lang"]]] += WORD_WEIGHT * gain["gain"]
            scores -= scores.max(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*KEYS, "suffix", "host")),
                                              pa.array(list(scores), pa.list_(pa.float64()))],
                                             names=[*KEYS, "suffix", "host", "score"])

    gains = (weighed.select("row", F.explode("others").alias("start", "mentions")).join(model.others, "start")
             .groupBy("row", "lang").agg(F.sum(F.col("mentions") * F.log(2 * F.col("n") + 1)).alias("gain"))
             .groupBy("row").agg(F.collect_list(F.struct("lang", "gain")).alias("gains")))  # one for each language
    return write_table(weighed.drop("others").join(gains, "row", "left").mapInArrow(
        add, "doc_id long, page_id long, suffix string, host string, score array<double>"),
        new_shared_dir(weighed.sparkSession, "language"))


def identify(evidence: DataFrame, model: TextModel) -> DataFrame:
    """The most probable language of every row of `evidence`.

    `evidence` has the keys `doc_id` and `page_id`, and `text`, `declared`,
    `suffix` and `host`, each of which may be null: what is missing says
    nothing.  Returns the keys, `lang` and its `probability`.  With no evidence
    at all the shares over all rows decide; without any known language both
    are null.  Ties go to the language that comes first in the alphabet.
    """
    langs, common, unseen, more = model.langs, model.common, model.unseen, model.others is not None
    if not langs:
        return evidence.select(*KEYS, F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    right, wrong = math.log(DECLARED_RIGHT), math.log((1 - DECLARED_RIGHT) / max(1, len(langs) - 1))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((batch.num_rows, len(langs)))
            others: list[list[tuple[str, int]]] = [[] for _ in range(batch.num_rows)]
            for i, (value, declared) in enumerate(zip(batch.column("text"), batch.column("declared").to_pylist(), strict=True)):
                for start, n in word_starts(value.as_py()).items():
                    scores[i] += n * common.get(start, unseen)
                    if more and start not in common:
                        others[i].append((start, n))
                scores[i] *= WORD_WEIGHT
                own = (declared or "").lower().partition("-")[0]
                if own in langs:
                    scores[i] += np.where(np.array(langs) == own, right, wrong)
            scores -= scores.max(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", *KEYS, "suffix", "host")), pa.array(list(scores), pa.list_(pa.float64())),
                 pa.array(others, pa.map_(pa.string(), pa.int64()))],
                names=["row", *KEYS, "suffix", "host", "score", "others"])

    weighed = write_table(
        evidence.select(F.monotonically_increasing_id().alias("row"), *(F.col(k).cast("long") for k in KEYS), "text", "declared", "suffix", "host").mapInArrow(
            weigh, "row long, doc_id long, page_id long, suffix string, host string, score array<double>, others map<string,long>"),
        new_shared_dir(evidence.sparkSession, "language"))
    if more:
        weighed = _with_other_starts(weighed, model)

    def shares(name: str) -> list:
        """Each language's expected number of rows."""
        odds = F.transform("score", F.exp)
        whole = F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
        return [F.sum(odds[i] / whole).alias(f"{name}{i}") for i in range(len(langs))]

    every = weighed.agg(F.count("*").alias("n"), *shares("a")).first()
    suffixes = weighed.where("suffix is not null").groupBy("suffix").agg(F.count("*").alias("suffix_n"), *shares("s"))
    hosts = weighed.where("host is not null").groupBy("host").agg(F.count("*").alias("host_n"), *shares("h"))
    # Rows without a suffix or host would all meet in one task of a join; they pass it by.
    joined = (weighed.where("host is not null").join(hosts, "host")
              .unionByName(weighed.where("host is null"), allowMissingColumns=True))
    joined = (joined.where("suffix is not null").join(suffixes, "suffix")
              .unionByName(joined.where("suffix is null"), allowMissingColumns=True))

    def posterior(i: int):
        wide = F.lit(((every[f"a{i}"] or 0) + 1) / (every["n"] + len(langs)))
        near = F.coalesce((F.col(f"s{i}") + SMOOTHING * wide) / (F.col("suffix_n") + SMOOTHING), wide)
        own = F.coalesce((F.col(f"h{i}") + SMOOTHING * near) / (F.col("host_n") + SMOOTHING), near)
        return F.struct((F.col("score")[i] + F.log(own)).alias("value"), F.lit(-i).alias("place"), F.lit(langs[i]).alias("lang"))

    options = F.array(*(posterior(i) for i in range(len(langs))))
    best = F.array_max("options")
    return joined.select(*KEYS, options.alias("options")).select(
        *KEYS, best["lang"].alias("lang"),
        (1 / F.aggregate("options", F.lit(0.0), lambda a, b: a + F.exp(b["value"] - best["value"]))).alias("probability"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Visible text, declared language and address of pages with `page_id`, `url` and `html`."""

    def visible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [unescape(without_markup(v.as_py())) if v.is_valid else None for v in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.string())],
                                             names=["page_id", "declared", "host", "text"])

    declared = F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-zA-Z]+)", 1), F.lit(""))
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1)), F.lit(""))
    found = pages.select(F.col("page_id").cast("long"), declared.alias("declared"), host.alias("host"), "html").mapInArrow(
        visible, "page_id long, declared string, host string, text string")
    return found.select(F.lit(None).cast("long").alias("doc_id"), "page_id", "text", "declared",
                        F.substring_index("host", ".", -1).alias("suffix"), "host")


def document_evidence(docs: DataFrame) -> DataFrame:
    """Text, declared language and source of documents; a source is a host without a suffix."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(None).cast("long").alias("page_id"), "text",
                       F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))


def text_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every page and document, with a text model from the documents."""
    docs = read_table(spark, tables_dir, "documents")
    return identify(page_evidence(read_table(spark, tables_dir, "pages")).unionByName(document_evidence(docs)), train(docs))
