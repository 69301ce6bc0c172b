"""Main text of web pages: a linear-chain conditional random field over text blocks.

Each block is main text or not.  Features are the names of the elements around
it (tags, and words of their class, id and role) and a few of its text.  The
field is fitted to labelled pages by maximum likelihood, with forward and
backward sums over all pages at once; Viterbi finds each page's best labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashwise.llm.html_blocks import Block, text_blocks
from crashwise.sources.tables import read_table

Field = tuple[dict[str, np.ndarray], np.ndarray]

#: Where page layouts keep their main text, and everything else.
MAIN_PLACES = ("article", "main", "main article", "div.content", "div.post", "div.entry-content", "div.article-body",
               "section.story", "div#content", "main div.text")
OTHER_PLACES = ("nav", "header", "footer", "aside", "form", "div.ad", "div.ads", "div.advert", "div.advertisement",
                "div.banner", "div.sponsored", "div.promo", "div.sidebar", "div.widget", "div.menu", "ul.menu",
                "div.navigation", "div.breadcrumbs", "div.cookie-notice", "div.cookie-banner", "div.consent", "div.notice",
                "div.newsletter", "div.subscribe", "div.popup", "div.modal", "div.related", "div.recommended",
                "section.comments", "div.comments", "div.comment", "ol.comment-list", "div#comments", "div.reply",
                "div.share", "div.social", "div.footer", "div.header", "div.login", "div.search", "div.disclaimer")


def labelled_pages(count: int = 200, seed: int = 7) -> list[tuple[str, list[bool]]]:
    """Made-up pages with known main text, laid out in the ways listed above."""
    rng = np.random.default_rng(seed)

    def text(low: int, high: int) -> str:
        words = ["".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(1, 9))) for _ in range(rng.integers(low, high))]
        return " ".join(words) + (". " if rng.random() < 0.7 else "")

    def element(place: str, inner: str) -> str:
        for part in reversed(place.split()):
            tag, _, name = part.replace("#", ".").partition(".")
            kind = "id" if "#" in part else "class"
            inner = f'<{tag} {kind}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"
        return inner

    def other(labels: list[bool]) -> str:
        place = OTHER_PLACES[rng.integers(len(OTHER_PLACES))]
        inner = ""
        for _ in range(rng.integers(1, 5)):
            labels.append(False)
            kind = rng.integers(3)
            words = text(1, 30)
            inner += f"<li><a href='/x'>{words}</a></li>" if kind == 0 else f"<p>{words}</p>" if kind == 1 else f"<div>{words}</div>"
        return element(place, inner)

    pages = []
    for _ in range(count):
        labels: list[bool] = []
        html = "".join(other(labels) for _ in range(rng.integers(0, 4)))
        inner = ""
        if rng.random() < 0.7:
            labels.append(True)
            inner += f"<h1>{text(2, 9)}</h1>"
        for _ in range(rng.integers(1, 8)):
            if rng.random() < 0.12:
                inner += other(labels)
            labels.append(True)
            tag = ("p", "p", "p", "h2", "li", "blockquote", "div")[rng.integers(7)]
            inner += f"<{tag}>{text(1, 60)}</{tag}>"
        html += element(MAIN_PLACES[rng.integers(len(MAIN_PLACES))], inner)
        html += "".join(other(labels) for _ in range(rng.integers(0, 4)))
        pages.append((f"<html><body>{html}</body></html>", labels))
    return pages


def features_of(block: Block) -> set[str]:
    size = len(block.text)
    return {"any", *block.inside, f"size {min(4, size.bit_length() // 2)}", f"links {round(2 * block.link_share)}",
            f"stop {block.text[-1] in '.!?'}"}


def fit(pages: list[tuple[str, list[bool]]], steps: int = 150, rate: float = 0.1, ridge: float = 1e-4) -> Field:
    """Feature weights and transition scores that make the pages' labels most likely."""
    found = [[features_of(b) for b in text_blocks(html)] for html, _ in pages]
    names = {n: i for i, n in enumerate(sorted({n for page in found for block in page for n in block}))}
    longest = max(map(len, found))
    x = np.zeros((len(pages), longest, len(names)))
    y = np.zeros((len(pages), longest), dtype=int)
    real = np.zeros((len(pages), longest), dtype=bool)
    for i, (page, (_, labels)) in enumerate(zip(found, pages, strict=True)):
        real[i, : len(page)] = True
        y[i, : len(page)] = labels
        for j, block in enumerate(page):
            x[i, j, [names[n] for n in block]] = 1
    weights, step = np.zeros((len(names), 2)), np.zeros((2, 2))
    gold = np.eye(2)[y] * real[..., None]
    both = real[:, 1:]
    pairs = np.einsum("pta,ptb->ab", gold[:, :-1] * both[..., None], gold[:, 1:])
    moments = [np.zeros_like(weights), np.zeros_like(step), np.zeros_like(weights), np.zeros_like(step)]
    for turn in range(1, steps + 1):
        score = x @ weights
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            new = np.logaddexp.reduce(step + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], new, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        single = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        double = np.exp(ahead[:, :-1, :, None] + step + (score[:, 1:] + behind[:, 1:])[:, :, None, :]
                        - total[:, None, None, None]) * both[..., None, None]
        slopes = (np.einsum("ptf,pta->fa", x, gold - single) / len(pages) - ridge * weights,
                  (pairs - double.sum((0, 1))) / len(pages) - ridge * step)
        for i, (value, slope) in enumerate(zip((weights, step), slopes, strict=True)):  # Adam
            moments[i] = 0.9 * moments[i] + 0.1 * slope
            moments[i + 2] = 0.99 * moments[i + 2] + 0.01 * slope ** 2
            value += rate * (moments[i] / (1 - 0.9 ** turn)) / (np.sqrt(moments[i + 2] / (1 - 0.99 ** turn)) + 1e-8)
    return {n: weights[i] for n, i in names.items()}, step


def decode(blocks: list[Block], field: Field) -> list[bool]:
    """Viterbi: the most probable labels of a page's blocks."""
    weights, step = field
    none = np.zeros(2)
    (keep_no, to_yes), (to_no, keep_yes) = step.tolist()
    no = yes = 0.0
    back = []
    for i, block in enumerate(blocks):
        own_no, own_yes = sum((weights.get(n, none) for n in features_of(block)), none).tolist()
        if i:
            from_yes = (yes + to_no > no + keep_no, yes + keep_yes > no + to_yes)
            back.append(from_yes)
            no, yes = max(yes + to_no, no + keep_no), max(yes + keep_yes, no + to_yes)
        no, yes = no + own_no, yes + own_yes
    label = yes > no
    labels = [label]
    for from_yes in reversed(back):
        label = from_yes[label]
        labels.append(label)
    return labels[::-1][: len(blocks)]


@lru_cache(maxsize=1)
def default_field() -> Field:
    return fit(labelled_pages())


def main_text(html: str | None, field: Field) -> str:
    blocks = text_blocks(html or "")
    return "\n\n".join(b.text for b, main in zip(blocks, decode(blocks, field), strict=True) if main) if blocks else ""


def extract_main_text(pages: DataFrame, field: Field | None = None, key: str = "page_id", url: str = "url",
                      html: str = "html") -> DataFrame:
    """`key`, `url`, `text` and `n_chars` (code points) of every row.

    Blocks of main text are joined by an empty line.  Null and empty pages and
    pages without main text have an empty text.  Null keys and urls and
    repeated rows are kept as they are; other columns are ignored.  `field`
    comes from `fit`, by default on `labelled_pages`.
    """
    field = field or default_field()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py(), field) for value in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["key", "url", "text", "n_chars"])

    schema = T.StructType([T.StructField("key", pages.schema[key].dataType), T.StructField("url", T.StringType()),
                           T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return (pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), F.col(html).cast("string"))
            .mapInArrow(extract, schema).withColumnRenamed("key", key).withColumnRenamed("url", url))


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
