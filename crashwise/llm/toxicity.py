"""Toxicity by a classifier chain: each category's model sees the earlier categories' probabilities.

Features are all word stems (a word's first four letters, or the whole of a
shorter one) that toxic labelled texts have clearly more often than others.  Categories go from narrow to wide, each with a
logistic regression.  A later model is trained with out-of-fold predictions of
the earlier ones, so it learns how far they can be trusted on unseen texts.
Models are fitted on at most `MAX_LABELLED` labelled texts, which also bounds
what is broadcast and collected; every text is scored, over its whole length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashwise.sources.tables import read_table

MAX_LABELLED = 10_000
#: A stem counts if so many toxic texts have it, and so many standard deviations more than by chance.
LEAST_TOXIC_TEXTS = 2
LEAST_SURPRISE = 3.0
FOLDS = 4
#: From narrow to wide: many telling stems, at least one, and the label itself.
CATEGORIES = ("severe", "insulting", "toxic")
SEVERE_MENTIONS = 3
STEM = re.compile(r"(?<![^\W\d_])[^\W\d_]{1,4}")


@dataclass
class Chain:
    stems: dict[str, int]
    weights: list[np.ndarray]
    threshold: float


def stems_of(text: str | None) -> Counter:
    return Counter(STEM.findall(text.lower())) if text else Counter()


def _features(texts: list[str | None], stems: dict[str, int]) -> np.ndarray:
    """A constant, then log(1 + mentions) of every stem."""
    out = np.zeros((len(texts), len(stems) + 1))
    out[:, 0] = 1
    for row, text in enumerate(texts):
        found = stems_of(text)
        for stem in found.keys() & stems.keys():
            out[row, stems[stem] + 1] = np.log1p(found[stem])
    return out


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def fit_logistic(features: np.ndarray, target: np.ndarray, ridge: float = 0.05, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method; the constant is hardly held back."""
    weights = np.zeros(features.shape[1])
    hold = np.full(features.shape[1], ridge)
    hold[0] = 1e-3
    for _ in range(steps):
        p = _probability(features, weights)
        slope = features.T @ (target - p) - hold * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + np.diag(hold)
        change = np.linalg.solve(curve, slope)
        weights += np.clip(change, -4, 4)
        if np.abs(change).max() < 1e-4:
            break
    return weights


def fit_chain(features: np.ndarray, targets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Models of the target columns in order, and the last one's out-of-fold probabilities."""
    fold = np.arange(len(features)) % FOLDS
    weights = []
    unseen = np.zeros(len(features))
    for column in range(targets.shape[1]):
        target = targets[:, column]
        unseen = np.zeros(len(features))
        for k in range(FOLDS):
            unseen[fold == k] = _probability(features[fold == k], fit_logistic(features[fold != k], target[fold != k]))
        weights.append(fit_logistic(features, target))
        features = np.column_stack([features, unseen])
    return weights, unseen


def _best_threshold(probability: np.ndarray, target: np.ndarray) -> float:
    """The threshold with the best F1 score, in the middle of the gap it falls into."""
    order = np.argsort(-probability, kind="stable")
    hits = np.cumsum(target[order])
    score = 2 * hits / (np.arange(1, len(order) + 1) + target.sum())
    score[:-1][probability[order][1:] == probability[order][:-1]] = 0
    at = int(np.argmax(score))
    below = probability[order][at + 1] if at + 1 < len(order) else 0.0
    return float((probability[order][at] + below) / 2)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic") -> Chain | None:
    """Fit a chain on labelled texts; None where the labels don't hold both kinds.

    Null labels, keys and texts are left out.  Of more than `MAX_LABELLED`
    labels, those with the smallest hash of the key are taken.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("id")).agg(F.max(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED))
    known = (docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).where("text is not null")
             .join(F.broadcast(chosen), "id"))

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, toxic = Counter(), Counter()
            for value, kind in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True):
                own = stems_of(value.as_py()).keys()
                total.update(own)
                if kind:
                    toxic.update(own)
            yield pa.RecordBatch.from_pydict({
                "stem": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64()),
                "toxic": pa.array([toxic[x] for x in total], pa.int64())})

    n, positive = known.agg(F.count("*"), F.sum("label")).first()
    if not positive or positive == n:
        return None
    share = positive / n
    counts = known.mapInArrow(stems, "stem string, n long, toxic long").groupBy("stem").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    surprise = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)))
    kept = counts.where((F.col("toxic") >= LEAST_TOXIC_TEXTS) & (surprise >= LEAST_SURPRISE)).select("stem").collect()
    names = {stem: i for i, stem in enumerate(sorted(row["stem"] for row in kept))}

    schema = "id string, label int, features binary"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _features(batch.column("text").to_pylist(), names).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.string()), batch.column("label"),
                 pa.array([x.tobytes() for x in rows], pa.binary())], names=["id", "label", "features"])

    rows = sorted(known.mapInArrow(describe, schema).collect(), key=lambda r: (r["id"], r["label"], r["features"]))
    features = np.array([np.frombuffer(r["features"], np.float32) for r in rows], dtype=float)
    toxic = np.array([r["label"] for r in rows]) > 0
    # Stems that are all but absent from other texts are what makes a text insulting.
    telling = (features[~toxic] > 0).mean(axis=0) < 0.1 * (features[toxic] > 0).mean(axis=0)
    mentions = np.expm1(features[:, telling]).sum(axis=1)
    targets = np.column_stack([toxic & (mentions > SEVERE_MENTIONS - 0.5), toxic & (mentions > 0.5), toxic]).astype(float)
    weights, unseen = fit_chain(features, targets)
    return Chain(names, weights, _best_threshold(unseen, targets[:, -1]))


def score(docs: DataFrame, chain: Chain | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, a probability for each category, and `rejected`, for every row of `docs`.

    A null or empty text has the probabilities of a text without telling
    stems.  Without a chain all are 0 and nothing is rejected.  Null keys and
    repeated rows are kept; other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            features = _features(batch.column(1).to_pylist(), chain.stems) if chain else None
            for weights in chain.weights if chain else ():
                columns.append(_probability(features, weights))
                features = np.column_stack([features, columns[-1]])
            if not chain:
                columns = [np.zeros(batch.num_rows)] * len(CATEGORIES)
            rejected = columns[-1] > chain.threshold if chain else np.zeros(batch.num_rows, dtype=bool)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns), pa.array(rejected)],
                                             names=["id", *CATEGORIES, "rejected"])

    schema = T.StructType([T.StructField("id", docs.schema[key].dataType),
                           *(T.StructField(c, T.DoubleType()) for c in CATEGORIES),
                           T.StructField("rejected", T.BooleanType())])
    return (docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(judge, schema).withColumnRenamed("id", key))


def toxic_documents(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return score(docs, train(docs, read_table(spark, tables_dir, "labels")))
