"""Hard negatives for contrastive training, by slots of scores.

A positive with score s accepts negatives whose score lies between a lower and
an upper share of s, so the windows of an anchor's positives overlap.  Their
upper limits cut the scores into disjoint slots.  Each task keeps the best
negatives of every slot, and so does the merge of all tasks.  Read in
descending order, the slots from a positive's own upper limit on hold the
answer of its window, so one pass over the rows serves all windows.

Anchors meet the rows in a grid of blocks: a task holds at most `BLOCK_ROWS`
rows and `CHUNK_ROWS` anchors, whatever the labels are, so a label that holds
most of the data needs no care.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashwise.io import new_shared_dir, write_table

BLOCK_ROWS = 8192
CHUNK_ROWS = 8192
SCALE = 256


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] < 2 ** 53:
        return (anchors @ rows.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in rows]
    return np.array([[sum(int(a) * b for a, b in zip(anchor, row, strict=True)) for row in whole] for anchor in anchors], np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, some: np.ndarray, k: int) -> np.ndarray:
    """The k best of the rows `some`: highest score first, then smallest id."""
    if len(some) > 4 * k:
        edge = np.partition(scores[some], len(some) - k)[len(some) - k]
        some = some[scores[some] >= edge]
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def _grid_task(pick):
    """A task of the grid; `pick` yields (slot, rows) for an anchor's scores of one block."""

    def solve(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64),) * 4]
        if len(rows) and len(anchors):
            ids, labels, vectors = (rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector")))
            for at in range(0, len(anchors), 256):
                part = anchors.slice(at, 256)
                scores = _inner_products(_matrix(part.column("vector")), vectors)
                for anchor, line in zip(part.drop_columns("vector").to_pylist(), scores, strict=True):
                    for slot, some in pick(anchor, line, ids, labels):
                        out.append((np.full(len(some), anchor["anchor"]), np.full(len(some), slot), ids[some], line[some]))
        anchor, slot, row, score = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"anchor": anchor, "slot": slot.astype(np.int32), "id": row, "score": score})

    return solve


def _positives(k: int):
    def pick(anchor, scores, ids, labels):
        yield 0, _first(scores, ids, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"])), k)

    return pick


def _negatives(k: int, lower: int, upper: int):
    def pick(anchor, scores, ids, labels):
        positive = np.array(anchor["positives"], dtype=np.int64)
        limits = np.unique(positive * upper // 100)
        some = np.flatnonzero((labels != anchor["label"]) & (scores <= limits[-1]) & (scores >= (-(-positive * lower // 100)).min()))
        slots = np.searchsorted(limits, scores[some])
        for slot in np.unique(slots).tolist():
            yield slot, _first(scores, ids, some[slots == slot], k)

    return pick


def _usable(frame: DataFrame, key: str, vector: str, label: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, lower: int = 50,
                        upper: int = 95, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and positive, the best rows of other labels with a score from `lower` to `upper` percent of the positive's.

    A score is the inner product of both vectors' components as floor(256 x);
    higher scores come first, equal ones by id.  An anchor's positives are its
    first `positives` rows with its label and another id.  Returns
    `anchor_id`, `positive_id`, `rank` from 1, `negative_id`,
    `positive_score` and `negative_score`; a positive without any such row
    gives none, and an anchor with fewer positives gets all.

    Ids and labels are integers.  Rows with a null id, label or vector, or a
    null or non-finite component, take no part; vectors of another length than
    the anchor's neither.  Repeated rows count each for itself, as anchors too.
    Other columns are ignored.
    """
    root = new_shared_dir(vectors.sparkSession, "hard-negatives")

    def stored(frame: DataFrame, name: str, number: str) -> DataFrame:
        whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
        return write_table(frame.where(_usable(frame, key, vector, label)).select(
            F.monotonically_increasing_id().alias(number), F.col(key).cast("long").alias("id"),
            F.col(label).cast("long").alias("label"), F.size(vector).alias("size"), whole.alias("vector")), f"{root}/{name}")

    rows, asked = stored(vectors, "rows", "number"), stored(anchors, "anchors", "anchor")
    blocks, chunks = (max(1, -(-frame.count() // most)) for frame, most in ((rows, BLOCK_ROWS), (asked, CHUNK_ROWS)))
    cell = ["size", "block", "chunk"]
    spread = rows.select("id", "label", "size", "vector", F.pmod(F.xxhash64("number"), F.lit(blocks)).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))

    def meet(wanted: DataFrame, pick) -> DataFrame:
        wanted = wanted.withColumns({"chunk": F.pmod(F.xxhash64("anchor"), F.lit(chunks)).cast("int"),
                                     "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
        return spread.groupBy(*cell).cogroup(wanted.groupBy(*cell)).applyInArrow(
            _grid_task(pick), "anchor long, slot int, id long, score long")

    def best(found: DataFrame, k: int) -> DataFrame:
        order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)

    chosen = write_table(best(meet(asked, _positives(positives)), positives).select(
        "anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), f"{root}/positives")
    limits = chosen.groupBy("anchor").agg(F.collect_list("positive_score").alias("positives"))  # at most `positives` of them
    kept = best(meet(asked.join(limits, "anchor"), _negatives(negatives, lower, upper)), negatives)
    # The slots in descending order: at most `positives` times `negatives` rows.
    slots = kept.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("slots"))
    window = F.slice(F.filter("slots", lambda n: -n["below"] * 100 <= F.col("positive_score") * upper), 1, negatives)
    return (chosen.join(slots, "anchor").join(asked.select("anchor", F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                    "positive_score", (-F.col("negative.below")).alias("negative_score"))
            .where(F.col("negative_score") * 100 >= F.col("positive_score") * lower))
