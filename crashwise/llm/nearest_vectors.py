"""Exact nearest vectors by inner product: a k-nearest-neighbour join over Voronoi cells.

Every vector belongs to the cell of its nearest pivot.  A cell's summary is its
pivot p and radius r, the largest distance to p.  For a query q no vector of
the cell scores more than q.p + |q| r.  Each query first meets its own cell;
the k-th best score found there is a bound that rules out cells, and the query
travels to the others only.  Cells are cut into blocks of about `BLOCK_ROWS`
vectors, so a cell that holds most of the data is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashwise.io import new_shared_dir, write_table
from crashwise.sources.tables import read_table

PIVOTS = 48
BLOCK_ROWS = 8192
SCALE = 256


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def _assign(pivots: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("vector")).to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                rows = _matrix(part.column("vector"))
                own = pivots.get(size, np.zeros((1, size)))
                gap = (rows ** 2).sum(1)[:, None] - 2 * rows @ own.T + (own ** 2).sum(1)
                cell = gap.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("vector"), pa.array([size] * len(part), pa.int32()),
                     pa.array(cell.astype(np.int32)), pa.array(np.sqrt(((rows - own[cell]) ** 2).sum(1)))],
                    names=["id", "vector", "size", "cell", "distance"])

    return assign


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integers, exact."""
    if np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1] < 2 ** 53:
        return (queries @ rows.T).astype(np.int64)
    return (queries.astype(object) @ rows.astype(object).T).astype(np.int64)


def _solve(k: int):
    """The k best of a block for each query that came to it."""

    def solve(data: pa.Table, queries: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64),) * 3]
        if len(data) and len(queries):
            data = data.sort_by("id")  # ties go to the smaller id
            ids = data.column("id").to_numpy()
            rows = _matrix(data.column("vector").combine_chunks())
            for at in range(0, len(queries), 256):
                part = queries.slice(at, 256)
                own, number, least = (part.column(c).to_numpy() for c in ("id", "number", "least"))
                scores = _scores(_matrix(part.column("vector").combine_chunks()), rows)
                for query, place, bound, line in zip(own.tolist(), number.tolist(), least.tolist(), scores, strict=True):
                    some = np.flatnonzero((line >= bound) & (ids != query))
                    if len(some) > 4 * k:
                        edge = np.partition(line[some], len(some) - k)[len(some) - k]
                        some = some[line[some] >= edge]
                    some = some[np.argsort(-line[some], kind="stable")[:k]]
                    out.append((np.full(len(some), place), ids[some], line[some]))
        number, vector, score = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"number": number, "vec_id": vector, "score": score})

    return solve


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """For every row of `queries`, the k vectors with the highest scores.

    A score is the inner product of both vectors' components as
    floor(256 x).  Returns `query_id`, `rank` from 1, `vec_id` and `score`;
    ties go to the smaller id, and a query with fewer than k others gets all.
    Rows with the query's own id are left out.  Vectors that are null or hold
    null or non-finite components, and null ids, take no part; vectors of
    another length than the query's neither.  Repeated rows are candidates
    each for itself, and repeated queries each get their answer.  Other columns are ignored.
    """
    root = new_shared_dir(vectors.sparkSession, "nearest-vectors")

    def usable(frame: DataFrame) -> DataFrame:
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return frame.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(
            F.col(key).cast("long").alias("id"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"))

    known = usable(vectors)
    pivots: dict[int, list] = {}
    for row in known.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect():  # any choice gives right results
        pivots.setdefault(len(row["vector"]), []).append(row["vector"])
    pivots = {size: np.array(rows, dtype=np.float64) for size, rows in pivots.items()}
    schema = "id long, vector array<long>, size int, cell int, distance double"
    data = write_table(known.mapInArrow(_assign(pivots), schema), f"{root}/cells")
    asked = write_table(usable(queries).mapInArrow(_assign(pivots), schema).withColumn("number", F.monotonically_increasing_id()),
                        f"{root}/queries")

    # One row for each pivot, and one for each further vector length.
    summary = data.groupBy("size", "cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).select(
        "size", "cell", "radius", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = data.join(F.broadcast(summary), ["size", "cell"]).select(
        "size", "cell", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), "id", "vector")

    def meet(wanted: DataFrame) -> DataFrame:
        spread = wanted.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        return (blocks.groupBy("size", "cell", "block").cogroup(
            spread.select(F.col("size").alias("s"), F.col("cell").alias("c"), F.col("block").alias("b"), "id", "number", "vector",
                          "least").groupBy("s", "c", "b"))
            .applyInArrow(_solve(k), "number long, vec_id long, score long"))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    lowest = F.lit(-(1 << 63)).cast("long")
    at_home = asked.join(F.broadcast(summary), ["size", "cell"]).withColumn("least", lowest)
    near = write_table(best(meet(at_home)), f"{root}/near")
    bounds = near.where(F.col("rank") == k).select("number", F.col("score").alias("least"))
    cells = {(r["size"], r["cell"]): (r["radius"], r["blocks"]) for r in summary.collect()}

    def reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, target = [], []
            home, size = batch.column("cell").to_pylist(), batch.column("size").to_pylist()
            for i, (value, least) in enumerate(zip(batch.column("vector"), batch.column("least").to_pylist(), strict=True)):
                q = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
                norm = np.sqrt(q @ q)
                for c, p in enumerate(pivots.get(size[i], np.zeros((1, size[i])))):
                    if c != home[i] and (size[i], c) in cells:
                        radius = cells[size[i], c][0]
                        most = q @ p + norm * radius
                        if most + 1e-9 * norm * (radius + np.sqrt(p @ p)) + 1 >= least:
                            rows.append(i)
                            target.append(c)
            part = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("number"), part.column("vector"), part.column("size"), pa.array(target, pa.int32()),
                 part.column("least")], names=["id", "number", "vector", "size", "cell", "least"])

    away = (asked.join(bounds, "number", "left").withColumn("least", F.coalesce("least", lowest))
            .select("id", "number", "vector", "size", "cell", "least")
            .mapInArrow(reachable, "id long, number long, vector array<long>, size int, cell int, least long")
            .join(F.broadcast(summary), ["size", "cell"]))
    found = best(near.select("number", "vec_id", "score").unionByName(meet(away)))
    return found.join(asked.select("number", F.col("id").alias("query_id")), "number").select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
