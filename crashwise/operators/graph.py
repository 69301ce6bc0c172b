"""Connected components of an undirected graph given as an edge DataFrame.

Alternates two steps until the edges stop changing: every node hands its
larger neighbours, then its smaller ones, to the smallest node it knows.
Edges thus turn into stars around each component's smallest node, in a number
of rounds that grows with the logarithm of the component's size, however long
its paths are.  Smallest neighbours are found by a partial aggregate and a join
that adaptive execution can split, so a node with many neighbours is no
bottleneck.  Each step's edges go to the shared checkpoint folder: a lost
executor never forces a recomputation from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwise.io import ensure_checkpoint_dir


def _smallest_known(pairs: DataFrame) -> DataFrame:
    """(u, v) pairs with the smallest of u and all its listed neighbours."""
    smallest = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return pairs.join(smallest, "u")


def _hand_over_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _smallest_known(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hand_over_smaller(edges: DataFrame) -> DataFrame:
    """`edges` run from the larger node u to the smaller v."""
    known = _smallest_known(edges)
    return (known.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(known.select("u", F.col("m").alias("v"))).where("u != v").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """nodes: column `node`; edges: columns `src`, `dst` (either direction).

    Returns `node` and `component`, the smallest node of its component.  Edges
    with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
               .where("src is not null and dst is not null and src != dst").distinct().checkpoint())
    state = _state(current)
    while state[0]:
        current = _hand_over_smaller(_hand_over_larger(current)).checkpoint()
        before, state = state, _state(current)
        if state == before:
            break
    return (nodes.select("node").distinct().join(current, F.col("node") == F.col("u"), "left")
            .select("node", F.coalesce("v", "node").alias("component")))
