"""Merging later corrections into collision records.

A key's corrections are reduced to one row per key with one aggregate:
for each correctable field the value of the latest revision where that field
is set, and the withdrawal flag of the latest revision overall.  "Latest" is
the order (revised_at, revision_id).  The reduction is associative, so it
also merges new corrections into an already reduced state (see
`merge_corrections`), which the streaming upsert relies on.  The aggregate
has a map-side partial step, so a key with very many corrections is reduced
inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRECTABLE = ["persons_injured", "persons_killed", "borough", "factor_vehicle_1"]


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """Keep one of each repeated delivery.

    A repeated delivery is an exact copy of its first delivery (same
    revision_id, same values), so `distinct()` removes it; grouping by all
    columns is a hash aggregate, whereas keeping the first row per
    revision_id would carry text columns in the buffer and need a sort.
    """
    return revisions.distinct()


def latest_value(name: str, known: bool = False) -> Column:
    """Aggregate: the latest (revised_at, revision_id, value) as a struct (at, id, v); `known` skips null values."""
    s = F.struct(F.col("revised_at").alias("at"), F.col("revision_id").alias("id"), F.col(name).alias("v"))
    return F.max(F.when(F.col(name).isNotNull(), s) if known else s)


def reduce_corrections(revisions: DataFrame) -> DataFrame:
    """One row per key: latest withdrawal flag and latest non-null value of each field.

    Each output column is a struct (at, id, v) so reduced rows can be merged
    again with later corrections by the same aggregate.
    """
    return (revisions.groupBy("unique_key")
            .agg(latest_value("deleted").alias("deleted"),
                 *[latest_value(c, known=True).alias(c) for c in CORRECTABLE]))


def merge_corrections(state: DataFrame, reduced: DataFrame) -> DataFrame:
    """Merge two reduced correction tables; re-applying the same corrections changes nothing."""
    both = state.unionByName(reduced)
    return (both.groupBy("unique_key")
            .agg(F.max("deleted").alias("deleted"), *[F.max(c).alias(c) for c in CORRECTABLE]))


def match_corrections(collisions: DataFrame, reduced: DataFrame) -> DataFrame:
    """Collision rows beside their key's corrections, for `withdrawn` and `corrected_value`.

    Rows with a null key never match, so they stay out of the join, where all of
    them would meet in one partition.  The join is left outer on unique_key;
    adaptive execution broadcasts the reduced side when its measured size is
    small and splits skewed keys otherwise.
    """
    r = reduced.select(F.col("unique_key").alias("_rk"),
                       F.col("deleted.v").alias("_deleted"),
                       *[F.col(f"{c}.v").alias(f"_new_{c}") for c in CORRECTABLE])
    keyed = collisions.where(F.col("unique_key").isNotNull())
    joined = keyed.join(r, F.col("unique_key") == F.col("_rk"), "left")
    return joined.unionByName(collisions.where(F.col("unique_key").isNull()), allowMissingColumns=True)


def withdrawn() -> Column:
    """The latest correction of a matched row withdraws it."""
    return F.coalesce(F.col("_deleted"), F.lit(False))


def corrected_value(name: str) -> Column:
    """A matched row's value after its corrections."""
    return F.coalesce(F.col(f"_new_{name}"), F.col(name))


def apply_reduced_corrections(collisions: DataFrame, reduced: DataFrame) -> DataFrame:
    """Rewrite collision rows with reduced corrections; drop withdrawn keys."""
    return match_corrections(collisions, reduced).where(~withdrawn()).select(*[
        corrected_value(c).alias(c) if c in CORRECTABLE else F.col(c) for c in collisions.columns])


def apply_collision_revisions(collisions: DataFrame, revisions: DataFrame) -> DataFrame:
    """Collision rows after all corrections: updated fields, withdrawn keys removed."""
    return apply_reduced_corrections(collisions, reduce_corrections(distinct_revisions(revisions)))
