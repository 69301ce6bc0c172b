"""Upserting corrections into a stored collision table, in batches or as a stream.

The store keeps the starting records (`base`, written once) and the reduced
corrections seen so far (`corrections`, one row per corrected key, one version
per batch).  Readers join the two, so a batch costs as much as the corrections
do, however large the table is, and a withdrawn record cannot come back.

Each batch is reduced and merged into the newest corrections with the same
associative aggregate as the batch job: a correction arriving after a later
one of its key cannot undo it, and a repeated delivery or a replayed batch
changes nothing.  Versions are numbered by the store, not by the stream, so a
stream with a new checkpoint continues where the store is.  A store takes one
writer at a time.  Nothing is ever overwritten or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashwise import schema as S
from crashwise.io import latest_version, read_latest_version, write_version
from crashwise.operators.revisions import (
    apply_reduced_corrections, distinct_revisions, merge_corrections, reduce_corrections)


def open_collision_store(collisions: DataFrame, store_dir: str) -> None:
    """Write `collisions` as the starting records, unless the store has some already."""
    if latest_version(collisions.sparkSession, f"{store_dir}/base") is None:
        write_version(collisions.select(*S.TABLE_COLUMNS), f"{store_dir}/base", 0)


def read_revision_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(S.REVISION_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(folder))


def upsert_corrections(revisions: DataFrame, store_dir: str) -> None:
    """Merge corrections into the store; merging the same ones again changes nothing."""
    spark, root = revisions.sparkSession, f"{store_dir}/corrections"
    merged = reduce_corrections(distinct_revisions(revisions))
    newest = latest_version(spark, root)
    if newest is not None:
        merged = merge_corrections(spark.read.parquet(newest[1]), merged)
    write_version(merged, root, 0 if newest is None else newest[0] + 1)


def start_revisions_upsert(revisions: DataFrame, store_dir: str, checkpoint_dir: str) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_corrections(batch, store_dir)
    return (revisions.writeStream.queryName("revisions_upsert")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(write)
            .start())


def read_collision_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current records, in the collisions table's columns."""
    base = read_latest_version(spark, f"{store_dir}/base")
    if base is None:
        raise FileNotFoundError(f"no collision store in {store_dir}")
    corrections = read_latest_version(spark, f"{store_dir}/corrections")
    return base if corrections is None else apply_reduced_corrections(base, corrections)
