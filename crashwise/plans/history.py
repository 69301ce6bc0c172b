"""The full history of the collision records: what each record said, and from when to when.

A stored history answers any day's state by itself (`records_on`), so a report
can be run again on what was known when it was first published.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.operators.revisions import CORRECTABLE, distinct_revisions


def correction_states(revisions: DataFrame) -> DataFrame:
    """What a key's corrections amount to after each moment at which that changed.

    One row per key and moment `At`: whether the record exists, and for each
    correctable column the last value set (null: as first recorded).
    Corrections of one moment act together, and those that change nothing are
    left out, so a key with very many deliveries keeps few states.
    """
    order = Window.partitionBy("unique_key").orderBy("revised_at", "revision_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.struct((~F.col("deleted")).alias("exists"), *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in CORRECTABLE))
    after = (distinct_revisions(revisions).where(F.col("unique_key").isNotNull())
             .select("unique_key", "revised_at", "revision_id", state.alias("state"),
                     F.lead("revised_at").over(order).alias("next_at"))
             .where(~F.col("revised_at").eqNullSafe(F.col("next_at"))))
    moments = Window.partitionBy("unique_key").orderBy("revised_at")
    return (after.withColumn("before", F.lag("state").over(moments)).where(~F.col("state").eqNullSafe(F.col("before")))
            .select("unique_key", F.col("revised_at").alias("At"), "state"))


def collision_validity_intervals(collisions: DataFrame, revisions: DataFrame) -> DataFrame:
    """Each record's values with the period `ValidFrom` to `ValidTo` in which they held.

    Null `ValidFrom` means since before any correction, null `ValidTo` until
    today.  A withdrawal leaves a gap.  Only records with corrections take part
    in the join and the sort; all others hold for ever.
    """
    states = correction_states(revisions)
    columns, never = S.TABLE_COLUMNS, F.lit(None).cast("timestamp_ntz")
    keys = states.select("unique_key").distinct()
    unset = F.struct(F.lit(True).alias("exists"), *(F.lit(None).cast(S.REVISION_SCHEMA[c].dataType).alias(c) for c in CORRECTABLE))
    keyed = collisions.where(F.col("unique_key").isNotNull()).select(F.monotonically_increasing_id().alias("_row"), *columns)
    said = keyed.join(states.unionByName(keys.select("unique_key", never.alias("At"), unset.alias("state"))), "unique_key").select(
        "_row", "At", F.col("state.exists").alias("_exists"),
        *(F.coalesce(F.col(f"state.{c}"), F.col(c)).alias(c) if c in CORRECTABLE else F.col(c) for c in columns))
    order = Window.partitionBy("_row").orderBy(F.asc_nulls_first("At"))
    periods = (said.withColumn("_said", F.struct("_exists", *CORRECTABLE)).withColumn("_before", F.lag("_said").over(order))
               .where(~F.col("_said").eqNullSafe(F.col("_before")))
               .withColumn("ValidTo", F.lead("At").over(order)).where("_exists")
               .select(*columns, F.col("At").alias("ValidFrom"), "ValidTo"))
    untouched = (keyed.join(keys, "unique_key", "left_anti").select(*columns)
                 .unionByName(collisions.where(F.col("unique_key").isNull()).select(*columns))
                 .withColumns({"ValidFrom": never, "ValidTo": never}))
    return periods.unionByName(untouched)


def records_on(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The collision records as they were known at `moment`, from a stored history alone."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("ValidFrom").isNull() | (F.col("ValidFrom") <= at))
                         & (F.col("ValidTo").isNull() | (F.col("ValidTo") > at))).select(*S.TABLE_COLUMNS)
