"""Approximate aggregates with exact answers where groups are small.

`distinct_estimate` uses HyperLogLog++ (`approx_count_distinct`): one small
sketch per group is merged across tasks, so the shuffle carries sketches, not
values.  Groups whose estimate is small are then counted exactly in a second,
cheap pass restricted to those groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwise.io import ensure_checkpoint_dir


def distinct_estimate(df: DataFrame, groups: list[str], value: str, name: str,
                      rsd: float = 0.01, exact_below: int = 100, keep_empty: bool = False) -> DataFrame:
    """Estimated distinct non-null `value`s per group; exact for small groups.

    Groups whose estimate is under twice `exact_below` get an exact count, so
    every group whose true figure is below `exact_below` is exact.  Groups
    without values are left out, or have 0 with `keep_empty`.  The estimates,
    one row per group, are checkpointed, as both passes need them.  The names
    of the small groups go to every task, so the rows of a large group are
    dropped where they are read instead of meeting in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    estimates = (df.groupBy(*groups)
                 .agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))
                 .where(F.lit(keep_empty) | (F.col(name) > 0)).checkpoint())
    small = estimates.where(F.col(name) < 2 * exact_below).select(*groups)
    exact = (df.where(F.col(value).isNotNull())
             .join(F.broadcast(small), groups, "left_semi")
             .groupBy(*groups).agg(F.count_distinct(value).cast("double").alias("_exact")))
    return (estimates.join(exact, groups, "left")
            .select(*groups, F.coalesce("_exact", F.col(name)).alias(name)))
