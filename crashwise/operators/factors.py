"""Contributing factors: from five wide slots to mentions, pairs and survivors.

A record names up to five factors, one per vehicle slot.  `factor_mentions`
makes the slots long with one `unpivot` (a single scan and an Expand, not five
filtered scans and a union).  The factor reports count *accidents*, so mentions
are reduced to distinct (collision key, factor) pairs across slots and across
repeated records; all null keys form one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwise import schema as S


def factor_mentions(clean: DataFrame, ids: list[str] | None = None,
                    slots: list[str] | None = None, value_name: str = S.FACTOR) -> DataFrame:
    """One row per non-null slot value: ids, Slot (1-based) and the value.

    Repeats are kept: a factor named twice in a record gives two rows.
    """
    ids = ids if ids is not None else [S.UNIQUE_KEY, S.NUMBER_INJURED, S.NUMBER_KILLED]
    slots = slots or S.FACTOR_SLOTS
    long = clean.unpivot(
        ids, [F.col(s).alias(str(i)) for i, s in enumerate(slots, start=1)], S.SLOT, value_name)
    return (long.where(F.col(value_name).isNotNull())
            .withColumn(S.SLOT, F.col(S.SLOT).cast("int")))


def accident_factor_pairs(mentions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct (key, factor) pairs; when repeated records disagree, any one survives.

    This is a keyed `dropDuplicates`, planned as a hash aggregate with a
    map-side partial step, so repeated pairs collapse before the shuffle.
    """
    keys = keys or [S.UNIQUE_KEY, S.FACTOR]
    return mentions.dropDuplicates(keys)


# The greatest (killed, injured) pair, nulls lowest, from three fixed-width maxima:
# pairs with both counts known are packed into one long (killed in the high 32
# bits, injured offset by 2^31 in the low 32 bits, which orders exactly like the
# pair); pairs with only killed known and pairs with killed unknown are kept
# apart.  All three buffers are long or int, so the aggregate stays a
# code-generated hash aggregate (a struct max needs a sort aggregate, and a
# wider decimal key falls back to BigDecimal arithmetic).
_LOW_BITS = 1 << 32
_HALF = 1 << 31


def worst_pair_aggregates(killed: Column, injured: Column) -> list[Column]:
    """Aggregates from which `worst_pair_columns` rebuilds the greatest (killed, injured) pair."""
    both = killed.isNotNull() & injured.isNotNull()
    # Shift and OR rather than multiply and add: the optimizer may reorder additions,
    # and an intermediate sum could then overflow.
    packed = F.shiftleft(killed.cast("long"), 32).bitwiseOR(injured.cast("long") + F.lit(_HALF))
    return [F.max(F.when(both, packed)).alias("_worst_both"),
            F.max(F.when(killed.isNotNull() & injured.isNull(), killed)).alias("_worst_killed"),
            F.max(F.when(killed.isNull(), injured)).alias("_worst_injured")]


def worst_pair_columns() -> tuple[Column, Column]:
    """(killed, injured) of the greatest pair, from the columns of `worst_pair_aggregates`."""
    both, killed_only, injured_only = F.col("_worst_both"), F.col("_worst_killed"), F.col("_worst_injured")
    both_killed = F.shiftright(both, 32).cast("int")
    both_injured = (both.bitwiseAND(F.lit(_LOW_BITS - 1)) - F.lit(_HALF)).cast("int")
    # At equal killed counts a known injured count beats an unknown one.
    use_both = both.isNotNull() & (killed_only.isNull() | (both_killed >= killed_only))
    killed = F.when(use_both, both_killed).otherwise(killed_only)
    injured = (F.when(use_both, both_injured)
               .when(killed_only.isNotNull(), F.lit(None).cast("int"))
               .otherwise(injured_only))
    return killed, injured


def pairs_with_fixed_survivor(mentions: DataFrame, keys: list[str] | None = None,
                              injured: str = S.NUMBER_INJURED,
                              killed: str = S.NUMBER_KILLED) -> DataFrame:
    """Distinct pairs whose casualties come from the mention with the most killed,
    then the most injured, nulls lowest, so every column is reproducible."""
    keys = keys or [S.UNIQUE_KEY, S.FACTOR]
    k, i = worst_pair_columns()
    return (mentions.groupBy(*keys).agg(*worst_pair_aggregates(F.col(killed), F.col(injured)))
            .select(*keys, i.alias(injured), k.alias(killed)))
