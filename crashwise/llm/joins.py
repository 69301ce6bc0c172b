"""Joins on keys that a large part of all rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of one key.
SHARES = 8


def join_owners(rows: DataFrame, owners: DataFrame, keys: list[str], spread: str = "id") -> DataFrame:
    """Join `rows` to their keys' only row in `owners`.

    Each key's rows are shared out to several tasks by a hash of `spread`, and
    the owners, which should be few and narrow, are repeated for each of them.
    Rows without an owner are left out.
    """
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
    return (rows.withColumn("share", F.pmod(F.hash(spread), F.lit(SHARES)))
            .join(owners.withColumn("share", shares), [*keys, "share"]).drop("share"))
