"""Aggregate measures shared by the accident reports.

Every measure is a declarative aggregate with a fixed-width buffer, so the
plans use hash aggregation with a map-side partial step: a hot group (one
street holding a tenth of all rows, or the null borough) is combined inside
each task before the shuffle and never lands in a single task whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.functions import is_lethal


def count_accidents(name: str = S.NUMBER_ACCIDENTS) -> Column:
    return F.count(F.lit(1)).alias(name)


def count_lethal(killed: str = S.NUMBER_KILLED, name: str = S.NUMBER_LETHAL) -> Column:
    """Lethal accidents (not deaths); 0 for a group without any."""
    return F.count_if(is_lethal(killed)).alias(name)


def sum_casualties(injured: str = S.NUMBER_INJURED, killed: str = S.NUMBER_KILLED) -> list[Column]:
    """Injured and killed sums, null when every input is null."""
    return [F.sum(injured).alias(S.SUM_INJURED), F.sum(killed).alias(S.SUM_KILLED)]


def accident_measures(injured: str = S.NUMBER_INJURED, killed: str = S.NUMBER_KILLED) -> list[Column]:
    """Accidents, lethal accidents, injured and killed sums."""
    return [count_accidents(), count_lethal(killed), *sum_casualties(injured, killed)]
