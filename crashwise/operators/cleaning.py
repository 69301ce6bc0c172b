"""The load step: keep dated records, default the borough, keep the report columns.

Cleaning is one filter and one projection, so Catalyst pushes the date test to
the scan and reads only the ten columns the reports need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwise import schema as S


def filter_dated(records: DataFrame, date_col: str = S.DATE) -> DataFrame:
    """Drop records without a date; every report works on dated records only."""
    return records.where(F.col(date_col).isNotNull())


def fill_borough(borough: Column | str = S.BOROUGH,
                 default: str = S.BOROUGH_NOT_SPECIFIED) -> Column:
    """A null borough becomes the default; any other text, empty included, stays."""
    c = F.col(borough) if isinstance(borough, str) else borough
    return F.coalesce(c, F.lit(default))


def casualty_columns(injured: str = S.PERSONS_INJURED,
                     killed: str = S.PERSONS_KILLED) -> list[Column]:
    """The persons totals, renamed; per road-user counts are not added in."""
    return [F.col(injured).alias(S.NUMBER_INJURED), F.col(killed).alias(S.NUMBER_KILLED)]


def clean_records(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Cleaned report input from report-layer records (see `schema.CLEAN_COLUMNS`).

    `extra` names further record columns to carry along before the ten
    cleaned columns, such as an export line's `line_id`.
    """
    keep = [F.col(c) for c in (extra or [])]
    return filter_dated(records).select(
        *keep,
        F.col(S.DATE),
        fill_borough().alias(S.BOROUGH),
        *[F.col(c) for c in S.FACTOR_SLOTS],
        F.col(S.UNIQUE_KEY),
        *casualty_columns(),
    )


def clean_collisions(collisions: DataFrame) -> DataFrame:
    """Cleaned report input straight from the typed collisions table."""
    return (
        collisions.where(F.col("crash_date").isNotNull())
        .select(
            F.col("crash_date").alias(S.DATE),
            fill_borough("borough").alias(S.BOROUGH),
            *[F.col(f"factor_vehicle_{i}").alias(S.FACTOR_SLOTS[i - 1]) for i in range(1, 6)],
            F.col("unique_key").alias(S.UNIQUE_KEY),
            F.col("persons_injured").alias(S.NUMBER_INJURED),
            F.col("persons_killed").alias(S.NUMBER_KILLED),
        )
    )


def dated_collisions(collisions: DataFrame) -> DataFrame:
    """Typed collisions with a crash date and the borough defaulted, all columns kept."""
    return collisions.where(F.col("crash_date").isNotNull()).withColumn(
        "borough", fill_borough("borough"))
