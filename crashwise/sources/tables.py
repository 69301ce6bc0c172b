"""Readers for the stored parquet tables.

Readers are lazy: column pruning and filters of the consuming job reach the
parquet scan, so a job that reads two columns scans two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.functions import parse_time_text


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed `collisions` table, snake_case columns."""
    return read_table(spark, base_dir, "collisions")


def read_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The `collision_export_lines` table: one row per raw line of a CSV export file."""
    return read_table(spark, base_dir, "collision_export_lines")


def read_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The `collision_revisions` table of later corrections."""
    return read_table(spark, base_dir, "collision_revisions")


def as_report_records(collisions: DataFrame) -> DataFrame:
    """Bind the typed table's columns by position to the report-layer names.

    The time-of-day text becomes a time on 1970-01-01 (null when invalid), so
    the result has the declared collision schema, whatever the source.
    """
    cols = []
    for table_name, report_name in zip(S.TABLE_COLUMNS, S.REPORT_COLUMNS):
        c = F.col(table_name)
        if report_name == S.TIME:
            c = parse_time_text(c)
        cols.append(c.alias(report_name))
    return collisions.select(*cols)
