"""CSV export files on a file system (a file, a folder, a URI or a list of them).

Files are read with Spark's CSV source as text fields bound by position to
the 29 collision columns (the header line is skipped, its text ignored), then
typed with the same strict rules as export lines, so a file and its lines load
identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.sources.export_lines import CSV_OPTIONS, FIELDS, typed_records


def read_csv_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every record of the files as 29 text fields; empty fields are null."""
    return (spark.read.schema(S.COLLISION_TEXT_SCHEMA)
            .options(**CSV_OPTIONS)
            .option("header", "true")
            .option("enforceSchema", "true")
            .option("recursiveFileLookup", "true")
            .csv(paths))


def read_collision_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed collision records from CSV export files, in report-layer names."""
    text = read_csv_text(spark, paths)
    fields = text.select(F.struct(*text.columns).alias(FIELDS))
    return typed_records(fields, keep=[])
