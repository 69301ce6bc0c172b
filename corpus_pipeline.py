"""Cleaning of a text corpus for training: five stages over a `documents` table.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which `run`
writes as Parquet and reads again as the next stage's documents.  All stages
but the last return the columns of `documents`; `n_chars` follows a changed text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwise.io import new_shared_dir, write_table
from crashwise.llm import decontamination, near_duplicates, sentencepiece_units, suffix_arrays, toxicity
from crashwise.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    chain = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    rejected = toxicity.score(docs, chain).where("rejected").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings that an earlier document already has; a document without anything left goes."""
    before = docs.withColumn("full_length", F.length("text"))
    cut = suffix_arrays.remove_repeated_strings(before)
    changed = F.coalesce(F.length("text") < F.col("full_length"), F.lit(False))
    return (cut.where(~changed | (F.length("text") > 0))
            .withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType))
                        .otherwise(F.col("n_chars"))).select(COLUMNS))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut words of benchmark passages; a document without any other word goes."""
    rows = docs.select(F.struct(*(c for c in COLUMNS if c != "text")).alias("row"), "text")
    found = decontamination.find_benchmark_passages(rows, read_table(spark, tables_dir, "benchmark"), key="row")
    length = F.when(F.col("n_hit") > 0, F.length("clean_text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return found.where("n_hit = 0 or n_hit < n_words").select(
        "row.doc_id", F.col("clean_text").alias("text"), "row.lang", "row.source", length.alias("n_chars"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return sentencepiece_units.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("decontamination", cut_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `tables_dir`."""
    docs = read_table(spark, tables_dir, "documents")
    root = new_shared_dir(spark, "corpus")
    for place, (name, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{root}/{place}-{name}")
    return docs
