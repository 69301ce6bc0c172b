"""Benchmark decontamination: find passages of test items in training texts and remove them.

Words are lower-cased runs of letters and digits.  The benchmark's runs of ten
words (a shorter item is one run) go to every task as a hash set; tasks slide
over the training texts, and a hit counts after its words were compared.  The
broadcast set is bounded: a benchmark with more than `MAX_BROADCAST_RUNS`
runs is split by hash into blocks of about that many, with a scan for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashwise.io import new_shared_dir, write_table
from crashwise.llm.words import (find_words, lower_ascii, run_hashes, text_slices, windows, word_hashes, word_table)
from crashwise.sources.tables import read_table

RUN_WORDS = 10
#: Runs of one broadcast set: about 30 MB.
MAX_BROADCAST_RUNS = 200_000

#: ASCII bytes that are neither digits nor letters; everything from 0x80 on belongs to words.
SEPARATED = word_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
HITS = "array<struct<first:long,end:long,item:string>>"
Run = tuple[bytes, list[str | None]]


def _split(data: np.ndarray, offsets: np.ndarray):
    data = lower_ascii(data)
    starts, ends, first_word = find_words(data, offsets, SEPARATED)
    return data, starts, ends, first_word


def _words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, end: int) -> bytes:
    raw = data[starts[first]: ends[end - 1]].tobytes()
    base = starts[first]
    return b" ".join(raw[a - base: b - base] for a, b in zip(starts[first:end], ends[first:end], strict=True))


def _item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_pylist()
        found = []
        for row, data, offsets in text_slices(batch.column(1)):
            data, starts, ends, first_word = _split(data, offsets)
            hashes = word_hashes(data, starts, ends)
            for i, (first, end) in enumerate(zip(first_word[:-1].tolist(), first_word[1:].tolist(), strict=True)):
                size = min(RUN_WORDS, end - first)
                begin = np.arange(first, end - size + 1 if size else first)
                for at, key in zip(begin.tolist(), run_hashes(hashes, begin, begin + size).view(np.int64).tolist(),
                                   strict=True):
                    found.append((key, size, _words(data, starts, ends, at, at + size), ids[row + i]))
        columns = list(zip(*found, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.string()), strict=True)],
            names=["run", "size", "words", "item"])


def _scanner(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the hits of one broadcast set of runs to the columns id, text, n_words, hits."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, dict[int, list[Run]]] = shared.value
        maybe = {}
        for size, runs in known.items():  # a small table of low bits spares most windows the look-up
            maybe[size] = np.zeros(1 << 22, dtype=bool)
            maybe[size][np.fromiter(runs, np.int64, len(runs)).view(np.uint64) & np.uint64((1 << 22) - 1)] = True
        for batch in batches:
            hits = batch.column("hits").to_pylist()
            counts = np.zeros(batch.num_rows, dtype=np.int64)
            for row, data, offsets in text_slices(batch.column("text")):
                data, starts, ends, first_word = _split(data, offsets)
                counts[row: row + len(offsets) - 1] = np.diff(first_word)
                hashes = word_hashes(data, starts, ends)
                for size, runs in known.items():
                    begin, _ = windows(first_word, size)
                    keys = run_hashes(hashes, begin, begin + size)
                    some = np.flatnonzero(maybe[size][keys & np.uint64((1 << 22) - 1)])
                    texts = np.searchsorted(first_word, begin[some], side="right") - 1
                    for at, text, key in zip(begin[some].tolist(), texts.tolist(),
                                             keys[some].view(np.int64).tolist(), strict=True):
                        for words, items in runs.get(key, ()):
                            if words == _words(data, starts, ends, at, at + size):
                                first = at - int(first_word[text])
                                hits[row + text].extend(
                                    {"first": first, "end": first + size, "item": item} for item in items)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text"), pa.array(counts), pa.array(hits, pa.list_(pa.struct(
                    [("first", pa.int64()), ("end", pa.int64()), ("item", pa.string())])))],
                names=["id", "text", "n_words", "hits"])

    return scan


def _without(text: str | None, hits: list[tuple[int, int]]) -> str | None:
    """The text without the words of its hits and what separates them."""
    if not hits:
        return text
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    starts, ends, _ = find_words(lower_ascii(data), np.array([0, len(data)]), SEPARATED)
    keep = np.ones(len(data) + 1, dtype=bool)
    for first, end in hits:
        keep[starts[first]: ends[end - 1]] = False
    return data[keep[:-1]].tobytes().decode()


def _findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, hits in zip(batch.column("text").to_pylist(), batch.column("hits").to_pylist(), strict=True):
            hit, last = 0, 0
            spans = sorted({(h["first"], h["end"]) for h in hits})
            for first, end in spans:
                hit += max(0, end - max(first, last))
                last = max(last, end)
            rows.append((hit, sorted({h["item"] for h in hits if h["item"] is not None}), _without(text, spans)))
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("n_words"), pa.array(columns[0], pa.int64()),
             pa.array(columns[1], pa.list_(pa.string())), pa.array(columns[2], pa.string())],
            names=["id", "n_words", "n_hit", "items", "clean_text"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                            item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words of benchmark items in every text.

    Returns one row per row of `docs`: `key`, `n_words`, `n_hit` (words inside
    an occurrence of a run), `items` (sorted ids, as text, of the items with
    occurring runs) and `clean_text` (the text without the hit words).  Null
    and wordless texts have no words and no hits.  Repeated rows and keys are
    judged one by one, null keys too.  Null or wordless items match nothing;
    runs of an item without an id count as hits and are not named.  Other
    columns are ignored, whatever their names; empty tables are fine.
    """
    spark = docs.sparkSession
    key_type = docs.schema[key].dataType
    schema = T.StructType([T.StructField("id", key_type), T.StructField("text", T.StringType())])
    runs = write_table(
        benchmark.select(F.col(item).cast("string"), F.col(item_text).cast("string")).mapInArrow(
            _item_runs, "run long, size int, words binary, item string").distinct(),
        f"{new_shared_dir(spark, 'benchmark-runs')}/runs")
    blocks = max(1, -(-runs.count() // MAX_BROADCAST_RUNS))
    found = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.array().cast(HITS).alias("hits"))
    schema = T.StructType([*schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("hits", found.schema["hits"].dataType)])
    out = T.StructType([T.StructField("id", key_type), T.StructField("n_words", T.LongType()),
                        T.StructField("n_hit", T.LongType()), T.StructField("items", T.ArrayType(T.StringType())),
                        T.StructField("clean_text", T.StringType())])
    for block in range(blocks):
        known: dict[int, dict[int, dict[bytes, list]]] = {}
        for row in runs.where(F.pmod("run", F.lit(blocks)) == block).toLocalIterator():
            same = known.setdefault(row["size"], {}).setdefault(row["run"], {})
            same.setdefault(bytes(row["words"]), []).append(row["item"])
        lists = {size: {k: list(v.items()) for k, v in runs_.items()} for size, runs_ in known.items()}
        if block:  # the next block's tasks then hold that block's set alone
            found = write_table(found, new_shared_dir(spark, "benchmark-hits"))
        scan = _scanner(spark.sparkContext.broadcast(lists))
        if block < blocks - 1:
            found = found.mapInArrow(scan, schema)
    # The last scan also sums up, so that a task needs one Python worker and not two.
    return found.mapInArrow(lambda batches: _findings(scan(batches)), out).withColumnRenamed("id", key)


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """For every document, how much of it repeats benchmark items, and a digest of the items' ids."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
