"""Groups of near-duplicate texts: one-permutation MinHash, banded buckets, star-shaped candidates.

Each text's shingle fingerprints are split by their highest bits into bins;
the smallest fingerprint of a bin is its MinHash value, and an empty bin takes
the value of a pseudo-randomly chosen filled one (optimal densification), the
same choice for every text.  Four bins form a band, and texts that agree on a
band meet in a bucket.  With 32 bands a pair of similarity 0.75 shares no
bucket with a probability of five in a million.

Within a bucket, candidates form a star: every member is compared with one
centre, so a bucket of n texts costs n - 1 comparisons.  Comparisons use the
full shingle sets.  Where a star leaves a bucket in several groups, a task
compares the MinHash values of members of different groups and then the full
sets of those that may be similar enough.  Only members outside the bucket's
largest group need comparing with all others, so a bucket of very many copies
and a few outliers sends each copy once.  Only links leave the task, so stars
lose none and no pairs are written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwise.io import ensure_checkpoint_dir, new_shared_dir, write_table
from crashwise.llm.joins import join_owners
from crashwise.llm.shingles import shingle_sets
from crashwise.llm.words import mix
from crashwise.operators.graph import connected_components
from crashwise.sources.tables import read_table

BANDS = 32
ROWS = 4
BINS = BANDS * ROWS
SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
#: Texts that one task compares where a star left a bucket in several groups.
BLOCK_TEXTS = 4096


@lru_cache(maxsize=1)
def _donors(attempts: int = 4096) -> np.ndarray:
    """For every attempt and empty bin, the bin asked for its value."""
    grid = np.arange(attempts * BINS, dtype=np.uint64).reshape(attempts, BINS)
    return (mix(grid + np.uint64(0x5BD1E995)) % np.uint64(BINS)).astype(np.int64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash values for each non-empty set of shingle fingerprints."""
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
    values = np.zeros((len(sets), BINS), dtype=np.uint64)
    filled = np.zeros((len(sets), BINS), dtype=bool)
    for row, members in enumerate(sets):
        first = np.searchsorted(members, edges)
        filled[row] = np.diff(np.append(first, len(members))) > 0
        values[row] = members[np.minimum(first, len(members) - 1)]
    final = np.where(filled, values, np.uint64(0))
    rows, empty = np.nonzero(~filled)
    donors = _donors()
    for at in range(0, len(donors), 32):  # several attempts at once
        if not len(rows):
            break
        asked = donors[at: at + 32, empty]
        good = filled[rows, asked]
        found, donor = good.any(axis=0), asked[good.argmax(axis=0), np.arange(len(rows))]
        final[rows[found], empty[found]] = values[rows[found], donor[found]]
        rows, empty = rows[~found], empty[~found]
    return final


def bands_of(minima: np.ndarray) -> np.ndarray:
    """The band fingerprints of rows of MinHash values."""
    parts = minima.reshape(len(minima), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(minima), BANDS)).copy()
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, row])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            digests, sizes, full = [], [], []
            for members in shingle_sets(part.column(1), SHINGLE_WORDS):
                sizes.append(len(members))
                digests.append(hashlib.md5(members.tobytes()).digest() if len(members) else None)
                if len(members):
                    full.append(members)
            bands = iter(bands_of(signatures(full)) if full else ())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([next(bands) if n else None for n in sizes], pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_id", "bands"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    centre, centre_set = None, None
    for batch in batches:
        keep = []
        centres = batch.column("centre").to_pylist()
        texts = batch.column("centre_text")
        for row, members in enumerate(shingle_sets(batch.column("text"), SHINGLE_WORDS)):
            if centres[row] != centre or centre is None:
                centre, centre_set = centres[row], next(shingle_sets(texts.slice(row, 1), SHINGLE_WORDS))
            both = len(np.intersect1d(members, centre_set, assume_unique=True))
            keep.append(100 * both >= MIN_SIMILARITY_PERCENT * (len(members) + len(centre_set) - both))
        yield batch.select(["id", "centre"]).filter(pa.array(keep, pa.bool_()))


def _links_between_groups(table: pa.Table) -> pa.Table:
    """Links between members of a bucket that are in different groups so far; one is enough to join two groups.

    Members of one block meet in the cell of that block alone.  A pair of similarity 0.75 agrees on three quarters of its MinHash values.
    Pairs five standard deviations below are not looked at further.
    """
    table = table.sort_by([("own", "ascending"), ("id", "ascending")])
    ids, group = table.column("id").to_numpy(), table.column("component").to_numpy().copy()
    sets = list(shingle_sets(table.column("text").combine_chunks(), SHINGLE_WORDS))
    size = np.array([len(s) for s in sets])
    minima, bucket = signatures(sets), table.column("bucket")[0].as_py()
    prints, bands = mix(minima).astype(np.uint8), bands_of(minima)
    needed = BINS * (0.75 - 5 * np.sqrt(0.1875 / np.minimum(size, BINS)))
    own = table.column("own").to_numpy()
    alone = table.column("low")[0].as_py() == table.column("high")[0].as_py()
    found = []
    for row in range(len(ids) - 1 if alone else int(np.searchsorted(own, own[-1]))):
        later = slice(row + 1 if alone else int(np.searchsorted(own, own[-1])), None)
        near = ((group[later] != group[row]) & (100 * np.minimum(size[later], size[row]) >=
                                                MIN_SIMILARITY_PERCENT * np.maximum(size[later], size[row])))
        other = np.flatnonzero(near) + later.start
        if len(other):
            other = other[(prints[other] == prints[row]).sum(axis=1) >= np.minimum(needed[other], needed[row])]
        if len(other):  # a pair that shares several buckets is compared in its first one
            shared = (bands[other] == bands[row]).argmax(axis=1)
            other = other[bands[row, shared] == bucket]
        for i in other.tolist():
            if group[i] != group[row]:
                both = len(np.intersect1d(sets[i], sets[row], assume_unique=True))
                if 100 * both >= MIN_SIMILARITY_PERCENT * (size[i] + size[row] - both):
                    found.append((ids[i], ids[row]))
                    group[group == group[i]] = group[row]
    return pa.table({"id": pa.array([a for a, _ in found], pa.int64()), "centre": pa.array([b for _, b in found], pa.int64())})


def comparison_cells(labelled: DataFrame) -> DataFrame:
    """Where the members (`bucket`, `id`, `component`) of buckets in several groups meet: cells `low`, `high`.

    Members of the largest group and the others are cut into blocks of their
    own.  Every block of others meets every block; blocks of the largest group
    don't meet each other.  Small buckets have one cell.
    """
    groups = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = (groups.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"))
             .where("n > main.n")
             .select("bucket", F.col("main.component").alias("main"),
                     F.ceil((F.col("n") - F.col("main.n")) / BLOCK_TEXTS).cast("int").alias("others"),
                     F.when(F.col("n") > BLOCK_TEXTS, F.ceil(F.col("main.n") / BLOCK_TEXTS)).otherwise(0)
                     .cast("int").alias("mains")))
    in_main = (F.col("component") == F.col("main")) & (F.col("mains") > 0)
    spread = F.xxhash64("id")
    own = F.when(in_main, F.col("others") + F.pmod(spread, F.greatest("mains", F.lit(1)))).otherwise(F.pmod(spread, "others"))
    met = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains"))
    return (labelled.join(split, "bucket")
            .select("bucket", "id", "component", own.cast("int").alias("own"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
            .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "component"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link texts with a shingle-set similarity of 0.75 or more and group what is connected.

    `key` is an integer column.  Returns one row per input row: `key`,
    `n_shingles` (set size), `component_id` (smallest key that links reach,
    its own included) and `kept` (it is that smallest key).  Null and wordless
    texts have an empty set and stand alone.  Rows that share a key count as
    one node with the links of each.  A row with a null key links with
    nothing: its `component_id` is null and it is kept.  Other columns of
    `docs` are ignored, whatever their names; an empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    root = new_shared_dir(spark, "near-duplicates")
    sketches = write_table(named.mapInArrow(
        _sketch, "id long, n_shingles long, set_id binary, bands array<long>"), f"{root}/sketches")
    usable = sketches.where("id is not null and set_id is not null")

    # Texts with the same shingle set are linked through the smallest of them, which alone goes on.
    owners = usable.groupBy("set_id").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    copies = (join_owners(usable.select("id", "set_id"), owners, ["set_id"]).where("id != owner")
              .select("id", F.col("owner").alias("centre")))
    single = usable.groupBy("set_id").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    placed = single.select("id", F.explode("bands").alias("bucket")).distinct()
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("centre")).where("n > 1")
    members = write_table(join_owners(placed, shared, ["bucket"]).select("bucket", "id", "centre"), f"{root}/members")
    texts = write_table(named.join(members.select("id").distinct(), "id", "left_semi"), f"{root}/texts")

    centres = texts.select(F.col("id").alias("centre"), F.col("text").alias("centre_text"))
    pairs = members.where("id != centre").select("id", "centre").distinct()
    sides = pairs.join(texts, "id").join(centres, "centre").select("id", "text", "centre", "centre_text")
    links = write_table(sides.mapInArrow(_linked, "id long, centre long"), f"{root}/links-0")
    # A bucket's first centre has met all of its members.
    waiting = members.where("id != centre").select("bucket", "id")
    groups = connected_components(waiting.select(F.col("id").alias("node")),
                                  links.select(F.col("id").alias("src"), F.col("centre").alias("dst")))
    labelled = waiting.join(groups.withColumnRenamed("node", "id"), "id")
    rest = (comparison_cells(labelled).join(texts, "id").select("bucket", "low", "high", "own", "id", "component", "text")
            # Comparing takes long for its few bytes: a stated number of partitions is not merged into fewer.
            .repartition(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), "bucket", "low", "high")
            .groupBy("bucket", "low", "high").applyInArrow(_links_between_groups, "id long, centre long"))
    links = links.unionByName(write_table(rest.distinct(), f"{root}/links-1"))

    edges = links.unionByName(copies).select(F.col("id").alias("src"), F.col("centre").alias("dst"))
    linked = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    groups = connected_components(linked, edges)
    return (sketches.select("id", "n_shingles").join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with one kept document each."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
