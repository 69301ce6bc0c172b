"""Streaming jobs resume from their checkpoint and end at the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from crashwise.operators.revisions import apply_collision_revisions
from crashwise.plans import exports as X
from crashwise.plans import reports as R
from crashwise.streaming import reports as SR
from crashwise.streaming import revisions as SV
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def _land_in_two_parts(lines, landing):
    files = [r[0] for r in lines.groupBy("file_name").agg(F.max("exported_at").alias("e"))
             .orderBy("e", "file_name").collect()]
    for i, name in enumerate(files):
        yield lambda i=i, name=name: lines.where(F.col("file_name") == name).write.parquet(f"{landing}/f{i:04d}")


def _run_twice(spark, lines, start, root, read=SR.read_result):
    landing, result, checkpoint = f"{root}/landing", f"{root}/result", f"{root}/checkpoint"
    writers = list(_land_in_two_parts(lines, landing))
    half = len(writers) // 2 or 1
    for part in (writers[:half], writers[half:]):
        for write in part:
            write()
        query = start(SR.read_export_line_stream(spark, landing), result, checkpoint)
        query.processAllAvailable()
        query.stop()
    return read(spark, result)


def test_weekly_stream_equals_batch(spark, odd, tmp_path):
    lines = spark.read.parquet(os.path.join(odd, "collision_export_lines.parquet"))
    got = _run_twice(spark, lines, SR.start_weekly_lethal, str(tmp_path))
    assert_same_rows(got.collect(), R.weekly_lethal_accidents(X.load_export_files(lines)).collect())


@pytest.mark.parametrize("start", [SR.start_factor_severity, SR.start_arrival_counts, SR.start_borough_weekly])
def test_small_files_share_a_batch(spark, odd, tmp_path, start):
    lines = spark.read.parquet(os.path.join(odd, "collision_export_lines.parquet")).limit(60)
    lines.repartition(6).write.parquet(str(tmp_path / "landing/slice=0"))
    query = start(SR.read_export_line_stream(spark, str(tmp_path / "landing")), str(tmp_path / "result"), str(tmp_path / "checkpoint"))
    query.processAllAvailable()
    query.stop()
    assert [f for f in os.listdir(tmp_path / "checkpoint/commits") if f.isdigit()] == ["0"]


def test_factor_stream_counts_pairs_once(spark, odd, tmp_path):
    lines = spark.read.parquet(os.path.join(odd, "collision_export_lines.parquet"))
    report = _run_twice(spark, lines, SR.start_factor_severity, str(tmp_path), SR.read_factor_severity)
    got = {r[0]: r[1] for r in report.collect()}
    batch = {r[0]: r[1] for r in R.factor_severity(X.load_export_files(lines)).collect()}
    assert got == batch
    assert all(r[4] <= 50 for r in report.collect())


def test_revision_upsert_batches_in_any_split(spark, odd, tmp_path):
    collisions = spark.read.parquet(os.path.join(odd, "collisions.parquet"))
    revisions = spark.read.parquet(os.path.join(odd, "collision_revisions.parquet"))
    store = str(tmp_path / "store")
    SV.open_collision_store(collisions, store)
    late_first = revisions.where(F.col("revision_id") % 2 == 0)
    early_second = revisions.where(F.col("revision_id") % 2 == 1)
    SV.upsert_corrections(late_first, store)
    SV.upsert_corrections(early_second, store)
    SV.upsert_corrections(early_second, store)  # a replayed batch
    assert_same_rows(SV.read_collision_store(spark, store).collect(),
                     apply_collision_revisions(collisions, revisions).collect())


def test_arrived_files_load_once_across_runs(spark, odd, tmp_path):
    lines = spark.read.parquet(os.path.join(odd, "collision_export_lines.parquet"))
    landing, target, checkpoint = (str(tmp_path / n) for n in ("landing", "target", "checkpoint"))
    writers = list(_land_in_two_parts(lines, landing))
    writers[0]()
    SR.load_arrived_export_files(SR.read_export_line_stream(spark, landing), target, checkpoint)
    SR.load_arrived_export_files(SR.read_export_line_stream(spark, landing), target, checkpoint)
    for write in writers[1:]:
        write()
    SR.load_arrived_export_files(SR.read_export_line_stream(spark, landing), target, checkpoint)
    assert_same_rows(spark.read.parquet(target).collect(), X.load_export_files(lines).collect())


def test_factor_stream_combines_copies_before_the_shuffle(spark, odd, tmp_path):
    lines = spark.read.parquet(os.path.join(odd, "collision_export_lines.parquet"))
    landing = str(tmp_path / "landing")
    next(iter(_land_in_two_parts(lines, landing)))()
    query = (SR.factor_pair_stream(SR.read_export_line_stream(spark, landing))
             .writeStream.outputMode("update").format("noop")
             .option("checkpointLocation", str(tmp_path / "checkpoint")).start())
    try:
        query.processAllAvailable()
        plan = query._jsq.explainInternal(False)
    finally:
        query.stop()
    assert "StateStoreSave" in plan and "SortAggregate" not in plan
    # The partial aggregate runs below the exchange, before any state is touched.
    below_exchange = plan[plan.index("Exchange hashpartitioning"):]
    assert "HashAggregate" in below_exchange and "StateStore" not in below_exchange


def test_merged_batch_is_computed_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = lambda n: spark.range(n, numPartitions=2).select(F.col("id").alias("day"), F.lit(n).alias("lines"))
    SR.upsert_snapshot(rows(6), 0, str(tmp_path), ["day"])
    SR.upsert_snapshot(rows(4).mapInArrow(count, "day long, lines int"), 1, str(tmp_path), ["day"])
    assert seen.value == 4
    assert sorted(map(tuple, SR.read_result(spark, str(tmp_path)).collect())) == [(i, 4 if i < 4 else 6) for i in range(6)]
