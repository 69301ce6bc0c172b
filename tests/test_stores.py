"""Stored results: where callers ask for them, and continued from there."""

import csv
import datetime as dt
import os

from pyspark.sql import functions as F

from crashwise import jobs
from crashwise import schema as S
from crashwise.__main__ import main
from crashwise.plans import exports as X
from crashwise.plans import quality as Q
from crashwise.streaming import revisions as SV
from tests.helpers import assert_same_rows

DAY = dt.date(2015, 3, 2)


def _collisions(spark, rows):
    """Made-up records: (key, killed)."""
    names = ["unique_key", "persons_killed", "crash_date"]
    given = spark.createDataFrame([(*r, DAY) for r in rows], "unique_key string, persons_killed int, crash_date date")
    return given.selectExpr(*(c if c in names else f"cast(null as string) as {c}" for c in S.TABLE_COLUMNS))


def _correction(number, key, killed=None, deleted=False):
    return number, key, dt.datetime(2016, 1, 1) + dt.timedelta(hours=number), None, killed, None, None, deleted


def _stream(spark, rows, folder, store, checkpoint):
    spark.createDataFrame(rows, S.REVISION_SCHEMA).coalesce(1).write.parquet(folder)
    query = SV.start_revisions_upsert(SV.read_revision_stream(spark, folder), store, checkpoint)
    query.processAllAvailable()
    query.stop()


def _killed(spark, store):
    return sorted((r.unique_key or "", r.persons_killed) for r in SV.read_collision_store(spark, store).collect())


def test_correction_streams_continue_on_one_store(spark, tmp_path):
    store = str(tmp_path / "store")
    SV.open_collision_store(_collisions(spark, [("1", 0), ("2", 0), (None, 5)]), store)
    _stream(spark, [_correction(5, "1", killed=3)], str(tmp_path / "a"), store, str(tmp_path / "first"))
    assert _killed(spark, store) == [("", 5), ("1", 3), ("2", 0)]
    # A new checkpoint counts its batches from 0 again.
    _stream(spark, [_correction(4, "1", killed=9), _correction(6, "2", killed=1)],
            str(tmp_path / "b"), store, str(tmp_path / "second"))
    assert _killed(spark, store) == [("", 5), ("1", 3), ("2", 1)]


def test_withdrawn_records_stay_away(spark, tmp_path):
    store = str(tmp_path / "store")
    SV.open_collision_store(_collisions(spark, [("1", 0), ("1", 2)]), store)
    for number in (1, 2):
        SV.upsert_corrections(spark.createDataFrame([_correction(number, "1", deleted=True)], S.REVISION_SCHEMA), store)
        assert _killed(spark, store) == []


def test_jobs_continue_from_their_folder(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{tables}/collision_export_lines.parquet")
    half = lines.selectExpr("percentile_approx(exported_at, 0.5)").first()[0]
    loads, store = str(tmp_path / "loads"), str(tmp_path / "store")
    before = X.load_new_export_files(lines, loads, half)
    rest = lines.select("file_name").distinct().count() - before
    assert before > 0 and rest > 0
    for _ in range(2):
        rows = jobs.incremental_export_load(spark, tables, loads)
    assert rows.count() == rows.select("line_id").distinct().count() == X.load_export_files(lines).count()

    first = jobs.apply_collision_revisions(spark, tables, store).collect()
    extra = [r for r in first if r.unique_key][0].unique_key
    SV.upsert_corrections(spark.createDataFrame(
        [(1 << 40, extra, dt.datetime(2030, 1, 1), None, None, None, None, True)], S.REVISION_SCHEMA), store)
    again = jobs.apply_collision_revisions(spark, tables, store).collect()
    assert_same_rows(again, [r for r in first if r.unique_key != extra])


def test_reports_from_a_csv_folder(spark, tmp_path):
    """Made-up export files with one lethal accident in each of two weeks."""
    files = tmp_path / "exports"
    files.mkdir()
    for i, (date, borough, killed) in enumerate([("03/02/2015", "NORTH", "1"), ("03/09/2015", "", "2")]):
        row = [""] * 29
        row[0], row[1], row[2], row[10], row[11], row[18], row[23] = date, "7:05", borough, "0", killed, "Fog", str(i)
        with open(files / f"{i}.csv", "w", newline="") as out:
            csv.writer(out).writerows([S.EXPORT_HEADER.split(","), row])
    store = tmp_path / "store"
    main(["reports_from_csv", str(files), str(tmp_path / "written"), "--store", str(store)])

    def report(name):
        return [line for part in sorted((store / name).glob("part-*")) for line in part.read_text().splitlines()[1:]]

    assert report("weekly_lethal") == ["2015,10,1", "2015,11,1"]
    assert len(report("borough_weekly")) == 2 and "BOROUGH_NOT_SPECIFIED" in report("borough_weekly")[1]
    assert len(report("factor_severity")) == 1 and report("factor_severity")[0].startswith("Fog,2,2,")
    assert {r.report: r.data_rows for r in spark.read.parquet(str(tmp_path / "written")).collect()} == {
        "weekly_lethal": 2, "factor_severity": 1, "borough_weekly": 2}


def test_duplicate_checks_move_fingerprints_only(spark, data_dir):
    # A null in one column and the same value in the next is another record.
    rows = spark.createDataFrame([("1", 1, None), ("1", None, 1), ("1", None, 1)],
                                 "unique_key string, persons_killed int, persons_injured int")
    assert tuple(Q.exact_duplicate_records(rows).first()) == (3, 2, 1)
    assert tuple(Q.duplicate_key_conflicts(rows).first()) == ("1", 3, 2, 2)
    for job in (jobs.exact_duplicate_records, jobs.duplicate_key_conflicts):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert all("on_street_name" not in line for line in plan.splitlines() if "Exchange" in line or "keys=" in line)


def test_current_records_survive_any_order_and_repeats(spark, data_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "collision_export_lines.parquet"))
    late = F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0
    at_once = X.merge_current_records(lines, str(tmp_path / "once")).collect()
    for part in (lines.where(late), lines.where(~late), lines.where(late)):
        in_parts = X.merge_current_records(part, str(tmp_path / "parts"))
    assert_same_rows(in_parts.collect(), at_once)
