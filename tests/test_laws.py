"""Laws of the reports, open columns of the factor report, and plan shape."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crashwise import jobs
from crashwise import schema as S
from crashwise.schema import TABLE_COLUMNS
from crashwise.operators.cleaning import clean_collisions
from crashwise.operators.revisions import apply_collision_revisions
from crashwise.operators.cleaning import clean_records
from crashwise.plans import exports as X
from crashwise.sources.export_lines import scan_typed
from crashwise.plans import reports as R
from tests.helpers import assert_same_rows, duck


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def _collisions(spark, tables):
    return spark.read.parquet(os.path.join(tables, "collisions.parquet"))


def test_factor_severity_counts_fixed_and_lethal_within_survivor_bounds(spark, odd):
    got = {r[0]: r for r in jobs.factor_severity(spark, odd).collect()}
    bounds = duck(odd).sql("""
        WITH m AS (
          SELECT unique_key, persons_killed AS k,
                 unnest([factor_vehicle_1, factor_vehicle_2, factor_vehicle_3, factor_vehicle_4, factor_vehicle_5]) AS f
          FROM collisions WHERE crash_date IS NOT NULL),
        p AS (SELECT f, unique_key, bool_and(coalesce(k > 0, false)) AS all_lethal,
                     bool_or(coalesce(k > 0, false)) AS any_lethal
              FROM m WHERE f IS NOT NULL GROUP BY 1, 2)
        SELECT f, count(*), count(*) FILTER (WHERE all_lethal), count(*) FILTER (WHERE any_lethal)
        FROM p GROUP BY 1""").fetchall()
    assert set(got) == {b[0] for b in bounds}
    for f, n, lo, hi in bounds:
        assert got[f][S.NUMBER_ACCIDENTS] == n
        assert lo <= got[f][S.NUMBER_LETHAL] <= hi
        assert got[f][S.PCT_LETHAL] <= 50


def test_borough_weekly_counts_sum_to_clean_rows(spark, odd):
    total = jobs.borough_weekly_stats(spark, odd).agg(F.sum(S.NUMBER_ACCIDENTS)).first()[0]
    assert total == jobs.clean_row_count(spark, odd).first()["cleaned_rows"]


def test_doubling_input(spark, odd):
    clean = clean_collisions(_collisions(spark, odd))
    doubled = clean.unionAll(clean)
    once = {tuple(r[:3]): r for r in R.borough_weekly_stats(clean).collect()}
    twice = {tuple(r[:3]): r for r in R.borough_weekly_stats(doubled).collect()}
    assert once.keys() == twice.keys()
    for k, r in once.items():
        t = twice[k]
        assert t[S.NUMBER_ACCIDENTS] == 2 * r[S.NUMBER_ACCIDENTS]
        assert t[S.NUMBER_LETHAL] == 2 * r[S.NUMBER_LETHAL]
        assert t[S.LETHAL_SHARE] == r[S.LETHAL_SHARE]
    assert_same_rows(R.factor_severity_deterministic(doubled).collect(),
                     R.factor_severity_deterministic(clean).collect())


def test_permuting_slots_keeps_factor_report(spark, odd):
    clean = clean_collisions(_collisions(spark, odd))
    slots = S.FACTOR_SLOTS
    permuted = clean.select(S.DATE, S.BOROUGH, *[F.col(slots[(i + 2) % 5]).alias(slots[i]) for i in range(5)],
                            S.UNIQUE_KEY, S.NUMBER_INJURED, S.NUMBER_KILLED)
    assert_same_rows(R.factor_severity_deterministic(permuted).collect(),
                     R.factor_severity_deterministic(clean).collect())


def test_report_run_equals_separate_reports(spark, odd, tmp_path):
    lines = spark.read.parquet(os.path.join(odd, "collision_export_lines.parquet"))
    counts = dict(X.collision_report_run(lines, str(tmp_path / "run")).collect())
    assert counts["borough_weekly"] == jobs.borough_weekly_stats_from_exports(spark, odd).count()
    assert counts["weekly_lethal"] == jobs.weekly_lethal_accidents_from_exports(spark, odd).count()
    assert counts["factor_severity"] == jobs.factor_severity_from_exports(spark, odd).count()
    weekly = spark.read.parquet(str(tmp_path / "run" / "weekly_lethal"))
    assert_same_rows(weekly.collect(), jobs.weekly_lethal_accidents_from_exports(spark, odd).collect())


def test_revisions_are_idempotent(spark, odd):
    collisions = _collisions(spark, odd)
    revisions = spark.read.parquet(os.path.join(odd, "collision_revisions.parquet"))
    once = apply_collision_revisions(collisions, revisions)
    twice = apply_collision_revisions(once, revisions)
    assert_same_rows(twice.collect(), once.collect())


def test_written_report_files(spark, odd, tmp_path):
    clean = clean_collisions(_collisions(spark, odd))
    X.write_report_files(clean, str(tmp_path / "files"))
    for name, order in (("weekly_lethal", [S.YEAR, S.WEEK]), ("borough_weekly", [S.YEAR, S.WEEK, S.BOROUGH])):
        parts = [p for p in (tmp_path / "files" / name).iterdir() if p.name.startswith("part-")]
        assert len(parts) == 1
        text = spark.read.option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
            .option("ignoreTrailingWhiteSpace", "false").csv(str(parts[0]))
        rows = text.collect()
        keys = [tuple(int(r[c]) if c == S.WEEK else r[c] for c in order) for r in rows]
        assert keys == sorted(keys)
    header = (tmp_path / "files" / "weekly_lethal").glob("part-*")
    assert next(header).read_text().splitlines()[0] == "Year,Week,sum(NumberLethalAccidents)"
    boroughs = {r[S.BOROUGH] for r in spark.read.option("header", "true")
                .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
                .csv(str(tmp_path / "files" / "borough_weekly")).collect()}
    expected = {r[0] for r in duck(odd).sql(
        "SELECT DISTINCT coalesce(borough, 'BOROUGH_NOT_SPECIFIED') FROM collisions "
        "WHERE crash_date IS NOT NULL AND borough IS DISTINCT FROM ''").fetchall()}
    assert expected <= boroughs


def test_incremental_load_survives_a_stop(spark, odd, tmp_path):
    lines = spark.read.parquet(os.path.join(odd, "collision_export_lines.parquet"))
    target = str(tmp_path / "load")
    files = [r[0] for r in lines.groupBy("file_name").agg(F.max("exported_at").alias("e"))
             .orderBy("e").collect()]
    first = lines.where(F.col("file_name") == files[0])
    # A run that stopped after writing its rows but before recording its files.
    rows = (clean_records(scan_typed(first, keep=["line_id", "file_name"]), extra=["line_id", "file_name"])
            .withColumnRenamed("file_name", "export_file"))
    rows.write.parquet(f"{target}/rows/run=rstopped")
    assert X.read_loaded_rows(spark, target).count() == 0
    assert X.load_new_export_files(lines, target, until=None) == len(files)
    assert X.load_new_export_files(lines, target) == 0
    assert_same_rows(X.read_loaded_rows(spark, target).collect(), X.load_export_files(lines).collect())


def test_incremental_load_in_export_order(spark, odd, tmp_path):
    lines = spark.read.parquet(os.path.join(odd, "collision_export_lines.parquet"))
    target = str(tmp_path / "load")
    first_export = lines.agg(F.min("exported_at")).first()[0]
    assert X.load_new_export_files(lines, target, until=first_export) == 1
    assert X.load_new_export_files(lines, target) >= 1
    assert_same_rows(X.read_loaded_rows(spark, target).collect(), X.load_export_files(lines).collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_factor_report_scans_once_and_stays_in_the_jvm(spark, odd):
    plan = _plan(jobs.factor_severity(spark, odd))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


@pytest.mark.parametrize("name", ["borough_weekly_stats", "factor_severity", "load_export_files",
                                  "apply_collision_revisions", "factor_cooccurrence", "quarantine_bad_lines"])
def test_no_python_in_plans(spark, odd, name):
    plan = _plan(getattr(jobs, name)(spark, odd))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_clean_step_prunes_and_pushes_down(spark, odd):
    plan = _plan(jobs.borough_weekly_stats(spark, odd))
    assert "IsNotNull(crash_date)" in plan
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "on_street_name" not in read and "factor_vehicle_1" not in read


def test_cached_and_uncached_report_sets_agree(spark, odd):
    rows = jobs.report_set(spark, odd).collect()
    by_mode = {}
    for r in rows:
        by_mode.setdefault(r["mode"], {})[r["report"]] = (r["row_count"], r["lethal_total"])
    assert by_mode["cached"]["borough_weekly"] == by_mode["uncached"]["borough_weekly"]
    assert by_mode["cached"]["weekly_lethal"] == by_mode["uncached"]["weekly_lethal"]
    assert by_mode["cached"]["factor_severity"][0] == by_mode["uncached"]["factor_severity"][0]
    assert by_mode["cached"]["weekly_lethal"][1] == by_mode["cached"]["borough_weekly"][1]


@pytest.mark.parametrize("name,shuffles", [
    ("borough_weekly_stats", 1),
    ("weekly_lethal_accidents", 1),
    ("weekly_lethal_accidents_from_exports", 1),
    ("factor_severity", 2),
    ("factor_severity_deterministic", 2),
])
def test_shuffle_counts(spark, odd, name, shuffles):
    plan = _plan(getattr(jobs, name)(spark, odd))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "SortAggregate" not in plan


def test_correction_rules(spark):
    # Records and corrections made up for the test.
    def record(key, injured, killed, borough, factor):
        values = dict.fromkeys(TABLE_COLUMNS)
        values.update(crash_date=dt.date(2016, 5, 1), unique_key=key, persons_injured=injured,
                      persons_killed=killed, borough=borough, factor_vehicle_1=factor)
        return tuple(values[c] for c in TABLE_COLUMNS)

    ddl = ", ".join(f"{c} {t}" for c, t in zip(TABLE_COLUMNS, [
        "date", "string", "string", "int", "float", "float", *["string"] * 4, *["int"] * 8,
        *["string"] * 11]))
    collisions = spark.createDataFrame([
        record("k1", 1, 0, "NORTH", "Glare"), record("k1", 1, 0, "NORTH", "Glare"),
        record("k2", 2, 0, "SOUTH", "Speed"), record("k3", 0, 1, "EAST", "Fog"),
        record(None, 5, 5, "WEST", "Rain")], ddl)
    at = dt.datetime(2017, 1, 1)
    revisions = spark.createDataFrame([
        # k1: two corrections at the same time; the higher revision_id wins.
        (1, "k1", at, None, 3, None, None, False), (2, "k1", at, None, 4, "CENTER", None, False),
        (2, "k1", at, None, 4, "CENTER", None, False),  # a repeated delivery
        # k2: withdrawn, then restored with a new factor.
        (3, "k2", at, None, None, None, None, True),
        (4, "k2", at + dt.timedelta(days=1), None, None, None, "Ice", False),
        # k3: withdrawn for good.
        (5, "k3", at, None, None, None, None, True),
        # a key that no record has.
        (6, "k9", at, 1, 1, "NORTH", "Snow", False)],
        "revision_id long, unique_key string, revised_at timestamp_ntz, persons_injured int, "
        "persons_killed int, borough string, factor_vehicle_1 string, deleted boolean")
    got = sorted((r["unique_key"] or "", r["persons_injured"], r["persons_killed"], r["borough"],
                  r["factor_vehicle_1"]) for r in apply_collision_revisions(collisions, revisions).collect())
    assert got == [("", 5, 5, "WEST", "Rain"),
                   ("k1", 1, 4, "CENTER", "Glare"), ("k1", 1, 4, "CENTER", "Glare"),
                   ("k2", 2, 0, "SOUTH", "Ice")]


def test_distinct_pairs_of_repeated_records(spark, odd):
    """A record repeated with other casualties still gives one row for each factor it names."""
    expected = duck(odd).sql("""
        SELECT DISTINCT unique_key, unnest([factor_vehicle_1, factor_vehicle_2, factor_vehicle_3, factor_vehicle_4, factor_vehicle_5]) AS f
        FROM collisions WHERE crash_date IS NOT NULL""").fetchall()
    expected = [r for r in expected if r[1] is not None]
    for job in (jobs.dedup_accident_factor, jobs.accident_factor_pairs):
        assert_same_rows([r[:2] for r in job(spark, odd).select(S.UNIQUE_KEY, S.FACTOR).collect()], expected)


def test_plain_percentage_is_of_accidents(spark, odd):
    got = jobs.factor_severity_plain_percentage(spark, odd).collect()
    published = {r[S.FACTOR]: r[S.NUMBER_ACCIDENTS] for r in jobs.factor_severity(spark, odd).collect()}
    assert {r[S.FACTOR]: r[S.NUMBER_ACCIDENTS] for r in got} == published
    for r in got:
        assert r[S.PCT_LETHAL] == pytest.approx(r[S.NUMBER_LETHAL] / r[S.NUMBER_ACCIDENTS] * 100)


def test_default_location_holds_all_export_files(spark, odd):
    every = jobs.csv_scan_location(spark, odd)
    assert every.count() == jobs.csv_scan_typed(spark, odd).count() > 10_000
    folder = every.select(F.regexp_extract("file_name", "^exports/[^/]*/", 0)).first()[0]
    some = jobs.csv_scan_location(spark, odd, folder)
    assert some.exceptAll(every).count() == 0
    assert some.count() == every.where(F.col("file_name").startswith(folder)).count() > 0
