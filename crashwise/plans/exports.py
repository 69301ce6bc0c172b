"""Jobs over raw CSV export lines: load, validate, audit and report.

The load step is Spark's CSV parser plus strict typing (see
`sources.export_lines`) and the usual cleaning; the report jobs reuse the
collision reports on the loaded rows.  Per-file audits are one group-by over
the lines, never a collection of a file's lines into one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashwise import schema as S
from crashwise.io import (
    is_committed, latest_version, list_subfolders, read_latest_version, write_single_csv, write_table, write_version)
from crashwise.operators.cleaning import clean_records
from crashwise.plans import reports as R
from crashwise.sources.export_lines import (
    BOM, bad_line_reason, data_lines, field, header_text, is_data_line, scan_typed,
    split_fields, typed_field, typed_records)
from crashwise.functions import parse_date_text, parse_time_text


#: Fields of an export line that the cleaned table needs.
LOADED_FIELDS = [S.DATE, S.BOROUGH, *S.FACTOR_SLOTS, S.UNIQUE_KEY, S.PERSONS_INJURED, S.PERSONS_KILLED]


def load_export_files(lines: DataFrame) -> DataFrame:
    """Cleaned report input from export lines: dated records, borough defaulted, with line_id."""
    return clean_records(scan_typed(lines), extra=["line_id"])


def csv_scan_location(lines: DataFrame, folder: str = "exports/") -> DataFrame:
    """Typed records of the files whose name starts with `folder` (case matters).

    The prefix test is pushed to the parquet scan as a string filter.
    """
    chosen = lines.where(F.col("file_name").startswith(folder))
    return scan_typed(chosen, keep=["line_id", "file_name"]).select(
        "line_id", "file_name", S.DATE, S.UNIQUE_KEY)


def parse_dates(lines: DataFrame) -> DataFrame:
    """Date text (first field) of every data line and the date it parses to."""
    return (split_fields(data_lines(lines), keep=["line_id"])
            .select("line_id", field(S.DATE).alias("DateText"),
                    parse_date_text(field(S.DATE)).alias(S.DATE)))


def parse_times(lines: DataFrame) -> DataFrame:
    """Time text (second field) of every data line and the time it parses to."""
    return (split_fields(data_lines(lines), keep=["line_id"])
            .select("line_id", field(S.TIME).alias("TimeText"),
                    parse_time_text(field(S.TIME)).alias(S.TIME)))


def _with_reason(lines: DataFrame) -> DataFrame:
    return (split_fields(data_lines(lines), keep=["line_id", "file_name", "line_no", "exported_at", "line"])
            .withColumn("reason", bad_line_reason("line")))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that would load wrongly or not at all, with the first failed check."""
    return (_with_reason(lines).where(F.col("reason").isNotNull())
            .select("line_id", "file_name", "line_no", "reason"))


def load_with_quarantine(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write bad lines to a quarantine table, then load and store the remaining lines.

    Lines are parsed and checked once, into a stored table of typed records
    with the failed check; both results are read from it.  Returns the stored
    quarantine table and the stored cleaned table.
    """
    place = ["line_id", "file_name", "line_no", "reason"]
    needed = T.StructType([f for f in S.COLLISION_SCHEMA.fields if f.name in LOADED_FIELDS])
    checked = write_table(typed_records(_with_reason(lines), needed, keep=place), f"{out_dir}/checked")
    quarantine = write_table(checked.where(F.col("reason").isNotNull()).select(*place), f"{out_dir}/quarantine")
    cleaned = write_table(clean_records(checked.where(F.col("reason").isNull()), extra=["line_id"]), f"{out_dir}/cleaned")
    return quarantine, cleaned


def export_file_audit(lines: DataFrame) -> DataFrame:
    """One summary row per export file, from a single group-by over its lines."""
    split = split_fields(lines, keep=["file_name", "line_no", "exported_at", "line"])
    data = is_data_line()
    header = F.col("line_no") == 1
    reason = F.when(data, bad_line_reason("line"))
    return (split.groupBy("file_name")
            .agg(F.max("exported_at").alias("exported_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(data).alias("data_lines"),
                 F.count_if((F.col("line_no") > 1) & (F.col("line") == "")).alias("blank_lines"),
                 F.coalesce(F.max(F.when(header, F.col("line").startswith(BOM))), F.lit(False)).alias("bom"),
                 F.coalesce(F.max(F.when(header, header_text("line") == S.EXPORT_HEADER)), F.lit(False))
                 .alias("header_ok"),
                 F.count(reason).alias("bad_lines")))


def late_records_by_export(lines: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per file: dated data lines, those dated more than `late_after_days` before export, oldest date."""
    split = split_fields(lines, keep=["file_name", "line_no", "exported_at", "line"])
    date = F.when(is_data_line(), parse_date_text(field(S.DATE)))
    late = F.datediff(F.to_date("exported_at"), date) > late_after_days
    return (split.groupBy("file_name")
            .agg(F.max("exported_at").alias("exported_at"),
                 F.count(date).alias("dated_lines"),
                 F.count_if(late).alias("late_lines"),
                 F.min(date).alias("oldest_date")))


#: Greatest valid size of a coordinate.
DEGREES = {"Latitude": 90, "Longitude": 180}


def export_field_error_profile(lines: DataFrame) -> DataFrame:
    """Per file and field typed from text: values filled in, and those of them that typing can't use."""
    split = split_fields(data_lines(lines), keep=["file_name"])
    typed = [f for f in S.COLLISION_SCHEMA.fields if f.dataType.typeName() != "string"]
    counts = []
    for f in typed:
        filled, value = F.coalesce(field(f.name) != "", F.lit(False)), typed_field(f.name, f.dataType)
        usable = F.abs(value) <= DEGREES[f.name] if f.name in DEGREES else value.isNotNull()
        counts += [F.count_if(filled).alias(f"{f.name}_filled"),
                   F.count_if(filled & ~F.coalesce(usable, F.lit(False))).alias(f"{f.name}_failed")]
    rows = [F.struct(F.lit(f.name).alias("Field"), F.col(f"{f.name}_filled").alias("Filled"),
                     F.col(f"{f.name}_failed").alias("Failed")) for f in typed]
    return split.groupBy("file_name").agg(*counts).select("file_name", F.inline(F.array(*rows)))


def merge_current_records(lines: DataFrame, store_dir: str) -> DataFrame:
    """Merge export lines into the stored table of current records, one per collision key; return that table.

    The record exported last wins, then the greatest line_id; a record without
    a key is a collision of its own.  Merging the same lines again, or in
    another order, gives the same table, so a stopped run is just repeated.
    Each call writes a new version from the newest one in `store_dir`.
    """
    spark = lines.sparkSession
    known = latest_version(spark, store_dir)
    rows = clean_records(scan_typed(lines, keep=["line_id", "exported_at"]), extra=["line_id", "exported_at"])
    if known:
        rows = rows.unionByName(spark.read.parquet(known[1]))
    unkeyed = F.when(F.col(S.UNIQUE_KEY).isNull(), F.col("line_id"))
    current = (rows.groupBy(F.col(S.UNIQUE_KEY).alias("_key"), unkeyed.alias("_line"))
               .agg(F.max_by(F.struct(*rows.columns), F.struct("exported_at", "line_id")).alias("r")).select("r.*"))
    write_version(current, store_dir, known[0] + 1 if known else 0)
    return read_latest_version(spark, store_dir)


def resent_export_files(lines: DataFrame) -> DataFrame:
    """Files whose body (lines after the header, in order) repeats an earlier file's.

    Each file gets an order-sensitive fingerprint: sums of 64-bit hashes of
    (line_no, line), so no file's lines are gathered in one place.  Files
    with equal fingerprints are grouped; the original is the earliest export,
    then the smallest name.  Every other file is then checked line by line
    against its original with a join, so a hash collision cannot report a
    false match.
    """
    in_body = F.col("line_no") > 1
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.xxhash64("line", "line_no", F.lit("body")).cast("decimal(38,0)")
    zero = F.lit(0).cast("decimal(38,0)")
    files = lines.groupBy("file_name").agg(
        F.max("exported_at").alias("exported_at"),
        F.count_if(in_body).alias("body_lines"),
        F.sum(F.when(in_body, h1).otherwise(zero)).alias("h1"),
        F.sum(F.when(in_body, h2).otherwise(zero)).alias("h2"))
    first = Window.partitionBy("body_lines", "h1", "h2").orderBy("exported_at", "file_name")
    candidates = (files.withColumn("same_as", F.first("file_name").over(first))
                  .where(F.col("file_name") != F.col("same_as"))
                  .select("file_name", "same_as", "body_lines"))
    body = lines.where(in_body)
    copy = body.select(F.col("file_name"), "line_no", "line")
    # Only lines of files that some other file may repeat are worth moving.
    original = (body.select(F.col("file_name").alias("same_as"), "line_no", F.col("line").alias("orig_line"))
                .join(candidates.select("same_as").distinct(), "same_as", "left_semi"))
    matched = (copy.join(candidates.select("file_name", "same_as"), "file_name")
               .join(original, ["same_as", "line_no"])
               .where(F.col("line") == F.col("orig_line"))
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("_matched")))
    return (candidates.join(matched, "file_name", "left")
            .where(F.coalesce("_matched", F.lit(0)) == F.col("body_lines"))
            .select("file_name", "same_as", "body_lines"))


def collision_report_run(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load the export files once, derive the three reports from that input, save each.

    The cleaned rows are written once as a table under `out_dir` and every
    report reads that stored copy (a durable cut of the lineage, not an
    executor cache).  The borough-weekly report is cached while the weekly
    report is re-aggregated from it and both are written, and released at the
    end.  Returns one row per report with the number of rows written.
    """
    spark = lines.sparkSession
    cleaned = write_table(load_export_files(lines), f"{out_dir}/cleaned")
    borough_weekly = R.borough_weekly_stats(cleaned).persist()
    try:
        outputs = [
            ("borough_weekly", borough_weekly),
            ("weekly_lethal", R.weekly_lethal_from_borough_weekly(borough_weekly)),
            ("factor_severity", R.factor_severity(cleaned)),
        ]
        counts = []
        for name, report in outputs:
            stored = write_table(report, f"{out_dir}/{name}")
            counts.append((name, stored.count()))
    finally:
        borough_weekly.unpersist()
    return spark.createDataFrame(counts, "report string, row_count bigint")


# Published sort orders of the report files.
SORT_WEEKLY = [S.YEAR, S.WEEK]
SORT_FACTORS = [S.FACTOR]
SORT_BOROUGH_WEEKLY = [S.YEAR, S.WEEK, S.BOROUGH]


def with_published_titles(report: DataFrame) -> DataFrame:
    """Rename SumNumberX columns to the sum(NumberX) titles of the published files."""
    return report.select(*[F.col(c).alias(S.PUBLISHED_TITLES.get(c, c)) for c in report.columns])


def write_report_files(clean: DataFrame, out_dir: str) -> DataFrame:
    """Save each report as one sorted CSV file with a header; describe what was written.

    The weekly report is summed from the borough-weekly one, which stays cached meanwhile.
    """
    spark = clean.sparkSession
    borough_weekly = R.borough_weekly_stats(clean).persist()
    reports = [
        ("weekly_lethal", R.weekly_lethal_from_borough_weekly(borough_weekly), SORT_WEEKLY),
        ("factor_severity", R.factor_severity(clean), SORT_FACTORS),
        ("borough_weekly", borough_weekly, SORT_BOROUGH_WEEKLY),
    ]
    written = []
    try:
        for name, report, order in reports:
            path = f"{out_dir}/{name}"
            write_single_csv(with_published_titles(report), path, order)
            text = spark.read.text(path)
            written.append((name, text.count() - 1, text.first()[0]))
    finally:
        borough_weekly.unpersist()
    return spark.createDataFrame(written, "report string, data_rows bigint, header string")


def read_report_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of the three written report files in one table: report, its keys, and its number of accidents."""
    def rows(report: str, figure: str) -> DataFrame:
        found = spark.read.option("header", "true").csv(f"{out_dir}/{report}")
        keys = [F.col(c) if c in found.columns else F.lit(None).cast("string").alias(c)
                for c in (S.BOROUGH, S.YEAR, S.WEEK, S.FACTOR)]
        return (found.select(F.lit(report).alias("report"), *keys, F.col(f"`{figure}`").cast("long").alias("Figure"))
                .withColumn(S.WEEK, F.col(S.WEEK).cast("int")))
    return (rows("borough_weekly", S.NUMBER_ACCIDENTS)
            .unionByName(rows("weekly_lethal", S.PUBLISHED_TITLES.get(S.SUM_LETHAL, S.SUM_LETHAL)))
            .unionByName(rows("factor_severity", S.NUMBER_ACCIDENTS)))


def load_new_export_files(lines: DataFrame, target_dir: str, until=None) -> int:
    """Append the cleaned rows of export files not loaded before; returns files loaded.

    Each run writes the rows of its new files, with their file name, into one
    fresh folder `rows/run=r<id>` (one folder per run, not per file, so many
    export files never mean many folders), and only after that write has
    committed appends one manifest entry per file, naming the run, under
    `loaded/run=r<id>`.
    Readers take, for each file, the rows of the run its manifest entry names,
    so a run stopped before its manifest is written leaves an orphan folder
    that nobody reads, and the next run loads those files again.  Nothing is
    overwritten or removed.  `until` limits the run to files exported up to
    that time.
    """
    spark = lines.sparkSession
    run = f"r{uuid.uuid4().hex}"
    files = lines.groupBy("file_name").agg(F.max("exported_at").alias("exported_at"))
    if until is not None:
        files = files.where(F.col("exported_at") <= F.lit(until))
    loaded = _loaded_files(spark, target_dir)
    if loaded is not None:
        files = files.join(loaded.select("file_name"), "file_name", "left_anti")
    new_files = write_table(files.select("file_name"), f"{target_dir}/runs/{run}/files")
    n = new_files.count()
    if n == 0:
        return 0
    chosen = lines.join(new_files, "file_name", "left_semi")
    rows = (clean_records(scan_typed(chosen, keep=["line_id", "file_name"]), extra=["line_id", "file_name"])
            .withColumnRenamed("file_name", "export_file"))
    rows.write.mode("errorifexists").parquet(f"{target_dir}/rows/run={run}")
    (new_files.withColumn("run", F.lit(run))
     .write.mode("errorifexists").parquet(f"{target_dir}/loaded/run={run}"))
    return n


LOADED_ROWS_SCHEMA = (
    "line_id bigint, Date date, Borough string, ContributingFactorVehicle1 string, "
    "ContributingFactorVehicle2 string, ContributingFactorVehicle3 string, ContributingFactorVehicle4 string, "
    "ContributingFactorVehicle5 string, UniqueKey string, NumberInjured int, NumberKilled int")


def _loaded_files(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """Manifest entries (file_name, run) of committed runs, or None before the first run."""
    runs = [name.split("=", 1)[1] for name in list_subfolders(spark, f"{target_dir}/loaded")
            if is_committed(spark, f"{target_dir}/loaded/{name}")]
    if not runs:
        return None
    return spark.read.parquet(*[f"{target_dir}/loaded/run={r}" for r in runs]).select("file_name", "run")


def read_loaded_rows(spark: SparkSession, target_dir: str) -> DataFrame:
    """The cleaned rows of all loaded export files, each from the run that recorded it."""
    loaded = _loaded_files(spark, target_dir)
    if loaded is None:
        return spark.createDataFrame([], LOADED_ROWS_SCHEMA)
    rows = spark.read.parquet(f"{target_dir}/rows")
    entries = loaded.select(F.col("file_name").alias("export_file"), "run")
    return rows.join(entries, ["export_file", "run"], "left_semi").select("line_id", *S.CLEAN_COLUMNS)

# DuckDB statements of the same results, over the `collision_export_lines` table.
# Fields are split with a regular expression for quoted and unquoted CSV fields;
# f[i] is the i-th field text (null when empty or missing), n the field count.
EXPORT_FIELDS_SQL = r"""
SELECT line_id, file_name, line_no, exported_at, line, len(g1) AS n,
       list_transform(g1, lambda x, i: CASE WHEN x <> '' THEN replace(x, '""', '"') ELSE nullif(g2[i], '') END) AS f
FROM (
  SELECT *, regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"|([^,]*))', 1) AS g1,
            regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"|([^,]*))', 2) AS g2
  FROM collision_export_lines WHERE line_no <> 1 AND line <> '')
"""


def _sql_date(t: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END")


def _sql_time(t: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '([01]?[0-9]|2[0-3]):[0-5][0-9]') "
            f"THEN make_timestamp(1970, 1, 1, CAST(split_part({t}, ':', 1) AS INT), "
            f"CAST(split_part({t}, ':', 2) AS INT), 0) END")


def _sql_int(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _sql_float(t: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS FLOAT) END")


def _sql_typed(name: str, i: int) -> str:
    t = f"f[{i}]"
    if name == S.DATE:
        return _sql_date(t)
    if name == S.TIME:
        return _sql_time(t)
    if name in S.INT_COLUMNS:
        return _sql_int(t)
    if name in S.FLOAT_COLUMNS:
        return _sql_float(t)
    return t


_TYPED_COLUMNS_SQL = ",\n       ".join(
    f"{_sql_typed(n, i)} AS {n}" for i, n in enumerate(S.REPORT_COLUMNS, start=1))

CSV_SCAN_TYPED_SQL = f"""
SELECT line_id,
       {_TYPED_COLUMNS_SQL}
FROM ({EXPORT_FIELDS_SQL})
"""

CSV_SCAN_LOCATION_SQL = f"""
SELECT line_id, file_name, {_sql_date('f[1]')} AS Date, f[24] AS UniqueKey
FROM ({EXPORT_FIELDS_SQL}) WHERE starts_with(file_name, 'exports/')
"""

PARSE_DATES_SQL = f"SELECT line_id, f[1] AS DateText, {_sql_date('f[1]')} AS Date FROM ({EXPORT_FIELDS_SQL})"

PARSE_TIMES_SQL = f"SELECT line_id, f[2] AS TimeText, {_sql_time('f[2]')} AS Time FROM ({EXPORT_FIELDS_SQL})"

LOAD_EXPORT_FILES_SQL = f"""
SELECT line_id, Date, coalesce(Borough, 'BOROUGH_NOT_SPECIFIED') AS Borough,
       ContributingFactorVehicle1, ContributingFactorVehicle2, ContributingFactorVehicle3,
       ContributingFactorVehicle4, ContributingFactorVehicle5, UniqueKey,
       NumberOfPersonsInjured AS NumberInjured, NumberOfPersonsKilled AS NumberKilled
FROM ({CSV_SCAN_TYPED_SQL}) WHERE Date IS NOT NULL
"""

# The collision reports over the loaded export rows instead of the typed table.
BOROUGH_WEEKLY_STATS_FROM_EXPORTS_SQL = R.BOROUGH_WEEKLY_STATS_SQL.replace(R.CLEAN_SQL, LOAD_EXPORT_FILES_SQL)
WEEKLY_LETHAL_ACCIDENTS_FROM_EXPORTS_SQL = R.WEEKLY_LETHAL_ACCIDENTS_SQL.replace(
    R.CLEAN_SQL, LOAD_EXPORT_FILES_SQL)
FACTOR_PAIRS_FROM_EXPORTS_SQL = R.FACTOR_MENTIONS_SQL.replace(R.CLEAN_SQL, LOAD_EXPORT_FILES_SQL)

_NUMBER_CHECKS = " AND ".join(
    f"(f[{i}] IS NULL OR regexp_full_match(f[{i}], "
    + ("'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'" if n in S.FLOAT_COLUMNS else "'[+-]?[0-9]+'")
    + "))"
    for i, n in enumerate(S.REPORT_COLUMNS, start=1) if n in S.INT_COLUMNS or n in S.FLOAT_COLUMNS)

_REASON_SQL = f"""
CASE WHEN n <> 29 THEN 'field_count'
     WHEN ({_sql_date('f[1]')}) IS NULL THEN 'bad_date'
     WHEN NOT ({_NUMBER_CHECKS}) THEN 'bad_number'
     WHEN f[2] IS NOT NULL AND NOT regexp_full_match(f[2], '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN 'bad_time'
END"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, file_name, line_no, reason FROM (
  SELECT *, {_REASON_SQL} AS reason FROM ({EXPORT_FIELDS_SQL}))
WHERE reason IS NOT NULL
"""

EXPORT_FILE_AUDIT_SQL = f"""
WITH bad AS (SELECT line_id AS bad_id FROM ({QUARANTINE_BAD_LINES_SQL}))
SELECT l.file_name, max(exported_at) AS exported_at, count(*) AS lines,
       count(*) FILTER (WHERE line_no <> 1 AND line <> '') AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND line = '') AS blank_lines,
       coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS bom,
       coalesce(bool_or(line_no = 1 AND
         (CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END) = '{S.EXPORT_HEADER}'), false)
         AS header_ok,
       count(b.bad_id) AS bad_lines
FROM collision_export_lines l LEFT JOIN bad b ON l.line_id = b.bad_id
GROUP BY l.file_name
"""

LATE_RECORDS_BY_EXPORT_SQL = f"""
WITH d AS (SELECT file_name, exported_at, {_sql_date('f[1]')} AS Date FROM ({EXPORT_FIELDS_SQL})),
files AS (SELECT file_name, max(exported_at) AS exported_at FROM collision_export_lines GROUP BY 1)
SELECT files.file_name, files.exported_at, count(d.Date) AS dated_lines,
       count(*) FILTER (WHERE d.Date < CAST(files.exported_at AS DATE) - INTERVAL 30 DAY) AS late_lines,
       min(d.Date) AS oldest_date
FROM files LEFT JOIN d ON files.file_name = d.file_name
GROUP BY 1, 2
"""

def _field_errors_sql(name: str, i: int) -> str:
    bad = f"({_sql_typed(name, i)}) IS NULL"
    if name in DEGREES:
        bad += f" OR abs({_sql_typed(name, i)}) > {DEGREES[name]}"
    return (f"SELECT file_name, '{name}' AS Field, count(f[{i}]) AS Filled, "
            f"count(*) FILTER (WHERE f[{i}] IS NOT NULL AND ({bad})) AS Failed FROM d GROUP BY 1")


EXPORT_FIELD_ERROR_PROFILE_SQL = f"WITH d AS ({EXPORT_FIELDS_SQL}) " + " UNION ALL ".join(
    _field_errors_sql(f.name, i) for i, f in enumerate(S.COLLISION_SCHEMA.fields, start=1)
    if f.dataType.typeName() != "string")

CURRENT_COLLISION_RECORDS_SQL = f"""
SELECT line_id, exported_at, * EXCLUDE (line_id, exported_at)
FROM ({LOAD_EXPORT_FILES_SQL}) JOIN (SELECT line_id, exported_at FROM collision_export_lines) USING (line_id)
QUALIFY UniqueKey IS NULL OR row_number() OVER (PARTITION BY UniqueKey ORDER BY exported_at DESC, line_id DESC) = 1
"""

RESENT_EXPORT_FILES_SQL = """
WITH files AS (
  SELECT file_name, max(exported_at) AS exported_at,
         count(*) FILTER (WHERE line_no > 1) AS body_lines,
         coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE line_no > 1), '') AS body
  FROM collision_export_lines GROUP BY 1),
ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY body_lines, body ORDER BY exported_at, file_name) AS same_as
  FROM files)
SELECT file_name, same_as, body_lines FROM ranked WHERE file_name <> same_as
"""

COLLISION_REPORT_RUN_SQL = f"""
SELECT 'borough_weekly' AS report, count(*) AS row_count FROM ({BOROUGH_WEEKLY_STATS_FROM_EXPORTS_SQL})
UNION ALL
SELECT 'weekly_lethal', count(*) FROM ({WEEKLY_LETHAL_ACCIDENTS_FROM_EXPORTS_SQL})
UNION ALL
SELECT 'factor_severity', count(DISTINCT ContributingFactor) FROM ({FACTOR_PAIRS_FROM_EXPORTS_SQL})
"""

WRITE_REPORT_FILES_SQL = f"""
SELECT 'weekly_lethal' AS report, count(*) AS data_rows, 'Year,Week,sum(NumberLethalAccidents)' AS header
FROM ({R.WEEKLY_LETHAL_ACCIDENTS_SQL})
UNION ALL
SELECT 'factor_severity', count(DISTINCT ContributingFactor),
       'ContributingFactor,NumberAccidents,NumberLethalAccidents,PercentageNumberDeaths,PercentageNumberLethalAccidents'
FROM ({R.FACTOR_MENTIONS_SQL})
UNION ALL
SELECT 'borough_weekly', count(*),
       'Borough,Year,Week,NumberAccidents,NumberLethalAccidents,sum(NumberInjured),sum(NumberKilled),AvgNumberLethalAccidents'
FROM ({R.BOROUGH_WEEKLY_STATS_SQL})
"""

# Lines per calendar day of export, as the arrival-count stream reports them.
EXPORT_ARRIVAL_COUNTS_SQL = f"""
WITH d AS (SELECT CAST(exported_at AS DATE) AS export_day, {_sql_date('f[1]')} AS Date FROM ({EXPORT_FIELDS_SQL})),
days AS (SELECT DISTINCT CAST(exported_at AS DATE) AS export_day FROM collision_export_lines)
SELECT days.export_day, count(d.export_day) AS data_lines, count(d.Date) AS dated_lines,
       count(*) FILTER (WHERE d.Date < days.export_day - INTERVAL 30 DAY) AS late_lines
FROM days LEFT JOIN d ON days.export_day = d.export_day
GROUP BY 1
"""
