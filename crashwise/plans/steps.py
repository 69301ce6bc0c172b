"""Single steps of the load and report pipeline, as inspectable tables.

Each function shows what one step contributes, row by row or group by group,
over the dated collision records: the date filter, the borough default, the
casualty columns, one factor slot, the lethal flag, the week keys, and each
measure and ratio of the borough-weekly report.  The reports compose exactly
these steps; the `*_SQL` constants state the same tables in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashwise import schema as S
from crashwise.functions import (
    calendar_year, death_percentage, is_lethal, iso_week, lethal_percentage, lethal_share)
from crashwise.io import write_single_csv
from crashwise.operators.cleaning import casualty_columns, fill_borough, filter_dated
from crashwise.operators.factors import factor_mentions
from crashwise.operators.measures import count_accidents, count_lethal, sum_casualties
from crashwise.plans.exports import SORT_BOROUGH_WEEKLY, with_published_titles
from crashwise.plans.reports import WEEK_KEYS, borough_weekly_stats, with_week_keys
from crashwise.sources.tables import as_report_records


def dated_records(collisions: DataFrame) -> DataFrame:
    """All 29 report-layer columns of the records that have a date."""
    return filter_dated(as_report_records(collisions))


def borough_filled(collisions: DataFrame) -> DataFrame:
    return dated_records(collisions).select(S.UNIQUE_KEY, fill_borough().alias(S.BOROUGH))


def casualties(collisions: DataFrame) -> DataFrame:
    return dated_records(collisions).select(S.UNIQUE_KEY, *casualty_columns())


def first_slot_mentions(clean: DataFrame, slot: int = 1) -> DataFrame:
    """Mentions of one factor slot only, renamed to ContributingFactor."""
    return (factor_mentions(clean, slots=[S.FACTOR_SLOTS[slot - 1]])
            .select(S.UNIQUE_KEY, S.FACTOR, S.NUMBER_INJURED, S.NUMBER_KILLED))


def lethal_flags(clean: DataFrame) -> DataFrame:
    """Lethal flag per record; null when the killed count is null (never counted as lethal)."""
    return clean.select(S.UNIQUE_KEY, S.NUMBER_KILLED, is_lethal(S.NUMBER_KILLED).alias("Lethal"))


def week_numbers(clean: DataFrame) -> DataFrame:
    return clean.select(S.DATE, iso_week(S.DATE).alias(S.WEEK))


def calendar_years(clean: DataFrame) -> DataFrame:
    return clean.select(S.DATE, calendar_year(S.DATE).alias(S.YEAR))


def cleaned_row_count(clean: DataFrame) -> DataFrame:
    return clean.agg(count_accidents("cleaned_rows"))


def _borough_weeks(clean: DataFrame, *measures) -> DataFrame:
    return with_week_keys(clean).groupBy(S.BOROUGH, *WEEK_KEYS).agg(*measures)


def accidents_per_borough_week(clean: DataFrame) -> DataFrame:
    return _borough_weeks(clean, count_accidents())


def lethal_per_borough_week(clean: DataFrame) -> DataFrame:
    return _borough_weeks(clean, count_lethal())


def casualties_per_borough_week(clean: DataFrame) -> DataFrame:
    return _borough_weeks(clean, *sum_casualties())


def lethal_ratio_per_borough_week(clean: DataFrame) -> DataFrame:
    return (_borough_weeks(clean, count_accidents(), count_lethal())
            .select(S.BOROUGH, S.YEAR, S.WEEK,
                    lethal_share(S.NUMBER_LETHAL, S.NUMBER_ACCIDENTS).alias(S.LETHAL_SHARE)))


def death_percentage_per_borough_week(clean: DataFrame) -> DataFrame:
    return (_borough_weeks(clean, *sum_casualties())
            .select(S.BOROUGH, S.YEAR, S.WEEK,
                    death_percentage(S.SUM_INJURED, S.SUM_KILLED).alias(S.PCT_DEATHS)))


def lethal_percentage_per_borough_week(clean: DataFrame) -> DataFrame:
    return (_borough_weeks(clean, count_accidents(), count_lethal())
            .select(S.BOROUGH, S.YEAR, S.WEEK,
                    lethal_percentage(S.NUMBER_LETHAL, S.NUMBER_ACCIDENTS).alias(S.PCT_LETHAL)))


def single_csv_file(clean: DataFrame, out_dir: str) -> DataFrame:
    """Write the sorted borough-weekly report as one CSV file with a header; describe the output."""
    spark = clean.sparkSession
    write_single_csv(with_published_titles(borough_weekly_stats(clean)), out_dir, SORT_BOROUGH_WEEKLY)
    text = spark.read.text(out_dir)
    parts = len([f for f in text.inputFiles() if "part-" in f.rsplit("/", 1)[-1]])
    return spark.createDataFrame([(parts, text.count() - 1, text.first()[0])],
                                 "part_files int, data_rows bigint, header string")


_DATED = "FROM collisions WHERE crash_date IS NOT NULL"
_CLEAN_BW = ("SELECT coalesce(borough, 'BOROUGH_NOT_SPECIFIED') AS Borough, strftime(crash_date, '%Y') AS Year, "
             "CAST(weekofyear(crash_date) AS INT) AS Week, count(*) AS n, "
             "count(*) FILTER (WHERE persons_killed > 0) AS l, CAST(sum(persons_injured) AS BIGINT) AS i, "
             "CAST(sum(persons_killed) AS BIGINT) AS k " + _DATED + " GROUP BY 1, 2, 3")


def _time_sql(t: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '([01]?[0-9]|2[0-3]):[0-5][0-9]') "
            f"THEN make_timestamp(1970, 1, 1, CAST(split_part({t}, ':', 1) AS INT), "
            f"CAST(split_part({t}, ':', 2) AS INT), 0) END")


DATED_RECORDS_SQL = "SELECT " + ", ".join(
    (_time_sql(t) if r == S.TIME else t) + f" AS {r}" for t, r in zip(S.TABLE_COLUMNS, S.REPORT_COLUMNS)) + " " + _DATED
BOROUGH_FILLED_SQL = f"SELECT unique_key AS UniqueKey, coalesce(borough, 'BOROUGH_NOT_SPECIFIED') AS Borough {_DATED}"
CASUALTIES_SQL = (f"SELECT unique_key AS UniqueKey, persons_injured AS NumberInjured, "
                  f"persons_killed AS NumberKilled {_DATED}")
FIRST_SLOT_MENTIONS_SQL = (f"SELECT unique_key AS UniqueKey, factor_vehicle_1 AS ContributingFactor, "
                           f"persons_injured AS NumberInjured, persons_killed AS NumberKilled "
                           f"{_DATED} AND factor_vehicle_1 IS NOT NULL")
LETHAL_FLAGS_SQL = (f"SELECT unique_key AS UniqueKey, persons_killed AS NumberKilled, "
                    f"persons_killed > 0 AS Lethal {_DATED}")
WEEK_NUMBERS_SQL = f"SELECT crash_date AS Date, CAST(weekofyear(crash_date) AS INT) AS Week {_DATED}"
CALENDAR_YEARS_SQL = f"SELECT crash_date AS Date, strftime(crash_date, '%Y') AS Year {_DATED}"
CLEANED_ROW_COUNT_SQL = f"SELECT count(*) AS cleaned_rows {_DATED}"
ACCIDENTS_PER_BOROUGH_WEEK_SQL = f"SELECT Borough, Year, Week, n AS NumberAccidents FROM ({_CLEAN_BW})"
LETHAL_PER_BOROUGH_WEEK_SQL = f"SELECT Borough, Year, Week, l AS NumberLethalAccidents FROM ({_CLEAN_BW})"
CASUALTIES_PER_BOROUGH_WEEK_SQL = (f"SELECT Borough, Year, Week, i AS SumNumberInjured, k AS SumNumberKilled "
                                   f"FROM ({_CLEAN_BW})")
LETHAL_RATIO_PER_BOROUGH_WEEK_SQL = (f"SELECT Borough, Year, Week, CAST(l AS DOUBLE) / n AS AvgNumberLethalAccidents "
                                     f"FROM ({_CLEAN_BW})")
DEATH_PERCENTAGE_PER_BOROUGH_WEEK_SQL = (
    f"SELECT Borough, Year, Week, CAST(k AS DOUBLE) / CASE WHEN i + k <> 0 THEN i + k ELSE 1 END * 100 "
    f"AS PercentageNumberDeaths FROM ({_CLEAN_BW})")
LETHAL_PERCENTAGE_PER_BOROUGH_WEEK_SQL = (
    f"SELECT Borough, Year, Week, CAST(l AS DOUBLE) / CASE WHEN n + l <> 0 THEN n + l ELSE 1 END * 100 "
    f"AS PercentageNumberLethalAccidents FROM ({_CLEAN_BW})")
SINGLE_CSV_FILE_SQL = (
    "SELECT 1 AS part_files, count(*) AS data_rows, "
    "'Borough,Year,Week,NumberAccidents,NumberLethalAccidents,sum(NumberInjured),sum(NumberKilled),"
    f"AvgNumberLethalAccidents' AS header FROM ({_CLEAN_BW})")
