"""The three collision reports and their variants.

* borough-weekly: per borough, calendar year and ISO week, accident counts,
  casualty sums and the share of lethal accidents;
* weekly-lethal: lethal accidents per (year, week);
* factor severity: per contributing factor, distinct accidents, lethal
  accidents, deaths as a share of casualties and the published lethal
  percentage L / (N + L) * 100.

Each report function takes the cleaned table (see `operators.cleaning`), so a
caller can clean once and derive several reports.  The `*_SQL` constants state
the same results in DuckDB SQL over the `collisions` table and serve as test
oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.functions import (
    calendar_year, death_percentage, iso_week, iso_week_year, lethal_percentage,
    lethal_share, plain_lethal_percentage)
from crashwise.operators.factors import (
    accident_factor_pairs, factor_mentions, pairs_with_fixed_survivor)
from crashwise.operators.measures import accident_measures, count_lethal

# Week keys: calendar year as text, ISO week number.
WEEK_KEYS = [S.YEAR, S.WEEK]


def with_week_keys(clean: DataFrame, date_col: str = S.DATE) -> DataFrame:
    """Add the calendar-year text and ISO week columns."""
    return (clean.withColumn(S.YEAR, calendar_year(date_col))
            .withColumn(S.WEEK, iso_week(date_col)))


def borough_weekly_stats(clean: DataFrame) -> DataFrame:
    """Accidents, lethal accidents, casualty sums and lethal share per borough-week."""
    return (with_week_keys(clean)
            .groupBy(S.BOROUGH, *WEEK_KEYS)
            .agg(*accident_measures())
            .withColumn(S.LETHAL_SHARE, lethal_share(S.NUMBER_LETHAL, S.NUMBER_ACCIDENTS)))


def weekly_lethal_accidents(clean: DataFrame) -> DataFrame:
    """Lethal accidents per (Year, Week); weeks without deaths stay, with 0."""
    return (with_week_keys(clean)
            .groupBy(*WEEK_KEYS)
            .agg(count_lethal(name=S.SUM_LETHAL)))


def weekly_lethal_from_borough_weekly(borough_weekly: DataFrame) -> DataFrame:
    """The weekly-lethal report re-aggregated from an already computed borough-weekly one."""
    return (borough_weekly.groupBy(*WEEK_KEYS)
            .agg(F.sum(S.NUMBER_LETHAL).alias(S.SUM_LETHAL)))


def weekly_lethal_accidents_iso_year(clean: DataFrame) -> DataFrame:
    """Lethal accidents per ISO week keyed by the ISO week-numbering year."""
    return (clean.withColumn(S.YEAR, iso_week_year(S.DATE))
            .withColumn(S.WEEK, iso_week(S.DATE))
            .groupBy(*WEEK_KEYS)
            .agg(count_lethal(name=S.SUM_LETHAL)))


def factor_totals(pairs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Accident measures per factor (or other keys) over distinct pairs."""
    keys = keys or [S.FACTOR]
    return pairs.groupBy(*keys).agg(*accident_measures())


def severity_columns(totals: DataFrame, plain: bool = False) -> DataFrame:
    """The factor report's five columns from per-factor totals."""
    pct = plain_lethal_percentage if plain else lethal_percentage
    return totals.select(
        S.FACTOR, S.NUMBER_ACCIDENTS, S.NUMBER_LETHAL,
        death_percentage(S.SUM_INJURED, S.SUM_KILLED).alias(S.PCT_DEATHS),
        pct(S.NUMBER_LETHAL, S.NUMBER_ACCIDENTS).alias(S.PCT_LETHAL))


def factor_severity(clean: DataFrame) -> DataFrame:
    """The factor report; a pair's casualties come from any one of its records."""
    pairs = accident_factor_pairs(factor_mentions(clean))
    return severity_columns(factor_totals(pairs))


def factor_severity_deterministic(clean: DataFrame) -> DataFrame:
    """The factor report with a fixed survivor: most killed, then most injured."""
    pairs = pairs_with_fixed_survivor(factor_mentions(clean))
    return severity_columns(factor_totals(pairs))


def factor_severity_plain_percentage(clean: DataFrame) -> DataFrame:
    """The factor report with the lethal percentage over accidents only, L / N * 100."""
    pairs = accident_factor_pairs(factor_mentions(clean))
    return severity_columns(factor_totals(pairs), plain=True)


CLEAN_SQL = """
SELECT crash_date AS Date, coalesce(borough, 'BOROUGH_NOT_SPECIFIED') AS Borough,
       factor_vehicle_1 AS ContributingFactorVehicle1, factor_vehicle_2 AS ContributingFactorVehicle2,
       factor_vehicle_3 AS ContributingFactorVehicle3, factor_vehicle_4 AS ContributingFactorVehicle4,
       factor_vehicle_5 AS ContributingFactorVehicle5, unique_key AS UniqueKey,
       persons_injured AS NumberInjured, persons_killed AS NumberKilled
FROM collisions WHERE crash_date IS NOT NULL
"""

BOROUGH_WEEKLY_STATS_SQL = f"""
WITH clean AS ({CLEAN_SQL})
SELECT Borough, strftime(Date, '%Y') AS Year, CAST(weekofyear(Date) AS INT) AS Week,
       count(*) AS NumberAccidents,
       count(*) FILTER (WHERE NumberKilled > 0) AS NumberLethalAccidents,
       CAST(sum(NumberInjured) AS BIGINT) AS SumNumberInjured,
       CAST(sum(NumberKilled) AS BIGINT) AS SumNumberKilled,
       CAST(count(*) FILTER (WHERE NumberKilled > 0) AS DOUBLE) / count(*) AS AvgNumberLethalAccidents
FROM clean GROUP BY 1, 2, 3
"""

WEEKLY_LETHAL_ACCIDENTS_SQL = f"""
WITH clean AS ({CLEAN_SQL})
SELECT strftime(Date, '%Y') AS Year, CAST(weekofyear(Date) AS INT) AS Week,
       count(*) FILTER (WHERE NumberKilled > 0) AS SumNumberLethalAccidents
FROM clean GROUP BY 1, 2
"""

WEEKLY_LETHAL_ACCIDENTS_ISO_YEAR_SQL = f"""
WITH clean AS ({CLEAN_SQL})
SELECT lpad(CAST(isoyear(Date) AS VARCHAR), 4, '0') AS Year, CAST(weekofyear(Date) AS INT) AS Week,
       count(*) FILTER (WHERE NumberKilled > 0) AS SumNumberLethalAccidents
FROM clean GROUP BY 1, 2
"""

FACTOR_MENTIONS_SQL = f"""
WITH clean AS ({CLEAN_SQL}),
slots AS (
  SELECT UniqueKey, NumberInjured, NumberKilled,
         unnest([1, 2, 3, 4, 5]) AS Slot,
         unnest([ContributingFactorVehicle1, ContributingFactorVehicle2, ContributingFactorVehicle3,
                 ContributingFactorVehicle4, ContributingFactorVehicle5]) AS ContributingFactor
  FROM clean)
SELECT UniqueKey, CAST(Slot AS INT) AS Slot, ContributingFactor, NumberInjured, NumberKilled
FROM slots WHERE ContributingFactor IS NOT NULL
"""

# Pairs with the fixed survivor: most killed, then most injured, nulls lowest.
_FIXED_PAIRS_SQL = f"""
mentions AS ({FACTOR_MENTIONS_SQL}),
pairs AS (
  SELECT UniqueKey, ContributingFactor, NumberInjured, NumberKilled FROM (
    SELECT *, row_number() OVER (
      PARTITION BY UniqueKey, ContributingFactor
      ORDER BY NumberKilled DESC NULLS LAST, NumberInjured DESC NULLS LAST) AS rn
    FROM mentions)
  WHERE rn = 1)
"""

_SEVERITY_SELECT = """
totals AS (
  SELECT ContributingFactor, count(*) AS n, count(*) FILTER (WHERE NumberKilled > 0) AS l,
         CAST(sum(NumberInjured) AS BIGINT) AS i, CAST(sum(NumberKilled) AS BIGINT) AS k
  FROM pairs GROUP BY 1)
SELECT ContributingFactor, n AS NumberAccidents, l AS NumberLethalAccidents,
       CAST(k AS DOUBLE) / CASE WHEN i + k <> 0 THEN i + k ELSE 1 END * 100 AS PercentageNumberDeaths,
       CAST(l AS DOUBLE) / CASE WHEN n + l <> 0 THEN n + l ELSE 1 END * 100 AS PercentageNumberLethalAccidents
FROM totals
"""

FACTOR_SEVERITY_DETERMINISTIC_SQL = f"WITH {_FIXED_PAIRS_SQL}, {_SEVERITY_SELECT}"

REPORT_PREVIEW_SQL = f"""
SELECT * FROM ({BOROUGH_WEEKLY_STATS_SQL}) ORDER BY Year, Week, Borough LIMIT 20
"""


class ReportSet:
    """The three reports from one cleaned table, what they share optionally cached.

    With `cache=True` the borough-weekly report, a few rows for each week, is
    persisted while the set is open, and the weekly report is re-aggregated
    from it.  The cleaned table isn't cached: the factor report reads other
    columns of it than the borough-weekly one.  The cache is released on exit.
    """

    def __init__(self, clean: DataFrame, cache: bool = True):
        self.clean, self.cache = clean, cache
        self._cached: list[DataFrame] = []

    def __enter__(self) -> "ReportSet":
        self.borough_weekly = self._keep(borough_weekly_stats(self.clean))
        self.weekly_lethal = weekly_lethal_from_borough_weekly(self.borough_weekly)
        self.factor_severity = factor_severity(self.clean)
        return self

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.cache:
            return df
        kept = df.persist()
        self._cached.append(kept)
        return kept

    def __exit__(self, *exc) -> None:
        for df in reversed(self._cached):
            df.unpersist()
        self._cached.clear()


def report_set_summary(clean: DataFrame) -> DataFrame:
    """Row counts and lethal totals of the three reports, cached and uncached.

    Both modes must agree; the summary rows are computed while each set is open.
    """
    spark = clean.sparkSession
    rows = []
    for cache in (True, False):
        with ReportSet(clean, cache) as reports:
            parts = [("borough_weekly", reports.borough_weekly, S.NUMBER_LETHAL),
                     ("weekly_lethal", reports.weekly_lethal, S.SUM_LETHAL),
                     ("factor_severity", reports.factor_severity, S.NUMBER_LETHAL)]
            for name, df, lethal in parts:
                r = df.agg(F.count(F.lit(1)), F.sum(lethal)).first()
                rows.append(("cached" if cache else "uncached", name, r[0], r[1]))
    return spark.createDataFrame(rows, "mode string, report string, row_count bigint, lethal_total bigint")

