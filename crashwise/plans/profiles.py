"""Further reports over dated collision records: roll-ups, profiles and rankings.

All are single-pass group-bys with map-side partial aggregation.  Rankings
use `orderBy(...).limit(k)` (a per-partition top-k merged on one small
result) or windows over already aggregated rows, never over raw records.
The `*_SQL` constants state each fixed result in DuckDB SQL over the
`collisions` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.functions import (
    calendar_year, fold_text, grid_cell, hour_of_time_text, iso_week, lethal_percentage,
    lethal_share, strip_trailing_spaces)
from crashwise.operators.cleaning import dated_collisions
from crashwise.operators.factors import factor_mentions, pairs_with_fixed_survivor
from crashwise.operators.measures import accident_measures, count_accidents, count_lethal
from crashwise.plans.reports import (
    WEEK_KEYS, borough_weekly_stats, factor_totals, severity_columns, weekly_lethal_accidents)

FACTOR_COLUMNS = [f"factor_vehicle_{i}" for i in range(1, 6)]
VEHICLE_COLUMNS = [f"vehicle_type_{i}" for i in range(1, 6)]
ROAD_USER_COUNTS = {
    "PedestriansInjured": "pedestrians_injured", "PedestriansKilled": "pedestrians_killed",
    "CyclistsInjured": "cyclist_injured", "CyclistsKilled": "cyclist_killed",
    "MotoristsInjured": "motorist_injured", "MotoristsKilled": "motorist_killed",
}


def _lethal(name: str = S.NUMBER_LETHAL) -> F.Column:
    return count_lethal("persons_killed", name)


def _weeks(df: DataFrame) -> DataFrame:
    return (df.withColumn(S.YEAR, calendar_year("crash_date"))
            .withColumn(S.WEEK, iso_week("crash_date")))


def _distinct_values(columns: list[str]) -> F.Column:
    """Distinct non-null values of several columns of one record, as an array."""
    return F.array_distinct(F.filter(F.array(*[F.col(c) for c in columns]), lambda x: x.isNotNull()))


def clean_row_count(collisions: DataFrame) -> DataFrame:
    """Rows kept by the load step (dated) and rows it drops."""
    return collisions.agg(
        F.count_if(F.col("crash_date").isNotNull()).alias("cleaned_rows"),
        F.count_if(F.col("crash_date").isNull()).alias("dropped_rows"))


def yearly_lethal_accidents(collisions: DataFrame) -> DataFrame:
    """Accidents, lethal accidents and deaths per calendar year of dated records."""
    return (dated_collisions(collisions)
            .groupBy(calendar_year("crash_date").alias(S.YEAR))
            .agg(count_accidents(), _lethal(), F.sum("persons_killed").alias(S.SUM_KILLED)))


def borough_yearly_stats(clean: DataFrame) -> DataFrame:
    """The borough report's measures per borough and calendar year."""
    return (clean.groupBy(S.BOROUGH, calendar_year(S.DATE).alias(S.YEAR))
            .agg(*accident_measures())
            .withColumn(S.LETHAL_SHARE, lethal_share(S.NUMBER_LETHAL, S.NUMBER_ACCIDENTS)))


def factor_slot_counts(clean: DataFrame) -> DataFrame:
    """Mentions and lethal mentions per vehicle slot and factor, repeats included."""
    return (factor_mentions(clean, ids=[S.NUMBER_KILLED])
            .groupBy(S.SLOT, S.FACTOR)
            .agg(count_accidents("mentions"), count_lethal(name="lethal_mentions")))


def borough_factor_severity(clean: DataFrame) -> DataFrame:
    """Distinct (borough, key, factor) pairs per borough and factor.

    A pair's casualties come from its mention with the most killed, so only
    the greatest killed count matters here: a plain `max` in a hash aggregate.
    """
    pairs = (factor_mentions(clean, ids=[S.BOROUGH, S.UNIQUE_KEY, S.NUMBER_KILLED])
             .groupBy(S.BOROUGH, S.UNIQUE_KEY, S.FACTOR)
             .agg(F.max(S.NUMBER_KILLED).alias(S.NUMBER_KILLED)))
    return (pairs.groupBy(S.BOROUGH, S.FACTOR)
            .agg(count_accidents(), count_lethal(), F.sum(S.NUMBER_KILLED).alias(S.SUM_KILLED))
            .withColumn(S.PCT_LETHAL, lethal_percentage(S.NUMBER_LETHAL, S.NUMBER_ACCIDENTS)))


def factor_top3_by_borough(clean: DataFrame, top: int = 3) -> DataFrame:
    """The factors with the most lethal accidents in each borough, ranked without ties."""
    pairs = (factor_mentions(clean, ids=[S.BOROUGH, S.UNIQUE_KEY, S.NUMBER_KILLED])
             .groupBy(S.BOROUGH, S.UNIQUE_KEY, S.FACTOR)
             .agg(F.max(S.NUMBER_KILLED).alias(S.NUMBER_KILLED)))
    per_factor = (pairs.groupBy(S.BOROUGH, S.FACTOR)
                  .agg(count_lethal(), count_accidents()))
    order = Window.partitionBy(S.BOROUGH).orderBy(
        F.desc(S.NUMBER_LETHAL), F.desc(S.NUMBER_ACCIDENTS), F.asc(S.FACTOR))
    return (per_factor.withColumn("Rank", F.row_number().over(order))
            .where(F.col("Rank") <= top)
            .select(S.BOROUGH, "Rank", S.FACTOR, S.NUMBER_LETHAL, S.NUMBER_ACCIDENTS))


def factor_weekly_counts(collisions: DataFrame) -> DataFrame:
    """Records naming each factor per week; a record counts once per distinct factor."""
    return (_weeks(dated_collisions(collisions))
            .select(S.YEAR, S.WEEK, "persons_killed",
                    F.explode(_distinct_values(FACTOR_COLUMNS)).alias(S.FACTOR))
            .groupBy(S.FACTOR, *WEEK_KEYS)
            .agg(count_accidents(), _lethal()))


def vehicle_type_severity(collisions: DataFrame) -> DataFrame:
    """Records naming each vehicle type (each record once), lethal ones and deaths."""
    return (dated_collisions(collisions)
            .select("persons_killed",
                    F.explode(_distinct_values(VEHICLE_COLUMNS)).alias("VehicleType"))
            .groupBy("VehicleType")
            .agg(count_accidents(), _lethal(), F.sum("persons_killed").alias(S.SUM_KILLED))
            .withColumn(S.LETHAL_SHARE, lethal_share(S.NUMBER_LETHAL, S.NUMBER_ACCIDENTS)))


def road_user_casualties_weekly(collisions: DataFrame) -> DataFrame:
    """Pedestrian, cyclist and motorist casualty sums per borough and week."""
    return (_weeks(dated_collisions(collisions))
            .groupBy(F.col("borough").alias(S.BOROUGH), *WEEK_KEYS)
            .agg(*[F.sum(src).alias(name) for name, src in ROAD_USER_COUNTS.items()]))


def hourly_collision_profile(collisions: DataFrame) -> DataFrame:
    """Per borough and hour of the time text; invalid or missing times form the null hour."""
    return (dated_collisions(collisions)
            .groupBy(F.col("borough").alias(S.BOROUGH),
                     hour_of_time_text("crash_time").alias("Hour"))
            .agg(count_accidents(), _lethal())
            .withColumn(S.LETHAL_SHARE, lethal_share(S.NUMBER_LETHAL, S.NUMBER_ACCIDENTS)))


def weekday_lethality(collisions: DataFrame) -> DataFrame:
    """Per ISO day of week, 1 for Monday to 7 for Sunday."""
    return (dated_collisions(collisions)
            .groupBy((F.weekday("crash_date") + 1).alias("DayOfWeek"))
            .agg(count_accidents(), _lethal(), F.sum("persons_killed").alias(S.SUM_KILLED))
            .withColumn(S.LETHAL_SHARE, lethal_share(S.NUMBER_LETHAL, S.NUMBER_ACCIDENTS)))


def factor_cooccurrence(collisions: DataFrame) -> DataFrame:
    """Unordered pairs of different factors named in one record.

    A record has at most five slots, so it yields at most ten pairs; the
    pairs are built per record with array functions and then aggregated.
    """
    factors = F.array_sort(_distinct_values(FACTOR_COLUMNS))
    pairs = F.flatten(F.transform(
        factors,
        lambda a, i: F.transform(F.slice(factors, i + 2, 5), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return (dated_collisions(collisions)
            .select("persons_killed", F.explode(pairs).alias("p"))
            .groupBy(F.col("p.a").alias("FactorA"), F.col("p.b").alias("FactorB"))
            .agg(count_accidents("Records"), _lethal("LethalRecords")))


def factor_pair_severity(collisions: DataFrame) -> DataFrame:
    """Lethal share of records naming each pair of factors, beside that of records naming one of them alone.

    Pairs and lone factors are counted in one aggregate.  The lone factors'
    shares reach the pairs through windows over its few result rows.
    """
    factors = F.array_sort(_distinct_values(FACTOR_COLUMNS))
    named = F.flatten(F.transform(factors, lambda a, i: F.transform(
        F.slice(factors, i + 2, 5), lambda b: F.struct(a.alias("FactorA"), b.alias("FactorB")))))
    alone = F.array(F.struct(factors[0].alias("FactorA"), F.lit(None).cast("string").alias("FactorB")))
    counts = (dated_collisions(collisions)
              .select("persons_killed", F.inline(F.when(F.size(factors) == 1, alone).otherwise(named)))
              .groupBy("FactorA", "FactorB").agg(count_accidents("Records"), _lethal("_lethal"))
              .withColumn("LethalShare", F.col("_lethal") / F.col("Records")))
    lone = F.max(F.when(F.col("FactorB").isNull(), F.col("LethalShare")))
    return (counts.withColumn("AloneShareA", lone.over(Window.partitionBy("FactorA")))
            .withColumn("AloneShareB", lone.over(Window.partitionBy(F.coalesce("FactorB", "FactorA"))))
            .where(F.col("FactorB").isNotNull()).drop("_lethal"))


def street_counts(collisions: DataFrame) -> DataFrame:
    """Records and lethal records per street (trailing spaces removed; empty streets left out)."""
    street = strip_trailing_spaces("on_street_name")
    return (dated_collisions(collisions)
            .select(street.alias("Street"), "persons_killed")
            .where(F.col("Street").isNotNull() & (F.col("Street") != ""))
            .groupBy("Street")
            .agg(_lethal(), count_accidents()))


def top_lethal_streets(collisions: DataFrame, top: int = 20) -> DataFrame:
    """The streets with the most lethal accidents; ties broken by accidents, then name.

    `orderBy().limit()` plans a per-partition top-k, so only `top` rows per
    task reach the final merge; the rank is then numbered on those rows.
    """
    order = [F.desc(S.NUMBER_LETHAL), F.desc(S.NUMBER_ACCIDENTS), F.asc("Street")]
    best = street_counts(collisions).orderBy(*order).limit(top)
    return (best.withColumn("Rank", F.row_number().over(Window.orderBy(*order)))
            .select("Rank", "Street", S.NUMBER_LETHAL, S.NUMBER_ACCIDENTS))


def zip_code_stats(collisions: DataFrame) -> DataFrame:
    """Accidents, lethal accidents and injured per postal code; null codes form one row."""
    return (dated_collisions(collisions)
            .groupBy(F.col("zip_code").alias("ZipCode"))
            .agg(count_accidents(), _lethal(), F.sum("persons_injured").alias(S.SUM_INJURED)))


def grid_cell_hotspots(collisions: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Accidents per 1/cells_per_degree-degree grid cell; missing or 0/0 positions left out."""
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    usable = (lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)))
    return (dated_collisions(collisions).where(usable)
            .groupBy(grid_cell(lat, cells_per_degree).alias("LatCell"), grid_cell(lon, cells_per_degree).alias("LonCell"))
            .agg(count_accidents(), _lethal()))


def borough_week_share(clean: DataFrame) -> DataFrame:
    """Each borough's share of all accidents of its (Year, Week).

    The window runs over the aggregated borough-week rows only.
    """
    counts = (clean.groupBy(S.BOROUGH, calendar_year(S.DATE).alias(S.YEAR), iso_week(S.DATE).alias(S.WEEK))
              .agg(count_accidents()))
    week = Window.partitionBy(*WEEK_KEYS)
    return (counts.withColumn("WeekAccidents", F.sum(S.NUMBER_ACCIDENTS).over(week))
            .withColumn("Share", F.col(S.NUMBER_ACCIDENTS) / F.col("WeekAccidents")))


def weekly_lethal_trailing_sum(clean: DataFrame, rows: int = 4) -> DataFrame:
    """The weekly-lethal report with a trailing total over the row and the rows-1 before it.

    The window orders the weekly report itself (one row per week present, a
    few hundred rows for decades of data), not the records.
    """
    order = Window.orderBy(F.col(S.YEAR).cast("int"), S.WEEK).rowsBetween(-(rows - 1), 0)
    return (weekly_lethal_accidents(clean)
            .withColumn("Trailing4", F.sum(S.SUM_LETHAL).over(order)))


def weekly_lethal_year_over_year(clean: DataFrame) -> DataFrame:
    """Each week's lethal count beside the same week number one year earlier."""
    year = F.col(S.YEAR).cast("int")
    order = Window.partitionBy(S.WEEK).orderBy(year)
    before = F.when(F.lag(year).over(order) == year - 1, F.lag(S.SUM_LETHAL).over(order))
    return (weekly_lethal_accidents(clean).withColumn("PrevYearLethal", before)
            .withColumn("Change", F.col(S.SUM_LETHAL) - F.col("PrevYearLethal")))


def weekly_anomalies(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Borough-weeks more than `threshold` population standard deviations from the borough mean."""
    counts = borough_weekly_stats(clean).select(S.BOROUGH, S.YEAR, S.WEEK, S.NUMBER_ACCIDENTS)
    borough = Window.partitionBy(S.BOROUGH)
    scored = (counts.withColumn("_mean", F.avg(S.NUMBER_ACCIDENTS).over(borough))
              .withColumn("_sd", F.stddev_pop(S.NUMBER_ACCIDENTS).over(borough)))
    return (scored.where(F.col("_sd") > 0)
            .withColumn("z", (F.col(S.NUMBER_ACCIDENTS) - F.col("_mean")) / F.col("_sd"))
            .where(F.abs("z") > threshold)
            .select(S.BOROUGH, S.YEAR, S.WEEK, S.NUMBER_ACCIDENTS, "z"))


def vehicle_count_profile(collisions: DataFrame) -> DataFrame:
    """Measures per borough and number of non-null vehicle types (0 to 5)."""
    vehicles = F.size(F.filter(F.array(*[F.col(c) for c in VEHICLE_COLUMNS]), lambda x: x.isNotNull()))
    return (dated_collisions(collisions)
            .groupBy(F.col("borough").alias(S.BOROUGH), vehicles.alias("Vehicles"))
            .agg(count_accidents(), _lethal(), F.avg("persons_injured").alias("AvgInjured")))


def factor_severity_normalized(clean: DataFrame) -> DataFrame:
    """The factor report over normal forms of factor names (case and white space folded)."""
    mentions = (factor_mentions(clean)
                .withColumn("_raw", F.col(S.FACTOR))
                .withColumn(S.FACTOR, fold_text(S.FACTOR))
                .where(F.col(S.FACTOR) != ""))
    spellings = (mentions.groupBy(S.FACTOR, "_raw").agg(F.lit(1).alias("_one"))
                 .groupBy(S.FACTOR).agg(F.count(F.lit(1)).alias("spellings")))
    pairs = pairs_with_fixed_survivor(mentions.select(S.UNIQUE_KEY, S.FACTOR, S.NUMBER_INJURED, S.NUMBER_KILLED))
    severity = severity_columns(factor_totals(pairs))
    return (severity.join(spellings, S.FACTOR)
            .select(S.FACTOR, "spellings", S.NUMBER_ACCIDENTS, S.NUMBER_LETHAL, S.PCT_DEATHS, S.PCT_LETHAL))


def factor_spelling_variants(collisions: DataFrame) -> DataFrame:
    """Raw factor spellings that share a normal form with another spelling (all rows, dated or not)."""
    mentions = (collisions.select(F.explode(F.filter(F.array(*[F.col(c) for c in FACTOR_COLUMNS]),
                                                     lambda x: x.isNotNull())).alias("Spelling"))
                .groupBy("Spelling").agg(F.count(F.lit(1)).alias("Mentions"))
                .withColumn("NormalForm", fold_text("Spelling")))
    form = Window.partitionBy("NormalForm")
    return (mentions.withColumn("_spellings", F.count(F.lit(1)).over(form))
            .where(F.col("_spellings") >= 2)
            .select("NormalForm", "Spelling", "Mentions"))


_DATED = "SELECT * REPLACE (coalesce(borough, 'BOROUGH_NOT_SPECIFIED') AS borough) FROM collisions WHERE crash_date IS NOT NULL"
_LETHAL = "count(*) FILTER (WHERE persons_killed > 0)"

CLEAN_ROW_COUNT_SQL = """
SELECT count(*) FILTER (WHERE crash_date IS NOT NULL) AS cleaned_rows,
       count(*) FILTER (WHERE crash_date IS NULL) AS dropped_rows FROM collisions
"""

YEARLY_LETHAL_ACCIDENTS_SQL = f"""
SELECT strftime(crash_date, '%Y') AS Year, count(*) AS NumberAccidents, {_LETHAL} AS NumberLethalAccidents,
       CAST(sum(persons_killed) AS BIGINT) AS SumNumberKilled
FROM ({_DATED}) GROUP BY 1
"""

BOROUGH_YEARLY_STATS_SQL = f"""
SELECT borough AS Borough, strftime(crash_date, '%Y') AS Year, count(*) AS NumberAccidents,
       {_LETHAL} AS NumberLethalAccidents,
       CAST(sum(persons_injured) AS BIGINT) AS SumNumberInjured,
       CAST(sum(persons_killed) AS BIGINT) AS SumNumberKilled,
       CAST({_LETHAL} AS DOUBLE) / count(*) AS AvgNumberLethalAccidents
FROM ({_DATED}) GROUP BY 1, 2
"""

_MENTIONS = f"""
SELECT borough, unique_key, persons_injured, persons_killed, unnest([1, 2, 3, 4, 5]) AS slot,
       unnest([factor_vehicle_1, factor_vehicle_2, factor_vehicle_3, factor_vehicle_4, factor_vehicle_5]) AS factor
FROM ({_DATED})
"""

FACTOR_SLOT_COUNTS_SQL = f"""
SELECT CAST(slot AS INT) AS Slot, factor AS ContributingFactor, count(*) AS mentions, {_LETHAL} AS lethal_mentions
FROM ({_MENTIONS}) WHERE factor IS NOT NULL GROUP BY 1, 2
"""

_BOROUGH_PAIRS = f"""
SELECT borough, unique_key, factor, max(persons_killed) AS killed
FROM ({_MENTIONS}) WHERE factor IS NOT NULL GROUP BY 1, 2, 3
"""

BOROUGH_FACTOR_SEVERITY_SQL = f"""
SELECT borough AS Borough, factor AS ContributingFactor, count(*) AS NumberAccidents,
       count(*) FILTER (WHERE killed > 0) AS NumberLethalAccidents,
       CAST(sum(killed) AS BIGINT) AS SumNumberKilled,
       CAST(count(*) FILTER (WHERE killed > 0) AS DOUBLE)
         / (count(*) + count(*) FILTER (WHERE killed > 0)) * 100 AS PercentageNumberLethalAccidents
FROM ({_BOROUGH_PAIRS}) GROUP BY 1, 2
"""

FACTOR_TOP3_BY_BOROUGH_SQL = f"""
SELECT Borough, CAST(Rank AS INT) AS Rank, ContributingFactor, NumberLethalAccidents, NumberAccidents FROM (
  SELECT *, row_number() OVER (PARTITION BY Borough ORDER BY NumberLethalAccidents DESC,
                               NumberAccidents DESC, ContributingFactor) AS Rank
  FROM (SELECT borough AS Borough, factor AS ContributingFactor,
               count(*) FILTER (WHERE killed > 0) AS NumberLethalAccidents, count(*) AS NumberAccidents
        FROM ({_BOROUGH_PAIRS}) GROUP BY 1, 2))
WHERE Rank <= 3
"""

FACTOR_WEEKLY_COUNTS_SQL = f"""
WITH f AS (
  SELECT strftime(crash_date, '%Y') AS Year, CAST(weekofyear(crash_date) AS INT) AS Week, persons_killed,
         unnest(list_distinct(list_filter([factor_vehicle_1, factor_vehicle_2, factor_vehicle_3,
                factor_vehicle_4, factor_vehicle_5], lambda x: x IS NOT NULL))) AS factor
  FROM ({_DATED}))
SELECT factor AS ContributingFactor, Year, Week, count(*) AS NumberAccidents, {_LETHAL} AS NumberLethalAccidents
FROM f GROUP BY 1, 2, 3
"""

VEHICLE_TYPE_SEVERITY_SQL = f"""
WITH v AS (
  SELECT persons_killed,
         unnest(list_distinct(list_filter([vehicle_type_1, vehicle_type_2, vehicle_type_3,
                vehicle_type_4, vehicle_type_5], lambda x: x IS NOT NULL))) AS VehicleType
  FROM ({_DATED}))
SELECT VehicleType, count(*) AS NumberAccidents, {_LETHAL} AS NumberLethalAccidents,
       CAST(sum(persons_killed) AS BIGINT) AS SumNumberKilled,
       CAST({_LETHAL} AS DOUBLE) / count(*) AS AvgNumberLethalAccidents
FROM v GROUP BY 1
"""

ROAD_USER_CASUALTIES_WEEKLY_SQL = f"""
SELECT borough AS Borough, strftime(crash_date, '%Y') AS Year, CAST(weekofyear(crash_date) AS INT) AS Week,
       CAST(sum(pedestrians_injured) AS BIGINT) AS PedestriansInjured,
       CAST(sum(pedestrians_killed) AS BIGINT) AS PedestriansKilled,
       CAST(sum(cyclist_injured) AS BIGINT) AS CyclistsInjured,
       CAST(sum(cyclist_killed) AS BIGINT) AS CyclistsKilled,
       CAST(sum(motorist_injured) AS BIGINT) AS MotoristsInjured,
       CAST(sum(motorist_killed) AS BIGINT) AS MotoristsKilled
FROM ({_DATED}) GROUP BY 1, 2, 3
"""

HOURLY_COLLISION_PROFILE_SQL = f"""
SELECT borough AS Borough,
       CASE WHEN regexp_full_match(crash_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
            THEN CAST(split_part(crash_time, ':', 1) AS INT) END AS Hour,
       count(*) AS NumberAccidents, {_LETHAL} AS NumberLethalAccidents,
       CAST({_LETHAL} AS DOUBLE) / count(*) AS AvgNumberLethalAccidents
FROM ({_DATED}) GROUP BY 1, 2
"""

WEEKDAY_LETHALITY_SQL = f"""
SELECT CAST(isodow(crash_date) AS INT) AS DayOfWeek, count(*) AS NumberAccidents, {_LETHAL} AS NumberLethalAccidents,
       CAST(sum(persons_killed) AS BIGINT) AS SumNumberKilled,
       CAST({_LETHAL} AS DOUBLE) / count(*) AS AvgNumberLethalAccidents
FROM ({_DATED}) GROUP BY 1
"""

FACTOR_COOCCURRENCE_SQL = f"""
WITH r AS (
  SELECT row_number() OVER () AS rid, persons_killed,
         list_distinct(list_filter([factor_vehicle_1, factor_vehicle_2, factor_vehicle_3,
               factor_vehicle_4, factor_vehicle_5], lambda x: x IS NOT NULL)) AS fs
  FROM ({_DATED})),
f AS (SELECT rid, persons_killed, unnest(fs) AS factor FROM r)
SELECT a.factor AS FactorA, b.factor AS FactorB, count(*) AS Records,
       count(*) FILTER (WHERE a.persons_killed > 0) AS LethalRecords
FROM f a JOIN f b ON a.rid = b.rid AND a.factor < b.factor
GROUP BY 1, 2
"""

FACTOR_PAIR_SEVERITY_SQL = f"""
WITH r AS (
  SELECT row_number() OVER () AS rid, CAST(coalesce(persons_killed > 0, false) AS INT) AS lethal,
         list_distinct(list_filter([factor_vehicle_1, factor_vehicle_2, factor_vehicle_3,
               factor_vehicle_4, factor_vehicle_5], lambda x: x IS NOT NULL)) AS fs
  FROM ({_DATED})),
alone AS (SELECT fs[1] AS factor, avg(lethal) AS share FROM r WHERE len(fs) = 1 GROUP BY 1),
f AS (SELECT rid, lethal, unnest(fs) AS factor FROM r),
pairs AS (SELECT a.factor AS x, b.factor AS y, count(*) AS n, avg(a.lethal) AS share
          FROM f a JOIN f b ON a.rid = b.rid AND a.factor < b.factor GROUP BY 1, 2)
SELECT x AS FactorA, y AS FactorB, n AS Records, pairs.share AS LethalShare, p.share AS AloneShareA, q.share AS AloneShareB
FROM pairs LEFT JOIN alone p ON p.factor = x LEFT JOIN alone q ON q.factor = y
"""

TOP_LETHAL_STREETS_SQL = f"""
SELECT CAST(Rank AS INT) AS Rank, Street, NumberLethalAccidents, NumberAccidents FROM (
  SELECT *, row_number() OVER (ORDER BY NumberLethalAccidents DESC, NumberAccidents DESC, Street) AS Rank
  FROM (SELECT rtrim(on_street_name, ' ') AS Street, {_LETHAL} AS NumberLethalAccidents, count(*) AS NumberAccidents
        FROM ({_DATED}) WHERE rtrim(on_street_name, ' ') <> '' GROUP BY 1))
WHERE Rank <= 20
"""

ZIP_CODE_STATS_SQL = f"""
SELECT zip_code AS ZipCode, count(*) AS NumberAccidents, {_LETHAL} AS NumberLethalAccidents,
       CAST(sum(persons_injured) AS BIGINT) AS SumNumberInjured
FROM ({_DATED}) GROUP BY 1
"""

GRID_CELL_HOTSPOTS_SQL = f"""
SELECT CAST(greatest(least(floor(CAST(latitude AS DOUBLE) * 100), 2147483647), -2147483648) AS INT) AS LatCell,
       CAST(greatest(least(floor(CAST(longitude AS DOUBLE) * 100), 2147483647), -2147483648) AS INT) AS LonCell,
       count(*) AS NumberAccidents, {_LETHAL} AS NumberLethalAccidents
FROM ({_DATED})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2
"""

BOROUGH_WEEK_SHARE_SQL = f"""
SELECT *, CAST(NumberAccidents AS DOUBLE) / WeekAccidents AS Share FROM (
  SELECT *, CAST(sum(NumberAccidents) OVER (PARTITION BY Year, Week) AS BIGINT) AS WeekAccidents FROM (
    SELECT borough AS Borough, strftime(crash_date, '%Y') AS Year, CAST(weekofyear(crash_date) AS INT) AS Week,
           count(*) AS NumberAccidents
    FROM ({_DATED}) GROUP BY 1, 2, 3))
"""

_WEEKLY = f"""
SELECT strftime(crash_date, '%Y') AS Year, CAST(weekofyear(crash_date) AS INT) AS Week,
       {_LETHAL} AS SumNumberLethalAccidents
FROM ({_DATED}) GROUP BY 1, 2
"""

WEEKLY_LETHAL_TRAILING_SUM_SQL = f"""
SELECT *, CAST(sum(SumNumberLethalAccidents) OVER (
  ORDER BY CAST(Year AS INT), Week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS BIGINT) AS Trailing4
FROM ({_WEEKLY})
"""

WEEKLY_LETHAL_YEAR_OVER_YEAR_SQL = f"""
WITH w AS ({_WEEKLY})
SELECT w.Year, w.Week, w.SumNumberLethalAccidents, p.SumNumberLethalAccidents AS PrevYearLethal,
       w.SumNumberLethalAccidents - p.SumNumberLethalAccidents AS Change
FROM w LEFT JOIN w p ON CAST(p.Year AS INT) + 1 = CAST(w.Year AS INT) AND p.Week = w.Week
"""

WEEKLY_ANOMALIES_SQL = f"""
WITH c AS (
  SELECT borough AS Borough, strftime(crash_date, '%Y') AS Year, CAST(weekofyear(crash_date) AS INT) AS Week,
         count(*) AS NumberAccidents
  FROM ({_DATED}) GROUP BY 1, 2, 3),
s AS (SELECT *, avg(NumberAccidents) OVER (PARTITION BY Borough) AS m,
             stddev_pop(NumberAccidents) OVER (PARTITION BY Borough) AS sd FROM c)
SELECT Borough, Year, Week, NumberAccidents, (NumberAccidents - m) / sd AS z
FROM s WHERE sd > 0 AND abs((NumberAccidents - m) / sd) > 3
"""

VEHICLE_COUNT_PROFILE_SQL = f"""
SELECT borough AS Borough,
       CAST(len(list_filter([vehicle_type_1, vehicle_type_2, vehicle_type_3, vehicle_type_4, vehicle_type_5],
            lambda x: x IS NOT NULL)) AS INT) AS Vehicles,
       count(*) AS NumberAccidents, {_LETHAL} AS NumberLethalAccidents, avg(persons_injured) AS AvgInjured
FROM ({_DATED}) GROUP BY 1, 2
"""

# Unicode white space in RE2 terms, the same set as `functions.WHITE_SPACE_CLASS`.
_WS = r"[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]"
_FOLD = (f"lower(regexp_replace(regexp_replace(regexp_replace(%s, '^{_WS}+', ''), '{_WS}+$', ''), "
         f"'{_WS}+', ' ', 'g'))")

FACTOR_SPELLING_VARIANTS_SQL = f"""
WITH m AS (
  SELECT unnest([factor_vehicle_1, factor_vehicle_2, factor_vehicle_3, factor_vehicle_4, factor_vehicle_5]) AS s
  FROM collisions),
c AS (SELECT s AS Spelling, count(*) AS Mentions, {_FOLD % 's'} AS NormalForm FROM m WHERE s IS NOT NULL GROUP BY s)
SELECT NormalForm, Spelling, Mentions FROM c
WHERE NormalForm IN (SELECT NormalForm FROM c GROUP BY 1 HAVING count(*) >= 2)
"""

FACTOR_SEVERITY_NORMALIZED_SQL = f"""
WITH m AS (
  SELECT unique_key, persons_injured, persons_killed, factor AS raw, {_FOLD % 'factor'} AS f
  FROM ({_MENTIONS}) WHERE factor IS NOT NULL),
mm AS (SELECT * FROM m WHERE f <> ''),
sp AS (SELECT f, count(DISTINCT raw) AS spellings FROM mm GROUP BY 1),
pairs AS (
  SELECT f, persons_injured AS i, persons_killed AS k FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key, f
                                 ORDER BY persons_killed DESC NULLS LAST, persons_injured DESC NULLS LAST) AS rn
    FROM mm) WHERE rn = 1),
t AS (SELECT f, count(*) AS n, count(*) FILTER (WHERE k > 0) AS l,
             CAST(sum(i) AS BIGINT) AS i, CAST(sum(k) AS BIGINT) AS k FROM pairs GROUP BY 1)
SELECT t.f AS ContributingFactor, sp.spellings, n AS NumberAccidents, l AS NumberLethalAccidents,
       CAST(k AS DOUBLE) / CASE WHEN i + k <> 0 THEN i + k ELSE 1 END * 100 AS PercentageNumberDeaths,
       CAST(l AS DOUBLE) / CASE WHEN n + l <> 0 THEN n + l ELSE 1 END * 100 AS PercentageNumberLethalAccidents
FROM t JOIN sp ON t.f = sp.f
"""
