"""Data-quality audits of the collision records.

Duplicate checks group by a 128-bit fingerprint of the record first (so exact
copies collapse in the map-side partial aggregate and no text is shuffled) and
only then by key, so a key holding a large share of the rows is still spread
over tasks in the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.functions import calendar_year
from crashwise.operators.cleaning import dated_collisions


def record_versions(collisions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per distinct record (nulls equal to nulls): how often it occurs, and its columns in `keep`.

    Spark's hashes skip nulls, so a text saying which columns are null is hashed too.
    """
    names = collisions.columns
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in names])
    return (collisions.select(*(keep or []), F.xxhash64(nulls, *names).alias("_one"),
                              F.xxhash64(*reversed(names), nulls).alias("_two"))
            .groupBy(*(keep or []), "_one", "_two").agg(F.count(F.lit(1)).alias("_copies")))


def exact_duplicate_records(collisions: DataFrame) -> DataFrame:
    """Total rows, distinct rows (nulls equal) and their difference."""
    return (record_versions(collisions)
            .agg(F.sum("_copies").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                    "distinct_rows",
                    (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint")
                    .alias("duplicate_rows")))


def duplicate_key_conflicts(collisions: DataFrame) -> DataFrame:
    """Keys whose records disagree in some column."""
    versions = record_versions(collisions.where(F.col("unique_key").isNotNull()), ["unique_key", "persons_killed"])
    return (versions.groupBy(F.col("unique_key").alias(S.UNIQUE_KEY))
            .agg(F.sum("_copies").cast("bigint").alias("Records"),
                 F.count(F.lit(1)).alias("Versions"),
                 (F.count_distinct("persons_killed")
                  + F.max(F.col("persons_killed").isNull().cast("int"))).cast("bigint")
                 .alias("KilledVersions"))
            .where(F.col("Versions") >= 2))


def column_null_profile(collisions: DataFrame) -> DataFrame:
    """Null and non-null counts of every column, from one scan."""
    counts = collisions.agg(*[
        F.struct(F.count_if(F.col(c).isNull()).alias("nulls"),
                 F.count(F.col(c)).alias("non_nulls")).alias(c)
        for c in collisions.columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in collisions.columns])).alias("r"))
    return stacked.select("r.column_name", F.col("r.n.nulls").alias("nulls"),
                          F.col("r.n.non_nulls").alias("non_nulls"))


def invalid_coordinates(collisions: DataFrame) -> DataFrame:
    """Per borough, dated records whose coordinates are missing, zero, out of range or valid."""
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull()
    zero = ~missing & (lat == 0) & (lon == 0)
    out_of_range = ~missing & ~zero & ((F.abs(lat) > 90) | (F.abs(lon) > 180))
    valid = ~missing & ~zero & ~out_of_range
    return (dated_collisions(collisions)
            .groupBy(F.col("borough").alias(S.BOROUGH))
            .agg(F.count_if(missing).alias("Missing"), F.count_if(zero).alias("Zero"),
                 F.count_if(out_of_range).alias("OutOfRange"), F.count_if(valid).alias("Valid")))


def casualty_total_mismatch(collisions: DataFrame) -> DataFrame:
    """Per year, fully counted records whose persons totals differ from the per-type sums."""
    parts = ["persons_injured", "persons_killed", "pedestrians_injured", "pedestrians_killed",
             "cyclist_injured", "cyclist_killed", "motorist_injured", "motorist_killed"]
    checked = F.lit(True)
    for c in parts:
        checked = checked & F.col(c).isNotNull()
    injured, killed = (sum((F.col(f"{who}_{what}").cast("bigint") for who in ("pedestrians", "cyclist", "motorist")), F.lit(0))
                       for what in ("injured", "killed"))
    return (dated_collisions(collisions)
            .groupBy(calendar_year("crash_date").alias(S.YEAR))
            .agg(F.count_if(checked).alias("CheckedRows"),
                 F.count_if(checked & (F.col("persons_injured") != injured)).alias("InjuredMismatch"),
                 F.count_if(checked & (F.col("persons_killed") != killed)).alias("KilledMismatch")))


_ALL = ", ".join(S.TABLE_COLUMNS)

EXACT_DUPLICATE_RECORDS_SQL = f"""
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM collisions)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM collisions)) AS duplicate_rows
FROM collisions
"""

DUPLICATE_KEY_CONFLICTS_SQL = f"""
WITH v AS (SELECT {_ALL}, count(*) AS copies FROM collisions WHERE unique_key IS NOT NULL GROUP BY ALL)
SELECT unique_key AS UniqueKey, CAST(sum(copies) AS BIGINT) AS Records, count(*) AS Versions,
       count(DISTINCT persons_killed) + max(CASE WHEN persons_killed IS NULL THEN 1 ELSE 0 END) AS KilledVersions
FROM v GROUP BY 1 HAVING count(*) >= 2
"""

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count({c}) AS non_nulls FROM collisions"
    for c in S.TABLE_COLUMNS)

INVALID_COORDINATES_SQL = """
SELECT coalesce(borough, 'BOROUGH_NOT_SPECIFIED') AS Borough,
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS Missing,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude = 0 AND longitude = 0) AS Zero,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
                   AND (abs(latitude) > 90 OR abs(longitude) > 180)) AS OutOfRange,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
                   AND NOT (abs(latitude) > 90 OR abs(longitude) > 180)) AS Valid
FROM collisions WHERE crash_date IS NOT NULL GROUP BY 1
"""

CASUALTY_TOTAL_MISMATCH_SQL = """
WITH c AS (
  SELECT strftime(crash_date, '%Y') AS Year,
    (persons_injured IS NOT NULL AND persons_killed IS NOT NULL AND pedestrians_injured IS NOT NULL
     AND pedestrians_killed IS NOT NULL AND cyclist_injured IS NOT NULL AND cyclist_killed IS NOT NULL
     AND motorist_injured IS NOT NULL AND motorist_killed IS NOT NULL) AS checked, *
  FROM collisions WHERE crash_date IS NOT NULL)
SELECT Year, count(*) FILTER (WHERE checked) AS CheckedRows,
  count(*) FILTER (WHERE checked AND persons_injured <> pedestrians_injured + cyclist_injured + motorist_injured) AS InjuredMismatch,
  count(*) FILTER (WHERE checked AND persons_killed <> pedestrians_killed + cyclist_killed + motorist_killed) AS KilledMismatch
FROM c GROUP BY 1
"""
