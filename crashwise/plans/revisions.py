"""Reports over corrected collision records, and the history of corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.functions import calendar_year, iso_week
from crashwise.operators.cleaning import clean_collisions, fill_borough
from crashwise.operators.revisions import (
    apply_collision_revisions, corrected_value, distinct_revisions, latest_value, match_corrections, reduce_corrections,
    withdrawn)
from crashwise.plans import reports as R


def revised_weekly_lethal_accidents(collisions: DataFrame, revisions: DataFrame) -> DataFrame:
    """The weekly lethal report over the corrected records."""
    return R.weekly_lethal_accidents(clean_collisions(apply_collision_revisions(collisions, revisions)))


def revised_factor_severity(collisions: DataFrame, revisions: DataFrame) -> DataFrame:
    """The fixed-survivor factor report over the corrected records."""
    return R.factor_severity_deterministic(clean_collisions(apply_collision_revisions(collisions, revisions)))


def lethal_after_revision(collisions: DataFrame, revisions: DataFrame) -> DataFrame:
    """Keys whose lethality (greatest killed count above 0) changed through corrections."""
    matched = match_corrections(collisions.where(F.col("unique_key").isNotNull()),
                                reduce_corrections(distinct_revisions(revisions)))
    killed = (matched.where(~withdrawn()).groupBy("unique_key")
              .agg(F.max("persons_killed").alias("KilledBefore"), F.max(corrected_value("persons_killed")).alias("KilledAfter")))
    lethal_before = F.coalesce(F.col("KilledBefore") > 0, F.lit(False))
    lethal_after = F.coalesce(F.col("KilledAfter") > 0, F.lit(False))
    return (killed.where(lethal_before != lethal_after)
            .select(F.col("unique_key").alias(S.UNIQUE_KEY), "KilledBefore", "KilledAfter"))


def borough_weekly_errata(collisions: DataFrame, revisions: DataFrame) -> DataFrame:
    """Borough-weeks whose figures differ once corrections are merged, with old and new figures.

    Each record counts towards its old and its new borough-week in one
    aggregate, so the records are read and joined once.
    """
    matched = match_corrections(collisions.where(F.col("crash_date").isNotNull()),
                                reduce_corrections(distinct_revisions(revisions)))
    old, new = fill_borough("borough"), fill_borough(corrected_value("borough"))

    def counted(borough, before: bool, after: bool):
        return F.struct(borough.alias(S.BOROUGH), F.lit(before).alias("before"), F.lit(after).alias("after"))

    places = (F.when(withdrawn(), F.array(counted(old, True, False)))
              .when(old == new, F.array(counted(old, True, True)))
              .otherwise(F.array(counted(old, True, False), counted(new, False, True))))
    rows = matched.select(
        calendar_year("crash_date").alias(S.YEAR), iso_week("crash_date").alias(S.WEEK),
        F.col("persons_injured").alias("injured_before"), F.col("persons_killed").alias("killed_before"),
        corrected_value("persons_injured").alias("injured_after"), corrected_value("persons_killed").alias("killed_after"),
        F.inline(places))
    figures = {}
    for side in ("before", "after"):
        killed, injured = (F.when(F.col(side), F.col(f"{x}_{side}")) for x in ("killed", "injured"))
        figures |= {f"Accidents{side.title()}": F.count_if(side), f"Lethal{side.title()}": F.count_if(killed > 0),
                    f"Injured{side.title()}": F.sum(injured), f"Killed{side.title()}": F.sum(killed)}
    totals = rows.groupBy(S.BOROUGH, S.YEAR, S.WEEK).agg(*(f.alias(name) for name, f in figures.items()))
    kinds = ("Accidents", "Lethal", "Injured", "Killed")
    known = {f"{k}{side}": F.when(F.col(f"Accidents{side}") > 0, F.col(f"{k}{side}")) for k in kinds for side in ("Before", "After")}
    same = F.lit(True)
    for k in kinds:
        same = same & F.col(f"{k}Before").eqNullSafe(F.col(f"{k}After"))
    return totals.select(S.BOROUGH, S.YEAR, S.WEEK, *(c.alias(name) for name, c in known.items())).where(~same)


def revision_key_history(revisions: DataFrame) -> DataFrame:
    """Per corrected key: distinct corrections, first and last time, withdrawal, last killed count."""
    return (distinct_revisions(revisions).where(F.col("unique_key").isNotNull())
            .groupBy("unique_key")
            .agg(F.count(F.lit(1)).alias("Revisions"),
                 F.min("revised_at").alias("FirstRevisedAt"),
                 F.max("revised_at").alias("LastRevisedAt"),
                 latest_value("deleted")["v"].alias("Withdrawn"),
                 latest_value("persons_killed", known=True)["v"].alias("LastKilled")))


_REVISIONS = "SELECT DISTINCT ON (revision_id) * FROM collision_revisions"


def _latest_sql(c: str) -> str:
    return (f"(SELECT {c} FROM revs r2 WHERE r2.unique_key = k.unique_key AND r2.{c} IS NOT NULL "
            f"ORDER BY revised_at DESC, revision_id DESC LIMIT 1) AS new_{c}")


_LATEST_SQL = f"""
revs AS ({_REVISIONS}),
k AS (SELECT DISTINCT unique_key FROM revs),
latest AS (
  SELECT unique_key,
         (SELECT deleted FROM revs r2 WHERE r2.unique_key = k.unique_key
          ORDER BY revised_at DESC, revision_id DESC LIMIT 1) AS del,
         {_latest_sql('persons_injured')}, {_latest_sql('persons_killed')},
         {_latest_sql('borough')}, {_latest_sql('factor_vehicle_1')}
  FROM k)
"""

_APPLIED_COLUMNS = ", ".join(
    f"coalesce(l.new_{c}, c.{c}) AS {c}" if c in
    ("persons_injured", "persons_killed", "borough", "factor_vehicle_1") else f"c.{c}"
    for c in S.TABLE_COLUMNS)

APPLY_COLLISION_REVISIONS_SQL = f"""
WITH {_LATEST_SQL}
SELECT {_APPLIED_COLUMNS}
FROM collisions c LEFT JOIN latest l ON c.unique_key = l.unique_key
WHERE NOT coalesce(l.del, false)
"""

REVISED_WEEKLY_LETHAL_ACCIDENTS_SQL = R.WEEKLY_LETHAL_ACCIDENTS_SQL.replace(
    "FROM collisions WHERE crash_date IS NOT NULL",
    f"FROM ({APPLY_COLLISION_REVISIONS_SQL}) WHERE crash_date IS NOT NULL")

REVISED_FACTOR_SEVERITY_SQL = R.FACTOR_SEVERITY_DETERMINISTIC_SQL.replace(
    "FROM collisions WHERE crash_date IS NOT NULL",
    f"FROM ({APPLY_COLLISION_REVISIONS_SQL}) WHERE crash_date IS NOT NULL")

LETHAL_AFTER_REVISION_SQL = f"""
WITH b AS (SELECT unique_key, max(persons_killed) AS KilledBefore FROM collisions
           WHERE unique_key IS NOT NULL GROUP BY 1),
a AS (SELECT unique_key, max(persons_killed) AS KilledAfter FROM ({APPLY_COLLISION_REVISIONS_SQL})
      WHERE unique_key IS NOT NULL GROUP BY 1)
SELECT b.unique_key AS UniqueKey, KilledBefore, KilledAfter FROM b JOIN a ON a.unique_key = b.unique_key
WHERE coalesce(KilledBefore > 0, false) <> coalesce(KilledAfter > 0, false)
"""

REVISION_KEY_HISTORY_SQL = f"""
WITH {_LATEST_SQL}
SELECT k.unique_key, (SELECT count(*) FROM revs r WHERE r.unique_key = k.unique_key) AS Revisions,
       (SELECT min(revised_at) FROM revs r WHERE r.unique_key = k.unique_key) AS FirstRevisedAt,
       (SELECT max(revised_at) FROM revs r WHERE r.unique_key = k.unique_key) AS LastRevisedAt,
       latest.del AS Withdrawn, latest.new_persons_killed AS LastKilled
FROM k JOIN latest ON k.unique_key = latest.unique_key
"""

_AFTER_SQL = R.BOROUGH_WEEKLY_STATS_SQL.replace(
    "FROM collisions WHERE crash_date IS NOT NULL",
    f"FROM ({APPLY_COLLISION_REVISIONS_SQL}) WHERE crash_date IS NOT NULL")

BOROUGH_WEEKLY_ERRATA_SQL = f"""
SELECT Borough, Year, Week, b.NumberAccidents, a.NumberAccidents, b.NumberLethalAccidents, a.NumberLethalAccidents,
       b.SumNumberInjured, a.SumNumberInjured, b.SumNumberKilled, a.SumNumberKilled
FROM ({R.BOROUGH_WEEKLY_STATS_SQL}) b FULL JOIN ({_AFTER_SQL}) a USING (Borough, Year, Week)
WHERE (b.NumberAccidents, b.NumberLethalAccidents, b.SumNumberInjured, b.SumNumberKilled)
      IS DISTINCT FROM (a.NumberAccidents, a.NumberLethalAccidents, a.SumNumberInjured, a.SumNumberKilled)
"""

# The stored collision table after streaming corrections, in the columns the upsert reports.
REVISIONS_UPSERT_SQL = f"""
SELECT crash_date, borough, persons_injured, persons_killed, factor_vehicle_1, unique_key
FROM ({APPLY_COLLISION_REVISIONS_SQL})
"""
