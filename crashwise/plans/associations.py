"""What goes with deadly collisions: combinations of circumstances, and single factors compared like with like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.functions import hour_of_time_text

FACTORS = [f"factor_vehicle_{i}" for i in range(1, 6)]
VEHICLES = [f"vehicle_type_{i}" for i in range(1, 6)]


def _subsets(items: Column, most: int) -> Column:
    """All parts of an array of numbers with up to `most` items, the empty one first."""
    none = F.array(F.array().cast("array<int>"))
    return F.aggregate(items, none, lambda found, item: F.concat(
        found, F.transform(F.filter(found, lambda part: F.size(part) < most), lambda part: F.array_append(part, item))))


def lethality_rules(collisions: DataFrame, most_items: int = 4, least_percent: int = 2) -> DataFrame:
    """Combinations of factors, vehicles and hour that at least `least_percent` percent of the lethal records hold.

    A combination is as frequent as its rarest item at most, so items are first
    counted in the lethal records, and only those frequent enough by themselves
    are combined; there are at most 11 * 100 / 2 of them, as a record holds up
    to 11 items.  From then on these go by their number, as their texts are
    long, and records with the same frequent items are counted together.
    """
    hour = hour_of_time_text("crash_time").cast("string")
    named = [F.concat(F.lit(f"{kind}="), F.col(c)) for kind, columns in (("factor", FACTORS), ("vehicle", VEHICLES)) for c in columns]
    items = F.array_sort(F.array_distinct(F.array_compact(F.array(*named, F.concat(F.lit("hour="), hour)))))
    lethal = F.col("persons_killed") > 0
    dated = collisions.where(F.col("crash_date").isNotNull())
    records, deaths = dated.agg(F.count(F.lit(1)), F.count_if(lethal)).first()
    enough = (F.col("lethal") * 100 >= least_percent * deaths) & (F.col("lethal") > 0)
    single = (dated.where(lethal).select(F.explode(items).alias("item")).groupBy("item")
              .agg(F.count(F.lit(1)).alias("lethal")).where(enough))
    frequent = F.array(*(F.lit(r["item"]) for r in single.collect())).cast("array<string>")
    numbers = F.array_remove(F.transform(items, lambda item: F.array_position(frequent, item).cast("int")), 0)
    parts = (dated.groupBy(numbers.alias("numbers"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(lethal).alias("lethal"))
             .select(F.explode(_subsets(F.col("numbers"), most_items)).alias("Items"), "n", "lethal").where(F.size("Items") > 0))
    return (parts.groupBy("Items").agg(F.sum("n").alias("Records"), F.sum("lethal").alias("lethal")).where(enough)
            .select(F.transform("Items", lambda number: F.element_at(frequent, number)).alias("Items"),
                    "Records", F.col("lethal").alias("LethalRecords"),
                    (F.col("lethal") / F.col("Records") / F.lit(deaths / records if records else None)).alias("Lift")))


def adjusted_factor_risk(collisions: DataFrame) -> DataFrame:
    """Per factor, the odds ratio of death when it is named: over all records, and within strata of borough, hour and first vehicle.

    The adjusted ratio sums over strata (Mantel and Haenszel), so a factor
    isn't blamed for being named at deadly hours.  Only counts per stratum and
    factor leave the scan; each stratum's totals are the row without a factor.
    """
    stratum = ["borough", "hour", "vehicle_type_1"]
    named = F.array_distinct(F.concat(F.array(F.lit(None).cast("string")), F.array(*FACTORS)))
    counts = (collisions.where(F.col("crash_date").isNotNull())
              .select("borough", hour_of_time_text("crash_time").alias("hour"), "vehicle_type_1",
                      (F.coalesce(F.col("persons_killed"), F.lit(0)) > 0).alias("lethal"), F.explode(named).alias(S.FACTOR))
              .groupBy(*stratum, S.FACTOR).agg(F.count_if("lethal").alias("a"), F.count_if(~F.col("lethal")).alias("b")))

    def totals(over) -> dict[str, Column]:
        whole = F.col(S.FACTOR).isNull()
        return {"lethal": F.sum(F.when(whole, F.col("a"))).over(over), "other": F.sum(F.when(whole, F.col("b"))).over(over)}

    a, b, n = F.col("a").cast("double"), F.col("b").cast("double"), F.col("lethal") + F.col("other")
    for_, against = a * (F.col("other") - b) / n, b * (F.col("lethal") - a) / n
    within = counts.withColumns(totals(Window.partitionBy(*stratum)))
    factors = within.groupBy(S.FACTOR).agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum(for_).alias("for"), F.sum(against).alias("against"))
    return (factors.withColumns(totals(Window.partitionBy())).where(F.col(S.FACTOR).isNotNull())
            .select(S.FACTOR, (F.col("a") + F.col("b")).alias(S.NUMBER_ACCIDENTS),
                    F.when(against != 0, for_ / against).alias("CrudeOddsRatio"),
                    F.when(F.col("against") != 0, F.col("for") / F.col("against")).alias("AdjustedOddsRatio")))


ADJUSTED_FACTOR_RISK_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS id, borough, vehicle_type_1, coalesce(persons_killed > 0, false) AS lethal,
         CASE WHEN regexp_full_match(crash_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN CAST(split_part(crash_time, ':', 1) AS INT) END AS hour,
         [factor_vehicle_1, factor_vehicle_2, factor_vehicle_3, factor_vehicle_4, factor_vehicle_5] AS factors
  FROM collisions WHERE crash_date IS NOT NULL),
s AS (SELECT borough, hour, vehicle_type_1, count(*) AS n, count(*) FILTER (WHERE lethal) AS m FROM d GROUP BY ALL),
f AS (SELECT DISTINCT id, borough, hour, vehicle_type_1, lethal, unnest(factors) AS factor FROM d),
c AS (SELECT factor, borough, hour, vehicle_type_1, CAST(count(*) FILTER (WHERE lethal) AS DOUBLE) AS a,
             CAST(count(*) FILTER (WHERE NOT lethal) AS DOUBLE) AS b FROM f WHERE factor IS NOT NULL GROUP BY ALL),
j AS (SELECT c.*, s.n, s.m FROM c JOIN s ON c.borough IS NOT DISTINCT FROM s.borough AND c.hour IS NOT DISTINCT FROM s.hour
      AND c.vehicle_type_1 IS NOT DISTINCT FROM s.vehicle_type_1),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE lethal) AS m FROM d)
SELECT factor, CAST(sum(a + b) AS BIGINT),
       sum(a) * ((SELECT n - m FROM t) - sum(b)) / nullif(sum(b) * ((SELECT m FROM t) - sum(a)), 0),
       sum(a * (n - m - b) / n) / nullif(sum(b * (m - a) / n), 0)
FROM j GROUP BY factor
"""
