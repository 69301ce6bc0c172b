"""Quick-look reports for dashboards: estimates, quantiles, samples and rankings.

The `*_SQL` constants state the exact figures the estimates approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.functions import strip_white_space
from crashwise.operators.approx import distinct_estimate
from crashwise.operators.graph import connected_components
from crashwise.operators.cleaning import dated_collisions
from crashwise.plans.profiles import FACTOR_COLUMNS, street_counts
from crashwise.plans.reports import borough_weekly_stats


def approx_distinct_keys_by_factor(collisions: DataFrame) -> DataFrame:
    """Estimated distinct non-null keys of records naming each factor."""
    named = (dated_collisions(collisions)
             .select("unique_key", F.explode(F.array_distinct(F.filter(
                 F.array(*[F.col(c) for c in FACTOR_COLUMNS]), lambda x: x.isNotNull()))).alias(S.FACTOR)))
    return distinct_estimate(named, [S.FACTOR], "unique_key", "EstimatedKeys")


def approx_distinct_streets_by_borough(collisions: DataFrame) -> DataFrame:
    """Estimated distinct non-null streets per borough; boroughs without streets give 0."""
    dated = dated_collisions(collisions).select(F.col("borough").alias(S.BOROUGH), "on_street_name")
    return distinct_estimate(dated, [S.BOROUGH], "on_street_name", "EstimatedStreets", keep_empty=True)


def approx_weekly_accident_percentiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of each borough's weekly accident counts.

    `percentile_approx` returns a member of the data with rank error at most
    1/accuracy of the count; a borough has one value per week, so for any
    realistic span the answer is the exact rank-ceil(p*n) value.
    """
    weekly = borough_weekly_stats(clean).select(S.BOROUGH, S.NUMBER_ACCIDENTS)
    q = F.percentile_approx(S.NUMBER_ACCIDENTS, [0.5, 0.9], accuracy)
    return (weekly.groupBy(S.BOROUGH).agg(q.alias("q"))
            .select(S.BOROUGH, F.col("q")[0].cast("double").alias("Median"),
                    F.col("q")[1].cast("double").alias("P90")))


def approx_top_streets(collisions: DataFrame, top: int = 20) -> DataFrame:
    """The streets with the most records.

    Per-street counts are a hash aggregate with a map-side partial step
    (one row per street and task crosses the shuffle), so the counts are
    exact at the price of an estimate; `orderBy().limit()` keeps a top-k
    per partition.
    """
    return (street_counts(collisions)
            .orderBy(F.desc(S.NUMBER_ACCIDENTS), F.asc("Street")).limit(top)
            .select("Street", F.col(S.NUMBER_ACCIDENTS).cast("double").alias("EstimatedAccidents")))


def sample_collisions_by_borough(collisions: DataFrame, fraction: float = 0.01,
                                 seed: int | None = None) -> DataFrame:
    """Each dated record kept independently with probability `fraction` (Bernoulli sampling).

    Independent per-record draws are independent within every borough; no
    per-borough fractions need to be known in advance.
    """
    dated = dated_collisions(collisions).select(F.col("borough").alias(S.BOROUGH), "unique_key", "crash_date")
    return dated.sample(withReplacement=False, fraction=fraction, seed=seed)


_DATED = "SELECT * REPLACE (coalesce(borough, 'BOROUGH_NOT_SPECIFIED') AS borough) FROM collisions WHERE crash_date IS NOT NULL"

EXACT_DISTINCT_KEYS_BY_FACTOR_SQL = f"""
SELECT factor AS ContributingFactor, CAST(count(DISTINCT unique_key) AS DOUBLE) AS EstimatedKeys FROM (
  SELECT unique_key, unnest([factor_vehicle_1, factor_vehicle_2, factor_vehicle_3, factor_vehicle_4,
                             factor_vehicle_5]) AS factor FROM ({_DATED}))
WHERE factor IS NOT NULL GROUP BY 1 HAVING count(DISTINCT unique_key) > 0
"""

EXACT_DISTINCT_STREETS_BY_BOROUGH_SQL = f"""
SELECT borough AS Borough, CAST(count(DISTINCT on_street_name) AS DOUBLE) AS EstimatedStreets
FROM ({_DATED}) GROUP BY 1
"""

EXACT_WEEKLY_ACCIDENT_PERCENTILES_SQL = f"""
WITH w AS (SELECT borough, strftime(crash_date, '%Y') AS y, weekofyear(crash_date) AS wk, count(*) AS n
           FROM ({_DATED}) GROUP BY 1, 2, 3),
r AS (SELECT borough, n, row_number() OVER (PARTITION BY borough ORDER BY n) AS rk,
             count(*) OVER (PARTITION BY borough) AS total FROM w)
SELECT borough AS Borough,
       CAST(max(n) FILTER (WHERE rk = ceil(0.5 * total)) AS DOUBLE) AS Median,
       CAST(max(n) FILTER (WHERE rk = ceil(0.9 * total)) AS DOUBLE) AS P90
FROM r GROUP BY 1
"""


def street_network_components(collisions: DataFrame) -> DataFrame:
    """Streets grouped into networks linked by recorded crossings.

    Names are trimmed of Unicode white space and upper-cased; each record
    naming two different streets links them.
    """
    def name(c: str) -> F.Column:
        n = F.upper(strip_white_space(c))
        return F.when(n != "", n)

    streets = dated_collisions(collisions).select(name("on_street_name").alias("s1"),
                                                  name("cross_street_name").alias("s2"))
    nodes = (streets.select(F.col("s1").alias("node"))
             .unionByName(streets.select(F.col("s2").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    edges = (streets.where(F.col("s1").isNotNull() & F.col("s2").isNotNull() & (F.col("s1") != F.col("s2")))
             .select(F.least("s1", "s2").alias("src"), F.greatest("s1", "s2").alias("dst")).distinct())
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("ComponentSize"))
    return (components.join(sizes, "component")
            .select(F.col("node").alias("Street"), F.col("component").alias("Component"), "ComponentSize"))

EXACT_TOP_STREETS_SQL = f"""
SELECT Street, CAST(n AS DOUBLE) AS EstimatedAccidents FROM (
  SELECT rtrim(on_street_name, ' ') AS Street, count(*) AS n FROM ({_DATED})
  WHERE rtrim(on_street_name, ' ') <> '' GROUP BY 1)
ORDER BY n DESC, Street LIMIT 20
"""
