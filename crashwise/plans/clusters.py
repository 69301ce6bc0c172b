"""Where collisions crowd: dense areas of any shape, and whether one collision makes another nearby likelier."""

from __future__ import annotations

import math
from fractions import Fraction
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwise.io import new_shared_dir, write_table
from crashwise.operators.dense_areas import parts_of_areas
from crashwise.operators.graph import connected_components

EARTH_RADIUS = 6_371_000.0


def has_valid_position() -> Column:
    """Both coordinates known, not both 0, and within their degrees."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.coalesce(~((lat == 0) & (lon == 0)) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.lit(False))


def crash_site_clusters(collisions: DataFrame, metres: float = 100.0, least_points: int = 5, share: int = 10_000) -> DataFrame:
    """Dense areas of collisions with their members, by density clustering.

    A point is dense if at least `least_points` points, and one in `share` of
    all, lie within `metres` of it; dense points near each other share an area,
    and points near a dense one belong to it too.

    Collisions at one position are counted together.  Positions go to tiles of
    the globe with those around them; each tile finds its dense parts and their
    members, mostly by counts alone, and linked parts make the areas.
    """
    spark = collisions.sparkSession
    points = (collisions.where(F.col("crash_date").isNotNull() & F.col("unique_key").isNotNull() & has_valid_position())
              .groupBy("unique_key").agg(F.min(F.struct(F.col("latitude").cast("double").alias("lat"),
                                                        F.col("longitude").cast("double").alias("lon"))).alias("at"),
                                         F.max("persons_killed").alias("killed")))
    places = write_table(points.groupBy("at.lat", "at.lon").agg(
        F.min("unique_key").alias("key"), F.count(F.lit(1)).alias("n"), F.count_if(F.col("killed") > 0).alias("lethal")),
        new_shared_dir(spark, "crash_places"))
    total = places.agg(F.sum("n")).first()[0] or 0
    enough = max(least_points, Fraction(total, share))

    found = write_table(parts_of_areas(places, metres, EARTH_RADIUS, math.ceil(enough)), new_shared_dir(spark, "area_parts"))
    counted = found.where("other is null")
    areas = connected_components(counted.select("node"), found.where("other is not null").select(
        F.col("node").alias("src"), F.col("other").alias("dst")))
    members = counted.join(areas, "node").select(F.col("component").alias("Area"), "point", "n", "lethal")
    members = members.where("point is null").unionByName(members.where("point is not null").dropDuplicates(["Area", "point"]))
    return members.groupBy("Area").agg(F.sum("n").alias("Collisions"), F.sum("lethal").alias("LethalCollisions"))


def shuffled_pair_moments(n: int, near: int, near_wedges: int, timed: int, timed_wedges: int) -> tuple[Fraction, Fraction]:
    """Mean and variance of the number of near pairs that many days apart, over all ways to redistribute the dates.

    `near` pairs lie close together and `timed` pairs the right number of days
    apart; wedges are pairs of such pairs that share an event.  Two pairs of
    either kind are one pair, or a wedge, or apart, and redistributing keeps that.
    """
    pairs = comb(n, 2)
    if not pairs:
        return Fraction(0), Fraction(0)
    wedges = n * comb(n - 1, 2)
    apart = comb(pairs, 2) - wedges
    mean = Fraction(near * timed, pairs)
    squared = mean
    if wedges:
        squared += Fraction(2 * near_wedges * timed_wedges, wedges)
    if apart:
        squared += Fraction(2 * (comb(near, 2) - near_wedges) * (comb(timed, 2) - timed_wedges), apart)
    return mean, squared - mean ** 2


def chance_of_at_least(count: int, mean: float, variance: float) -> float:
    """About how likely a count with this mean and variance reaches `count`: Poisson where it is small, else normal."""
    if count <= 0:
        return 1.0
    if mean < 30 and variance < 1.5 * mean:
        term, below = math.exp(-mean), 0.0
        for i in range(count):
            below += term
            term *= mean / (i + 1)
        return max(0.0, 1.0 - below)
    if variance <= 0:
        return float(count <= mean + 1e-9)
    return math.erfc((count - 0.5 - mean) / math.sqrt(2 * variance)) / 2


def near_repeat_test(collisions: DataFrame, most_days: int = 14, cells_per_degree: int = 1000) -> DataFrame:
    """Near pairs of collisions by days apart, against what would come if dates and places had nothing to do with each other.

    Events are counted per cell and day, so pairs are counted by products and
    never listed.  The share of redistributions of the dates that give as many
    near pairs comes from their exact mean and variance.
    """
    spark = collisions.sparkSession
    cell = [F.floor(F.col(c).cast("double") * cells_per_degree).alias(name) for c, name in (("latitude", "y"), ("longitude", "x"))]
    events = collisions.where(F.col("crash_date").isNotNull() & has_valid_position()).select("unique_key", "crash_date", *cell).distinct()
    counts = write_table(events.groupBy("y", "x", F.datediff("crash_date", F.lit("1970-01-01").cast("date")).alias("day"))
                         .agg(F.count(F.lit(1)).alias("n")), new_shared_dir(spark, "cell_days"))

    def around(frame: DataFrame) -> DataFrame:
        for name in "yx":
            frame = frame.withColumn(name, F.explode(F.array(F.col(name) - 1, F.col(name), F.col(name) + 1)))
        return frame

    exact = "decimal(38,0)"
    cells = counts.groupBy("y", "x").agg(F.sum("n").alias("n"))
    beside = around(cells).groupBy("y", "x").agg(F.sum("n").alias("beside"))
    degree = (F.col("beside") - 1).cast(exact)
    total, ends, squares = (int(v or 0) for v in cells.join(beside, ["y", "x"]).agg(
        F.sum("n"), F.sum(F.col("n") * degree), F.sum(F.col("n") * degree * degree)).first())
    near, near_wedges = ends // 2, (squares - ends) // 2

    # Days in spans of `most_days`: a later event lies in the same span or the next.
    span = F.floor(F.col("day") / (most_days + 1))
    earlier = counts.select("y", "x", F.col("day").alias("day"), "n", F.explode(F.array(span, span + 1)).alias("span")).alias("a")
    later = around(counts.withColumn("span", span)).alias("b")
    apart = F.col("b.day") - F.col("a.day")
    met = (earlier.join(later, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("y", "x", "span")]).where(apart.between(0, most_days))
           .groupBy(apart.alias("apart")).agg(F.sum((F.col("a.n") * F.col("b.n")).cast(exact)).alias("pairs")))
    found = {r["apart"]: int(r["pairs"]) for r in met.collect()}
    days = {r["day"]: r["n"] for r in counts.groupBy("day").agg(F.sum("n").alias("n")).collect()}  # one for each day of the calendar

    rows = []
    for k in range(most_days + 1):
        degrees = [(n, days.get(d + k, 0) + days.get(d - k, 0) if k else n - 1) for d, n in days.items()]
        ends = sum(n * g for n, g in degrees)
        timed, timed_wedges = ends // 2, sum(n * g * (g - 1) for n, g in degrees) // 2
        seen = found.get(k, 0) if k else (found.get(0, 0) - total) // 2
        mean, variance = shuffled_pair_moments(total, near, near_wedges, timed, timed_wedges)
        rows.append((k, seen, float(mean) if total > 1 else None, chance_of_at_least(seen, float(mean), float(variance))))
    return spark.createDataFrame(rows, "DaysApart int, NearPairs bigint, ExpectedPairs double, PValue double")
