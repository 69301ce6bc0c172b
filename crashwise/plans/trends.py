"""Lasting changes, fair rankings, and distinct counts over any period."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.functions import strip_white_space
from crashwise.operators.cleaning import dated_collisions

FACTORS = [f"factor_vehicle_{i}" for i in range(1, 6)]


def _monday(date: str):
    return F.trunc(date, "week").alias("Monday")


# Level shifts.

def best_cuts(counts: np.ndarray, least: int = 8) -> list[int]:
    """Where to cut a series into runs of at least `least` values at the lowest cost.

    The cost is the squared differences from each run's mean, plus a penalty
    for each cut that grows with the series' noise.  Costs are found from the
    end on: after a cut, the best continuation doesn't depend on what came
    before.  Among equal costs fewer cuts win, then the earlier first one.
    """
    n = len(counts)
    if n < 2 * least:
        return []
    noise = np.mean(np.diff(counts) ** 2) / 2
    penalty = 2 * noise * math.log(n)
    counts = counts - counts.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(counts ** power)]) for power in (1, 2))
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for start in range(n - least, -1, -1):
        end = np.concatenate([np.arange(start + least, n - least + 1), [n]])
        run = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = run + np.where(end < n, cost[end] + penalty, 0.0)
        number = np.where(end < n, cuts[end] + 1, 0)
        equal = np.flatnonzero(total <= total.min() + 1e-9 * max(abs(total.min()), 1e-9))
        best = equal[np.lexsort((end[equal], number[equal]))[0]]
        cost[start], cuts[start], following[start] = total[best], number[best], end[best]
    found, at = [], int(following[0])
    while at < n:
        found.append(at)
        at = int(following[at])
    return found


def weekly_level_shifts(collisions: DataFrame, least_weeks: int = 8) -> DataFrame:
    """The weeks in which a borough's number of accidents moved to a new lasting level.

    Records are counted per borough and week first, so a task holds a few
    counts for each week of one borough.
    """
    dated = dated_collisions(collisions)
    first, last = dated.agg(F.min("crash_date"), F.max("crash_date")).first()
    start = pd.Timestamp(first or "1970-01-01")
    start += pd.Timedelta(days=-start.weekday() % 7)
    weeks = (pd.Timestamp(last) + pd.Timedelta(days=1) - start).days // 7 if last else 0
    counts = dated.groupBy(F.col("borough").alias(S.BOROUGH), _monday("crash_date")).agg(F.count(F.lit(1)).alias("n"))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        place = (pd.to_datetime(rows["Monday"]) - start).dt.days.to_numpy() // 7
        series = np.zeros(max(weeks, 0))
        inside = (place >= 0) & (place < weeks)
        series[place[inside]] = rows["n"].to_numpy()[inside]
        limits = [0, *best_cuts(series, least_weeks), len(series)]
        means = [series[a:b].mean() for a, b in zip(limits[:-1], limits[1:], strict=True) if b > a]
        starts = pd.Series([(start + pd.Timedelta(weeks=w)).date() for w in limits[1:-1]], dtype=object)
        return pd.DataFrame({S.BOROUGH: rows[S.BOROUGH].iloc[0], "WeekStart": starts, "MeanBefore": means[:-1], "MeanAfter": means[1:]})

    return counts.groupBy(S.BOROUGH).applyInPandas(shifts, f"{S.BOROUGH} string, WeekStart date, MeanBefore double, MeanAfter double")


# Street risks.

def _log_rising(x: float, n: np.ndarray) -> np.ndarray:
    """ln(gamma(x + n) / gamma(x)) for x > 0, exact enough also where x is huge."""
    steps = np.arange(8)
    small = np.log(x + steps).sum() - np.log(x + n[:, None] + steps).sum(1)
    x = x + 8  # the series below holds from here on
    y = x + n
    return small + (x - 0.5) * np.log1p(n / x) + n * np.log(y) - n + (1 / y - 1 / x) / 12 - (1 / y ** 3 - 1 / x ** 3) / 360


def _highest(value, low: float, high: float, steps: int = 48) -> tuple[float, float]:
    """The place and height of a function's only peak, by golden sections."""
    ratio = (math.sqrt(5) - 1) / 2
    a, b = high - ratio * (high - low), low + ratio * (high - low)
    at_a, at_b = value(a), value(b)
    for _ in range(steps):
        if at_a >= at_b:
            high, b, at_b = b, a, at_a
            a = high - ratio * (high - low)
            at_a = value(a)
        else:
            low, a, at_a = a, b, at_b
            b = low + ratio * (high - low)
            at_b = value(b)
    return (a, at_a) if at_a >= at_b else (b, at_b)


def fit_beta_prior(accidents: np.ndarray, lethal: np.ndarray, streets: np.ndarray) -> tuple[float, float] | None:
    """The beta distribution of risks that makes the streets' lethal counts likeliest, or None if they all seem alike.

    `streets` tells how many streets have each pair of counts.
    """
    share = lethal @ streets / max(accidents @ streets, 1)
    if not 0 < share < 1:
        return None

    def likelihood(mean: float, size: float) -> float:
        a, b = mean * size, (1 - mean) * size
        return float((_log_rising(a, lethal) + _log_rising(b, accidents - lethal) - _log_rising(size, accidents)) @ streets)

    def mean_for(log_size: float) -> tuple[float, float]:
        odds, height = _highest(lambda x: likelihood(1 / (1 + math.exp(-x)), math.exp(log_size)), centre - 4, centre + 4, 32)
        return 1 / (1 + math.exp(-odds)), height

    centre = math.log(share / (1 - share))
    log_size, height = _highest(lambda x: mean_for(x)[1], math.log(1e-3), math.log(1e9))
    one_risk = float((lethal * math.log(share) + (accidents - lethal) * math.log1p(-share)) @ streets)
    if height <= one_risk + 1e-6:
        return None
    mean, size = mean_for(log_size)[0], math.exp(log_size)
    return mean * size, (1 - mean) * size


def street_risk_ranking(collisions: DataFrame) -> DataFrame:
    """Streets by the chance that an accident is lethal, drawn towards the common level where accidents are few.

    The prior needs only how many streets have each pair of counts.
    """
    street = F.upper(strip_white_space("on_street_name"))
    lethal = F.col("persons_killed") > 0
    spellings = (collisions.where(F.col("crash_date").isNotNull() & F.col("on_street_name").isNotNull()).groupBy("on_street_name")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(lethal).alias("lethal")))
    streets = (spellings.groupBy(street.alias("Street")).agg(F.sum("n").alias(S.NUMBER_ACCIDENTS), F.sum("lethal").alias(S.NUMBER_LETHAL))
               .where(F.col("Street") != ""))
    pairs = streets.groupBy(S.NUMBER_ACCIDENTS, S.NUMBER_LETHAL).count().collect()
    accidents, deaths, number = (np.array([r[i] for r in pairs], dtype=float) for i in range(3))
    prior = fit_beta_prior(accidents, deaths, number)
    if prior is None:
        risk = F.lit(float(deaths @ number / max(accidents @ number, 1)))
    else:
        a, b = prior
        risk = (F.col(S.NUMBER_LETHAL) + F.lit(a)) / (F.col(S.NUMBER_ACCIDENTS) + F.lit(a + b))
    return (streets.withColumn("LethalRisk", risk)
            .withColumn("Rank", F.row_number().over(Window.orderBy(F.desc("LethalRisk"), "Street")).cast("bigint"))
            .select("Rank", "Street", S.NUMBER_ACCIDENTS, S.NUMBER_LETHAL, "LethalRisk"))


# Distinct collisions per factor over any weeks.

def weekly_factor_sketches(collisions: DataFrame, precision: int = 14) -> DataFrame:
    """For each factor and week, a sketch of the collision keys that name it.

    A sketch takes 16 kB at most, however many keys it has seen; sketches of
    several weeks merge into that of all their keys.  The error is about 0.8 %.
    """
    named = F.array_distinct(F.array_compact(F.array(*FACTORS)))
    return (collisions.where(F.col("crash_date").isNotNull() & F.col("unique_key").isNotNull())
            .select(_monday("crash_date"), "unique_key", F.explode(named).alias(S.FACTOR))
            .groupBy(S.FACTOR, "Monday").agg(F.hll_sketch_agg("unique_key", precision).alias("sketch")))


def weekly_ranges(collisions: DataFrame, weeks: int = 52) -> DataFrame:
    """For every week from the earliest to the latest record's, the `weeks` weeks that end with it."""
    span = collisions.agg(F.trunc(F.min("crash_date"), "week").alias("low"), F.trunc(F.max("crash_date"), "week").alias("high"))
    return (span.where(F.col("low").isNotNull())
            .select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 7 DAYS"))).alias("LastWeek"))
            .select(F.date_sub("LastWeek", 7 * (weeks - 1)).alias("FirstWeek"), "LastWeek"))


def factor_keys_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated different collisions naming each factor in each range of weeks, from the stored sketches alone.

    `ranges` gives the first and last Monday of each range.
    """
    weeks = ranges.distinct().withColumn("Monday", F.explode(F.sequence("FirstWeek", "LastWeek", F.expr("INTERVAL 7 DAYS"))))
    return (sketches.join(weeks, "Monday").groupBy(S.FACTOR, "FirstWeek", "LastWeek")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("EstimatedKeys")))


# Late records.

def expected_final_accidents(records: DataFrame) -> DataFrame:
    """Known accidents per crash month, and how many to expect once late records are in.

    `records` has the columns `UniqueKey`, `Date` and `exported_at`.  Earlier
    months tell by which factor a month still grows from one delay to the next
    (the chain-ladder method).  Only counts per month and delay, bounded by
    the calendar, are worked on here.
    """
    first = (records.where(F.col(S.UNIQUE_KEY).isNotNull()).groupBy(S.UNIQUE_KEY)
             .agg(F.min(S.DATE).alias("crash"), F.min("exported_at").alias("known")))
    month = {c: F.year(c) * 12 + F.month(c) - 1 for c in ("crash", "known")}
    cells = [tuple(r) for r in first.groupBy(month["crash"].alias("m"), month["known"].alias("k")).count().collect()]
    months = sorted({m for m, _, _ in cells})
    latest = max((k for _, k, _ in cells), default=0)
    age = {m: max(latest - m, 0) for m in months}
    longest = max(age.values(), default=0)
    place = {m: i for i, m in enumerate(months)}
    known = np.zeros((len(months), longest + 1))
    for m, k, n in cells:
        known[place[m], max(k - m, 0)] += n
    known = known.cumsum(axis=1)
    ages = np.array([age[m] for m in months])
    growth = []
    for delay in range(longest):
        old = ages >= delay + 1
        before = known[old, delay].sum()
        growth.append(known[old, delay + 1].sum() / before if before else 1.0)
    rows = [(f"{m // 12:04d}-{m % 12 + 1:02d}-01", int(known[i, -1]), float(known[i, -1] * np.prod(growth[age[m]:])))
            for i, m in enumerate(months)]
    return records.sparkSession.createDataFrame(rows, "month string, KnownAccidents bigint, ExpectedAccidents double").select(
        F.col("month").cast("date").alias("CrashMonth"), "KnownAccidents", "ExpectedAccidents")
