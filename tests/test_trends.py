"""Level shifts, street risks, sketches and associations against exhaustive or exact versions."""

import datetime
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashwise import jobs
from crashwise.plans import associations, trends
from crashwise.sources.tables import read_collisions
from tests.helpers import duck, shuffled_columns


def exhaustive_cuts(counts, least):
    """The cheapest of all ways to cut the series."""
    penalty = np.mean(np.diff(counts) ** 2) * math.log(len(counts))
    best = None
    for number in range(len(counts) // least):
        for cuts in itertools.combinations(range(least, len(counts) - least + 1), number):
            limits = [0, *cuts, len(counts)]
            if min(np.diff(limits)) >= least:
                cost = sum(((counts[a:b] - counts[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(limits)) + penalty * number
                if best is None or cost < best[0] - 1e-9 * abs(best[0]):
                    best = cost, list(cuts)
    return best[1]


def test_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(4)
    for level in ([5, 5, 5], [5, 20, 6], [0, 0, 9], [3, 4, 5]):
        counts = np.concatenate([rng.poisson(m, 10) for m in level]).astype(float)
        assert trends.best_cuts(counts, 8) == exhaustive_cuts(counts, 8)
    assert trends.best_cuts(np.zeros(40)) == []
    assert trends.best_cuts(np.repeat([0.0, 7.0], 20)) == [20]
    assert trends.best_cuts(np.ones(15)) == []


def test_planted_level_shift_is_found(spark):
    """Made-up records: 3 a week, then 9 a week from the 21st week on."""
    monday = datetime.date(2015, 1, 5)
    rows = [(monday + datetime.timedelta(weeks=w, days=i % 7), "NORTH") for w in range(40) for i in range(3 if w < 20 else 9)]
    frame = spark.createDataFrame(rows, "crash_date date, borough string")
    assert [tuple(r) for r in trends.weekly_level_shifts(frame).collect()] == [("NORTH", monday + datetime.timedelta(weeks=20), 3.0, 9.0)]
    assert trends.weekly_level_shifts(frame.where("false")).count() == 0


def test_planted_prior_is_recovered():
    rng = np.random.default_rng(9)
    accidents = rng.integers(1, 400, 30_000)
    lethal = rng.binomial(accidents, rng.beta(2, 98, len(accidents)))
    a, b = trends.fit_beta_prior(accidents.astype(float), lethal.astype(float), np.ones(len(accidents)))
    assert a == pytest.approx(2, rel=0.05) and b == pytest.approx(98, rel=0.05)
    even = np.full(400, 50.0)
    assert trends.fit_beta_prior(even, np.full(400, 5.0), np.ones(400)) is None


def test_street_ranking(spark, data_dir):
    ranked = jobs.street_risk_ranking(spark, os.path.join(data_dir, "odd")).collect()
    assert sorted(r["Rank"] for r in ranked) == list(range(1, len(ranked) + 1))
    by_rank = sorted(ranked, key=lambda r: r["Rank"])
    assert all(x["LethalRisk"] >= y["LethalRisk"] for x, y in itertools.pairwise(by_rank))
    assert all(r["NumberAccidents"] > 1 for r in by_rank[:1])
    assert len({r["Street"] for r in ranked}) == len(ranked)


def test_sketches_answer_ranges(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    exact = {(r[0], r[1], r[2]): r[3] for r in duck(tables).sql("""
        WITH f AS (SELECT DISTINCT date_trunc('week', crash_date)::DATE AS w, unique_key, unnest([factor_vehicle_1, factor_vehicle_2,
                     factor_vehicle_3, factor_vehicle_4, factor_vehicle_5]) AS factor FROM collisions
                   WHERE crash_date IS NOT NULL AND unique_key IS NOT NULL),
        b AS (SELECT date_trunc('week', min(crash_date))::DATE AS low, date_trunc('week', max(crash_date))::DATE AS high FROM collisions),
        r AS (SELECT unnest(generate_series(low, high, INTERVAL 7 DAY))::DATE AS last FROM b)
        SELECT factor, (last - INTERVAL 357 DAY)::DATE, last, count(DISTINCT unique_key)
        FROM r JOIN f ON w BETWEEN last - INTERVAL 357 DAY AND last WHERE factor IS NOT NULL GROUP BY ALL""").fetchall()}
    found = {tuple(r)[:3]: r["EstimatedKeys"] for r in jobs.factor_keys_any_period(spark, tables).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_chosen_ranges(spark, data_dir):
    first = datetime.date(2014, 1, 6)
    ranges = spark.createDataFrame([(first, first), (first, first + datetime.timedelta(weeks=9))], "FirstWeek date, LastWeek date")
    found = jobs.factor_keys_any_period(spark, os.path.join(data_dir, "sf0.01"), ranges).groupBy("LastWeek").agg(F.sum("EstimatedKeys")).collect()
    assert len(found) == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rules_equal_counts_of_every_combination(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    records, lethal, number, deaths = Counter(), Counter(), 0, 0
    for r in read_collisions(spark, tables).where("crash_date is not null").collect():
        items = {f"factor={r[f'factor_vehicle_{i}']}" for i in range(1, 6) if r[f"factor_vehicle_{i}"] is not None}
        items |= {f"vehicle={r[f'vehicle_type_{i}']}" for i in range(1, 6) if r[f"vehicle_type_{i}"] is not None}
        if re.fullmatch("([01]?[0-9]|2[0-3]):[0-5][0-9]", r["crash_time"] or ""):
            items.add(f"hour={int(r['crash_time'].split(':')[0])}")
        deadly = (r["persons_killed"] or 0) > 0
        number, deaths = number + 1, deaths + deadly
        for size in range(1, 5):
            for part in itertools.combinations(sorted(items), size):
                records[part] += 1
                lethal[part] += deadly
    expected = {p: (records[p], n) for p, n in lethal.items() if n and 50 * n >= deaths}
    found = jobs.lethality_rules(spark, tables).collect()
    assert {tuple(r["Items"]): (r["Records"], r["LethalRecords"]) for r in found} == expected
    assert len(found) == len(expected)
    for r in found:
        assert r["Lift"] == pytest.approx(r["LethalRecords"] / r["Records"] * number / deaths)


def test_rules_group_by_numbers_of_items(spark):
    """Made-up records: a repeated factor, one without any item, one without a date."""
    day = datetime.date(2015, 1, 5)
    rows = [(day, "7:05", "Ice", "Ice", None, 1), (day, "07:30", "Ice", None, "BUS", 0), (day, "25:00", None, None, None, None), (None, "7:05", "Ice", None, None, 1)]
    frame = spark.createDataFrame(rows, "crash_date date, crash_time string, factor_vehicle_1 string, factor_vehicle_2 string, vehicle_type_1 string, persons_killed int")
    frame = frame.withColumns({c: F.lit(None).cast("string") for c in associations.FACTORS + associations.VEHICLES if c not in frame.columns})
    found = associations.lethality_rules(frame)
    assert sorted(map(tuple, found.collect())) == [
        (["factor=Ice"], 2, 1, 1.5), (["factor=Ice", "hour=7"], 2, 1, 1.5), (["hour=7"], 2, 1, 1.5)]
    sent = shuffled_columns(found)
    assert len(sent) == 2 and not any("string" in kind for columns in sent for kind in columns.values())
    assert associations.lethality_rules(frame.where("persons_killed = 0")).collect() == []
    assert associations.lethality_rules(frame.where("false")).collect() == []


def test_late_records_are_expected(spark):
    """Made-up records: January gains half as many again a month later, so February will too."""
    rows = [("a1", "2015-01-05", "2015-01-30"), ("a2", "2015-01-06", "2015-01-31"), ("a3", "2015-01-07", "2015-02-02"),
            ("b1", "2015-02-03", "2015-02-20"), ("b2", "2015-02-04", "2015-02-21"), ("b2", "2015-02-04", "2015-02-28"),
            (None, "2015-02-04", "2015-02-28")]
    frame = spark.createDataFrame(rows, "UniqueKey string, d string, e string").select(
        "UniqueKey", F.col("d").cast("date").alias("Date"), F.col("e").cast("timestamp_ntz").alias("exported_at"))
    assert [tuple(r) for r in trends.expected_final_accidents(frame).orderBy("CrashMonth").collect()] == [
        (datetime.date(2015, 1, 1), 3, 3.0), (datetime.date(2015, 2, 1), 2, 3.0)]
    assert trends.expected_final_accidents(frame.where("false")).count() == 0
