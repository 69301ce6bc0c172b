"""The fixed survivor: greatest (killed, injured) mention, nulls lowest, by hash aggregation."""

import itertools
import random

from crashwise.operators.factors import pairs_with_fixed_survivor

EDGES = [None, -2147483648, -5, -1, 0, 1, 2, 7, 2147483647]


def _order(pair):
    return tuple((0, 0) if v is None else (1, v) for v in pair)


def _brute_force(mentions):
    best = {}
    for key, factor, injured, killed in mentions:
        current = best.get((key, factor))
        if current is None or _order((killed, injured)) > _order((current[1], current[0])):
            best[(key, factor)] = (injured, killed)
    return best


def _survivors(spark, mentions):
    df = spark.createDataFrame(mentions, "UniqueKey string, ContributingFactor string, "
                                         "NumberInjured int, NumberKilled int")
    pairs = pairs_with_fixed_survivor(df)
    return {(r[0], r[1]): (r[2], r[3]) for r in pairs.collect()}, pairs


def test_every_pair_of_edge_values(spark):
    combos = list(itertools.product(EDGES, EDGES))
    singles = [(f"s{n}", "f", i, k) for n, (k, i) in enumerate(combos)]
    doubles = [(f"d{n}", "f", i, k) for n, (a, b) in enumerate(itertools.combinations(combos, 2))
               for (k, i) in (a, b)]
    mentions = singles + doubles
    got, _ = _survivors(spark, mentions)
    assert got == _brute_force(mentions)


def test_random_groups_and_hash_plan(spark):
    rng = random.Random(3)
    mentions = [(str(rng.randint(0, 30)), rng.choice("ab"), rng.choice(EDGES), rng.choice(EDGES))
                for _ in range(2000)]
    got, pairs = _survivors(spark, mentions)
    assert got == _brute_force(mentions)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
