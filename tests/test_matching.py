"""Double reports: which records meet, and what is kept of their pairs."""

import datetime
import random
from itertools import combinations
from math import floor

from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.io import write_table
from crashwise.plans import matching

FACTS = ("unique_key string, crash_date date, minute int, lat double, lon double, street string, borough string, "
         "casualties string, factors string, vehicles string")


def _facts(n):
    rng, day = random.Random(5), datetime.date(2016, 3, 1)
    some = lambda *values: rng.choice([None, *values])
    return [(f"k{i:03d}", day + datetime.timedelta(rng.randrange(2)), some(*range(100, 140), 1439, 1430), some(40.0, 40.004, 40.006, 40.013),
             some(-73.0, -73.004), some("A ROAD", "B ROAD"), some("X", "Y"), rng.choice("01"), some("f", "g"), some("v", "w")) for i in range(n)]


def _meet(a, b):
    cells = [all(None not in (a[c], b[c]) and floor(a[c] * 100 + half) == floor(b[c] * 100 + half) for c in (3, 4)) for half in (0, 0.5)]
    details = None not in (a[8], a[9]) and a[7:] == b[7:]
    near = a[2] is b[2] is None or (None not in (a[2], b[2]) and abs(a[2] - b[2]) <= 15)
    return a[1] == b[1] and near and (any(cells) or (a[5] is not None and a[5] == b[5]) or details)


def test_every_pair_meets_once(spark):
    rows = _facts(150)
    sent = matching._meetings(matching._coded(spark.createDataFrame(rows, FACTS)), 15)
    found = [tuple(r) for r in matching._meeting_pairs(sent, 15).select("a.unique_key", "b.unique_key").collect()]
    assert sorted(found) == [(a[0], b[0]) for a, b in combinations(rows, 2) if _meet(a, b)]


def test_only_likely_pairs_are_stored(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(matching, "write_table", lambda df, path: stored.append(write_table(df, path)) or stored[-1])
    number = lambda i, n: F.pmod(F.xxhash64(F.lit(i), F.col("id") % 300), F.lit(n))  # ids 300 apart are one collision
    known = {"unique_key": F.concat(F.lit("k"), "id"), "crash_date": F.date_add(F.lit("2016-01-01").cast("date"), number(0, 2).cast("int")),
             "crash_time": F.format_string("10:%02d", number(1, 60)), "on_street_name": F.concat(F.lit("ROAD "), number(2, 5)),
             "factor_vehicle_1": F.concat(F.lit("factor "), number(3, 30)), "vehicle_type_1": F.concat(F.lit("type "), number(4, 30))}
    numbers = ("_injured", "_killed")
    collisions = spark.range(330).select(*(known.get(c, F.lit(None).cast(
        "float" if c in ("latitude", "longitude") else "int" if c.endswith(numbers) else "string")).alias(c) for c in S.TABLE_COLUMNS))
    found = {(r["KeyA"], r["KeyB"]) for r in matching.same_collision_candidates(collisions).collect()}
    doubles = {tuple(sorted((f"k{i}", f"k{i + 300}"))) for i in range(30)}
    assert len(found & doubles) >= 27
    assert stored[-1].count() == len(found)
