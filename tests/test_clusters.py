"""Dense areas and near repeats against comparisons of all pairs, on made-up collisions."""

import datetime
import math
import random
from collections import Counter, defaultdict

import pytest

from crashwise import schema as S
from crashwise.plans import clusters
from tests.helpers import shuffled_columns

DAY = datetime.date(2015, 3, 1)


def rows_frame(spark, rows):
    """rows: (unique_key, day, latitude, longitude, killed)."""
    names = ["unique_key", "crash_date", "latitude", "longitude", "persons_killed"]
    return spark.createDataFrame(rows, "unique_key string, crash_date date, latitude float, longitude float, persons_killed int").select(*names)


def single(x):
    """A number as a 4-byte float keeps it."""
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


@pytest.fixture(scope="module")
def crashes():
    """Three streaks and scattered points, one of them around the date line, with repeated, undated and unplaced rows."""
    rng = random.Random(1)
    rows = []
    for i in range(500):
        kind = i % 5
        lat, lon = [(41 + i * 3e-6, -72.5), (41.002, -72.5 + i * 4e-6), (rng.uniform(41, 41.02), rng.uniform(-72.5, -72.48)),
                    (10 + rng.uniform(0, 1e-3), rng.choice([-1, 1]) * 180 - 0.0), (89.9999, rng.uniform(-180, 180))][kind]
        rows.append((f"{i:04d}", DAY + datetime.timedelta(days=rng.randint(0, 40)), single(lat), single(lon), rng.choice([0, 0, 1, None])))
    rows += rows[:20] + [("0001", DAY, single(40.0), single(-72.5), 1), (None, DAY, 41.0, -72.5, 1), ("x", None, 41.0, -72.5, 1),
                         ("y", DAY, 0.0, 0.0, 1), ("z", DAY, None, 1.0, 1), ("w", DAY, 3e8, 1.0, 1)]
    return rows


def usable(r):
    return r[1] is not None and r[2] is not None and r[3] is not None and (r[2], r[3]) != (0, 0) and abs(r[2]) <= 90 and abs(r[3]) <= 180


def distance(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_areas_equal_comparison_of_all_points(spark, crashes):
    at, killed = {}, defaultdict(int)
    for r in crashes:
        if r[0] is not None and usable(r):
            at[r[0]] = min(at.get(r[0], (99, 0)), (r[2], r[3]))
            killed[r[0]] = max(killed[r[0]], r[4] or 0)
    near = {a: {b for b in at if distance(at[a], at[b]) <= 100} for a in at}
    dense = {a for a in at if len(near[a]) >= 5}
    areas, left = [], set(dense)
    while left:
        area, open_ = set(), [left.pop()]
        while open_:
            area.add(point := open_.pop())
            open_ += (new := near[point] & left)
            left -= new
        members = set().union(*(near[p] for p in area))
        areas.append((min(area), len(members), sum(killed[m] > 0 for m in members)))
    found = clusters.crash_site_clusters(rows_frame(spark, crashes)).collect()
    assert sorted(map(tuple, found)) == sorted(areas)
    assert len(areas) == 3


def test_near_pairs_equal_comparison_of_all_events(spark, crashes):
    events = sorted({(str(r[0]), r[1], math.floor(r[2] * 1000), math.floor(r[3] * 1000)) for r in crashes if usable(r)})
    dates = [e[1].toordinal() for e in events]
    near = [(i, j) for i in range(len(events)) for j in range(i) if max(abs(events[i][2] - events[j][2]), abs(events[i][3] - events[j][3])) <= 1]
    pairs = Counter(abs(dates[i] - dates[j]) for i in range(len(events)) for j in range(i))

    def counted(dates):
        return Counter(abs(dates[i] - dates[j]) for i, j in near)

    rng, shuffled, seen, rounds = random.Random(2), Counter(), counted(dates), 300
    for _ in range(rounds):
        mixed = counted(rng.sample(dates, len(dates)))
        shuffled.update(k for k in range(15) if mixed[k] >= seen[k])
    found = clusters.near_repeat_test(rows_frame(spark, crashes)).collect()
    assert [r["DaysApart"] for r in found] == list(range(15))
    for r in found:
        k = r["DaysApart"]
        assert r["NearPairs"] == seen[k]
        assert r["ExpectedPairs"] == pytest.approx(len(near) * pairs[k] / math.comb(len(events), 2))
        assert abs(r["PValue"] - shuffled[k] / rounds) < 0.1


def test_without_rows(spark):
    none = rows_frame(spark, [])
    assert clusters.crash_site_clusters(none).count() == 0
    assert {(r["NearPairs"], r["ExpectedPairs"]) for r in clusters.near_repeat_test(none).collect()} == {(0, None)}
    assert set(none.columns) < set(S.TABLE_COLUMNS)


def test_crowded_places_are_counted_without_listing_their_pairs(spark):
    rng = random.Random(3)
    rows = [(f"{i:05d}", DAY, single(41 + rng.gauss(0, 0.002)), single(-72.5 + rng.gauss(0, 0.002)), i % 9 == 0) for i in range(4000)]
    points = {r[0]: (r[2], r[3]) for r in rows}
    frame = rows_frame(spark, [(*r[:4], int(r[4])) for r in rows])
    near = {a: {b for b, q in points.items() if abs(p[0] - q[0]) < 0.001 and distance(p, q) <= 100} for a, p in points.items()}
    dense = {a for a in points if len(near[a]) >= 150}
    areas, left = [], set(dense)
    while left:
        area, open_ = set(), [left.pop()]
        while open_:
            area.add(point := open_.pop())
            open_ += (new := near[point] & left)
            left -= new
        members = set().union(*(near[p] for p in area))
        areas.append((min(area), len(members), sum(int(m) % 9 == 0 for m in members)))
    assert dense and sorted(map(tuple, clusters.crash_site_clusters(frame, least_points=150).collect())) == sorted(areas)
    places = frame.selectExpr("cast(latitude as double) lat", "cast(longitude as double) lon", "unique_key key", "1L n", "0L lethal")
    assert clusters.parts_of_areas(places, 100.0, clusters.EARTH_RADIUS, 150).count() < len(rows)


def test_places_travel_to_their_tiles_without_their_axes(spark):
    places = spark.createDataFrame([(41.0, -72.5, "1", 1, 0)], "lat double, lon double, key string, n long, lethal long")
    (sent,) = shuffled_columns(clusters.parts_of_areas(places, 100.0, clusters.EARTH_RADIUS, 5))
    assert sorted(sent) == ["key", "lat", "lethal", "lon", "n", "tile_x", "tile_y", "tile_z"]


def test_records_without_a_usable_position_say_nothing_about_their_collision(spark):
    rows = [(str(i), DAY, 41.0, -72.5, 0) for i in range(5)]
    odd = [("0", DAY, 0.0, 0.0, 1), ("1", DAY, None, -72.5, 1), ("2", DAY, 91.0, -72.5, 1), ("3", None, 41.0, -72.5, 1), ("4", DAY, 41.0, -72.5, None)]
    assert [tuple(r) for r in clusters.crash_site_clusters(rows_frame(spark, rows + odd)).collect()] == [("0", 5, 0)]
