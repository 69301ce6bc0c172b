"""Reports stay exact when one collision key and one street hold a third of all rows."""

import datetime as dt

import pytest

from crashwise.operators.cleaning import clean_collisions
from crashwise.operators.revisions import apply_collision_revisions
from crashwise.plans import profiles, quality, reports, revisions
from crashwise.schema import TABLE_COLUMNS
from tests.helpers import assert_same_rows, duck


def _row(i, key, street):
    # Invented records for the test: counts and factors cycle with i.
    day = dt.date(2015, 1, 1) + dt.timedelta(days=i % 400)
    values = {
        "crash_date": day if i % 50 else None, "crash_time": f"{i % 24}:{i % 60:02d}",
        "borough": ["NORTH", "SOUTH", None][i % 3], "zip_code": 30000 + i % 7,
        "latitude": 41.0 + (i % 10) / 100, "longitude": -72.0 - (i % 10) / 100,
        "location": None, "on_street_name": street, "cross_street_name": f"CROSS {i % 5}",
        "off_street_name": None, "persons_injured": i % 4, "persons_killed": (i % 17 == 0) * (1 + i % 2),
        "pedestrians_injured": 0, "pedestrians_killed": 0, "cyclist_injured": 0, "cyclist_killed": 0,
        "motorist_injured": i % 4, "motorist_killed": 0,
        "factor_vehicle_1": ["Unspecified", "Speeding", "Glare"][i % 3],
        "factor_vehicle_2": "Unspecified" if i % 2 else None, "factor_vehicle_3": None,
        "factor_vehicle_4": None, "factor_vehicle_5": None, "unique_key": key,
        "vehicle_type_1": "CAR", "vehicle_type_2": None, "vehicle_type_3": None,
        "vehicle_type_4": None, "vehicle_type_5": None,
    }
    return tuple(values[c] for c in TABLE_COLUMNS)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    rows = [_row(i, "HOT" if i % 3 == 0 else str(i), "MAIN STREET" if i % 3 == 1 else f"ST {i % 40}")
            for i in range(3000)]
    ddl = ("crash_date date, crash_time string, borough string, zip_code int, latitude float, "
           "longitude float, location string, on_street_name string, cross_street_name string, "
           "off_street_name string, persons_injured int, persons_killed int, pedestrians_injured int, "
           "pedestrians_killed int, cyclist_injured int, cyclist_killed int, motorist_injured int, "
           "motorist_killed int, factor_vehicle_1 string, factor_vehicle_2 string, factor_vehicle_3 string, "
           "factor_vehicle_4 string, factor_vehicle_5 string, unique_key string, vehicle_type_1 string, "
           "vehicle_type_2 string, vehicle_type_3 string, vehicle_type_4 string, vehicle_type_5 string")
    folder = tmp_path_factory.mktemp("skewed")
    spark.createDataFrame(rows, ddl).repartition(6).write.parquet(str(folder / "collisions.parquet"))
    revs = [(j, "HOT" if j % 2 else str(3 * j + 1), dt.datetime(2017, 1, 1, j % 24), j % 3, j % 2,
             None, "Glare" if j % 5 == 0 else None, j == 7) for j in range(40)]
    spark.createDataFrame(revs, "revision_id long, unique_key string, revised_at timestamp_ntz, "
                                "persons_injured int, persons_killed int, borough string, "
                                "factor_vehicle_1 string, deleted boolean") \
        .write.parquet(str(folder / "collision_revisions.parquet"))
    return str(folder)


def test_reports_exact_under_a_hot_key(spark, skewed):
    collisions = spark.read.parquet(f"{skewed}/collisions.parquet")
    clean = clean_collisions(collisions)
    con = duck(skewed)
    assert_same_rows(reports.borough_weekly_stats(clean).collect(),
                     con.sql(reports.BOROUGH_WEEKLY_STATS_SQL).fetchall())
    assert_same_rows(reports.factor_severity_deterministic(clean).collect(),
                     con.sql(reports.FACTOR_SEVERITY_DETERMINISTIC_SQL).fetchall())
    assert_same_rows(profiles.top_lethal_streets(collisions).collect(),
                     con.sql(profiles.TOP_LETHAL_STREETS_SQL).fetchall())
    assert_same_rows(quality.duplicate_key_conflicts(collisions).collect(),
                     con.sql(quality.DUPLICATE_KEY_CONFLICTS_SQL).fetchall())


def test_corrections_exact_under_a_hot_key(spark, skewed):
    collisions = spark.read.parquet(f"{skewed}/collisions.parquet")
    revs = spark.read.parquet(f"{skewed}/collision_revisions.parquet")
    assert_same_rows(apply_collision_revisions(collisions, revs).collect(),
                     duck(skewed).sql(revisions.APPLY_COLLISION_REVISIONS_SQL).fetchall())
