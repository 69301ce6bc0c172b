"""The stored history answers every day as merging the corrections known by then does."""

import datetime
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crashwise import jobs
from crashwise import schema as S
from crashwise.operators.revisions import apply_collision_revisions
from crashwise.plans.history import records_on
from crashwise.sources.tables import read_collisions, read_revisions


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_answers_any_day(spark, data_dir, tmp_path, folder):
    tables = os.path.join(data_dir, folder)
    collisions, revisions = read_collisions(spark, tables), read_revisions(spark, tables)
    history = jobs.collision_validity_intervals(spark, tables, str(tmp_path / "history"))
    times = revisions.select(F.min("revised_at"), F.percentile_approx("revised_at", [0.3, 0.7]), F.max("revised_at")).first()
    second = datetime.timedelta(seconds=1)
    for moment in (times[0] - second, times[0], *times[1], times[2]):
        known = apply_collision_revisions(collisions, revisions.where(F.col("revised_at") <= F.lit(moment)))
        answer = records_on(history, moment)
        assert answer.exceptAll(known).count() == 0
        assert known.exceptAll(answer).count() == 0
    assert history.where("ValidFrom is null").count() == collisions.count()
    assert history.where("ValidFrom >= ValidTo").count() == 0


def test_periods_are_as_long_as_possible(spark, data_dir):
    """Where a key has one record, no period goes on with the same values as the one before it."""
    history = jobs.collision_validity_intervals(spark, os.path.join(data_dir, "sf0.001"))
    alone = history.where("ValidFrom is null").groupBy("unique_key").count().where("count = 1")
    periods = history.join(alone, "unique_key").withColumn("values", F.struct(*S.TABLE_COLUMNS))
    order = Window.partitionBy("unique_key").orderBy(F.asc_nulls_first("ValidFrom"))
    repeated = (periods.withColumn("before", F.lag("values").over(order)).withColumn("ended", F.lag("ValidTo").over(order))
                .where(F.col("ended") == F.col("ValidFrom")).where(F.col("values").eqNullSafe(F.col("before"))))
    assert repeated.count() == 0
