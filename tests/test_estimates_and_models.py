"""Checks for jobs without one fixed answer: error bounds, brute force and held-out quality."""

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from crashwise.operators.approx import distinct_estimate
from crashwise import jobs
from crashwise.plans import exploration as E
from crashwise.plans import models as M
from tests.helpers import duck


def _tables(data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


@pytest.mark.parametrize("name,sql", [
    ("approx_distinct_keys_by_factor", E.EXACT_DISTINCT_KEYS_BY_FACTOR_SQL),
    ("approx_distinct_streets_by_borough", E.EXACT_DISTINCT_STREETS_BY_BOROUGH_SQL),
])
def test_distinct_estimates_within_bounds(spark, data_dir, name, sql):
    tables = _tables(data_dir, "sf0.01")
    got = {r[0]: r[1] for r in getattr(jobs, name)(spark, tables).collect()}
    exact = {r[0]: r[1] for r in duck(tables).sql(sql).fetchall()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v < 100:
            assert got[k] == v
        else:
            assert abs(got[k] - v) <= 0.05 * v


def test_weekly_percentiles_exact(spark, data_dir):
    tables = _tables(data_dir, "odd")
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_weekly_accident_percentiles(spark, tables).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(tables).sql(E.EXACT_WEEKLY_ACCIDENT_PERCENTILES_SQL).fetchall()}
    assert got == exact


def test_top_streets_bounds(spark, data_dir):
    tables = _tables(data_dir, "odd")
    exact = dict(duck(tables).sql(
        "SELECT rtrim(on_street_name, ' ') s, count(*) FROM collisions "
        "WHERE crash_date IS NOT NULL AND rtrim(on_street_name, ' ') <> '' GROUP BY 1").fetchall())
    c20 = sorted(exact.values(), reverse=True)[:20][-1]
    got = {r[0]: r[1] for r in jobs.approx_top_streets(spark, tables).collect()}
    assert len(got) <= 20
    assert all(s in got for s, c in exact.items() if c >= 1.02 * c20)
    assert all(exact[s] >= 0.98 * c20 and abs(v - exact[s]) <= 0.01 * exact[s] for s, v in got.items())


def test_sample_size_and_membership(spark, data_dir):
    tables = _tables(data_dir, "sf0.01")
    collisions = spark.read.parquet(os.path.join(tables, "collisions.parquet"))
    sample = E.sample_collisions_by_borough(collisions, seed=7)
    counts = {r[0]: r[1] for r in sample.groupBy("Borough").count().collect()}
    totals = dict(duck(tables).sql(
        "SELECT coalesce(borough, 'BOROUGH_NOT_SPECIFIED'), count(*) FROM collisions "
        "WHERE crash_date IS NOT NULL GROUP BY 1").fetchall())
    for b, n in totals.items():
        assert abs(counts.get(b, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    dated = (spark.read.parquet(os.path.join(tables, "collisions.parquet")).where("crash_date IS NOT NULL")
             .select(F.coalesce("borough", F.lit("BOROUGH_NOT_SPECIFIED")).alias("Borough"),
                     "unique_key", "crash_date"))
    assert sample.exceptAll(dated).count() == 0


def test_street_components_match_union_find(spark, data_dir):
    tables = _tables(data_dir, "odd")
    rows = duck(tables).sql(
        "SELECT on_street_name, cross_street_name FROM collisions WHERE crash_date IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        names = [n.strip().upper() for n in (a, b) if n is not None and n.strip() != ""]
        for n in names:
            parent.setdefault(n, n)
        if len(names) == 2 and names[0] != names[1]:
            ra, rb = find(names[0]), find(names[1])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r[0]: (r[1], r[2]) for r in jobs.street_network_components(spark, tables).collect()}
    assert got == expected


def test_bootstrap_intervals_cover_point(spark, data_dir):
    tables = _tables(data_dir, "sf0.01")
    rows = jobs.factor_severity_bootstrap_intervals(spark, tables).collect()
    assert rows and all(r["Replicates"] == 200 for r in rows)
    for r in rows:
        assert r["LowerPercentage"] <= r["UpperPercentage"]
        if r["NumberLethalAccidents"] == 0:
            assert r["UpperPercentage"] == 0.0
        if r["NumberAccidents"] >= 200:
            assert r["LowerPercentage"] <= r["PercentageNumberLethalAccidents"] <= r["UpperPercentage"]


def test_forecast_shape(spark, data_dir):
    tables = _tables(data_dir, "sf0.01")
    rows = jobs.weekly_accident_forecast(spark, tables).collect()
    per_borough = {}
    for r in rows:
        assert r["ForecastAccidents"] >= 0 and r["ForecastLethalAccidents"] >= 0
        assert r["WeekStart"].weekday() == 0
        per_borough.setdefault(r["Borough"], []).append(r["WeekStart"])
    assert all(len(set(weeks)) == 4 for weeks in per_borough.values())


def test_kmeans_hotspots_cover_usable_points(spark, data_dir):
    tables = _tables(data_dir, "sf0.01")
    rows = jobs.location_kmeans_hotspots(spark, tables).collect()
    usable = duck(tables).sql(
        "SELECT count(*) FROM collisions WHERE crash_date IS NOT NULL AND latitude IS NOT NULL "
        "AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0) "
        "AND abs(latitude) <= 90 AND abs(longitude) <= 180").fetchall()[0][0]
    assert sum(r["NumberAccidents"] for r in rows) == usable
    assert len(rows) <= 8


def test_risk_model_quality_on_held_out_rows(spark, data_dir):
    tables = _tables(data_dir, "sf0.1")
    collisions = spark.read.parquet(os.path.join(tables, "collisions.parquet"))
    model = M.train_risk_model(collisions)
    held = M.risk_features(collisions).where(F.col("persons_killed").isNotNull() & M.is_held_out())
    scored = model.transform(held).select(
        (F.col("persons_killed") > 0).cast("double").alias("label"),
        vector_to_array("probability")[1].alias("score"))
    stats = scored.agg(F.avg("score"), F.avg("label"), F.sum("label")).first()
    assert stats[2] >= 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.60
    assert abs(stats[0] - stats[1]) <= 0.3 * stats[1]
    out = jobs.lethal_risk_model(spark, tables)
    assert out.count() == held.count()
    assert out.where("score < 0 OR score > 1").count() == 0


def test_exact_counts_drop_large_groups_before_any_shuffle(spark):
    df = spark.range(3000).selectExpr("if(id < 20, 'small', 'large') as g", "cast(id as string) as v")
    counted = distinct_estimate(df, ["g"], "v", "n")
    plan = counted._jdf.queryExecution().sparkPlan().toString()
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)
    assert {r["g"]: r["n"] for r in counted.collect()}["small"] == 20
