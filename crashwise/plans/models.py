"""Statistical jobs: lethal-risk model, location hotspots, weekly forecast and
bootstrap intervals.  All fitting is distributed (Spark ML or aggregates);
nothing is collected to the driver but model coefficients and centres.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.functions import fold_text, hour_of_time_text, is_lethal, lethal_percentage
from crashwise.io import new_shared_dir, write_table
from crashwise.operators.cleaning import dated_collisions
from crashwise.operators.factors import factor_mentions, pairs_with_fixed_survivor
from crashwise.plans.profiles import FACTOR_COLUMNS, VEHICLE_COLUMNS

# ---------------------------------------------------------------- risk model

RISK_NUMERIC = ["persons_injured", "pedestrians_injured", "cyclist_injured", "motorist_injured"]


def _labels(values: list[str]) -> F.Column:
    folded = F.transform(F.array(*[F.col(c) for c in values]), lambda x: fold_text(x))
    return F.filter(folded, lambda x: x.isNotNull() & (x != ""))


def risk_features(collisions: DataFrame) -> DataFrame:
    """Model inputs per dated record: folded factor and vehicle labels, borough, hour,
    weekday, injury counts; no killed counts."""
    return (dated_collisions(collisions)
            .select("unique_key", "crash_date", "persons_killed",
                    _labels(FACTOR_COLUMNS).alias("factors"),
                    _labels(VEHICLE_COLUMNS).alias("vehicles"),
                    F.col("borough"),
                    F.coalesce(hour_of_time_text("crash_time"), F.lit(-1)).cast("string").alias("hour"),
                    F.weekday("crash_date").cast("string").alias("weekday"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in RISK_NUMERIC]))


def is_held_out() -> F.Column:
    """Held-out records: a non-null key ending in the digit 7."""
    return F.coalesce(F.col("unique_key").endswith("7"), F.lit(False))


def risk_pipeline(reg: float = 0.001) -> Pipeline:
    """Feature encoding and a logistic regression, as one Spark ML pipeline."""
    stages = [
        CountVectorizer(inputCol="factors", outputCol="factor_vec", vocabSize=1 << 20, binary=True),
        CountVectorizer(inputCol="vehicles", outputCol="vehicle_vec", vocabSize=1 << 20, binary=True),
    ]
    labels = ["borough", "hour", "weekday"]
    stages.append(StringIndexer(inputCols=labels, outputCols=[f"{c}_idx" for c in labels], handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=["borough_idx", "hour_idx", "weekday_idx"],
                                outputCols=["borough_vec", "hour_vec", "weekday_vec"], handleInvalid="keep"))
    stages.append(VectorAssembler(
        inputCols=["factor_vec", "vehicle_vec", "borough_vec", "hour_vec", "weekday_vec", *RISK_NUMERIC],
        outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                                     elasticNetParam=0.0, maxIter=100))
    return Pipeline(stages=stages)


def train_risk_model(collisions: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on dated records with a known killed count that are not held out; save if a path is given."""
    return _fit(risk_features(collisions), model_path)


def _fit(features: DataFrame, model_path: str | None) -> PipelineModel:
    rows = (features
            .where(F.col("persons_killed").isNotNull() & ~is_held_out())
            .withColumn("label", is_lethal("persons_killed").cast("double")))
    model = risk_pipeline().fit(rows)
    if model_path:
        model.write().save(model_path)
    return model


def score_held_out(collisions: DataFrame, model: PipelineModel) -> DataFrame:
    """Probability of a lethal outcome for every held-out record, repeats included."""
    return _score(risk_features(collisions), model)


def _score(features: DataFrame, model: PipelineModel) -> DataFrame:
    rows = features.where(F.col("persons_killed").isNotNull() & is_held_out())
    prob = vector_to_array("probability")[1]
    return model.transform(rows).select("unique_key", "crash_date", prob.alias("score"))


def lethal_risk_model(collisions: DataFrame, model_path: str) -> DataFrame:
    """Train, save the model to `model_path`, load it back and score the held-out records.

    The features are computed once and stored in the shared folder; encoders, fit and scores read them there.
    """
    features = write_table(risk_features(collisions), new_shared_dir(collisions.sparkSession, "risk-features"))
    _fit(features, model_path)
    return _score(features, PipelineModel.load(model_path))


# ---------------------------------------------------------------- hotspots

def location_kmeans_hotspots(collisions: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means centres of usable coordinates with each hotspot's size and lethal share.

    Coordinates that are missing, 0/0 or outside the valid degree ranges are
    left out.  Spark ML k-means (k-means|| start) is distributed.
    """
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    usable = (lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))
              & (F.abs(lat) <= 90) & (F.abs(lon) <= 180))
    points = (dated_collisions(collisions).where(usable)
              .select(lat.alias("lat"), lon.alias("lon"), "persons_killed"))
    points = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="Hotspot").fit(points)
    assigned = model.transform(points)
    return (assigned.groupBy("Hotspot")
            .agg(F.avg("lat").alias("CenterLatitude"), F.avg("lon").alias("CenterLongitude"),
                 F.count(F.lit(1)).alias(S.NUMBER_ACCIDENTS),
                 F.count_if(is_lethal("persons_killed")).alias(S.NUMBER_LETHAL))
            .withColumn("LethalShare", F.col(S.NUMBER_LETHAL) / F.col(S.NUMBER_ACCIDENTS)))


# ---------------------------------------------------------------- forecast

def weekly_accident_forecast(collisions: DataFrame, history_weeks: int | None = None, horizon: int = 4) -> DataFrame:
    """Next `horizon` weeks of accidents and lethal accidents per borough.

    Weeks are ISO weeks starting on Monday.  Each borough's series is filled
    with zeros for weeks without records (a per-borough generated calendar,
    not a cross join), the last week is dropped when the data ends before its
    Sunday (the last date is the one value read back to the driver), and a
    least-squares line over the last `history_weeks` weeks (by default all) is
    extended, floored at zero.  A borough first seen in the dropped week has no
    history and no forecast.  The fit is a handful of sums per borough.
    """
    dated = dated_collisions(collisions).withColumn("week", F.date_trunc("week", "crash_date").cast("date"))
    counts = (dated.groupBy(F.col("borough").alias(S.BOROUGH), "week")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_lethal("persons_killed")).alias("l")))
    last_day = dated.agg(F.max("crash_date")).first()[0]
    if last_day is None:
        return counts.sparkSession.createDataFrame(
            [], "Borough string, WeekStart date, ForecastAccidents double, ForecastLethalAccidents double")
    monday = last_day - timedelta(days=last_day.weekday())
    last_week = monday if last_day.weekday() == 6 else monday - timedelta(days=7)
    spans = (counts.groupBy(S.BOROUGH).agg(F.min("week").alias("first_week"))
             .withColumn("last_week", F.lit(last_week)).where("first_week <= last_week"))
    first = (F.col("first_week") if history_weeks is None
             else F.greatest("first_week", F.date_sub("last_week", 7 * (history_weeks - 1))))
    calendar = spans.select(S.BOROUGH, "last_week", F.explode(F.sequence(
        first, "last_week",
        F.expr("INTERVAL 7 DAYS"))).alias("week"))
    series = (calendar.join(counts, [S.BOROUGH, "week"], "left")
              .select(S.BOROUGH, "week", "last_week",
                      (F.datediff("week", "last_week") / 7).alias("x"),
                      F.coalesce("n", F.lit(0)).cast("double").alias("n"),
                      F.coalesce("l", F.lit(0)).cast("double").alias("l")))
    fit = series.groupBy(S.BOROUGH, "last_week").agg(
        F.count(F.lit(1)).alias("m"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum("n").alias("sn"), F.sum(F.col("x") * F.col("n")).alias("sxn"),
        F.sum("l").alias("sl"), F.sum(F.col("x") * F.col("l")).alias("sxl"))
    denom = F.col("m") * F.col("sxx") - F.col("sx") * F.col("sx")

    def line(sy: str, sxy: str):
        slope = F.when(denom != 0, (F.col("m") * F.col(sxy) - F.col("sx") * F.col(sy)) / denom).otherwise(0.0)
        return slope, (F.col(sy) - slope * F.col("sx")) / F.col("m")

    n_slope, n_icpt = line("sn", "sxn")
    l_slope, l_icpt = line("sl", "sxl")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    return (fit.select(S.BOROUGH, "last_week", n_slope.alias("ns"), n_icpt.alias("ni"),
                       l_slope.alias("ls"), l_icpt.alias("li"), ahead)
            .select(S.BOROUGH, F.date_add("last_week", F.col("h") * 7).alias("WeekStart"),
                    F.greatest(F.lit(0.0), F.col("ni") + F.col("ns") * F.col("h")).alias("ForecastAccidents"),
                    F.greatest(F.lit(0.0), F.col("li") + F.col("ls") * F.col("h")).alias("ForecastLethalAccidents")))


# ---------------------------------------------------------------- bootstrap

def factor_severity_bootstrap_intervals(clean: DataFrame, replicates: int = 200,
                                        level: float = 0.95) -> DataFrame:
    """Percentile intervals for each factor's published lethal percentage.

    Poisson bootstrap over collisions: a replicate weighs every collision key
    with a draw from Poisson(1).  A factor's keys are distinct, so the weights
    of its L lethal and N - L other accidents add up to draws from Poisson(L)
    and Poisson(N - L), which need the factor's totals only.  Draws are seeded
    by the factor's name, so a repeated task gives the same interval.  Pairs
    use the fixed survivor rule.  A factor whose replicates are all empty has
    null bounds.
    """
    tails = [(1.0 - level) / 2, (1.0 + level) / 2]

    @F.pandas_udf("lower double, upper double")
    def interval(seed: pd.Series, accidents: pd.Series, lethal: pd.Series) -> pd.DataFrame:
        bounds = []
        for s, n, k in zip(seed, accidents, lethal):
            rng = np.random.default_rng(int(s) & 0xFFFFFFFFFFFFFFFF)
            deadly, other = rng.poisson(k, replicates), rng.poisson(n - k, replicates)
            some = deadly + other > 0
            share = 100.0 * deadly[some] / (2 * deadly[some] + other[some])
            bounds.append(np.quantile(share, tails, method="inverted_cdf") if some.any() else (None, None))
        return pd.DataFrame(bounds, columns=["lower", "upper"], dtype="float64")

    pairs = pairs_with_fixed_survivor(factor_mentions(clean)).select(
        S.FACTOR, is_lethal(S.NUMBER_KILLED).alias("_lethal"))
    return (pairs.groupBy(S.FACTOR)
            .agg(F.count(F.lit(1)).alias(S.NUMBER_ACCIDENTS), F.count_if("_lethal").alias(S.NUMBER_LETHAL))
            .withColumn(S.PCT_LETHAL, lethal_percentage(S.NUMBER_LETHAL, S.NUMBER_ACCIDENTS))
            .withColumn("_q", interval(F.xxhash64(S.FACTOR), S.NUMBER_ACCIDENTS, S.NUMBER_LETHAL))
            .select(S.FACTOR, S.NUMBER_ACCIDENTS, S.NUMBER_LETHAL, S.PCT_LETHAL,
                    F.col("_q.lower").alias("LowerPercentage"), F.col("_q.upper").alias("UpperPercentage"),
                    F.lit(replicates).cast("bigint").alias("Replicates")))
