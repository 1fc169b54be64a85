"""What a trip should cost, learnt from earlier trips, to find wrongly metered ones."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered_etl.plans.profiles import MAX_PLAUSIBLE_MINUTES, MAX_PLAUSIBLE_SPEED
from tiered_etl.plans.silver import silver_trips
from tiered_etl.session import new_work_dir
from tiered_etl.sources.tables import trip_records
from tiered_etl.trips import BATCH, TRIP_KEY

# Fares are estimated for the batches of this many days up to the newest one.
ESTIMATED_DAYS = 14
INPUTS = ["trip_distance", "trip_duration_minutes"]


def plausible_trips(silver: DataFrame) -> DataFrame:
    """Trips to learn from: with a finite fare, and neither too long nor too fast."""
    plausible = (F.col("trip_duration_minutes") <= MAX_PLAUSIBLE_MINUTES) & (F.col("trip_speed_estimate") <= MAX_PLAUSIBLE_SPEED)
    return silver.where((F.abs("fare_amount") < float("inf")) & plausible).select("fare_amount", *INPUTS)


def fit_fares(trips: DataFrame) -> LinearRegressionModel:
    """Fare by distance and minutes; the Huber loss keeps odd fares from weighing in."""
    examples = VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(trips)
    return LinearRegression(featuresCol="inputs", labelCol="fare_amount", loss="huber").fit(examples)


def fare_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Stored and expected fare of each trip in the newest batches; NULL where the distance is not a finite number.

    Without a plausible trip in earlier batches there is nothing to learn from, and every estimate is NULL.
    """
    silver = silver_trips(spark, root)
    newest = trip_records(spark, root).agg(F.max(BATCH)).first()[0] or dt.date.max
    cut = F.lit(newest - dt.timedelta(ESTIMATED_DAYS))
    recent = silver.where(F.col(BATCH) > cut)
    examples = plausible_trips(silver.where(F.col(BATCH) <= cut))
    if examples.isEmpty():
        return recent.select(BATCH, TRIP_KEY, "fare_amount", F.lit(None).cast("double").alias("estimated_fare"))
    path = new_work_dir(spark, "fare-model")
    fit_fares(examples).save(path)
    model = LinearRegressionModel.load(path)
    expected = F.lit(float(model.intercept))
    for column, weight in zip(INPUTS, model.coefficients):
        expected = expected + F.col(column) * float(weight)
    return recent.select(BATCH, TRIP_KEY, "fare_amount", F.when(F.abs("trip_distance") < float("inf"), expected).alias("estimated_fare"))
