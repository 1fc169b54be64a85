"""Trips made fit for publication: each hidden in a group that shares its published times and places."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered_etl.plans.profiles import kept_across_batches
from tiered_etl.session import stored
from tiered_etl.sources.tables import trip_records
from tiered_etl.trips import PICKUP

# Trips that a published one can't be told from, itself included.
LEAST_TRIPS = 10
# Different points that one task divides on its own; larger parts are halved side by side first.
POINTS_IN_A_TASK = 50_000
PLACES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
AXES = ["moment", *PLACES]
RANGES = [f"{axis}_{end}" for axis in AXES for end in ("from", "to")]


def small_groups(points: np.ndarray, trips: np.ndarray, least: int) -> list[np.ndarray]:
    """Row numbers of `points` in groups of at least `least` trips that no cut along an axis divides further.

    `trips` says how many trips stand at each point.  A group is cut where it is widest, seen against all points, and
    there as evenly as its values allow.  Points with fewer than `least` trips in all give no group.
    """
    scale = np.ptp(points, axis=0)
    scale[scale == 0] = 1
    groups, waiting = [], [np.arange(len(points))] if trips.sum() >= least else []
    while waiting:
        rows = waiting.pop()
        if trips[rows].sum() < 2 * least:  # no cut leaves enough on both sides
            groups.append(rows)
            continue
        for axis in np.argsort(-np.ptp(points[rows], axis=0) / scale, kind="stable"):
            ordered = rows[np.argsort(points[rows, axis], kind="stable")]
            below = np.cumsum(trips[ordered])
            smaller = np.minimum(below, below[-1] - below)[:-1]
            smaller[np.diff(points[ordered, axis]) == 0] = 0  # equal values stay together
            if len(smaller) and smaller.max() >= least:
                cut = int(smaller.argmax()) + 1
                waiting += [ordered[:cut], ordered[cut:]]
                break
        else:
            groups.append(rows)
    return groups


def with_group_ranges(part: pd.DataFrame, least: int) -> pd.DataFrame:
    """The points of `part` with the ranges and the number of trips of their group."""
    values, counts = part[AXES].to_numpy("float64"), part["trips"].to_numpy()
    groups = small_groups(values, counts, least)
    if not groups:
        return pd.DataFrame(columns=["placed", *AXES, *RANGES, "group_trips"])
    rows, sizes = np.concatenate(groups), np.array([len(g) for g in groups])
    starts = np.cumsum(sizes) - sizes
    ends = {"from": np.minimum.reduceat(values[rows], starts), "to": np.maximum.reduceat(values[rows], starts)}
    ranges = {f"{axis}_{end}": np.repeat(ends[end][:, i], sizes) for i, axis in enumerate(AXES) for end in ends}
    return part.iloc[rows][["placed", *AXES]].assign(**ranges, group_trips=np.repeat(np.add.reduceat(counts[rows], starts), sizes))


def in_parts(points: DataFrame, most: int) -> DataFrame:
    """`points` with their `part` halved until none holds more than `most` of them.

    Every round cuts all large parts at once, each beside the middle value of the axis that divides it most evenly.  All
    points differ, so on some axis about a tenth of them or more lie on the smaller side.
    """
    while True:
        middles = [F.percentile_approx(axis, 0.5).alias(f"{axis}_middle") for axis in AXES]
        large = stored(points.groupBy("part").agg(F.count(F.lit(1)).alias("points"), *middles).where(F.col("points") > most), "large-parts")
        if large.isEmpty():
            return points
        sides = [F.count_if(F.col(axis) < F.col(f"{axis}_middle")).alias(f"{axis}_below") for axis in AXES]
        sides += [F.count_if(F.col(axis) <= F.col(f"{axis}_middle")).alias(f"{axis}_upto") for axis in AXES]
        counted = points.join(large, "part").groupBy("part", "points", *[f"{axis}_middle" for axis in AXES]).agg(*sides)

        def cut(number: int, axis: str, side: str) -> Column:
            below = F.col(f"{axis}_{side}")
            evenness = F.round(8 * F.least(below, F.col("points") - below) / F.col("points"))
            return F.struct(evenness.alias("evenness"), F.xxhash64("part", F.lit(axis)).alias("turn"), F.lit(number).alias("axis"),
                            F.col(f"{axis}_middle").cast("double").alias("at"), F.lit(side == "upto").alias("included"))

        cuts = F.array(*[cut(i, axis, side) for i, axis in enumerate(AXES) for side in ("below", "upto")])
        chosen = stored(counted.select("part", F.array_max(cuts).alias("cut")), "part-cuts")
        value = F.get(F.array(*[F.col(axis) for axis in AXES]), F.col("cut.axis"))
        lower = (value < F.col("cut.at")) | (F.col("cut.included") & (value == F.col("cut.at")))
        side = F.when(F.col("cut").isNull(), "").when(lower, "0").otherwise("1")
        points = stored(points.join(chosen, "part", "left").withColumn("part", F.concat("part", side)).drop("cut"), "parts")


def hidden_in_groups(trips: DataFrame, least: int = LEAST_TRIPS, most: int = POINTS_IN_A_TASK) -> DataFrame:
    """`trips` with fare and distance as they are, and the pickup time and places of their group as ranges.

    No group's ranges hold another group's trip.  Trips with a coordinate that is null, NaN or infinite are grouped by
    time alone, and their places are null.  Either kind is left out where it has fewer than `least` trips in all.
    Trips at the same time and places are one point, so a very frequent one is a single row until the end.
    """
    placed = F.lit(True)
    for place in PLACES:
        placed = placed & F.coalesce(F.abs(place) < float("inf"), F.lit(False))
    located = trips.select("trip_distance", "fare_amount", F.unix_micros(PICKUP).cast("double").alias("moment"),
                           placed.alias("placed"), *[F.when(placed, F.col(p)).otherwise(0.0).alias(p) for p in PLACES])
    located = stored(located, "located-trips")
    points = stored(located.groupBy("placed", *AXES).agg(F.count(F.lit(1)).alias("trips")).withColumn("part", F.when(F.col("placed"), "p").otherwise("t")), "points")

    columns = ", ".join(f"{c} double" for c in [*AXES, *RANGES])
    groups = in_parts(points, max(most, 20 * least)).groupBy("part").applyInPandas(lambda part: with_group_ranges(part, least), f"placed boolean, {columns}, group_trips bigint")
    ranges = [F.when(F.col("placed"), F.col(c)).alias(c) for c in RANGES[2:]]
    return located.join(groups, ["placed", *AXES]).select(
        F.timestamp_micros(F.col("moment_from").cast("bigint")).alias("pickup_from"),
        F.timestamp_micros(F.col("moment_to").cast("bigint")).alias("pickup_to"), *ranges, "group_trips", "trip_distance", "fare_amount")


def anonymous_trip_release(spark: SparkSession, root: str) -> DataFrame:
    """All trips, once across batches, each hidden among at least LEAST_TRIPS."""
    return hidden_in_groups(kept_across_batches(trip_records(spark, root)))
