"""Traffic between zones: where vehicles end up in the long run, and how many trips could have shared one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiered_etl.plans.profiles import kept_across_batches
from tiered_etl.session import stored
from tiered_etl.sources.tables import trip_records
from tiered_etl.trips import PICKUP

# Chance that a vehicle's next move follows a trip; otherwise it goes to any zone.
FOLLOWS_A_TRIP = 0.85
# Shares are settled once a step changes them by less than this in total.
SETTLED = 1e-12
# Trips between the same zones can share a vehicle if they start at most this far apart.
WAIT_MICROS = 5 * 60 * 1_000_000


def _zone(column: str) -> Column:
    """What makes two spellings the same zone."""
    return F.lower(F.trim(column))


def long_run_shares(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """zone and importance: the share of all moves that end in each of `zones` (zone) when vehicles move without end.

    `flows` holds origin, zone and share, the part of the trips from `origin` that end in `zone`.  Each step moves all
    vehicles once.  Those that follow no trip are spread evenly, so only their total is needed, not where they were.
    """
    count = zones.count()
    shares = zones.withColumn("importance", F.lit(1.0) / F.lit(float(count or 1)))
    change = 1.0 if count else 0.0
    while change > SETTLED:
        followed = (flows.join(shares.withColumnRenamed("zone", "origin"), "origin").groupBy("zone")
                    .agg((F.sum(F.col("importance") * F.col("share")) * FOLLOWS_A_TRIP).alias("followed")))
        step = stored(shares.withColumnRenamed("importance", "before").join(followed, "zone", "left").na.fill(0.0, ["followed"]), "zone-shares")
        spread = (1.0 - step.agg(F.sum("followed")).first()[0]) / count
        moved = step.withColumn("importance", F.col("followed") + F.lit(spread))
        change = moved.agg(F.sum(F.abs(F.col("importance") - F.col("before")))).first()[0]
        shares = moved.select("zone", "importance")
    return shares


def importance_of_zones(trips: DataFrame) -> DataFrame:
    """zone, importance and arrivals of every zone in `trips` (pickup_zone, dropoff_zone); trips without a zone don't count.

    Trips are counted per pair of spellings first, so the steps work on flows, however many trips there are.
    """
    known = trips.where("pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL")
    pairs = stored(known.groupBy("pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("trips")), "zone-flows")
    ends = F.explode(F.array(F.struct(F.col("pickup_zone").alias("name"), F.lit(0).cast("bigint").alias("arrivals")),
                             F.struct(F.col("dropoff_zone").alias("name"), F.col("trips").alias("arrivals"))))
    names = (pairs.select("trips", ends.alias("e")).groupBy("e.name").agg(F.sum("trips").alias("uses"), F.sum("e.arrivals").alias("arrivals"))
             .groupBy(_zone("name").alias("zone"))
             .agg(F.min(F.struct((-F.col("uses")).alias("uses"), "name"))["name"].alias("name"), F.sum("arrivals").alias("arrivals")))
    names = stored(names, "zone-names")
    flows = pairs.groupBy(_zone("pickup_zone").alias("origin"), _zone("dropoff_zone").alias("zone")).agg(F.sum("trips").alias("trips"))
    leaving = flows.groupBy("origin").agg(F.sum("trips").alias("leaving"))
    flows = stored(flows.join(leaving, "origin").select("origin", "zone", (F.col("trips") / F.col("leaving")).alias("share")), "zone-flows")
    return names.join(long_run_shares(flows, names.select("zone")), "zone").select(F.col("name").alias("zone"), "importance", "arrivals")


def zone_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much traffic ends in each zone in the long run, each trip counted once across batches."""
    return importance_of_zones(kept_across_batches(trip_records(spark, root)))


def shareable_pairs(trips: DataFrame) -> DataFrame:
    """Per pickup and dropoff zone, the trips and the most pairs of trips that could have shared a vehicle.

    Trips that follow each other closely enough form a chain, and a chain of n trips gives n // 2 pairs.  All trips
    within one wait belong to the same chain, so each such span is summed up as a single row first; what is left per pair
    of zones grows with the calendar, not with the trips.
    """
    route = ["pickup_zone", "dropoff_zone"]
    start = F.unix_micros(PICKUP)
    spans = (trips.where("pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL")
             .groupBy(*route, F.expr(f"(unix_micros({PICKUP}) - pmod(unix_micros({PICKUP}), {WAIT_MICROS})) div {WAIT_MICROS}").alias("span"))
             .agg(F.count(F.lit(1)).alias("trips"), F.min(start).alias("first"), F.max(start).alias("last")))
    in_order = Window.partitionBy(*route).orderBy("span")
    breaks = F.coalesce((F.col("first") - F.lag("last").over(in_order) > WAIT_MICROS).cast("int"), F.lit(0))
    chains = (spans.withColumn("breaks", breaks).withColumn("chain", F.sum("breaks").over(in_order))
              .groupBy(*route, "chain").agg(F.sum("trips").alias("trips")))
    return chains.groupBy(*route).agg(F.sum("trips").alias("trips"), F.sum(F.expr("trips div 2")).alias("shared_pairs"))


def ride_pooling_potential(spark: SparkSession, root: str) -> DataFrame:
    """How many trips between the same zones could have been paired up, each trip counted once across batches."""
    return shareable_pairs(kept_across_batches(trip_records(spark, root)))
