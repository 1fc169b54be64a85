"""Derived measures, the silver layer and the four gold tables, computed lazily.

Silver is the latest valid version of each trip within its batch.  The
deduplication ranks the versions of a trip and keeps the first, and each task
passes on one version at most; gold tables are grouped aggregates over silver.
Nothing here writes; the jobs module stores these results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered_etl.operators.marts import summarize, summarize_many
from tiered_etl.plans.checks import valid_rows
from tiered_etl.sources.tables import trip_records
from tiered_etl.functions.times import utc_date, utc_hour
from tiered_etl.trips import (
    BATCH,
    DROPOFF,
    GOLD_MARTS,
    PICKUP,
    enrich,
    fare_per_mile,
    gold_mart,
    latest_versions,
    normalize_categories,
    trip_duration_minutes,
    trip_speed_estimate,
)


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver rows: latest valid version per (batch, trip), normalized, with five measures."""
    return enrich(latest_versions(valid_rows(bronze)))


def gold_from_silver(silver: DataFrame, name: str, by: tuple[str, ...] = (BATCH,)) -> DataFrame:
    """One gold table computed from silver rows, per batch."""
    return summarize(silver, gold_mart(name), by)


def trip_duration_minutes_query(spark: SparkSession, root: str) -> DataFrame:
    """Each bronze row's duration in minutes, from whole-second pickup and dropoff times."""
    bronze = trip_records(spark, root)
    return bronze.select("trip_id", BATCH, PICKUP, DROPOFF, trip_duration_minutes().alias("trip_duration_minutes"))


def trip_route_date(spark: SparkSession, root: str) -> DataFrame:
    """Each bronze row's UTC pickup date."""
    bronze = trip_records(spark, root)
    return bronze.select("trip_id", BATCH, PICKUP, utc_date(PICKUP).alias("route_date"))


def trip_pickup_hour(spark: SparkSession, root: str) -> DataFrame:
    """Each bronze row's UTC pickup hour, 0 to 23."""
    bronze = trip_records(spark, root)
    return bronze.select("trip_id", BATCH, PICKUP, utc_hour(PICKUP).alias("pickup_hour"))


def trip_speed_estimate_query(spark: SparkSession, root: str) -> DataFrame:
    """Each bronze row's average speed in miles per hour."""
    bronze = trip_records(spark, root)
    duration = trip_duration_minutes()
    return bronze.select("trip_id", BATCH, "trip_distance", duration.alias("trip_duration_minutes"),
                         trip_speed_estimate(duration).alias("trip_speed_estimate"))


def trip_fare_per_mile(spark: SparkSession, root: str) -> DataFrame:
    """Each bronze row's fare per mile, NULL unless the distance is positive."""
    bronze = trip_records(spark, root)
    return bronze.select("trip_id", BATCH, "fare_amount", "trip_distance", fare_per_mile().alias("fare_per_mile"))


def category_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each bronze row's payment and trip type in upper case, untrimmed."""
    bronze = normalize_categories(trip_records(spark, root))
    return bronze.select("trip_id", BATCH, "payment_type", "trip_type")


def latest_trip_version(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid version of each trip within each batch."""
    return latest_versions(valid_rows(trip_records(spark, root)))


def silver_trips(spark: SparkSession, root: str) -> DataFrame:
    """The silver trip rows of every batch."""
    return silver_from_bronze(trip_records(spark, root))


def daily_vendor_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Fares, tips and trips per batch, route date and vendor."""
    return gold_from_silver(silver_trips(spark, root), "daily_vendor_revenue")


def zone_distance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean distance and trips per batch, route date and pickup zone."""
    return gold_from_silver(silver_trips(spark, root), "zone_distance_summary")


def pickup_hour_trends(spark: SparkSession, root: str) -> DataFrame:
    """Trips per batch, route date and pickup hour."""
    return gold_from_silver(silver_trips(spark, root), "pickup_hour_trends")


def payment_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fares and trips per batch, route date and upper-cased payment type."""
    return gold_from_silver(silver_trips(spark, root), "payment_type_summary")


def reconciled(silver: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """Per batch, the silver rows beside the trips that each gold table counts; 0 where a table lacks the batch."""
    counted = [silver.select(BATCH, F.lit("silver").alias("table_name"), F.lit(1).alias("trips"))]
    counted += [table.select(BATCH, F.lit(name).alias("table_name"), F.col("trip_count").alias("trips")) for name, table in gold.items()]
    names = {"silver": "silver_rows", "daily_vendor_revenue": "vendor_trips", "zone_distance_summary": "zone_trips",
             "pickup_hour_trends": "hour_trips", "payment_type_summary": "payment_trips"}
    sums = [F.coalesce(F.sum(F.when(F.col("table_name") == t, F.col("trips"))), F.lit(0)).cast("bigint").alias(n) for t, n in names.items()]
    return reduce(DataFrame.unionByName, counted).groupBy(BATCH).agg(*sums)


def silver_gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the silver row count beside the summed trip counts of each gold table."""
    silver = silver_trips(spark, root)
    return reconciled(silver, summarize_many(silver, GOLD_MARTS, by=[BATCH])[1])
