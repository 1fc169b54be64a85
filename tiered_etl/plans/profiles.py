"""Data-quality profiles and cross-batch analytics over bronze and silver trips.

All of these are grouped aggregates with map-side partial aggregation.  Where a
window is used, it runs over already-aggregated rows whose count per window
partition is bounded by calendar days or zones, never by trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiered_etl.functions.numbers import exact, round_mean, round_sum
from tiered_etl.operators.refine import keep_latest
from tiered_etl.plans.checks import valid_rows
from tiered_etl.plans.silver import silver_trips
from tiered_etl.sources.tables import trip_records
from tiered_etl.functions.times import utc_date
from tiered_etl.trips import BATCH, BRONZE_COLUMNS, DROPOFF, PICKUP, TRIP_KEY

# Binary logarithm of the values that the sketch behind approximate distinct counts holds.
SKETCH_SIZE = 14
# Quantile sketch accuracy: rank error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000
# Plausibility limits for valid trips: average speed in miles per hour and duration in minutes.
MAX_PLAUSIBLE_SPEED = 100.0
MAX_PLAUSIBLE_MINUTES = 480.0


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per batch and column over all 21 bronze columns, zero counts included.

    One aggregate counts the nulls of every column at once; `stack` then turns the
    21 counters into rows.
    """
    bronze = trip_records(spark, root)
    counts = bronze.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(BRONZE_COLUMNS)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(BRONZE_COLUMNS))
    return counts.select(BATCH, F.expr(f"stack({len(BRONZE_COLUMNS)}, {pairs}) as (column_name, null_count)"),
                         "rows")


def payment_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every stored payment type spelling with its upper-case form and row count."""
    bronze = trip_records(spark, root)
    return (bronze.groupBy("payment_type").agg(F.count(F.lit(1)).alias("rows"))
            .select("payment_type", F.upper("payment_type").alias("normalized"), "rows"))


def trip_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Silver trips per route date and five-minute duration bucket."""
    silver = silver_trips(spark, root)
    bucket = (F.floor(F.col("trip_duration_minutes") / F.lit(5.0)) * 5).cast("int")
    return (silver.groupBy("route_date", bucket.alias("bucket_start_minutes"))
            .agg(F.count(F.lit(1)).alias("trips")))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Silver trips per batch by days between pickup date and delivery."""
    silver = silver_trips(spark, root)
    days_late = F.datediff(F.col(BATCH), F.col("route_date")).cast("int")
    return silver.groupBy(BATCH, days_late.alias("days_late")).agg(F.count(F.lit(1)).alias("trips"))


def zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips and fares per route date, pickup zone and dropoff zone."""
    silver = silver_trips(spark, root)
    return (silver.groupBy("route_date", "pickup_zone", "dropoff_zone")
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum(exact("fare_amount")).alias("_s"))
            .select("route_date", "pickup_zone", "dropoff_zone", "trip_count", round_sum("_s").alias("total_fare")))


def zone_revenue_top5(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Pickup zones ranked by fare revenue per route date; ranks up to `top`, ties kept.

    The rank window runs over one row per (route date, zone), so each window
    partition holds at most the number of zones.
    """
    silver = silver_trips(spark, root).filter(F.col("pickup_zone").isNotNull())
    totals = (silver.groupBy("route_date", "pickup_zone").agg(F.sum(exact("fare_amount")).alias("_s"))
              .select("route_date", "pickup_zone", round_sum("_s").alias("total_fare"))
              .filter(F.col("total_fare").isNotNull()))
    ranked = totals.withColumn("rank", F.rank().over(Window.partitionBy("route_date")
                                                     .orderBy(F.col("total_fare").desc())).cast("int"))
    return ranked.filter(F.col("rank") <= top)


def fare_per_mile_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fare per mile per vendor.

    `percentile_approx` keeps a bounded quantile sketch per group and merges the
    partial sketches, so a vendor with a third of all trips is not one task's work.
    """
    silver = silver_trips(spark, root)
    finite = silver.filter(F.col("fare_per_mile").isNotNull() & ~F.isnan("fare_per_mile")
                           & (F.abs(F.col("fare_per_mile")) != F.lit(float("inf"))))
    q = F.percentile_approx("fare_per_mile", [0.5, 0.9, 0.99], APPROX_ACCURACY)
    return (finite.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select("vendor_id", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Per group of `keys`: `rows` (exact) and `approx_distinct` of the non-NULL `column` values.

    One theta sketch per group, exact as long as it holds all values and within about 1% beyond.  Sketches merge
    map-side, so a large group never shuffles its values.
    """
    value = F.concat(F.lit("x"), F.col(column))  # the sketch skips empty text, which counts as a value here
    sketch = F.theta_sketch_agg(value, SKETCH_SIZE)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("approx_distinct"))


def distinct_trips_per_zone_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximately distinct trip ids per batch and pickup zone."""
    counts = approx_distinct(trip_records(spark, root), [BATCH, "pickup_zone"], TRIP_KEY)
    return counts.withColumnRenamed("approx_distinct", "approx_trips")


def cross_batch_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Trips delivered in two or more batches, with first and last batch and total rows.

    Counting distinct batches is a two-step aggregate: rows per (trip, batch)
    first, which collapses a replayed trip map-side, then batches per trip.
    """
    bronze = trip_records(spark, root).filter(F.col(TRIP_KEY).isNotNull())
    per_batch = bronze.groupBy(TRIP_KEY, BATCH).agg(F.count(F.lit(1)).alias("_rows"))
    per_trip = per_batch.groupBy(TRIP_KEY).agg(
        F.count(F.lit(1)).alias("batch_count"), F.min(BATCH).alias("first_batch"),
        F.max(BATCH).alias("last_batch"), F.sum("_rows").alias("row_count"))
    return per_trip.filter(F.col("batch_count") >= 2)


def duplicate_profile_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rows, distinct trips, rows with no id, exact copies and trips with several versions.

    Whole rows are first collapsed with their multiplicity (NaN equals NaN and NULL
    equals NULL in grouping), then counted per (batch, trip), then per batch.
    """
    bronze = trip_records(spark, root)
    distinct_rows = bronze.groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_trip = distinct_rows.groupBy(BATCH, TRIP_KEY).agg(F.count(F.lit(1)).alias("_versions"),
                                                           F.sum("_copies").alias("_rows"))
    has_id = F.col(TRIP_KEY).isNotNull()
    return per_trip.groupBy(BATCH).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count_if(has_id).alias("trips"),
        F.coalesce(F.sum(F.when(~has_id, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_id_rows"),
        (F.sum("_rows") - F.sum("_versions")).cast("bigint").alias("copy_rows"),
        F.count_if(has_id & (F.col("_versions") >= 2)).alias("versioned_trips"),
    )


def kept_across_batches(bronze: DataFrame) -> DataFrame:
    """Valid rows deduplicated across batches: one row per trip, latest dropoff then latest batch."""
    return keep_latest(valid_rows(bronze), keys=[TRIP_KEY], latest=[DROPOFF, BATCH])


def multi_batch_vendor_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily fares, tips and trips per vendor, each trip counted once across batches."""
    kept = kept_across_batches(trip_records(spark, root))
    return (kept.groupBy(utc_date(PICKUP).alias("route_date"), "vendor_id")
            .agg(F.sum(exact("fare_amount")).alias("_f"), F.sum(exact("tip_amount")).alias("_t"),
                 F.count(F.lit(1)).alias("trip_count"))
            .select("route_date", "vendor_id", round_sum("_f").alias("total_fare"),
                    round_sum("_t").alias("total_tip"), "trip_count"))


def zone_distance_all_batches(spark: SparkSession, root: str) -> DataFrame:
    """Mean distance and trips per pickup zone over the whole span, from the trips themselves."""
    kept = kept_across_batches(trip_records(spark, root))
    return (kept.groupBy("pickup_zone")
            .agg(F.sum(exact("trip_distance")).alias("_s"), F.count(exact("trip_distance")).alias("_n"),
                 F.count(F.lit(1)).alias("trip_count"))
            .select("pickup_zone", round_mean("_s", "_n").alias("avg_distance"), "trip_count"))


def rolling_vendor_revenue_7d(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-calendar-day fares and trips per vendor, each trip counted once.

    Trips are summed per (route date, vendor) first; the range window then runs
    over one row per vendor and day.
    """
    kept = kept_across_batches(trip_records(spark, root))
    daily = (kept.groupBy(utc_date(PICKUP).alias("route_date"), "vendor_id")
             .agg(F.sum(exact("fare_amount")).alias("_f"), F.count(F.lit(1)).alias("_n")))
    window = Window.partitionBy("vendor_id").orderBy(F.unix_date("route_date")).rangeBetween(-6, 0)
    return daily.select("route_date", "vendor_id", round_sum(F.sum("_f").over(window)).alias("fare_7d"),
                        F.sum("_n").over(window).cast("bigint").alias("trips_7d"))


def implausible_trips_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, silver trips that pass every check yet look implausible, counted by kind.

    over_speed: average speed above MAX_PLAUSIBLE_SPEED; long_trips: duration above
    MAX_PLAUSIBLE_MINUTES; instant_trips: duration of 0.0 minutes (within one
    second).  One aggregate over silver, keyed by batch.
    """
    silver = silver_trips(spark, root)
    minutes = F.col("trip_duration_minutes")
    return silver.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("trip_speed_estimate") > F.lit(MAX_PLAUSIBLE_SPEED)).alias("over_speed"),
        F.count_if(minutes > F.lit(MAX_PLAUSIBLE_MINUTES)).alias("long_trips"),
        F.count_if(minutes == F.lit(0.0)).alias("instant_trips"),
    )
