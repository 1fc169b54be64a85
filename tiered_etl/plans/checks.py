"""Quality checks over bronze trips: per-row flags, the valid/invalid split and counters.

Per-row queries are narrow projections or filters over `trip_records` (no
shuffle, only the needed columns read).  Counters are single grouped
aggregates with map-side partial counts; per-check rows come from `stack`
over the counter columns, never from a second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered_etl.operators import quality
from tiered_etl.sources.tables import trip_records
from tiered_etl.trips import (
    BATCH,
    CORRUPT_COLUMN,
    DROPOFF,
    PICKUP,
    REQUIRED_COLUMNS,
    TRIP_RULES,
)

_RULES = {r.name: r for r in TRIP_RULES}


def _flag(bronze: DataFrame, rule: str, *shown: str) -> DataFrame:
    return bronze.select("trip_id", BATCH, *shown, _RULES[rule].passed().alias("passed"))


def rule_fare_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Each row with `passed` false exactly when the fare is below zero (NULL and NaN pass)."""
    return _flag(trip_records(spark, root), "fare_non_negative", "fare_amount")


def rule_positive_distance(spark: SparkSession, root: str) -> DataFrame:
    """Each row with `passed` false exactly when the distance is below 0.01 miles."""
    return _flag(trip_records(spark, root), "positive_distance", "trip_distance")


def rule_passenger_range(spark: SparkSession, root: str) -> DataFrame:
    """Each row with `passed` false exactly when passengers are outside 1 to 6."""
    return _flag(trip_records(spark, root), "passenger_count_range", "passenger_count")


def rule_pickup_before_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """Each row with `passed` false when both times exist and pickup is not strictly earlier."""
    return _flag(trip_records(spark, root), "pickup_before_dropoff", PICKUP, DROPOFF)


def rule_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each row with one presence flag per required column."""
    bronze = trip_records(spark, root)
    return bronze.select("trip_id", BATCH, *[_RULES[f"required_{c}"].passed().alias(f"required_{c}")
                                             for c in REQUIRED_COLUMNS])


def rule_schema_corruption(spark: SparkSession, root: str) -> DataFrame:
    """Each row with `passed` false when its source line did not parse."""
    return _flag(trip_records(spark, root), "schema_corruption")


def validation_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each row with the names of the checks it fails, in check order, and them joined by ','."""
    tagged = quality.tag(trip_records(spark, root), TRIP_RULES)
    return tagged.select("trip_id", BATCH, DROPOFF, "fare_amount", quality.ERRORS, quality.REASON)


def valid_rows(bronze: DataFrame) -> DataFrame:
    """Rows failing no check, without the corrupt-record column."""
    return quality.accepted(bronze, TRIP_RULES, drop=[CORRUPT_COLUMN])


def invalid_rows(bronze: DataFrame) -> DataFrame:
    """Rows failing some check, with validation_errors and validation_reason."""
    return quality.rejected(bronze, TRIP_RULES)


def check_counters(bronze: DataFrame, by: str = BATCH) -> DataFrame:
    """Per batch: valid_rows, invalid_rows and one failure count per check, in one pass."""
    return quality.rule_counts(bronze, TRIP_RULES, [by])


def valid_trips(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows that pass all ten checks; copies and versions kept."""
    return valid_rows(trip_records(spark, root))


def quarantined_trips(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows failing at least one check, with the failed names and the joined reason."""
    return invalid_rows(trip_records(spark, root))


def validation_counters(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the valid and invalid row counts and the failures of each check."""
    return check_counters(trip_records(spark, root))


def quarantine_reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per batch and exact combination of failed checks."""
    rejected = invalid_rows(trip_records(spark, root))
    return rejected.groupBy(BATCH, quality.REASON).agg(F.count(F.lit(1)).alias("rows"))


def rule_failures_by_vendor_day(spark: SparkSession, root: str) -> DataFrame:
    """Failures per batch, vendor and check (only checks that failed), with the group's row count.

    One aggregate computes all ten counters per (batch, vendor); `stack` then turns
    the counter columns into rows, so the rows are read and shuffled once.
    """
    bronze = trip_records(spark, root)
    per_vendor = bronze.groupBy(BATCH, "vendor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(r.failed()).alias(r.name) for r in TRIP_RULES],
    )
    pairs = ", ".join(f"'{r.name}', `{r.name}`" for r in TRIP_RULES)
    long = per_vendor.select(BATCH, "vendor_id", "rows",
                             F.expr(f"stack({len(TRIP_RULES)}, {pairs}) as (check_name, failures)"))
    return long.filter(F.col("failures") > 0).select(BATCH, "vendor_id", "check_name", "failures", "rows")


def vendor_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor and delivery week (Monday start): rows, invalid rows and share, corrupt rows, most failed check.

    One aggregate computes every counter; the most failed check is the greatest
    (failures, earlier check first) pair, NULL when no check failed.
    """
    bronze = trip_records(spark, root)
    week = F.date_trunc("week", F.col(BATCH)).cast("date")
    good = quality.all_passed(TRIP_RULES)
    counts = bronze.groupBy("vendor_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~good).alias("invalid_rows"),
        F.count(CORRUPT_COLUMN).alias("corrupt_rows"),
        *[F.count_if(r.failed()).alias(f"_f{i}") for i, r in enumerate(TRIP_RULES)])
    ranked = F.greatest(*[F.struct(F.col(f"_f{i}").alias("n"), F.lit(-i).alias("order"), F.lit(r.name).alias("name"))
                          for i, r in enumerate(TRIP_RULES)])
    return counts.select("vendor_id", "week_start", "rows", "invalid_rows",
                         (F.col("invalid_rows") / F.col("rows")).alias("invalid_share"), "corrupt_rows",
                         F.when(ranked["n"] > 0, ranked["name"]).alias("most_failed_check"))
