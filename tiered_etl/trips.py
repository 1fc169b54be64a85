"""The ride-share trips preset: schema, quality checks, derived measures and gold tables.

Everything trip-specific lives here; the operators themselves are generic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiered_etl.functions.times import minutes_between, utc_date, utc_hour
from tiered_etl.operators.marts import Mart, count_rows, mean_of, sum_of
from tiered_etl.operators.quality import Rule, at_least, precedes, required, unparsed, within
from tiered_etl.operators.refine import guarded_ratio, keep_latest, upper_case
from tiered_etl.schema import schema_from_spec

# The bronze trip schema: the 20 delivered columns in file order.
TRIP_SPEC = [
    ("trip_id", "string"),
    ("vendor_id", "string"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "integer"),
    ("trip_distance", "double"),
    ("pickup_longitude", "double"),
    ("pickup_latitude", "double"),
    ("dropoff_longitude", "double"),
    ("dropoff_latitude", "double"),
    ("pickup_zone", "string"),
    ("dropoff_zone", "string"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("payment_type", "string"),
    ("trip_type", "string"),
    ("ingestion_date", "date"),
]
CORRUPT_COLUMN = "_corrupt_record"
TRIP_SCHEMA: StructType = schema_from_spec(TRIP_SPEC)
BRONZE_SCHEMA: StructType = schema_from_spec(TRIP_SPEC + [(CORRUPT_COLUMN, "string")])
TRIP_COLUMNS = [name for name, _ in TRIP_SPEC]
BRONZE_COLUMNS = TRIP_COLUMNS + [CORRUPT_COLUMN]
# The header line of a bronze CSV file.
TRIP_HEADER = ",".join(TRIP_COLUMNS)

BATCH = "ingestion_date"
TRIP_KEY = "trip_id"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Quality thresholds.
MIN_FARE = 0.0
MIN_DISTANCE = 0.01
MIN_PASSENGERS = 1
MAX_PASSENGERS = 6
REQUIRED_COLUMNS = ["trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount", "trip_distance"]

# The ten checks, in the order their names appear in validation_errors.
TRIP_RULES: list[Rule] = [
    at_least("fare_non_negative", "fare_amount", MIN_FARE),
    at_least("positive_distance", "trip_distance", MIN_DISTANCE),
    within("passenger_count_range", "passenger_count", MIN_PASSENGERS, MAX_PASSENGERS),
    precedes("pickup_before_dropoff", PICKUP, DROPOFF),
    *[required(c) for c in REQUIRED_COLUMNS],
    unparsed("schema_corruption", CORRUPT_COLUMN),
]
CHECK_NAMES = [r.name for r in TRIP_RULES]

# Silver adds these five measures after the 20 data columns.
DERIVED_COLUMNS = ["trip_duration_minutes", "route_date", "pickup_hour", "trip_speed_estimate", "fare_per_mile"]
SILVER_COLUMNS = TRIP_COLUMNS + DERIVED_COLUMNS
SILVER_PARTITIONS = ["route_date", "vendor_id"]
GOLD_PARTITIONS = ["route_date"]


def trip_duration_minutes() -> Column:
    return minutes_between(PICKUP, DROPOFF)


def trip_speed_estimate(duration: Column | None = None) -> Column:
    """Miles per hour; NULL unless the distance is positive and the duration non-zero."""
    duration = trip_duration_minutes() if duration is None else duration
    hours = duration / F.lit(60.0)
    return F.when((F.col("trip_distance") > 0) & duration.isNotNull() & (duration != 0),
                  F.col("trip_distance") / hours)


def fare_per_mile() -> Column:
    return guarded_ratio(F.col("fare_amount"), F.col("trip_distance"))


def normalize_categories(df: DataFrame) -> DataFrame:
    """Upper-case payment and trip type in place; no trimming."""
    return upper_case(df, ["payment_type", "trip_type"])


def with_trip_measures(df: DataFrame) -> DataFrame:
    """Append the five silver measures, in silver order."""
    duration = trip_duration_minutes()
    return df.withColumns({
        "trip_duration_minutes": duration,
        "route_date": utc_date(PICKUP),
        "pickup_hour": utc_hour(PICKUP),
        "trip_speed_estimate": trip_speed_estimate(duration),
        "fare_per_mile": fare_per_mile(),
    })


def latest_versions(valid: DataFrame, batch: str = BATCH) -> DataFrame:
    """One row per batch and trip: latest dropoff, ties to the first row on the other columns."""
    return keep_latest(valid, keys=[batch, TRIP_KEY], latest=[DROPOFF])


def enrich(latest: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Normalize categories and derive the five measures; `extra` columns are kept at the end."""
    return with_trip_measures(normalize_categories(latest)).select(*SILVER_COLUMNS, *(extra or []))


# The four gold tables; each is computed within one batch, keyed by route date and one dimension.
GOLD_MARTS: list[Mart] = [
    Mart("daily_vendor_revenue", ["route_date", "vendor_id"],
         [sum_of("total_fare", "fare_amount"), sum_of("total_tip", "tip_amount"), count_rows("trip_count")]),
    Mart("zone_distance_summary", ["route_date", "pickup_zone"],
         [mean_of("avg_distance", "trip_distance"), count_rows("trip_count")]),
    Mart("pickup_hour_trends", ["route_date", "pickup_hour"], [count_rows("trip_count")]),
    Mart("payment_type_summary", ["route_date", "payment_type"],
         [sum_of("total_fare", "fare_amount"), count_rows("trip_count")]),
]
GOLD_NAMES = [m.name for m in GOLD_MARTS]


def gold_mart(name: str) -> Mart:
    for mart in GOLD_MARTS:
        if mart.name == name:
            return mart
    raise KeyError(f"unknown gold table {name!r}")
