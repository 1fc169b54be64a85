"""Small bronze tables built in tests."""

from __future__ import annotations

import datetime as dt
import os

from tiered_etl.trips import BRONZE_SCHEMA, TRIP_COLUMNS

UTC = dt.timezone.utc


def at(day: int, hour: int, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, second, micro, tzinfo=UTC)


def bronze(spark, rows: list[dict]):
    """A bronze DataFrame; unspecified columns are NULL except sensible defaults of a valid trip."""
    defaults = {
        "vendor_id": "CMT", "passenger_count": 1, "trip_distance": 5.0, "fare_amount": 20.0, "tip_amount": 4.0,
        "payment_type": "card", "trip_type": "street", "pickup_zone": "Midtown", "dropoff_zone": "Uptown",
        "tpep_pickup_datetime": at(1, 8), "tpep_dropoff_datetime": at(1, 8, 30),
        "ingestion_date": dt.date(2024, 1, 1),
    }
    full = []
    for r in rows:
        row = {**defaults, **r}
        full.append(tuple(row.get(c) for c in TRIP_COLUMNS + ["_corrupt_record"]))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]
