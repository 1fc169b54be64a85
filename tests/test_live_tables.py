"""Streams that keep gold current and raise alerts: every order of deliveries, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import at, bronze
from tiered_etl.streaming.silence import read_alerts, run_silence_stream

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


def deliveries(spark):
    """Three days of made-up trips: one is replaced, one moves to another vendor, one is delivered again unchanged."""
    return [bronze(spark, [{"ingestion_date": day} | row for row in rows]) for day, rows in zip(DAYS, (
        [{"trip_id": "a"}, {"trip_id": "a"}, {"trip_id": "b", "vendor_id": "OLD"}, {"trip_id": "c", "fare_amount": float("nan")}, {"trip_id": "bad", "fare_amount": -1.0}],
        [{"trip_id": "b", "vendor_id": "NEW", "tpep_dropoff_datetime": at(1, 9)}, {"trip_id": "a", "fare_amount": 7.25, "tpep_dropoff_datetime": at(1, 8, 10)}],
        [{"trip_id": "a", "fare_amount": 20.1}, {"trip_id": "d", "vendor_id": None, "tpep_pickup_datetime": at(1, 0, 5)}]))]


def test_alerts_are_raised_once_and_without_a_return(spark, scratch):
    signs = [[("A", at(1, 1)), ("A", at(1, 7)), ("B", at(1, 2)), ("B", at(1, 12)), (None, at(1, 3))],
             [("B", at(2, 1)), ("A", at(1, 9)), ("B", at(2, 6))],  # the second comes a day late and doesn't count
             [("B", at(3, 1)), ("B", at(3, 7, 0, 1))]]
    found = []
    for day, rows in zip(DAYS, signs):
        bronze(spark, [{"trip_id": "t", "vendor_id": v, "tpep_pickup_datetime": t, "ingestion_date": day} for v, t in rows * 2]).write.mode("append").parquet(f"{scratch}/source")
        for _ in range(2):
            run_silence_stream(spark, f"{scratch}/source", f"{scratch}/alerts", f"{scratch}/checkpoint")
        rows = read_alerts(spark, f"{scratch}/alerts").select("vendor_id", F.unix_seconds("silent_since"), F.unix_seconds("alert_at") - F.unix_seconds("silent_since")).collect()
        found.append(sorted((v, s) for v, s, hours in rows if hours == 6 * 3600))
    b = [("B", int(t.timestamp())) for t in (at(1, 2), at(1, 12), at(2, 6), at(3, 1))]
    a = ("A", int(at(1, 7).timestamp()))
    assert found == [b[:1], [a, *b[:2]], [a, *b]]
