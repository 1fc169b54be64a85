"""Fares learnt from trips with a known tariff, some of them wrongly metered."""

from __future__ import annotations

import datetime as dt
import os

from helpers import at, bronze, data_root
from tiered_etl.plans.fares import fare_estimate
from tiered_etl.sources.tables import trip_records


def test_estimates_follow_the_tariff_despite_odd_trips(spark, tmp_path):
    rows = []
    for i in range(300):
        miles, minutes = 1.0 + i % 17, 5 + i % 23
        fare = 900.0 if i % 30 == 0 else float("nan") if i % 31 == 0 else 3 + 2 * miles + 0.5 * minutes
        rows.append({"trip_id": str(i), "ingestion_date": dt.date(2024, 1, 1 + i % 30), "fare_amount": fare,
                     "trip_distance": float("inf") if i % 37 == 0 else miles, "tpep_dropoff_datetime": at(1, 8, minutes)})
    bronze(spark, rows).write.parquet(str(tmp_path / "trip_records.parquet"))
    found = fare_estimate(spark, str(tmp_path)).collect()
    assert len(found) == 140
    for r in found:
        i = int(r["trip_id"])
        if i % 37 == 0:
            assert r["estimated_fare"] is None
        else:
            assert abs(r["estimated_fare"] - (3 + 2 * (1 + i % 17) + 0.5 * (5 + i % 23))) < 0.5


def test_nothing_to_learn_from(spark, scratch):
    records = trip_records(spark, os.path.join(data_root(), "sf0.001"))
    for name, rows in (("none", records.limit(0)), ("new", records.where("ingestion_date > '2025-06-25'"))):
        rows.write.parquet(f"{scratch}/{name}/trip_records.parquet")
        found = fare_estimate(spark, f"{scratch}/{name}")
        assert (found.count() > 0) == (name == "new") and found.where("estimated_fare is not null").count() == 0
