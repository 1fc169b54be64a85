"""Checks, deduplication, derived measures and gold rounding on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from helpers import at, bronze
from tiered_etl.operators import quality
from tiered_etl.operators.refine import keep_latest
from tiered_etl.plans.checks import check_counters, invalid_rows, valid_rows
from tiered_etl.plans.silver import gold_from_silver, silver_from_bronze
from tiered_etl.trips import TRIP_RULES


def test_one_valid_one_invalid(spark):
    df = bronze(spark, [
        {"trip_id": "1", "tpep_pickup_datetime": at(1, 10), "tpep_dropoff_datetime": at(1, 10, 20),
         "passenger_count": 2, "trip_distance": 3.4, "fare_amount": 12.5},
        {"trip_id": "2", "tpep_pickup_datetime": at(1, 11), "tpep_dropoff_datetime": at(1, 10),
         "passenger_count": 0, "trip_distance": -4.0, "fare_amount": -10.0},
    ])
    assert valid_rows(df).count() == 1
    bad = invalid_rows(df).collect()
    assert [r["validation_reason"] for r in bad] == [
        "fare_non_negative,positive_distance,passenger_count_range,pickup_before_dropoff"]
    counts = check_counters(df).first()
    assert (counts["valid_rows"], counts["invalid_rows"], counts["fare_non_negative"]) == (1, 1, 1)


def test_nulls_pass_comparisons_and_nan_is_valid(spark):
    df = bronze(spark, [
        {"trip_id": "1", "passenger_count": None},
        {"trip_id": "2", "fare_amount": float("nan")},
        {"trip_id": "3", "fare_amount": float("-inf")},
        {"trip_id": "4", "fare_amount": None},
        {"trip_id": "5", "fare_amount": 0.0, "trip_distance": 0.01, "passenger_count": 6},
        {"trip_id": "6", "trip_distance": 0.005},
        {"trip_id": "7", "_corrupt_record": ""},
    ])
    tags = {r["trip_id"]: r["validation_reason"] for r in quality.tag(df, TRIP_RULES).collect()}
    assert tags == {"1": "", "2": "", "3": "fare_non_negative", "4": "required_fare_amount", "5": "",
                    "6": "positive_distance", "7": "schema_corruption"}


def test_enrichment_measures(spark):
    df = bronze(spark, [
        {"trip_id": "1"},
        {"trip_id": "2", "tpep_pickup_datetime": at(1, 9, 0, 0, 100_000),
         "tpep_dropoff_datetime": at(1, 9, 0, 0, 900_000)},
        {"trip_id": "3", "tpep_pickup_datetime": at(1, 23, 50), "tpep_dropoff_datetime": at(2, 0, 10)},
    ])
    rows = {r["trip_id"]: r for r in silver_from_bronze(df).collect()}
    one = rows["1"]
    assert (one["trip_duration_minutes"], one["pickup_hour"], one["fare_per_mile"]) == (30.0, 8, 4.0)
    assert (one["trip_speed_estimate"], one["route_date"]) == (10.0, dt.date(2024, 1, 1))
    assert (one["payment_type"], one["trip_type"]) == ("CARD", "STREET")
    assert rows["2"]["trip_duration_minutes"] == 0.0 and rows["2"]["trip_speed_estimate"] is None
    assert (rows["3"]["trip_duration_minutes"], rows["3"]["pickup_hour"], rows["3"]["route_date"]) == (
        20.0, 23, dt.date(2024, 1, 1))


def test_latest_valid_version_wins_and_ties_do_not_depend_on_partitioning(spark):
    df = bronze(spark, [
        {"trip_id": "a", "tpep_dropoff_datetime": at(1, 8, 30), "fare_amount": 10.0},
        {"trip_id": "a", "tpep_dropoff_datetime": at(1, 8, 40), "fare_amount": -1.0},
        {"trip_id": "b", "tpep_dropoff_datetime": at(1, 8, 30), "fare_amount": 12.0},
        {"trip_id": "b", "tpep_dropoff_datetime": at(1, 8, 30), "fare_amount": 11.0},
        {"trip_id": "b", "tpep_dropoff_datetime": at(1, 8, 30), "fare_amount": 11.0},
    ])
    for parts in (1, 3, 7):
        rows = {r["trip_id"]: r["fare_amount"] for r in silver_from_bronze(df.repartition(parts)).collect()}
        assert rows == {"a": 10.0, "b": 11.0}


def test_keep_latest_orders_nan_first_and_nulls_last(spark):
    df = spark.createDataFrame([("k", 1.0, "x"), ("k", float("nan"), "y"), ("k", None, "z"), ("j", None, "w")],
                               "k string, v double, t string")
    rows = {r["k"]: r["t"] for r in keep_latest(df, ["k"], ["v"]).collect()}
    assert rows == {"k": "y", "j": "w"}


def test_gold_rounding_is_exact_half_up(spark):
    df = bronze(spark, [
        {"trip_id": "1", "trip_distance": 1.00, "fare_amount": 1.005},
        {"trip_id": "2", "trip_distance": 1.01, "fare_amount": float("nan")},
        {"trip_id": "3", "pickup_zone": None, "vendor_id": None, "tip_amount": None},
    ])
    silver = silver_from_bronze(df)
    zones = {r["pickup_zone"]: (r["avg_distance"], r["trip_count"])
             for r in gold_from_silver(silver, "zone_distance_summary").collect()}
    assert zones == {"Midtown": (1.01, 2), None: (5.0, 1)}
    vendors = {r["vendor_id"]: (r["total_fare"], r["total_tip"])
               for r in gold_from_silver(silver, "daily_vendor_revenue").collect()}
    assert vendors["CMT"] == (1.01, 8.0)
    assert vendors[None] == (20.0, None)


def test_mean_rounding_on_many_values_has_no_double_rounding(spark):
    # 20001 values whose exact mean is 1.0049999750..., which must round to 1.00.
    rows = [(1.005,)] * 20000 + [(0.505,)]
    df = spark.createDataFrame(rows, "d double").agg(F.sum(F.col("d").try_cast("decimal(28,6)")).alias("s"),
                                                     F.count("d").alias("n"))
    from tiered_etl.functions.numbers import round_mean
    value = df.select(round_mean("s", "n").alias("m")).first()["m"]
    exact = (1.005 * 20000 + 0.505) / 20001
    assert value == (math.floor(exact * 100 + 0.5) / 100) == 1.0


def test_gold_tables_from_one_scan_equal_separate_ones(spark):
    import os
    from helpers import data_root
    from tiered_etl.operators.marts import summarize_many
    from tiered_etl.plans.silver import silver_trips
    from tiered_etl.trips import GOLD_MARTS
    silver = silver_trips(spark, os.path.join(data_root(), "odd"))
    _, tables = summarize_many(silver, GOLD_MARTS, by=["ingestion_date"])
    for mart in GOLD_MARTS:
        one = gold_from_silver(silver, mart.name)
        assert sorted(map(tuple, tables[mart.name].collect()), key=repr) == sorted(map(tuple, one.collect()), key=repr)


def test_reconciliation_shows_a_damaged_gold_table(spark):
    from tiered_etl.operators.marts import summarize_many
    from tiered_etl.plans.silver import reconciled, silver_from_bronze
    from tiered_etl.trips import GOLD_MARTS
    silver = silver_from_bronze(bronze(spark, [{"trip_id": str(i), "vendor_id": "AB"[i % 2]} for i in range(6)]))
    gold = summarize_many(silver, GOLD_MARTS, by=["ingestion_date"])[1]
    assert tuple(reconciled(silver, gold).first())[1:] == (6, 6, 6, 6, 6)
    gold["daily_vendor_revenue"] = gold["daily_vendor_revenue"].where("vendor_id = 'A'")
    assert tuple(reconciled(silver, gold).first())[1:] == (6, 3, 6, 6, 6)
