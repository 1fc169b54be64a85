"""Approximate queries against exact values computed in Python from the same rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from helpers import data_root
from tiered_etl.plans import profiles
from tiered_etl.plans.silver import silver_trips
from tiered_etl.sources.tables import trip_records


def test_fare_per_mile_quantile_ranks(spark):
    root = os.path.join(data_root(), "sf0.01")
    values = defaultdict(list)
    for r in silver_trips(spark, root).select("vendor_id", "fare_per_mile").collect():
        v = r["fare_per_mile"]
        if v is not None and math.isfinite(v):
            values[r["vendor_id"]].append(v)
    got = {r["vendor_id"]: r for r in profiles.fare_per_mile_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for vendor, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[vendor]["n_values"] == n
        for q, column in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, x in enumerate(vs) if x == got[vendor][column]]
            assert any(abs(r - math.ceil(q * n)) <= 0.01 * n for r in ranks), (vendor, column)


def test_distinct_trips_exact_when_small_and_close_otherwise(spark):
    root = os.path.join(data_root(), "sf0.1")
    rows = trip_records(spark, root)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in rows.groupBy("ingestion_date", "pickup_zone").agg(
        F.count(F.lit(1)), F.countDistinct("trip_id")).collect()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in profiles.distinct_trips_per_zone_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for key, (n_rows, distinct) in exact.items():
        assert got[key][0] == n_rows
        if distinct < 100:
            assert got[key][1] == distinct, key
        else:
            assert abs(got[key][1] - distinct) <= 0.05 * distinct, key


def test_sketch_path_on_a_large_group(spark):
    # Made-up ids: one group with 20,000 distinct values (repeated), and small groups with NULLs.
    big = spark.range(60_000).select(F.lit("big").alias("g"), (F.col("id") % 20_000).cast("string").alias("v"))
    small = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", None), (None, "x"), (None, "y")], "g string, v string")
    got = {r["g"]: (r["rows"], r["approx_distinct"]) for r in
           profiles.approx_distinct(big.unionByName(small), ["g"], "v").collect()}
    assert got["a"] == (3, 1) and got[None] == (2, 2)
    rows, estimate = got["big"]
    assert rows == 60_000 and abs(estimate - 20_000) <= 0.05 * 20_000
