"""Stored layers: replacement on rerun, empty and missing batches, declared types, run records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from helpers import at, bronze
from tiered_etl.plans.jobs import (
    Layout,
    bronze_from_records,
    read_gold,
    read_quarantine,
    read_reports,
    read_runs,
    read_silver,
    rebuild_gold,
    run_pipeline,
)
from tiered_etl.sources.sinks import path_exists, read_layer, replace_batches

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _rows():
    return [
        {"trip_id": "a", "vendor_id": "0042"},
        {"trip_id": "b", "vendor_id": "NRT"},
        {"trip_id": "c", "vendor_id": None},
        {"trip_id": "d", "vendor_id": "NRT", "fare_amount": -1.0},
        {"trip_id": "e", "ingestion_date": D2, "tpep_pickup_datetime": at(2, 7), "tpep_dropoff_datetime": at(2, 8)},
    ]


def test_pipeline_stores_every_layer_with_declared_types(spark, scratch):
    layout = Layout(scratch)
    counters = run_pipeline(spark, bronze_from_records(bronze(spark, _rows())), layout, run_id="r1")
    by_batch = {c["ingestion_date"]: c for c in counters}
    assert (by_batch[D1]["records_read"], by_batch[D1]["invalid_rows"], by_batch[D1]["silver_rows"]) == (4, 1, 3)
    assert by_batch[D2]["daily_vendor_revenue_rows"] == 1
    vendors = {r["vendor_id"] for r in read_silver(spark, layout, D1).collect()}
    assert vendors == {"0042", "NRT", None}
    assert read_silver(spark, layout).schema["vendor_id"].dataType.simpleString() == "string"
    assert read_quarantine(spark, layout).select("validation_reason").first()[0] == "fare_non_negative"
    assert {r["ingestion_date"] for r in read_runs(spark, layout).select(F.explode("batches.ingestion_date")
                                                                          .alias("ingestion_date")).collect()} == {D1, D2}


def test_rerun_replaces_whole_batch_and_leaves_others(spark, scratch):
    layout = Layout(scratch)
    full = bronze_from_records(bronze(spark, _rows()))
    run_pipeline(spark, full, layout)
    d2_before = sorted(map(tuple, read_silver(spark, layout, D2).collect()))
    shrunk = full.filter(F.col("vendor_id").isNull() | (F.col("vendor_id") != "NRT"))
    run_pipeline(spark, shrunk.filter(F.col("batch") == F.lit(D1)), layout, batches=[D1])
    vendors = {r["vendor_id"] for r in read_silver(spark, layout, D1).collect()}
    assert vendors == {"0042", None}
    assert sorted(map(tuple, read_silver(spark, layout, D2).collect())) == d2_before
    # The NRT rejected row is gone from the quarantine too: the batch now has none, yet stays readable.
    assert read_quarantine(spark, layout, D1).count() == 0


def test_batch_without_valid_rows_stays_readable(spark, scratch):
    layout = Layout(scratch)
    df = bronze(spark, [{"trip_id": "x", "fare_amount": -5.0}])
    run_pipeline(spark, bronze_from_records(df), layout)
    assert read_silver(spark, layout, D1).count() == 0
    assert read_gold(spark, layout, "daily_vendor_revenue", D1).count() == 0


def test_missing_batch_is_an_error(spark, scratch):
    layout = Layout(scratch)
    run_pipeline(spark, bronze_from_records(bronze(spark, _rows())), layout, stages=("transformation",))
    with pytest.raises(Exception):
        read_silver(spark, layout, dt.date(2030, 1, 1)).collect()
    with pytest.raises(FileNotFoundError):
        rebuild_gold(spark, layout, [dt.date(2030, 1, 1)])
    rebuilt = {(r["ingestion_date"], r["table_name"]): r["trips"] for r in rebuild_gold(spark, layout).collect()}
    assert rebuilt[(D1, "pickup_hour_trends")] == 3 and rebuilt[(D2, "payment_type_summary")] == 1


def test_failed_run_still_records(spark, scratch):
    layout = Layout(scratch)
    broken = bronze_from_records(bronze(spark, _rows())).withColumn(
        "trip_distance", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        run_pipeline(spark, broken, layout, run_id="broken")
    run = read_runs(spark, layout).first()
    assert (run["run_id"], run["status"]) == ("broken", "failed")


def test_retry_gives_up_after_the_allowed_retries():
    from tiered_etl.plans.jobs import retry
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("made-up failure for the test")
        return "ok"
    assert retry(flaky, 2, backoff=0.0) == "ok" and len(calls) == 3
    attempts = []

    def broken():
        attempts.append(1)
        raise RuntimeError("made-up failure for the test")
    with pytest.raises(RuntimeError):
        retry(broken, 3, backoff=0.0)
    assert len(attempts) == 4


def test_leaf_only_overwrite_keeps_partitions_the_rerun_does_not_produce(spark, scratch):
    from tiered_etl.sources.sinks import read_layer, replace_batches
    rows = spark.createDataFrame([(D1, "A", 1), (D1, "B", 2), (D2, "A", 3)], "batch date, vendor string, n int")
    schema = rows.drop("batch").schema
    replace_batches(spark, rows, scratch, [D1, D2], "batch", ["vendor"])
    replace_batches(spark, rows.filter("vendor = 'A' AND batch = DATE'2024-01-01'"), scratch, [D1], "batch",
                    ["vendor"], whole_batch=False)
    kept = sorted((r["batch"], r["vendor"]) for r in read_layer(spark, scratch, schema, ["vendor"]).collect())
    assert kept == [(D1, "A"), (D1, "B"), (D2, "A")]
    replace_batches(spark, rows.filter("vendor = 'A' AND batch = DATE'2024-01-01'"), scratch, [D1], "batch",
                    ["vendor"])
    replaced = sorted((r["batch"], r["vendor"]) for r in read_layer(spark, scratch, schema, ["vendor"]).collect())
    assert replaced == [(D1, "A"), (D2, "A")]


def test_validation_alone_stores_no_silver_or_gold(spark, scratch):
    layout = Layout(scratch)
    counters = run_pipeline(spark, bronze_from_records(bronze(spark, _rows())), layout, stages=("validation",), run_id="v")
    assert {c["ingestion_date"]: (c["valid_rows"], c["invalid_rows"], c["fare_non_negative"]) for c in counters} == {D1: (3, 1, 1), D2: (1, 0, 0)}
    assert read_quarantine(spark, layout, D1).count() == 1 and read_quarantine(spark, layout, D2).count() == 0
    assert {(r["batch"], r["valid_rows"]) for r in read_reports(spark, layout).collect()} == {(D1, 3), (D2, 1)}
    assert not path_exists(spark, layout.silver) and not path_exists(spark, f"{scratch}/gold")
    assert set(read_runs(spark, layout).first()["outputs"]) == {"quarantine", "validation_report"}


def test_one_batch_is_replaced_and_read_without_the_others(spark, scratch):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    schema = StructType([StructField("n", IntegerType()), StructField("place", StringType())])

    def write(rows, batches):
        return replace_batches(spark, spark.createDataFrame(rows, "n int, place string, batch date"), f"{scratch}/layer", batches, "batch", ["place"])

    assert write([(1, "a", days[0]), (2, "b", days[0]), (3, "a", days[1])], days) == dict(zip(days, (2, 1, 0)))
    assert write([(4, "", days[0]), (5, "a", days[1])], days[:1]) == {days[0]: 1}
    assert write([], days[2:]) == {days[2]: 0}
    found = read_layer(spark, f"{scratch}/layer", schema, ["place"], [days[0], days[2]])
    assert [tuple(r) for r in found.select("n", "place", "batch").collect()] == [(4, "", days[0])]
    assert [r.n for r in read_layer(spark, f"{scratch}/layer", schema, ["place"]).orderBy("n").collect()] == [3, 4]
