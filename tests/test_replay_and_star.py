"""Quarantine replay, the star schema and the made-up batch run, on small tables with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import at, bronze
from tiered_etl.plans.jobs import Layout, bronze_from_lines, read_gold, read_quarantine, read_silver, run_pipeline
from tiered_etl.plans.replay import repair_numbers, replay
from tiered_etl.plans.silver import silver_from_bronze
from tiered_etl.plans.star import add_to_star, named_facts
from tiered_etl.trips import TRIP_COLUMNS

DAY = dt.date(2024, 1, 1)


def _line(**changed: str) -> str:
    fields = dict.fromkeys(TRIP_COLUMNS, "") | {
        "trip_id": "t", "vendor_id": "CMT", "tpep_pickup_datetime": "2024-01-01 08:00:00", "tpep_dropoff_datetime": "2024-01-01 08:30:00",
        "passenger_count": "1", "trip_distance": "5.0", "fare_amount": "10.0", "payment_type": "card", "ingestion_date": "2024-01-01"}
    return ",".join((fields | changed).values())


def _bronze(spark, lines: list[str]):
    rows = [("f.csv", i, line, DAY) for i, line in enumerate(lines)]
    return bronze_from_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string, batch_date date"))


def test_only_records_with_one_mendable_change_per_number_are_repaired(spark):
    lines = {  # deliberately corrupted numbers, made up for the test
        "zeros": _line(trip_id="zeros", passenger_count="2.00"),
        "dollar": _line(trip_id="dollar", fare_amount="$12.5", tip_amount='"3,40"'),
        "fails": _line(trip_id="fails", fare_amount="$-5"),
        "half": _line(trip_id="half", passenger_count="2.5"),
        "both": _line(trip_id="both", fare_amount='"$12,40"'),
        "endless": _line(trip_id="endless", extra="$Infinity"),
        "no_number": _line(trip_id="no_number", extra="$NaN"),
        "distance": _line(trip_id="distance", fare_amount="$1", trip_distance="$5"),
        "short": "short,$1",
        "clean": _line(trip_id="clean"),
    }
    rows = {r["trip_id"]: r for r in repair_numbers(_bronze(spark, list(lines.values()))).collect()}
    assert {k for k, r in rows.items() if r["repaired"]} == {"zeros", "dollar", "fails"}
    assert rows["zeros"]["passenger_count"] == 2 and rows["zeros"]["_corrupt_record"] is None
    assert (rows["dollar"]["fare_amount"], rows["dollar"]["tip_amount"]) == (12.5, 3.4)
    assert rows["both"]["_corrupt_record"] == lines["both"] and rows["clean"]["_corrupt_record"] is None


def test_replay_moves_recovered_records_and_changes_nothing_when_repeated(spark, scratch):
    layout = Layout(scratch)
    rows = _bronze(spark, [_line(trip_id="a"), _line(trip_id="b", fare_amount="$7.25"), _line(trip_id="c", fare_amount="$-5"),
                           _line(trip_id="d", passenger_count="x")])
    run_pipeline(spark, rows, layout)
    assert replay(spark, rows, layout, "first") == {DAY: 2}
    quarantined = {r["trip_id"]: r["validation_reason"] for r in read_quarantine(spark, layout).collect()}
    assert set(quarantined) == {"c", "d"} and "fare_non_negative" in quarantined["c"]
    assert {r["trip_id"] for r in read_silver(spark, layout).collect()} == {"a", "b"}
    assert read_gold(spark, layout, "daily_vendor_revenue").first()["total_fare"] == 17.25
    assert replay(spark, rows, layout, "second") == {}


def test_star_schema_merges_spellings_and_keeps_keys_when_a_batch_is_added(spark, scratch):
    first = silver_from_bronze(bronze(spark, [
        {"trip_id": "a", "pickup_zone": "Midtown", "dropoff_zone": " midtown ", "payment_type": "card"},
        {"trip_id": "b", "pickup_zone": "Midtown", "dropoff_zone": None, "payment_type": " card", "vendor_id": None},
        {"trip_id": "c", "pickup_zone": "", "dropoff_zone": "Uptown", "payment_type": None, "vendor_id": ""}]))
    add_to_star(spark, first, scratch)
    before = {r["trip_id"]: r for r in named_facts(spark, scratch).collect()}
    assert before["a"]["pickup_zone_key"] == before["a"]["dropoff_zone_key"] and before["a"]["dropoff_zone"] == "Midtown"
    assert before["b"]["dropoff_zone"] is None and before["b"]["dropoff_zone_key"] != before["c"]["pickup_zone_key"]
    assert (before["b"]["vendor_id"], before["c"]["vendor_id"], before["c"]["pickup_zone"]) == (None, "", "")
    assert before["a"]["payment_type"] == before["b"]["payment_type"] == " CARD"  # a tie goes to the first in order
    later = {"ingestion_date": dt.date(2024, 1, 2), "tpep_pickup_datetime": at(2, 7), "tpep_dropoff_datetime": at(2, 8)}
    add_to_star(spark, silver_from_bronze(bronze(spark, [
        {"trip_id": t, "pickup_zone": "MIDTOWN", "dropoff_zone": "MIDTOWN", **later} for t in "de"])), scratch)
    after = {r["trip_id"]: r for r in named_facts(spark, scratch).collect()}
    assert set(after) == set("abcde") and {after[t]["pickup_zone"] for t in "abde"} == {"MIDTOWN"}
    assert all(after[t][f"{c}_key"] == before[t][f"{c}_key"] for t in "abc" for c in ("pickup_zone", "vendor_id", "payment_type"))
