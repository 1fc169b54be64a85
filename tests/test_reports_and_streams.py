"""Run-report parsing on made-up report files, and streaming counters across a restart."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from helpers import data_root
from tiered_etl.plans.checks import check_counters
from tiered_etl.plans.reports import latest_runs, parsed_reports
from tiered_etl.sources.tables import trip_records
from tiered_etl.streaming.counters import read_counters, run_counter_stream


def _report(day: str, end: float, **stats) -> str:
    return json.dumps({"ingestion_date": day, "start_time": end - 5, "end_time": end,
                       "steps": [{"name": "ingestion", "duration_seconds": 1.5}], "stats": stats}, indent=2)


def test_reports_skip_broken_and_misnamed_files(spark):
    # Report files made up for the test.
    rows = [
        ("/r/a/pipeline_metrics_20250101T000000Z.json", _report("2024-12-31", 10.0, ingestion={"records_read": 5})),
        ("/r/a/pipeline_metrics_20250102T000000Z.json", _report("2025-01-01", 20.0)[:40]),
        ("/r/b/pipeline_metrics_20250103T000000Z.json", ""),
        ("/r/b/pipeline_metrics_20250104T000000Z.json.tmp", _report("2025-01-03", 30.0)),
        ("/r/b/other_20250105T000000Z.json", _report("2025-01-04", 40.0)),
        ("/r/c/pipeline_metrics_20250101T000000Z.json", "[1, 2]"),
        ("/r/c/pipeline_metrics_20241231T000000Z.json", _report("2024-12-30", 5.0, validation={"valid_rows": 3})),
    ]
    df = spark.createDataFrame([(p, dt.datetime(2025, 1, 1), b) for p, b in rows],
                               "report_path string, modified_at timestamp, body string")
    parsed = {r["report_path"]: r for r in parsed_reports(df).collect()}
    assert set(parsed) == {rows[0][0], rows[6][0]}
    assert parsed[rows[0][0]]["records_read"] == 5 and parsed[rows[0][0]]["step_count"] == 1
    latest = [r["report_path"] for r in latest_runs(df, 5).orderBy("rank").collect()]
    assert latest == [rows[0][0], rows[6][0]]


def test_stream_counters_survive_restart(spark, scratch):
    rows = trip_records(spark, os.path.join(data_root(), "odd"))
    source, output, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    wave = F.pmod(F.xxhash64(*rows.columns), F.lit(2))
    rows.filter(wave == 0).repartition(3).write.parquet(source)
    run_counter_stream(spark, source, output, checkpoint)
    rows.filter(wave == 1).repartition(2).write.mode("append").parquet(source)
    run_counter_stream(spark, source, output, checkpoint)
    run_counter_stream(spark, source, output, checkpoint)
    got = sorted(map(tuple, read_counters(spark, output).collect()))
    want = sorted(map(tuple, check_counters(rows).collect()))
    assert got == want


def test_report_files_are_read_from_runner_folders(spark, scratch):
    from tiered_etl.sources.reports import read_report_files
    # Report files made up for the test.
    files = {
        "runner-a/pipeline_metrics_20250101T000000Z.json": _report("2024-12-31", 10.0, gold={"t": {"rows": 1}}),
        "runner-a/pipeline_metrics_20250102T000000Z.json": _report("2025-01-01", 20.0)[:30],
        "runner-b/pipeline_metrics_20250101T000000Z.json": _report("2024-12-30", 9.0),
        "runner-b/pipeline_metrics_20250103T000000Z.json.tmp": _report("2025-01-02", 30.0),
        "runner-b/notes_20250104T000000Z.json": _report("2025-01-03", 40.0),
    }
    for name, body in files.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(body)
    found = read_report_files(spark, scratch)
    names = sorted(r["report_path"].split(scratch)[-1].lstrip("/") for r in found.collect())
    assert names == sorted(n for n in files if n.endswith(".json") and "pipeline_metrics_" in n)
    parsed = {r["report_path"].split("/")[-2]: r for r in parsed_reports(found).collect()}
    assert set(parsed) == {"runner-a", "runner-b"}
    assert parsed["runner-a"]["gold_tables"] == 1 and parsed["runner-b"]["gold_tables"] == 0
