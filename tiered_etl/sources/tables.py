"""Readers for the tables a deployment provides, one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `name` under `root` (`<root>/<name>.parquet`)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips already loaded under the declared schema, with `_corrupt_record`."""
    return read_table(spark, root, "trip_records")


def trip_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw bronze CSV lines: file_name, line_no, line, batch_date."""
    return read_table(spark, root, "trip_lines")


def run_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run-report files found in the reports folders: report_path, modified_at, body."""
    return read_table(spark, root, "run_reports")
