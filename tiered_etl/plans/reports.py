"""Monitoring queries over run reports: read, latest-N summary, incomplete runs, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiered_etl.sources.reports import VALIDATION_COUNTERS, file_name, qualifying, report_fields
from tiered_etl.sources.tables import run_reports

READ_COLUMNS = ["report_path", "ingestion_date", "start_time", "end_time", "step_count", "records_read",
                "corrupt_records", "valid_rows", "invalid_rows", "silver_rows", "gold_tables"]


def parsed_reports(reports: DataFrame) -> DataFrame:
    """Qualifying reports, one row each, with their fields."""
    return report_fields(qualifying(reports))


def run_report_read(spark: SparkSession, root: str) -> DataFrame:
    """One row per qualifying run report, with its counters."""
    return parsed_reports(run_reports(spark, root)).select(*READ_COLUMNS)


def latest_runs(reports: DataFrame, limit: int = 5) -> DataFrame:
    """The `limit` qualifying reports with the greatest file names (ties: greatest path first).

    Broken files are skipped before the limit, so the summary returns `limit`
    rows whenever that many reports qualify.  Spark plans the ordered limit as
    a top-k on each partition, merged on one node: only `limit` rows move.
    """
    parsed = parsed_reports(reports).withColumn("_file", file_name(F.col("report_path")))
    top = parsed.orderBy(F.col("_file").desc(), F.col("report_path").desc()).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("_file").desc(), F.col("report_path").desc())).cast("int"))
    return ranked.select("rank", "report_path", "ingestion_date", "step_count", "records_read", "valid_rows",
                         "invalid_rows", "silver_rows")


def latest_run_reports(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    """Summary of the newest `limit` qualifying run reports."""
    return latest_runs(run_reports(spark, root), limit)


def incomplete_runs(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying runs that recorded ingestion but no gold outputs."""
    parsed = parsed_reports(run_reports(spark, root))
    return (parsed.filter(F.col("has_ingestion") & ~F.col("has_gold"))
            .select("report_path", "ingestion_date", "step_count", "last_step"))


def run_step_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per step name: entries, total, mean and largest duration over qualifying reports."""
    parsed = parsed_reports(run_reports(spark, root))
    steps = parsed.select(F.explode("steps").alias("s")).select(
        F.col("s.name").alias("step_name"), F.col("s.duration_seconds").try_cast("double").alias("d"))
    return steps.groupBy("step_name").agg(
        F.count(F.lit(1)).alias("step_runs"), F.sum("d").alias("total_seconds"),
        F.avg("d").alias("avg_seconds"), F.max("d").alias("max_seconds"))


def validation_counter_history(spark: SparkSession, root: str) -> DataFrame:
    """Per batch date, the validation counters of its newest qualifying report.

    Newest is the greatest end time (NULL lowest), then the greatest path; it is
    picked with one `max` over an ordering struct per batch date.
    """
    parsed = parsed_reports(run_reports(spark, root))
    eligible = parsed.filter(F.col("ingestion_date").isNotNull() & F.col("has_validation"))
    order = F.struct(F.col("end_time").isNotNull().alias("_has_end"), F.col("end_time").alias("_end"),
                     F.col("report_path").alias("report_path"), *[F.col(c) for c in VALIDATION_COUNTERS])
    best = eligible.groupBy("ingestion_date").agg(F.max(order).alias("_b"))
    return best.select("ingestion_date", F.col("_b.report_path").alias("report_path"),
                       *[F.col(f"_b.{c}").alias(c) for c in VALIDATION_COUNTERS])
