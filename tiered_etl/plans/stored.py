"""Queries that run the batch jobs into a fresh work folder and read back what they stored.

Each function takes (spark, tables_root): it reads the delivered tables, runs a
job into a new folder below the session's checkpoint directory, and returns the
stored result read back with declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered_etl.plans.jobs import (
    GOLD_ROW_COLUMNS,
    QUARANTINE_SCHEMA,
    SILVER_SCHEMA,
    VALIDATION_COLUMNS,
    Layout,
    bronze_from_lines,
    bronze_from_records,
    read_gold,
    read_quarantine,
    read_reports,
    read_runs,
    read_silver,
    run_pipeline,
)
from tiered_etl.session import new_work_dir
from tiered_etl.sources.sinks import BATCH_DIR
from tiered_etl.sources.tables import trip_lines, trip_records
from tiered_etl.trips import GOLD_MARTS, SILVER_PARTITIONS

RUN_COUNTER_COLUMNS = ["records_read", "corrupt_records", "valid_rows", "invalid_rows", "silver_rows",
                       *GOLD_ROW_COLUMNS]


def _layout(spark: SparkSession, name: str) -> Layout:
    return Layout(new_work_dir(spark, name))


def run_counters(spark: SparkSession, layout: Layout, run_id: str, columns: list[str]) -> DataFrame:
    """Per-batch counters of one stored run record."""
    runs = read_runs(spark, layout).filter(F.col("run_id") == F.lit(run_id))
    per_batch = runs.select(F.explode("batches").alias("b"))
    return per_batch.select(F.col("b.ingestion_date").alias("ingestion_date"),
                            *[F.col(f"b.{c}").alias(c) for c in columns])


def partition_counts(silver: DataFrame) -> DataFrame:
    """Rows per stored silver partition: (batch, route date, vendor)."""
    return (silver.groupBy(F.col(BATCH_DIR).alias("ingestion_date"), *SILVER_PARTITIONS)
            .agg(F.count(F.lit(1)).alias("rows")))


def quarantine_write(spark: SparkSession, root: str) -> DataFrame:
    """Store every batch's rejected rows with their reasons, and read the quarantine back."""
    layout = _layout(spark, "quarantine")
    run_pipeline(spark, bronze_from_records(trip_records(spark, root)), layout, stages=("validation",),
                 command="validate-only")
    return read_quarantine(spark, layout).select(*QUARANTINE_SCHEMA.fieldNames())


def validation_report_write(spark: SparkSession, root: str) -> DataFrame:
    """Store every batch's validation counters beside its quarantine, and read the reports back."""
    layout = _layout(spark, "validation-report")
    run_pipeline(spark, bronze_from_records(trip_records(spark, root)), layout, stages=("validation",),
                 command="validate-only")
    return read_reports(spark, layout).select(F.col(BATCH_DIR).alias("ingestion_date"), *VALIDATION_COLUMNS)


def silver_write(spark: SparkSession, root: str) -> DataFrame:
    """Store silver per batch, partitioned by route date then vendor, and read it back."""
    layout = _layout(spark, "silver")
    run_pipeline(spark, bronze_from_records(trip_records(spark, root)), layout, stages=("transformation",),
                 command="silver")
    return read_silver(spark, layout).select(*SILVER_SCHEMA.fieldNames())


def gold_write(spark: SparkSession, root: str) -> DataFrame:
    """Store the four gold tables per batch, partitioned by route date, and count stored rows."""
    layout = _layout(spark, "gold")
    run_pipeline(spark, bronze_from_records(trip_records(spark, root)), layout,
                 stages=("transformation", "gold"), command="gold")
    tables = None
    for mart in GOLD_MARTS:
        counts = (read_gold(spark, layout, mart.name)
                  .groupBy(F.col(BATCH_DIR).alias("ingestion_date"), "route_date")
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(mart.name).alias("table_name"), "ingestion_date", "route_date", "rows"))
        tables = counts if tables is None else tables.unionByName(counts)
    return tables


def run_audit_record(spark: SparkSession, root: str) -> DataFrame:
    """Run every batch of typed bronze through all layers and return the stored run record's counts."""
    layout = _layout(spark, "run-audit")
    run_id = "audit"
    run_pipeline(spark, bronze_from_records(trip_records(spark, root)), layout, run_id=run_id)
    return run_counters(spark, layout, run_id, RUN_COUNTER_COLUMNS)


def trip_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Take every delivered batch from raw lines through all layers; return the run's counters."""
    layout = _layout(spark, "batch-run")
    run_id = "batch-run"
    run_pipeline(spark, bronze_from_lines(trip_lines(spark, root)), layout, run_id=run_id)
    return run_counters(spark, layout, run_id, RUN_COUNTER_COLUMNS)


def trip_batch_validate_only(spark: SparkSession, root: str) -> DataFrame:
    """Ingest and validate every delivered batch; write quarantine, reports and a run record only."""
    layout = _layout(spark, "validate-only")
    run_id = "validate-only"
    run_pipeline(spark, bronze_from_lines(trip_lines(spark, root)), layout, stages=("validation",),
                 command="validate-only", run_id=run_id)
    return run_counters(spark, layout, run_id, VALIDATION_COLUMNS)
