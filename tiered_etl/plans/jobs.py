"""End-to-end batch jobs: bronze to quarantine, validation report, silver, gold and a run record.

A batch is one delivery date.  A job takes parsed bronze rows carrying a `batch`
column (the batch folder's date for raw files, `ingestion_date` for typed rows),
persists them once, and runs four phases:

1. ingestion: one aggregate gives every batch's read, corrupt, valid, invalid
   and per-check counts in a single pass;
2. validation: each batch's rejected rows and its counter report replace the
   batch's earlier quarantine output;
3. transformation: each batch's silver rows (latest valid version per trip)
   replace the batch's silver folder, partitioned by route date then vendor;
4. gold: the four gold tables are rebuilt from the stored silver of the batch,
   each replacing the batch's gold folder, partitioned by route date.

Within a phase the batches are independent Spark jobs submitted concurrently.
Row counts are those of the stored files.
Every run appends one run record (run id, status, step durations, per-batch
counters and output locations), also when it fails.
"""

from __future__ import annotations

import time
import traceback
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tiered_etl.operators import quality
from tiered_etl.operators.marts import Mart, summarize_many
from tiered_etl.plans.checks import valid_rows
from tiered_etl.plans.lines import parse_trip_lines
from tiered_etl.session import stored
from tiered_etl.sources.sinks import (
    BATCH_DIR,
    batch_path,
    path_exists,
    read_layer,
    for_each_batch,
    replace_batches,
    stored_batches,
)
from tiered_etl.trips import (
    BATCH,
    BRONZE_SCHEMA,
    CHECK_NAMES,
    CORRUPT_COLUMN,
    GOLD_MARTS,
    SILVER_PARTITIONS,
    TRIP_RULES,
    TRIP_SCHEMA,
    enrich,
    latest_versions,
)

# Retries after a failed first attempt: ingestion up to 3 times, the gold rebuild up to 2 times.
INGEST_RETRIES = 3
GOLD_RETRIES = 2
RETRY_BACKOFF_SECONDS = 1.0

COUNTER_COLUMNS = ["records_read", "corrupt_records", "valid_rows", "invalid_rows", *CHECK_NAMES]
VALIDATION_COLUMNS = ["valid_rows", "invalid_rows", *CHECK_NAMES]
GOLD_ROW_COLUMNS = [f"{m.name}_rows" for m in GOLD_MARTS]

QUARANTINE_SCHEMA = StructType(list(BRONZE_SCHEMA.fields) + [
    StructField(quality.ERRORS, ArrayType(StringType()), True),
    StructField(quality.REASON, StringType(), True),
])
# Folder of the rejected rows that came together; those of a batch run are in number 0.
DELIVERY = "delivery"
# Column that tells which bronze rows came with the delivery at hand.
ARRIVED = "_arrived"
SILVER_SCHEMA = StructType(list(TRIP_SCHEMA.fields) + [
    StructField("trip_duration_minutes", DoubleType(), True),
    StructField("route_date", DateType(), True),
    StructField("pickup_hour", IntegerType(), True),
    StructField("trip_speed_estimate", DoubleType(), True),
    StructField("fare_per_mile", DoubleType(), True),
])
REPORT_SCHEMA = StructType([StructField(c, LongType(), True) for c in VALIDATION_COLUMNS])
_RUN_BATCH = StructType([StructField("ingestion_date", DateType(), True)]
                        + [StructField(c, LongType(), True) for c in COUNTER_COLUMNS]
                        + [StructField(c, LongType(), True) for c in ["silver_rows", *GOLD_ROW_COLUMNS]])
RUN_SCHEMA = StructType([
    StructField("run_id", StringType(), True),
    StructField("command", StringType(), True),
    StructField("status", StringType(), True),
    StructField("error", StringType(), True),
    StructField("start_time", DoubleType(), True),
    StructField("end_time", DoubleType(), True),
    StructField("steps", ArrayType(StructType([StructField("name", StringType(), True),
                                               StructField("duration_seconds", DoubleType(), True)])), True),
    StructField("batches", ArrayType(_RUN_BATCH), True),
    StructField("outputs", MapType(StringType(), StringType()), True),
])


@dataclass(frozen=True)
class Layout:
    """Folder layout of one deployment's stored layers below `root`."""

    root: str

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/invalid_rows"

    @property
    def reports(self) -> str:
        return f"{self.root}/quarantine/validation_report"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/trips"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    @property
    def runs(self) -> str:
        return f"{self.root}/reports/runs"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress/silver"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/trips"


def gold_schema(mart: Mart) -> StructType:
    """Stored schema of a gold table (without its batch)."""
    types = {"route_date": DateType(), "vendor_id": StringType(), "pickup_zone": StringType(),
             "pickup_hour": IntegerType(), "payment_type": StringType()}
    fields = [StructField(k, types[k], True) for k in mart.keys]
    for m in mart.measures:
        fields.append(StructField(m.name, LongType() if m.kind == "count" else DoubleType(), True))
    return StructType(fields)


def retry(action: Callable[[], object], retries: int, backoff: float = RETRY_BACKOFF_SECONDS):
    """Run `action`; after a failure, try again up to `retries` more times with doubling waits."""
    for attempt in range(retries + 1):
        try:
            return action()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff * 2 ** attempt)
    return None


def bronze_from_records(records: DataFrame) -> DataFrame:
    """Typed bronze rows whose batch is their `ingestion_date`."""
    return records.withColumn(BATCH_DIR, F.col(BATCH))


def bronze_from_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed record lines whose batch is the date of their file's batch folder, with the columns `keep` of the lines."""
    return parse_trip_lines(lines, keep=["batch_date", *keep]).withColumnRenamed("batch_date", BATCH_DIR)


def batch_counters(bronze: DataFrame) -> DataFrame:
    """Per batch: records read, corrupt records, valid, invalid and per-check failures, in one pass."""
    good = quality.all_passed(TRIP_RULES)
    return bronze.groupBy(BATCH_DIR).agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count(CORRUPT_COLUMN).alias("corrupt_records"),
        F.count_if(good).alias("valid_rows"),
        F.count_if(~good).alias("invalid_rows"),
        *[F.count_if(r.failed()).alias(r.name) for r in TRIP_RULES],
    )


def silver_rows_of(bronze: DataFrame) -> DataFrame:
    """Silver rows of every batch: latest valid version per (batch, trip), with `batch` kept last."""
    return enrich(latest_versions(valid_rows(bronze), batch=BATCH_DIR), extra=[BATCH_DIR])


def write_quarantine(spark: SparkSession, bronze: DataFrame, layout: Layout, batches: Sequence,
                     delivery: int | None = None) -> dict:
    """Replace the quarantine of `batches` with their rejected rows; stored rows per batch.

    With the number of a `delivery`, its rejected rows are added to those of the
    others; writing the same delivery again replaces only its own.
    """
    rejected = quality.rejected(bronze, TRIP_RULES).withColumn(DELIVERY, F.lit(delivery or 0))
    return replace_batches(spark, rejected.select(BATCH_DIR, *QUARANTINE_SCHEMA.fieldNames(), DELIVERY),
                           layout.quarantine, batches, BATCH_DIR, [DELIVERY], whole_batch=delivery is None)


def write_reports(spark: SparkSession, counters: dict, layout: Layout, batches: Sequence) -> None:
    """Replace the validation report of `batches`: one JSON record of twelve counters each."""
    rows = [(b, *[int(counters[b][c]) for c in VALIDATION_COLUMNS]) for b in batches]
    schema = StructType([StructField(BATCH_DIR, DateType(), True), *REPORT_SCHEMA.fields])
    replace_batches(spark, spark.createDataFrame(rows, schema), layout.reports, batches, BATCH_DIR, fmt="json")


def write_silver(spark: SparkSession, silver: DataFrame, layout: Layout, batches: Sequence) -> dict:
    """Replace the silver of `batches`, partitioned by route date then vendor; stored rows per batch."""
    return replace_batches(spark, silver, layout.silver, batches, BATCH_DIR, SILVER_PARTITIONS)


def read_silver(spark: SparkSession, layout: Layout, batch=None) -> DataFrame:
    """Stored silver of one batch (or all), with declared types and `batch` from the layout."""
    return read_layer(spark, layout.silver, SILVER_SCHEMA, SILVER_PARTITIONS, batch)


def read_gold(spark: SparkSession, layout: Layout, table: str, batch=None) -> DataFrame:
    mart = next(m for m in GOLD_MARTS if m.name == table)
    return read_layer(spark, layout.gold(table), gold_schema(mart), ["route_date"], batch)


def read_quarantine(spark: SparkSession, layout: Layout, batch=None) -> DataFrame:
    schema = StructType([*QUARANTINE_SCHEMA.fields, StructField(DELIVERY, IntegerType(), True)])
    return read_layer(spark, layout.quarantine, schema, [DELIVERY], batch).drop(DELIVERY)


def read_reports(spark: SparkSession, layout: Layout, batch=None) -> DataFrame:
    return read_layer(spark, layout.reports, REPORT_SCHEMA, (), batch, fmt="json")


def write_gold(spark: SparkSession, layout: Layout, batches: Sequence) -> dict:
    """Rebuild the four gold tables of `batches` from stored silver; stored rows per table and batch.

    Reading a batch that has no stored silver is an error.
    """
    for b in batches:
        if not path_exists(spark, batch_path(layout.silver, b)):
            raise FileNotFoundError(f"no stored silver for batch {b}")
    silver = read_silver(spark, layout, list(batches) or None).filter(F.col(BATCH_DIR).isin(list(batches)))
    marts = {m.name: m for m in GOLD_MARTS}
    # One scan of stored silver feeds all four tables; the shared aggregate is as small as their rows.
    _, tables = summarize_many(silver, GOLD_MARTS, by=[BATCH_DIR], keep=lambda sums: stored(sums, "gold-sums"))

    def build(name: str) -> dict:
        return replace_batches(spark, tables[name], layout.gold(name), batches, BATCH_DIR,
                               list(marts[name].partition_by))
    return for_each_batch(list(marts), build, len(marts))


def _run_record(spark: SparkSession, layout: Layout, run: dict) -> None:
    """Append one run record (its own folder under the run table)."""
    rows = [(run["run_id"], run["command"], run["status"], run.get("error"), run["start_time"],
             run.get("end_time"), run["steps"], run["batches"], run["outputs"])]
    record = spark.createDataFrame(rows, RUN_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{layout.runs}/run_id={run['run_id']}")


def read_runs(spark: SparkSession, layout: Layout) -> DataFrame:
    """All stored run records."""
    schema = StructType([f for f in RUN_SCHEMA.fields if f.name != "run_id"]
                        + [StructField("run_id", StringType(), True)])
    return spark.read.schema(schema).json(layout.runs)


def run_pipeline(spark: SparkSession, bronze: DataFrame, layout: Layout, *, stages: Sequence[str] = (
        "validation", "transformation", "gold"), batches: Sequence | None = None, command: str = "run-pipeline",
        run_id: str | None = None, earlier_steps: Sequence[tuple[str, float]] = (),
        delivery: int | None = None) -> list[dict]:
    """Run the phases over every batch (or `batches`) and return one counter dict per batch.

    `stages` selects which outputs are written: "validation" (quarantine and
    report), "transformation" (silver) and "gold".  The parsed bronze is persisted
    once and released at the end; the run record is appended even on failure.
    `earlier_steps` (name, seconds) came before this job and are recorded with it.
    With the number of a `delivery`, only rows flagged in the column ARRIVED go to
    the quarantine, beside what earlier deliveries left there.
    """
    run = {"run_id": run_id or uuid.uuid4().hex, "command": command, "status": "running",
           "start_time": time.time() - sum(seconds for _, seconds in earlier_steps), "steps": list(earlier_steps), "batches": [], "outputs": {}}
    cached = bronze.persist(StorageLevel.MEMORY_AND_DISK)
    results: dict = {}

    def step(name: str, action: Callable[[], object]):
        started = time.time()
        value = action()
        run["steps"].append((name, round(time.time() - started, 3)))
        return value

    try:
        def ingest():
            rows = batch_counters(cached).collect()
            return {r[BATCH_DIR]: r.asDict() for r in rows}
        counters = step("ingestion", lambda: retry(ingest, INGEST_RETRIES))
        # Requested batches without rows are still replaced, so a rerun never leaves stale output.
        chosen = sorted(counters) if batches is None else sorted(set(batches))
        for b in chosen:
            counters.setdefault(b, {c: 0 for c in COUNTER_COLUMNS})
            results[b] = {"ingestion_date": b, **{c: int(counters[b][c]) for c in COUNTER_COLUMNS}}

        if "validation" in stages:
            def validate():
                new = cached if delivery is None else cached.filter(ARRIVED)
                writes = [lambda: write_quarantine(spark, new, layout, chosen, delivery),
                          lambda: write_reports(spark, counters, layout, chosen)]
                for_each_batch(writes, lambda w: w(), len(writes))
            step("validation", validate)
            run["outputs"].update({"quarantine": layout.quarantine, "validation_report": layout.reports})
        if "transformation" in stages:
            silver = silver_rows_of(cached.drop(ARRIVED))
            for b, n in step("transformation", lambda: write_silver(spark, silver, layout, chosen)).items():
                results[b]["silver_rows"] = n
            run["outputs"]["silver"] = layout.silver
        if "gold" in stages:
            gold = step("gold", lambda: retry(lambda: write_gold(spark, layout, chosen), GOLD_RETRIES))
            for name, per_batch in gold.items():
                for b, n in per_batch.items():
                    results[b][f"{name}_rows"] = n
            run["outputs"].update({f"gold.{m.name}": layout.gold(m.name) for m in GOLD_MARTS})
        run["status"] = "succeeded"
    except Exception:
        run["status"] = "failed"
        run["error"] = traceback.format_exc()
        raise
    finally:
        cached.unpersist()
        run["end_time"] = time.time()
        run["batches"] = [tuple(r.get(f.name) for f in _RUN_BATCH.fields) for r in results.values()]
        _run_record(spark, layout, run)
    return list(results.values())


def rebuild_gold(spark: SparkSession, layout: Layout, batches: Sequence | None = None) -> DataFrame:
    """Rebuild the gold tables of stored silver batches (all by default), without a run record.

    Returns, per batch and table, the stored row count and the sum of its trip counts.
    A requested batch without stored silver is an error.
    """
    chosen = stored_batches(spark, layout.silver) if batches is None else sorted(set(batches))
    write_gold(spark, layout, chosen)
    return gold_summary(spark, layout, chosen)


def gold_summary(spark: SparkSession, layout: Layout, batches: Sequence) -> DataFrame:
    """Per batch and gold table, the stored row count and the sum of its trip counts."""
    result = None
    for mart in GOLD_MARTS:
        stored = read_gold(spark, layout, mart.name).filter(F.col(BATCH_DIR).isin(list(batches)))
        summary = stored.groupBy(F.col(BATCH_DIR).alias("ingestion_date")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("trip_count").cast("bigint").alias("trips"))
        summary = summary.select("ingestion_date", F.lit(mart.name).alias("table_name"), "rows", "trips")
        result = summary if result is None else result.unionByName(summary)
    return result


PROGRESS_SCHEMA = StructType([
    StructField("batch", DateType(), True),
    StructField("run_id", StringType(), True),
    StructField("finished_at", DoubleType(), True),
    StructField("rows", LongType(), True),
])


def finished_batches(spark: SparkSession, layout: Layout) -> DataFrame:
    """Durable markers of batches whose silver was completely written (one row per finish)."""
    if not path_exists(spark, layout.progress):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).json(layout.progress)


def resume_silver(spark: SparkSession, bronze: DataFrame, layout: Layout, *, max_batches: int | None = None,
                  batches_per_commit: int = 7, run_id: str | None = None) -> list:
    """Store silver batch by batch in ascending date order, skipping batches already finished.

    Batches are committed in groups of `batches_per_commit`: the group's silver
    folders are replaced in one write, then one marker per batch is appended to
    the progress table.  A run stopped before the markers are written leaves its
    group unrecorded, so the next run replaces those folders again; no partial or
    duplicate rows survive.  `max_batches` bounds the work of one run.
    Returns the batches finished by this run.
    """
    run_id = run_id or uuid.uuid4().hex
    done = {r["batch"] for r in finished_batches(spark, layout).select("batch").distinct().collect()}
    cached = bronze.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        every = sorted(r[0] for r in cached.select(BATCH_DIR).distinct().collect())
        todo = [b for b in every if b not in done]
        if max_batches is not None:
            todo = todo[:max_batches]
        silver = silver_rows_of(cached)
        for start in range(0, len(todo), max(1, batches_per_commit)):
            group = todo[start:start + max(1, batches_per_commit)]
            rows = replace_batches(spark, silver, layout.silver, group, BATCH_DIR, SILVER_PARTITIONS)
            markers = [(b, run_id, time.time(), rows[b]) for b in group]
            spark.createDataFrame(markers, PROGRESS_SCHEMA).coalesce(1).write.mode("append").json(layout.progress)
    finally:
        cached.unpersist()
    return todo


def layer_fingerprint(stored: DataFrame, by: str = BATCH_DIR) -> DataFrame:
    """Per batch: row count and an order-independent hash sum of all columns, to compare two states."""
    columns = [c for c in stored.columns if c != by]
    return stored.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                                  F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("fingerprint"))
