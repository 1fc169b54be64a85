"""Quarantined records that are wrong only in the format of a number, repaired and brought into silver and gold.

A replay finds such records in the stored quarantine and runs their batches again
with the repair in place.  This replaces each batch's quarantine, silver and gold as
a whole, so recovered records leave the quarantine, the others keep their reasons,
and a second replay finds nothing to do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered_etl.functions.csv_fields import field_text, parse_failed, plain_amount, split_fields, typed_value, without_zero_fraction
from tiered_etl.operators.marts import aggregate, sum_of
from tiered_etl.plans.jobs import Layout, bronze_from_lines, read_quarantine, read_silver, run_pipeline
from tiered_etl.plans.stored import run_counters
from tiered_etl.session import new_work_dir
from tiered_etl.sources.sinks import BATCH_DIR
from tiered_etl.sources.tables import trip_lines
from tiered_etl.trips import CORRUPT_COLUMN, TRIP_SCHEMA

AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]
REPAIRED = "repaired"


def repair_numbers(bronze: DataFrame) -> DataFrame:
    """Bronze rows with corrupt records mended where one change to each unreadable number is enough; adds `repaired`.

    passenger_count may lose a fraction of zeros.  An amount may lose a leading '$' or
    have a decimal comma, and must then be finite.  A record with another fault, or
    with the wrong number of fields, stays as it is.
    """
    fields = list(enumerate(TRIP_SCHEMA.fields))
    raw = bronze.withColumn("_raw", split_fields(F.col(CORRUPT_COLUMN)))
    # Texts, then numbers, then the flag: each is generated once, which keeps the code within the JVM's method size.
    texts = raw.withColumns({f"_t{i}": field_text(F.try_element_at("_raw", F.lit(i + 1))) for i, _ in fields})
    plain = {f.name: plain_amount(F.col(f"_t{i}")) for i, f in fields if f.name in AMOUNTS}
    plain |= {f.name: without_zero_fraction(F.col(f"_t{i}")) for i, f in fields if f.name == "passenger_count"}
    mended = texts.withColumns({f"_p_{c}": text for c, text in plain.items()})
    mended = mended.withColumns({f"_v_{c}": typed_value(F.col(f"_p_{c}"), TRIP_SCHEMA[c].dataType) for c in plain})
    faults = []
    for i, f in fields:
        failed = parse_failed(F.col(f"_t{i}"), F.col(f.name))
        finite = F.abs(F.col(f"_v_{f.name}")) < float("inf") if f.name in plain else F.lit(False)  # NaN is above infinity
        faults.append(failed & ~F.coalesce(finite, F.lit(False)))
    whole = F.col(CORRUPT_COLUMN).isNotNull() & (F.size("_raw") == len(fields))
    flagged = mended.withColumn(REPAIRED, F.coalesce(whole & ~reduce(lambda a, b: a | b, faults), F.lit(False)))
    changed = {c: F.when(F.col(REPAIRED), F.coalesce(F.col(c), F.col(f"_v_{c}"))).otherwise(F.col(c)) for c in plain}
    changed[CORRUPT_COLUMN] = F.when(~F.col(REPAIRED), F.col(CORRUPT_COLUMN))
    return flagged.withColumns(changed).select(*bronze.columns, REPAIRED)


def replay(spark: SparkSession, bronze: DataFrame, layout: Layout, run_id: str) -> dict:
    """Run the batches that have repairable records in quarantine again, repaired; records repaired per batch.

    `bronze` holds all parsed rows of the stored batches.  Without such a record
    nothing is run or changed.
    """
    found = repair_numbers(read_quarantine(spark, layout)).filter(REPAIRED).groupBy(BATCH_DIR).count()
    repaired = {r[0]: r[1] for r in found.collect()}  # one row per batch
    if repaired:
        batches = sorted(repaired)
        rows = repair_numbers(bronze.filter(F.col(BATCH_DIR).isin(batches))).drop(REPAIRED)
        run_pipeline(spark, rows, layout, batches=batches, command="replay-quarantine", run_id=run_id)
    return repaired


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Process every delivered batch, replay its quarantine, and compare quarantine and silver before and after."""
    layout = Layout(new_work_dir(spark, "quarantine-replay"))
    bronze = bronze_from_lines(trip_lines(spark, root))
    run_pipeline(spark, bronze, layout, run_id="delivered")
    repaired = replay(spark, bronze, layout, "replayed")
    repairs = spark.createDataFrame(list(repaired.items()), "ingestion_date date, repaired_records bigint")
    counters = ["invalid_rows", "silver_rows"]
    before = run_counters(spark, layout, "delivered", counters).toDF("ingestion_date", "quarantined_before", "silver_before")
    after = run_counters(spark, layout, "replayed", counters)
    fares = aggregate(read_silver(spark, layout), [BATCH_DIR], [sum_of("fare_after", "fare_amount")])
    joined = (before.join(repairs, "ingestion_date", "left").join(after, "ingestion_date", "left")
              .join(fares.withColumnRenamed(BATCH_DIR, "ingestion_date"), "ingestion_date", "left"))
    return joined.select(
        "ingestion_date", "quarantined_before", F.coalesce("repaired_records", F.lit(0)).cast("bigint").alias("repaired_records"),
        F.coalesce("invalid_rows", "quarantined_before").alias("quarantined_after"), "silver_before",
        F.coalesce("silver_rows", "silver_before").alias("silver_after"), "fare_after")
