"""Per-batch validation counters maintained continuously over a stream of bronze rows.

The counters are a streaming aggregation keyed by batch date with no watermark:
rows of an old batch may arrive at any time and are never dropped, and the
state holds one row per batch date.  The state lives in the query's checkpoint,
so a restarted query neither loses nor double-counts rows.  Each trigger
publishes the complete counter table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiered_etl.operators import quality
from tiered_etl.streaming.state import state_sized_for
from tiered_etl.trips import BATCH, BRONZE_SCHEMA, CHECK_NAMES, TRIP_RULES

COUNTER_COLUMNS = [BATCH, "valid_rows", "invalid_rows", *CHECK_NAMES]


def counter_stream(rows: DataFrame) -> DataFrame:
    """Streaming (or batch) counters per batch date: valid, invalid and one failure count per check."""
    return quality.rule_counts(rows, TRIP_RULES, [BATCH]).select(*COUNTER_COLUMNS)


def run_counter_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                       schema: StructType = BRONZE_SCHEMA, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> None:
    """Process every file now in `source` and publish the counters to `output`, then stop.

    Files already processed by an earlier run with the same `checkpoint` are
    skipped; the aggregation state carries their counts forward.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counters = counter_stream(reader.load(source))

    def publish(table: DataFrame, epoch_id: int) -> None:
        table.coalesce(1).write.mode("overwrite").parquet(output)

    with state_sized_for(spark, source):
        query = (counters.writeStream.outputMode("complete").foreachBatch(publish)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_counters(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*COUNTER_COLUMNS)
