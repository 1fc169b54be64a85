"""Alerts for vendors that stop delivering, raised as soon as the other vendors' trips show that time has gone on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered_etl.functions.times import utc_date
from tiered_etl.streaming.state import state_sized_for
from tiered_etl.trips import BATCH, BRONZE_SCHEMA, PICKUP

SILENT_HOURS = 6
ALERTS = "vendor_id string, silent_since timestamp, alert_at timestamp"


def silences(rows: DataFrame, hours: int = SILENT_HOURS, disorder: str = "0 seconds") -> DataFrame:
    """vendor_id, silent_since and alert_at of every time a vendor was silent for more than `hours`.

    A trip picked up on the day of its delivery is a sign of life.  Signs of a vendor that follow each other in time make
    a session, which closes when any vendor's sign is later than the session's last one by more than `hours`.  Each
    micro-batch must bring whole days in order, or `disorder` say how far back in time later rows may reach.  Time goes on
    in whole milliseconds.
    """
    alive = rows.where(F.col("vendor_id").isNotNull() & (utc_date(PICKUP) == F.col(BATCH))).select("vendor_id", PICKUP)
    gap = f"{hours} hours 1 microsecond"  # a sign after exactly `hours` still counts
    sessions = alive.withWatermark(PICKUP, disorder).groupBy("vendor_id", F.session_window(PICKUP, gap).alias("s")).agg(F.max(PICKUP).alias("silent_since"))
    return sessions.select("vendor_id", "silent_since", (F.col("silent_since") + F.expr(f"interval {hours} hours")).alias("alert_at"))


def run_silence_stream(spark: SparkSession, source: str, output: str, checkpoint: str) -> None:
    """Append the alerts that the rows now in `source` give rise to; each is written once, also after a restart."""
    rows = spark.readStream.schema(BRONZE_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
    with state_sized_for(spark, source):
        query = (silences(rows).writeStream.outputMode("append").format("parquet").option("path", output)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(output)
