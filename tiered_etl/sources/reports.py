"""Run reports: JSON documents a pipeline run leaves behind, one per file.

A report qualifies when its file name matches the report pattern and its body
is one JSON object.  Bodies are read with every leaf as text and then cast
one by one, so one oddly typed value cannot blank out a whole report.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered_etl.trips import CHECK_NAMES

# File names of run reports: prefix, anything, ".json" (case-sensitive).
REPORT_PREFIX = "pipeline_metrics_"
VALIDATION_COUNTERS = ["valid_rows", "invalid_rows", *CHECK_NAMES]

_STATS_TEXT = ", ".join(f"`{c}` string" for c in VALIDATION_COUNTERS)
# Body schema with text leaves; numbers are cast after parsing.
BODY_SCHEMA = (
    "ingestion_date string, start_time string, end_time string, "
    "steps array<struct<name string, duration_seconds string>>, "
    "stats struct<ingestion struct<records_read string, corrupt_records string>, "
    f"validation struct<{_STATS_TEXT}>, quarantine_path string, "
    "silver struct<path string, `rows` string>, gold map<string, string>>"
)


def name_pattern(prefix: str = REPORT_PREFIX) -> str:
    """Regular expression for qualifying report file names."""
    return "^" + re.escape(prefix) + ".*\\.json$"


def file_name(path: Column) -> Column:
    """Last segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def qualifying(reports: DataFrame, prefix: str = REPORT_PREFIX, path: str = "report_path",
               body: str = "body") -> DataFrame:
    """Reports whose file name matches and whose body is one JSON object, with a parsed `_doc`."""
    ok_name = file_name(F.col(path)).rlike(name_pattern(prefix))
    one_value = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1
    nothing_after = F.size(F.json_object_keys(F.concat(F.lit('{"d":'), F.col(body), F.lit("}")))) == 1
    ok_body = F.json_object_keys(F.col(body)).isNotNull() & one_value & nothing_after
    return (reports.filter(ok_name & ok_body)
            .withColumn("_doc", F.from_json(F.col(body), BODY_SCHEMA)))


def as_long(c: Column) -> Column:
    return c.try_cast("bigint")


def as_double(c: Column) -> Column:
    return c.try_cast("double")


def report_fields(parsed: DataFrame, path: str = "report_path") -> DataFrame:
    """One row per qualifying report with its top-level, ingestion, validation, silver and gold fields."""
    doc = F.col("_doc")
    steps = doc["steps"]
    return parsed.select(
        F.col(path).alias("report_path"),
        doc["ingestion_date"].alias("ingestion_date"),
        as_double(doc["start_time"]).alias("start_time"),
        as_double(doc["end_time"]).alias("end_time"),
        F.when(steps.isNull(), F.lit(0)).otherwise(F.size(steps)).cast("int").alias("step_count"),
        F.when(F.size(steps) > 0, F.element_at(steps, -1)["name"]).alias("last_step"),
        steps.alias("steps"),
        doc["stats"]["ingestion"].isNotNull().alias("has_ingestion"),
        doc["stats"]["gold"].isNotNull().alias("has_gold"),
        doc["stats"]["validation"].isNotNull().alias("has_validation"),
        as_long(doc["stats"]["ingestion"]["records_read"]).alias("records_read"),
        as_long(doc["stats"]["ingestion"]["corrupt_records"]).alias("corrupt_records"),
        *[as_long(doc["stats"]["validation"][c]).alias(c) for c in VALIDATION_COUNTERS],
        as_long(doc["stats"]["silver"]["rows"]).alias("silver_rows"),
        F.when(doc["stats"]["gold"].isNull(), F.lit(0)).otherwise(F.size(doc["stats"]["gold"]))
        .cast("int").alias("gold_tables"),
    )


def read_report_files(spark: SparkSession, root: str, prefix: str = REPORT_PREFIX) -> DataFrame:
    """Report files under `root` as (report_path, modified_at, body), one row per file.

    Files that vanish between listing and reading are skipped.
    """
    return (spark.read.option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true")
            .option("pathGlobFilter", f"{prefix}*.json")
            .text(root, wholetext=True)
            .select(F.col("_metadata.file_path").alias("report_path"),
                    F.col("_metadata.file_modification_time").alias("modified_at"),
                    F.col("value").alias("body")))
