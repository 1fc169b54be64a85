"""A star schema for reporting: zone, vendor, payment type and date dimensions, and trip facts that refer to them.

A member's key is a hash of what makes it the same member, so it stays when later
batches are added, and facts need no look-up while they are written.  Beside the facts
each batch stores how often it spells every member in which way.  The dimensions are
summed up from these counts, so adding a batch reads no earlier facts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered_etl.plans.silver import silver_trips
from tiered_etl.session import new_work_dir
from tiered_etl.trips import BATCH

# Each dimension's columns in silver.
DIMENSIONS = {
    "zone": ["pickup_zone", "dropoff_zone"],
    "vendor": ["vendor_id"],
    "payment_type": ["payment_type"],
    "date": ["route_date"],
}
# Dimensions whose members are the same whatever their case and outer spaces.
MERGED = ["zone", "payment_type"]
MEASURES = ["trip_distance", "trip_duration_minutes", "fare_amount", "tip_amount"]
NO_VALUE_KEY = 0


def member(dimension: str, column: str) -> Column:
    """What makes two values of a dimension the same member."""
    text = F.col(column).cast("string")
    return F.lower(F.trim(text)) if dimension in MERGED else text


def member_key(dimension: str, column: str) -> Column:
    return F.when(F.col(column).isNull(), F.lit(NO_VALUE_KEY)).otherwise(F.xxhash64(member(dimension, column))).cast("bigint")


def add_to_star(spark: SparkSession, silver: DataFrame, root: str) -> None:
    """Store the facts of the batches in `silver` below `root`, replacing these batches, and renew the dimensions.

    A fact whose key is missing from its dimension, and two members with one key, are errors.
    """
    keys = [member_key(d, c).alias(f"{c}_key") for d, columns in DIMENSIONS.items() for c in columns]
    _replace(silver.select(BATCH, "trip_id", *keys, *MEASURES), f"{root}/trips")
    values = [F.struct(F.lit(d).alias("dimension"), member_key(d, c).alias("key"), member(d, c).alias("member"),
                       F.col(c).cast("string").alias("name")) for d, columns in DIMENSIONS.items() for c in columns]
    spellings = silver.select(BATCH, F.explode(F.array(*values)).alias("v")).groupBy(BATCH, "v").count()
    _replace(spellings.select(BATCH, "v.*", F.col("count").alias("uses")), f"{root}/spellings")

    uses = spark.read.parquet(f"{root}/spellings").groupBy("dimension", "key", "member", "name").agg(F.sum("uses").alias("uses"))
    clash = F.raise_error(F.lit("two members of a dimension have the same key")).cast("string")
    most_used = F.min(F.struct(-F.col("uses"), "name"))["name"]
    members = uses.groupBy("dimension", "key").agg(
        F.when(F.count_distinct(F.struct("member")) == 1, most_used).otherwise(clash).alias("name"))
    for dimension in DIMENSIONS:
        members.filter(F.col("dimension") == dimension).select("key", "name").write.mode("overwrite").parquet(f"{root}/{dimension}")
    _check_keys(spark, root, [r[0] for r in silver.select(BATCH).distinct().collect()])


def _replace(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def _check_keys(spark: SparkSession, root: str, batches: list[dt.date]) -> None:
    """Look up every key that the stored facts of `batches` use; other batches' facts aren't read."""
    facts = spark.read.parquet(f"{root}/trips").where(F.col(BATCH).isin(batches))
    used = [F.struct(F.lit(d).alias("dimension"), F.col(f"{c}_key").alias("key")) for d, columns in DIMENSIONS.items() for c in columns]
    used = facts.select(F.explode(F.array(*used)).alias("k")).select("k.*").distinct()
    members = reduce(DataFrame.unionAll, [spark.read.parquet(f"{root}/{d}").select(F.lit(d).alias("dimension"), "key") for d in DIMENSIONS])
    missing = used.join(members, ["dimension", "key"], "left_anti").first()
    if missing:
        raise ValueError(f"trips refer to keys that the {missing.dimension} dimension lacks")


def named_facts(spark: SparkSession, root: str) -> DataFrame:
    """The stored facts with the names of their dimension members."""
    facts = spark.read.schema(f"trip_id string, {', '.join(f'{c}_key bigint' for cs in DIMENSIONS.values() for c in cs)}, "
                              f"{', '.join(f'{m} double' for m in MEASURES)}, {BATCH} date").parquet(f"{root}/trips")
    for dimension, columns in DIMENSIONS.items():
        for column in columns:
            names = spark.read.parquet(f"{root}/{dimension}").toDF(f"{column}_key", column)
            facts = facts.join(names, f"{column}_key")
    return facts


def trip_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Store all silver trips as a star schema, and return the facts joined back to their dimensions."""
    work = new_work_dir(spark, "star-schema")
    silver_trips(spark, root).write.parquet(f"{work}/silver")
    add_to_star(spark, spark.read.parquet(f"{work}/silver"), f"{work}/star")
    return named_facts(spark, f"{work}/star").select(
        BATCH, "trip_id", "vendor_id", "pickup_zone_key", "dropoff_zone_key", "pickup_zone", "dropoff_zone", "payment_type")
