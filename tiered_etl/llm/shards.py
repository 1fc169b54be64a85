"""Documents in shards of nearly equal size, each with gapless slots.

Keys sampled in proportion to their rows' sizes give the boundaries of ranges of nearly equal size.  A range that is
overfull all the same, because one text fills it, is subdivided by document.  Sums over the ranges then tell where each
begins, so every row's place in the whole order is known without sorting all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiered_etl.session import stored

SAMPLED = 20_000
RANGES_PER_SHARD = 4
ROWS_PER_RANGE = 1_000_000
OVERHEAD = 16  # bytes that a row takes besides its text


def splitters_up_to(key: Column, splitters: list[int]) -> Column:
    """How many of the ascending `splitters` are no greater than `key`, by binary search."""
    known = F.array(*map(F.lit, splitters)).cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))]).cast("array<int>")
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(F.get(known, found + step - 1) <= key, found + step).otherwise(found))


def sharded(documents: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (from 0 in each shard) of every document.

    Equal texts are next to each other as far as equal sizes allow.  The sizes of two shards differ by no more than
    about the largest row.  A null text takes OVERHEAD bytes and has no checksum; other columns aren't read.
    """
    rows = stored(documents.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long").alias("size"), F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("key")), "shard-rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(1)), F.count("*")).first()
    ranges = max(shards * RANGES_PER_SHARD, -(-count // ROWS_PER_RANGE))
    draw = F.pmod(F.xxhash64("doc_id", "key", F.lit("draw")), F.lit(1 << 40)) / (1 << 40)
    sample = rows.where(draw < F.col("size") * max(SAMPLED, 50 * ranges) / total)
    splitters = sample.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] or []
    ranged = rows.withColumn("range", splitters_up_to(F.col("key"), splitters))
    fullness = ranged.groupBy("range").agg(F.greatest(F.ceil(F.sum("size") * ranges / (2 * total)), F.ceil(F.count("*") / (2 * ROWS_PER_RANGE))).alias("parts"))
    parted = ranged.join(fullness, "range").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = offsets.select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows"))
    inside = Window.partitionBy("range", "part").orderBy("key", "doc_id")
    middle = F.col("bytes") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = parted.join(offsets, ["range", "part"]).select("doc_id", "size", "text_crc32", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"), (F.col("rows") + F.row_number().over(inside)).alias("place"))
    placed = stored(placed, "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(firsts, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
