"""Rows of one key together in a task, read as a stream, and large groups dealt out over several tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """`df` with all rows of a key in one partition and next to each other, as `whole_runs` needs it."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def whole_runs(batches: Iterator[pa.RecordBatch], keys: int = 1) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole runs of equal values in the first `keys` columns, each with the bounds of its runs."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        values = [table.column(k).to_numpy() for k in range(keys)]
        changed = np.any([v[1:] != v[:-1] for v in values], axis=0) if len(table) else np.zeros(0, bool)
        return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(table)]])

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if all(batch.column(k)[-1] == held[0].column(k)[0] for k in range(keys)):
            continue  # one run that goes on
        table = pa.Table.from_batches(held)
        bounds = cut(table)
        yield table.slice(0, bounds[-2]).combine_chunks(), bounds[:-1]
        held = table.slice(bounds[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, cut(table)


def in_block_pairs(df: DataFrame, group: str, member: str, weight: Column, most: int) -> DataFrame:
    """Deal each group out so that every two members meet in a task and no task gets much more than `most` of `weight`.

    A group over the limit is cut into blocks by a hash of the member, and each pair of blocks makes a task: columns
    `one` and `other` name the pair, `block` the member's own block.  Groups with a single member are left out.
    """
    sizes = df.groupBy(group).agg(F.count("*").alias("_members"), F.ceil(F.sum(weight) * 2 / most).cast("int").alias("_blocks")).where("_members > 1")
    blocks = F.when(F.col("_blocks") <= 2, 1).otherwise(F.col("_blocks"))
    placed = df.join(sizes, group).withColumn("_blocks", blocks).withColumn("block", F.pmod(F.xxhash64(member), "_blocks").cast("int"))
    placed = placed.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return placed.withColumns({"one": F.least("block", "_with"), "other": F.greatest("block", "_with")}).drop("_members", "_blocks", "_with")
