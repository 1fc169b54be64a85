"""A test that lets given ids and few others pass, so that a join with them shuffles little of a large table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB; with far more ids than bits every id passes, and the join still gives the right rows
IN_MAP = 1 << 15  # bits of one of Spark's bitmaps


def bitmap(hashes: DataFrame) -> np.ndarray:
    """BITS bits as bytes, with that of each number in the one column of `hashes` (modulo BITS) set."""
    maps = hashes.select(F.pmod(hashes.columns[0], F.lit(BITS)).alias("at")).groupBy((F.col("at") / IN_MAP).cast("int").alias("map")).agg(F.bitmap_construct_agg(F.col("at") % IN_MAP).alias("bits"))
    bits = np.zeros((BITS // IN_MAP, IN_MAP // 8), np.uint8)
    for row in maps.collect():  # at most BITS bits in all
        bits[row.map] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def among(ids: DataFrame) -> Callable[[Column], Column]:
    """A column function: false only for ids that aren't in the one column of `ids`; also false for null."""
    flat = bitmap(ids.select(F.xxhash64(ids.columns[0])))

    @F.arrow_udf("boolean")
    def test(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((flat[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda column: column.isNotNull() & test(F.pmod(F.xxhash64(column), F.lit(BITS)))
