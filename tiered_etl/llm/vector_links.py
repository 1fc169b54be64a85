"""Links between embeddings of high cosine, found over randomly rotated binary codes.

A vector is rotated at random and only the signs are kept, with a stored factor that corrects the code's length.  Any
other vector's inner product with the code then estimates the cosine without bias, and its confidence bound decides
which pairs are computed exactly.  Signs under further rotations name the buckets in which vectors meet; a vector has
enough buckets that a pair at the limit misses each other in all of them with a chance of MISSED.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiered_etl.operators.links import connected
from tiered_etl.llm.runs import by_key, in_block_pairs, whole_runs
from tiered_etl.session import stored

MISSED = 1e-5
IN_BUCKET = 200  # vectors that a bucket gets on average
PER_TASK = 20_000
DEVIATIONS = 4.0
ROWS = 256


def rotation(dimension: int, number: int) -> np.ndarray:
    """The random rotation of this number, the same on every executor."""
    return np.linalg.qr(np.random.default_rng([dimension, number]).normal(size=(dimension, dimension)))[0]


def signs(dimension: int, bits: int) -> np.ndarray:
    """Directions of `bits` signs, from as many rotations as they need."""
    return np.hstack([rotation(dimension, i + 1) for i in range(-(-bits // dimension))])[:, :bits]


def union_links(one: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same components as the given ones, one for each member but the first."""
    parent: dict[int, int] = {}

    def top(i: int) -> int:
        while (up := parent.setdefault(i, i)) != i:
            parent[i] = i = parent[up]
        return i

    for a, b in zip(one.tolist(), other.tolist()):
        a, b = top(a), top(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [(i, r) for i in list(parent) if (r := top(i)) != i]


def close_pairs(vectors: np.ndarray, buckets: np.ndarray, table: int, blocks: np.ndarray, across: bool, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of at least this cosine that meet in no earlier table; with `across`, only those of different blocks."""
    dimension = vectors.shape[1]
    rotated = vectors @ rotation(dimension, 0)
    codes = np.sign(rotated) / math.sqrt(dimension)
    factors = np.abs(rotated).sum(1) / math.sqrt(dimension)
    bounds = DEVIATIONS * np.sqrt((1 - np.minimum(factors, 1) ** 2) / factors**2 / max(1, dimension - 1))
    for start in range(0, len(vectors), ROWS):
        estimates = rotated[start : start + ROWS] @ codes.T / factors
        one, other = np.nonzero(estimates + bounds >= cosine)
        one += start
        passed = one < other
        if across:
            passed &= blocks[one] != blocks[other]
        one, other = one[passed], other[passed]
        exact = np.einsum("ij,ij->i", vectors[one], vectors[other]) >= cosine
        one, other = one[exact], other[exact]
        first = ~(buckets[one, :table] == buckets[other, :table]).any(axis=1)
        yield one[first], other[first]


def vector_links(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """vec_id, n_links (other vectors at least this close) and component_id (smallest vec_id that links lead to).

    Cosines are in double precision.  Vectors that are null, empty, zero or hold a null or non-finite component link
    with nothing, and so do vectors of different lengths.  Equal vectors are compared once.  Rows without a vec_id are
    left out; other columns aren't read.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null")
    usable = "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('Infinity')) and exists(embedding, x -> x != 0)"
    distinct = vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    bits = max(4, round(math.log2(max(1, distinct.count()) / IN_BUCKET)))
    apart = math.acos(cosine) / math.pi  # chance that a sign differs at the limit
    tables = math.ceil(math.log(MISSED) / math.log(1 - (1 - apart) ** bits))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = batch.column("embedding")
            lengths = embeddings.value_lengths().to_numpy()
            for dimension in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == dimension))
                rows = part.column("embedding").flatten().to_numpy().reshape(-1, dimension)
                rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # no square overflows
                rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
                positive = (rows @ signs(dimension, bits * tables) > 0).reshape(len(rows), tables, bits)
                buckets = positive @ (1 << np.arange(bits)).astype(np.int32)
                for table in range(tables):
                    keys = (np.int64(dimension) * tables + table << np.int64(bits)) + buckets[:, table]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), part.column("first_id"), part.column("copies"), pa.array([r.tobytes() for r in rows]), pa.array([b.tobytes() for b in buckets.astype(np.int32)]), pa.array(np.full(len(rows), table, np.int32))],
                        ["bucket", "first_id", "copies", "vector", "buckets", "table"])

    posted = distinct.mapInArrow(post, "bucket long, first_id long, copies long, vector binary, buckets binary, table int")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_runs(batches, 3):
            ids, copies, numbers, blocks, one_block, other_block = (table.column(c).to_numpy() for c in ("first_id", "copies", "table", "block", "one", "other"))
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                n = end - start
                rows = np.frombuffer(b"".join(table.column("vector").slice(start, n).to_pylist())).reshape(n, -1)
                buckets = np.frombuffer(b"".join(table.column("buckets").slice(start, n).to_pylist()), np.int32).reshape(n, -1)
                counts, joined = np.zeros(n, np.int64), []
                for one, other in close_pairs(rows, buckets, int(numbers[start]), blocks[start:end], one_block[start] != other_block[start], cosine):
                    counts += np.bincount(one, copies[start + other], n).astype(np.int64) + np.bincount(other, copies[start + one], n).astype(np.int64)
                    joined += union_links(one, other)
                linked = np.flatnonzero(counts)
                tops = dict(union_links(*np.array(joined).reshape(-1, 2).T)) if joined else {}
                if len(linked):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[start + linked]), pa.array(ids[start + np.array([tops.get(i, i) for i in linked.tolist()])]), pa.array(counts[linked])], ["first_id", "linked_id", "n"])

    dealt = in_block_pairs(posted, "bucket", "first_id", F.lit(1), PER_TASK)
    dealt = by_key(dealt.select("bucket", "one", "other", "first_id", "copies", "vector", "buckets", "table", "block"), "bucket", "one", "other")
    links = stored(dealt.mapInArrow(link, "first_id long, linked_id long, n long"), "vector-links")
    components = connected(links.select("first_id", "linked_id")).toDF("first_id", "component")
    found = distinct.join(links.groupBy("first_id").agg(F.sum("n").alias("n")), "first_id", "left").join(components, "first_id", "left")
    found = found.select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    linked = vectors.where(usable).join(found, "embedding").select("vec_id", "n_links", "component_id")
    return linked.unionAll(vectors.where(f"not coalesce({usable}, false)").select("vec_id", F.lit(0).cast("long"), F.col("vec_id")))
