"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function gives every shingle a number, and a document's sketch is its smallest numbers.  Similar documents
retain mostly the same ones, so they meet in the inverted list of a retained number.  Within a list the sketch of the
union estimates the similarity, and what may be similar is put into one family.  The families' whole sets are then
compared exactly.

Two documents of similarity s share none of their `LISTED` smallest numbers with a chance of (1-s)^LISTED, and the
estimate rejects few more: in all about one pair in 50,000 at 0.85, and one in 100,000 at 0.8, is missed.  Equal sets are taken together first, so a text copied to a third of all rows counts once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tiered_etl.operators.links import connected
from tiered_etl.llm.id_filter import among
from tiered_etl.llm.runs import by_key, in_block_pairs, whole_runs
from tiered_etl.llm.slices import text_slices
from tiered_etl.session import stored
from tiered_etl.llm.words import run_hashes, word_hashes

SKETCH = 32
LISTED = 8
MEMBERS_PER_TASK = 20_000  # of an inverted list
SHINGLES_PER_TASK = 4_000_000


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `size` words, with A-Z in lower case; of fewer words, of all as one."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(run_hashes(word_hashes(words), min(size, len(words))))


def sketcher(size: int):
    @F.arrow_udf("struct<n_shingles: bigint, digest: binary, listed: array<bigint>, sketch: binary>")
    def sketch(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for text in (t for texts in text_slices(column) for t in texts):
                s = shingle_set(text, size)
                digest = xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None
                rows.append((len(s), digest, s[:LISTED].view(np.int64), (s[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes()))
            counts, digests, listed, sketches = zip(*rows) if rows else ((), (), (), ())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(listed, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                                             ["n_shingles", "digest", "listed", "sketch"])

    return sketch


def spanning_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """(member, first member of its component) for all but the first, where `similar(i, others)` tells whom i links to.

    Whoever has been reached isn't compared again, so a group of like members takes about as many comparisons as it
    has members.
    """
    left, links = np.arange(n), []
    while len(left):
        first, left = int(left[0]), left[1:]
        waiting = deque([first])
        while waiting and len(left):
            reached = similar(waiting.popleft(), left)
            found = left[reached]
            if len(found):
                links += [(int(i), first) for i in found]
                waiting.extend(found.tolist())
                left = left[~reached]
    return links


def by_estimate(counts: np.ndarray, sketches: np.ndarray, similarity: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whom a member may be similar to: the share of the union's smallest numbers that both have, less five deviations.

    Two sketches with that share in common also have one of the numbers in common that remain of each when the most
    frequent ones are set aside, one fewer than the share.  Only members that meet under such a number are compared, so
    what many unlike documents have in common costs nothing.
    """
    least = similarity - 5 * np.sqrt(similarity * (1 - similarity) / SKETCH)
    sizes = (sketches < EMPTY).sum(1)
    values, numbers, frequency = np.unique(sketches, return_inverse=True, return_counts=True)
    numbers = numbers.reshape(sketches.shape)
    frequency[values == EMPTY] = len(sketches) * SKETCH + 1  # so that what isn't a number comes last
    numbers = np.take_along_axis(numbers, np.lexsort((numbers, frequency[numbers])), axis=1)  # rare ones first, in one order for all
    rare = np.arange(SKETCH) < (sizes - np.ceil(least * sizes - 1e-9) + 1)[:, None]
    rare &= np.arange(SKETCH) < sizes[:, None]
    own, found = np.nonzero(rare)
    found = numbers[own, found]
    order = np.argsort(found, kind="stable")
    members, starts = own[order], np.searchsorted(found[order], np.arange(len(values) + 1))

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        passed = np.zeros(len(others), bool)
        met = np.unique(np.concatenate([members[:0], *(members[starts[v] : starts[v + 1]] for v in numbers[i][rare[i]])]))
        at = np.minimum(np.searchsorted(others, met), len(others) - 1)
        at = at[others[at] == met]
        low, high = np.minimum(counts[i], counts[others[at]]), np.maximum(counts[i], counts[others[at]])
        at = at[low >= similarity * high]
        if len(at):
            near = others[at]
            union = np.sort(np.hstack([np.broadcast_to(sketches[i], (len(near), SKETCH)), sketches[near]]), axis=1)
            known = union < EMPTY
            again = np.hstack([np.zeros((len(near), 1), bool), union[:, 1:] == union[:, :-1]]) & known
            within = np.cumsum(~again & known, axis=1) <= SKETCH
            passed[at] = (again & within).sum(1) >= least * np.minimum((~again & known).sum(1), SKETCH)
        return passed

    return similar


EMPTY = np.uint32(0xFFFFFFFF)


def padded(sketches: pa.Array) -> np.ndarray:
    found = np.full((len(sketches), SKETCH), EMPTY, np.uint32)
    for row, raw in zip(found, sketches.to_pylist()):
        row[: len(raw) // 4] = np.frombuffer(raw, np.uint32)
    return found


def dealt_lists(sets: DataFrame) -> DataFrame:
    """The inverted lists of retained numbers, with long ones in pairs of blocks, so that every two members meet."""
    posted = sets.select(F.explode("listed").alias("value"), "doc_id")
    dealt = in_block_pairs(posted, "value", "doc_id", F.lit(1), MEMBERS_PER_TASK)
    return dealt.join(sets, "doc_id").select("value", "one", "other", "doc_id", "n_shingles", "sketch")


def candidate_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links that join whatever may be similar into one family, from the inverted lists of retained numbers."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_runs(batches, 3):
            ids, counts = (table.column(c).to_numpy() for c in ("doc_id", "n_shingles"))
            found = []
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                if end - start > 1:
                    similar = by_estimate(counts[start:end], padded(table.column("sketch").slice(start, end - start)), similarity)
                    found += [(start + i, start + j) for i, j in spanning_links(end - start, similar)]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["one", "other"])

    return by_key(dealt_lists(sets), "value", "one", "other").mapInArrow(link, "one long, other long")


def exact_links(members: DataFrame, similarity: float) -> DataFrame:
    """Links between the members (family, doc_id, n_shingles, shingles) whose whole sets are similar enough."""
    percent = round(similarity * 100)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_runs(batches, 3):
            ids = table.column("doc_id").to_numpy()
            found = []
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").slice(start, end - start).to_pylist()]
                sizes = np.array([len(s) for s in sets])
                starts = np.append(0, np.cumsum(sizes))
                values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
                marked = np.zeros(len(values), np.int32)

                def similar(i: int, others: np.ndarray) -> np.ndarray:
                    marked[numbers[starts[i] : starts[i + 1]]] = 1
                    wanted = others[100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])]
                    own = np.repeat(starts[wanted], sizes[wanted]) + np.arange(sizes[wanted].sum()) - np.repeat(np.cumsum(sizes[wanted]) - sizes[wanted], sizes[wanted])
                    shared = np.add.reduceat(marked[numbers[own]], np.cumsum(sizes[wanted]) - sizes[wanted]) if len(wanted) else np.zeros(0, int)
                    marked[numbers[starts[i] : starts[i + 1]]] = 0
                    return np.isin(others, wanted[100 * shared >= percent * (sizes[i] + sizes[wanted] - shared)], assume_unique=True)

                found += [(start + i, start + j) for i, j in spanning_links(end - start, similar)]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["one", "other"])

    dealt = in_block_pairs(members, "family", "doc_id", F.col("n_shingles"), SHINGLES_PER_TASK)
    return by_key(dealt.select("family", "one", "other", "doc_id", "shingles"), "family", "one", "other").mapInArrow(link, "one long, other long")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links lead to) of every document.

    Documents are linked when their sets' intersection is at least `similarity` of their union.  A text that is null or
    has no words has an empty set and links with nothing.  Rows without a doc_id are left out; other columns aren't read.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    sketches = stored(documents.select("doc_id", sketcher(shingle_words)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    distinct = sketches.where("digest is not null").groupBy("digest").agg(F.min_by(F.struct("n_shingles", "listed", "sketch"), "doc_id").alias("s"), F.min("doc_id").alias("doc_id"))
    distinct = distinct.select("digest", "doc_id", "s.*")
    families = connected(candidate_links(distinct.drop("digest"), similarity))
    families = families.unionAll(families.select("component", "component").distinct().toDF("id", "component")).toDF("doc_id", "family")

    @F.arrow_udf(BinaryType())
    def shingles(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (t for column in columns for t in text_slices(column)):
            yield pa.array([shingle_set(t, shingle_words).tobytes() for t in texts], pa.binary())

    members = stored(documents.where(among(families.select("doc_id"))(F.col("doc_id"))).join(families, "doc_id").select("family", "doc_id", shingles("text").alias("shingles")), "families")
    members = members.withColumn("n_shingles", F.octet_length("shingles") / 8)
    joined = connected(exact_links(members, similarity)).toDF("first_id", "component")
    first = distinct.select("digest", F.col("doc_id").alias("first_id")).join(joined, "first_id", "left")
    found = sketches.select("doc_id", "n_shingles", "digest").join(first, "digest", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
