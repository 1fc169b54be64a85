"""Passages that repeat word for word in an earlier document, found in sharded full-text indexes and cut out.

Shards are made so that equal passages meet.  Every window of WINDOW words has an anchor, the run of ANCHOR words in it
with the smallest hash, which depends on the window's words only.  The windows of one anchor make a context.  Contexts
with the same anchor go to the same shard, equal ones once with their first document, and those that are alike only in
part are indexed and searched against each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tiered_etl.llm.fm_index import FMIndex
from tiered_etl.llm.id_filter import among
from tiered_etl.llm.runs import by_key, in_block_pairs, whole_runs
from tiered_etl.llm.slices import text_slices
from tiered_etl.session import stored
from tiered_etl.llm.words import run_hashes, word_hashes

WINDOW = 50
ANCHOR = 8
WORDS_PER_INDEX = 400_000
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
CONTEXT = StructType().add("anchor", "long").add("digest", "long").add("windows", "integer").add("starts", ArrayType(IntegerType()))
CONTEXT_WORDS = StructType().add("anchor", "long").add("digest", "long").add("words", "binary")


def contexts_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text's windows: hash, first window and number of windows of each."""
    runs = run_hashes(hashes, ANCHOR)
    if len(hashes) < WINDOW:
        return runs[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - ANCHOR + 1)
    at = np.concatenate([views[i : i + 20_000].argmin(axis=1) + np.arange(i, min(i + 20_000, len(views))) for i in range(0, len(views), 20_000)])
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return runs[at[first]], first, np.diff(np.append(first, len(at)))


@F.arrow_udf(ArrayType(CONTEXT))
def anchored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct contexts of each text: digest of their words, number of windows, and where they start."""
    for column in columns:
        parts, counts = [], [0]
        for text in (t for texts in text_slices(column) for t in texts):
            hashes = word_hashes(text.encode().split())
            anchors, first, windows = contexts_of(hashes)
            raw = hashes.tobytes()
            digests = [xxhash.xxh3_64_intdigest(raw[8 * a : 8 * (a + n + WINDOW - 1)]) for a, n in zip(first.tolist(), windows.tolist())]
            digests, at, own, often = np.unique(np.array(digests, np.uint64), return_index=True, return_inverse=True, return_counts=True)
            parts.append((anchors[at], digests, windows[at], often, first[np.argsort(own, kind="stable")]))
            counts.append(len(at))
        anchors, digests, windows, often, first = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64),) * 5
        starts = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(often.astype(np.int64))), pa.int32()), pa.array(first.astype(np.int32)))
        values = pa.StructArray.from_arrays([pa.array(anchors.view(np.int64)), pa.array(digests.view(np.int64)), pa.array(windows.astype(np.int32)), starts],
                                            ["anchor", "digest", "windows", "starts"])
        yield pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), values)


@F.arrow_udf(ArrayType(CONTEXT_WORDS))
def with_words(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The word hashes of the contexts wanted of each text."""
    for texts, wanted in columns:
        for start in range(0, len(texts), 64):
            rows = []
            for text, contexts in zip(texts.slice(start, 64).to_pylist(), wanted.slice(start, 64).to_pylist()):
                raw = word_hashes(text.encode().split()).tobytes()
                rows.append([{"anchor": c["anchor"], "digest": c["digest"], "words": raw[8 * c["first"] : 8 * (c["first"] + c["windows"] + WINDOW - 1)]} for c in contexts])
            yield pa.array(rows, pa.list_(pa.struct([("anchor", pa.int64()), ("digest", pa.int64()), ("words", pa.binary())])))


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each context the first document of each of its windows, by an index of the contexts it is with."""
    for table, bounds in whole_runs(batches, 3):
        lengths = pc.binary_length(table.column("words")).to_numpy() // 8
        before = np.append(0, np.cumsum(lengths))[bounds]
        start = 0
        while start < len(bounds) - 1:  # as many runs as an index may hold, or one
            end = max(start + 1, int(np.searchsorted(before, before[start] + WORDS_PER_INDEX, "right")) - 1)
            part = table.slice(bounds[start], bounds[end] - bounds[start])
            words = np.frombuffer(b"".join(part.column("words").to_pylist()), np.uint64)
            index = FMIndex(words, lengths[bounds[start] : bounds[end]], part.column("doc_id").to_numpy(), WINDOW)
            yield pa.RecordBatch.from_arrays([part.column(c).combine_chunks() for c in ("anchor", "digest")] + [pa.array(index.first_documents(), pa.list_(pa.int64()))], ["anchor", "digest", "earliest"])
            start = end


def repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash and spans (first word, word after the last) that repeat an earlier document, of texts that have any."""
    own = ["doc_id", "text_hash"]  # rows may share an id
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where("doc_id is not null and text is not null")
    contexts = stored(texts.select(*own, F.explode(anchored("text")).alias("c")).select(*own, "c.*"), "contexts")
    shared = contexts.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("anchor")
    distinct = contexts.join(shared, "anchor").groupBy("anchor", "digest").agg(F.min(F.struct(*own, F.col("starts")[0].alias("first"), "windows")).alias("c"))
    distinct = stored(distinct.select("anchor", "digest", "c.*"), "distinct-contexts")
    differing = distinct.join(distinct.groupBy("anchor").count().where("count > 1").select("anchor"), "anchor")
    wanted = differing.groupBy(*own).agg(F.collect_list(F.struct("anchor", "digest", "first", "windows")).alias("wanted"))  # at most a document's own
    wanted = stored(wanted, "wanted-contexts")
    indexed = texts.where(among(wanted.select("doc_id"))(F.col("doc_id"))).join(wanted, own).select("doc_id", F.explode(with_words("text", "wanted")).alias("c")).select("doc_id", "c.*")
    indexed = stored(indexed, "indexed-contexts")
    dealt = in_block_pairs(indexed, "anchor", "digest", F.octet_length("words") / 8, WORDS_PER_INDEX)
    dealt = by_key(dealt.select("anchor", "one", "other", "digest", "doc_id", "words"), "anchor", "one", "other")
    searched = dealt.mapInArrow(search, "anchor long, digest long, earliest array<long>")
    earliest = searched.groupBy("anchor", "digest").agg(F.collect_list("earliest").alias("e"))  # one for each pair of blocks
    earliest = earliest.select("anchor", "digest", F.aggregate(F.slice("e", 2, F.size("e")), F.col("e")[0], lambda a, b: F.zip_with(a, b, lambda x, y: F.least(x, y))).alias("earliest"))
    first = distinct.select("anchor", "digest", F.col("doc_id").alias("first_doc")).join(earliest, ["anchor", "digest"], "left")
    held = contexts.join(first, ["anchor", "digest"])
    whole = F.transform("starts", lambda s: F.struct(s.alias("start"), (s + F.col("windows") + WINDOW - 1).alias("end")))
    repeated = F.filter(F.transform("earliest", lambda e, i: F.when(e < F.col("doc_id"), i)), lambda i: i.isNotNull())
    some = F.flatten(F.transform("starts", lambda s: F.transform(repeated, lambda i: F.struct((s + i).cast("int").alias("start"), (s + i + WINDOW).cast("int").alias("end")))))
    spans = F.when(F.col("first_doc") < F.col("doc_id"), whole).otherwise(F.coalesce(some, F.array().cast("array<struct<start: int, end: int>>")))
    return held.select(*own, spans.alias("spans")).where("size(spans) > 0").groupBy(*own).agg(F.flatten(F.collect_list("spans")).alias("spans"))


@F.arrow_udf(StructType().add("n_words", "long").add("n_removed", "long").add("text", "string"))
def cut_spans(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Each text without the words in its spans; the white space after a word goes with it."""
    for texts, spans in columns:
        for start in range(0, len(texts), 64):
            rows = []
            for text, cut in zip(texts.slice(start, 64).to_pylist(), spans.slice(start, 64).to_pylist()):
                raw = (text or "").encode()
                if not cut:
                    rows.append((len(raw.split()), 0, text))
                    continue
                begins = [m.start() for m in WORD.finditer(raw)]
                change = np.zeros(len(begins) + 1, np.int64)
                np.add.at(change, [s["start"] for s in cut], 1)
                np.add.at(change, [s["end"] for s in cut], -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=True, append=True)).tolist()  # kept runs start and end
                begins.append(len(raw))
                kept = raw[: begins[0]] + b"".join([raw[begins[a] : begins[b]] for a, b in zip(edges[::2], edges[1::2])])
                rows.append((len(gone), int(gone.sum()), kept.decode()))
            words, removed, kept = zip(*rows)
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "text"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """`documents` with `cut`: n_words, n_removed and the text without words that repeat an earlier document.

    A word goes if a run of WINDOW words around it also starts in a document with a smaller doc_id.  A null text stays
    null, and a row without a doc_id stays as it is.  Rows that share a doc_id keep what they repeat from each other; each
    loses what a smaller one has.  Other columns are passed on, but for one called `cut`, which is replaced.
    """
    spans = stored(repeated_spans(documents), "spans")
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    may_have = F.coalesce(among(spans.select("doc_id"))(F.col("doc_id")), F.lit(False))
    joined = rows.where(may_have).join(spans, ["doc_id", "text_hash"], "left").select("row", "spans")
    joined = joined.unionAll(rows.where(~may_have).select("row", F.lit(None).cast(spans.schema["spans"].dataType)))
    return joined.select(*[F.col(f"row.`{c}`") for c in documents.columns if c != "cut"], cut_spans("row.text", "spans").alias("cut"))
