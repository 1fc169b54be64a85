"""The documents that best match each of a set of texts, by the weights of the words they share.

Documents are searched in blocks.  A block is a grid with a row for each word asked for and a column for each document,
and a cell holds how much the word counts in the document.  The grid is kept as a K2-treap: a quadtree without empty
quarters, each node knowing the greatest value below it.  An item's words go down their rows together, over the same
range of documents, and the ranges that promise most are halved first, until no range left can beat the best found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tiered_etl.llm.slices import text_slices
from tiered_etl.session import stored

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
DOCUMENTS = 1 << 13  # of a block
APART = 8  # ranges of up to 2**APART documents have a word's row to themselves, so their greatest values are its own
HALVED = 16  # ranges of an item that are halved at once
BLOCK_CHARS = 5_000_000  # of items sent to the tasks at once


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case."""
    return TERM.findall(text.encode().lower())


class Treap:
    """Greatest values over the quarters of a grid of 2**height rows and columns, given its cells that aren't 0."""

    def __init__(self, height: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = height
        keys = np.zeros(len(rows), np.int64)
        for bit in range(height):
            keys |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
        order = np.argsort(keys)
        keys, values = keys[order], values[order].astype(np.int32)
        levels, quarters = [values], []
        for _ in range(height):
            quarters.append((keys & 3).astype(np.uint8))
            keys >>= 2
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            quarters[-1] = (quarters[-1], np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys)))))
            keys = keys[first]
            levels.append(np.maximum.reduceat(levels[-1], first))
        self.greatest = np.concatenate([[0], *levels[::-1]]).astype(np.int32)  # by node, from the root (1) down; 0 is no node
        inner = np.cumsum([0, *map(len, levels[:0:-1])])
        marks = np.concatenate([4 * (above + start) + quarter for (quarter, above), start in zip(quarters[::-1], inner)])
        bits = np.zeros(inner[-1] * 4 + 64, bool)
        bits[marks] = True
        self.bits = np.packbits(bits[: len(bits) // 64 * 64], bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int32))

    def children(self, nodes: np.ndarray, quarters: np.ndarray) -> np.ndarray:
        """The node in this quarter of each inner node, or 0.  As nodes are numbered in the order of the marks of their
        existence, a node's number is the number of marks up to its own."""
        at = np.maximum(4 * (nodes - 1) + quarters, 0)
        word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
        there = (nodes > 0) & (word >> bit & np.uint64(1)).astype(bool)
        return np.where(there, self.before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1))) + 2, 0)


def best_columns(treap: Treap, rows: np.ndarray, weights: np.ndarray, wanted: int, least: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, column and score of each item's best columns: `rows` and `weights` by item, of weight 0 where it has fewer.

    `least` holds the score that an item's columns must reach, and is raised as better ones are found.
    """
    items = np.flatnonzero(weights.any(axis=1))
    level, start = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    nodes = (weights[items] > 0).astype(np.int64)
    bound = (weights[items] * treap.greatest[nodes]).sum(1)
    found = [np.zeros(0, np.int64)] * 3
    while len(items):
        order = np.lexsort((-bound, items))
        items, level, start, nodes, bound = (x[order] for x in (items, level, start, nodes, bound))
        first = np.flatnonzero(np.append(True, items[1:] != items[:-1]))
        place = np.arange(len(items)) - np.repeat(first, np.diff(np.append(first, len(items))))
        now = place < HALVED
        shift = (treap.height - 1 - level[now])[:, None]
        quarter = (rows[items[now]] >> shift & 1) * 2
        halves = []
        for side in (0, 1):
            below = treap.children(nodes[now], quarter + side)
            halves.append((items[now], level[now] + 1, start[now] * 2 + side, below, (weights[items[now]] * treap.greatest[below]).sum(1)))
        items, level, start, nodes, bound = (np.concatenate([x[~now], a, b]) for x, a, b in zip((items, level, start, nodes, bound), *halves))
        kept = (bound > 0) & (bound >= least[items])
        ended = kept & (level == treap.height)
        if ended.any():
            found = [np.concatenate([a, b]) for a, b in zip(found, (items[ended], start[ended], bound[ended]))]
            order = np.lexsort((ids[found[1]], -found[2], found[0]))
            found = [x[order] for x in found]
            first = np.flatnonzero(np.append(True, found[0][1:] != found[0][:-1]))
            place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
            last = place == wanted - 1
            least[found[0][last]] = np.maximum(least[found[0][last]], found[2][last])
            found = [x[place < wanted] for x in found]
        kept &= ~ended & (bound >= least[items])
        items, level, start, nodes, bound = (x[kept] for x in (items, level, start, nodes, bound))
    return tuple(found)


def occurrences(documents: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms in the text) and, for the known ones in it, their numbers and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = iter(batch.column(0).to_pylist()), []
            for text, doc_id in ((t, i) for texts in text_slices(batch.column(1)) for t, i in zip(texts, ids)):
                terms = terms_of(text)
                numbers = np.array([x for x in map(known.get, terms) if x is not None], np.int32)
                if terms:
                    rows.append((doc_id, len(terms), *np.unique(numbers, return_counts=True)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())))], ["doc_id", "n", "terms", "times"])

    return stored(documents.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>"), "term-occurrences")


def search_block(documents: DataFrame, rows: list[Row], wanted: int) -> DataFrame:
    """`best_documents` for the items in `rows`."""
    texts: dict[int, set[bytes]] = {}
    for row in rows:
        texts.setdefault(row.item_id, set()).update(terms_of(row.text))
    known = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
    counted = occurrences(documents, known)
    documents_with_terms, all_terms = counted.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(known) + 1, np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the terms asked for
        holding[row.term] = row["count"]
    weight = np.floor(1000 * np.log((2 * documents_with_terms + 2) / (2 * holding + 1))).astype(np.int64)
    item_ids = np.array(list(texts), np.int64)
    width = max([1, *map(len, texts.values())])
    asked = np.array([[*map(known.get, terms), *[len(known)] * (width - len(terms))] for terms in texts.values()], np.int64).reshape(-1, width)
    weights = np.where((asked < len(known)) & (holding[asked] > 0), weight[asked], 0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.zeros(len(item_ids), np.int64)
        for batch in batches:
            for begin in range(0, len(batch), DOCUMENTS):
                part = batch.slice(begin, DOCUMENTS)
                part = part.take(pa.array(np.argsort(part.column("n").to_numpy(), kind="stable")))  # texts of like length have like values
                ids, n = part.column("doc_id").to_numpy(), part.column("n").to_numpy()
                columns = np.repeat(np.arange(len(ids)), part.column("terms").value_lengths().to_numpy())
                terms, times = part.column("terms").flatten().to_numpy().astype(np.int64), part.column("times").flatten().to_numpy()
                if len(terms):
                    length = 10 + 90 * n * documents_with_terms // all_terms
                    values = 1_000_000_000 * times // (1000 * times + 8 * length[columns])
                    height = max(len(ids).bit_length(), len(known).bit_length() + APART)
                    item, column, score = best_columns(Treap(height, terms << APART, columns, values), asked << APART, weights, wanted, least, ids)
                    yield pa.RecordBatch.from_arrays([pa.array(item_ids[item]), pa.array(ids[column]), pa.array(score)], ["item_id", "doc_id", "score"])

    found = counted.select("doc_id", "n", "terms", "times").mapInArrow(search, "item_id long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted).select("item_id", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, items: DataFrame, wanted: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the `wanted` documents that match each item (item_id, text) best.

    A shared word counts the more, the fewer documents have it, the oftener it occurs and the shorter the document is.
    Equal scores are ranked by doc_id; documents that share no word with an item aren't listed for it.  Rows without an
    id are left out, a null text has no words, and texts of one item_id are taken as one.  Other columns aren't read.
    Items go to the tasks in blocks of bounded size, each held against all documents.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = items.select("item_id", "text").dropna()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        found = stored(search_block(documents, rows, wanted), "best-documents")
        result = found if result is None else result.unionAll(found)
    return result
