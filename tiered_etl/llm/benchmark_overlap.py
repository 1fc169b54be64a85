"""Benchmark items that documents contain, whole, in part or with their sentences in another order.

Runs of SEED words that a document shares with an item pick the pairs to look at.  For each pair the longest match
among unmarked words is found by running hashes and marked in both, again and again, until no match of SEED words is
left.  The share of the item's words that are marked tells whether the document gives the item away.  An item of fewer
words is looked for as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiered_etl.llm.slices import text_slices
from tiered_etl.llm.words import mixed

SEED = 5
BLOCK_CHARS = 10_000_000  # of benchmark text sent to the tasks at once
WORD = re.compile(r"\w+")
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))


class RunningHashes:
    """Hashes of all runs of words of any one length, from sums over the words before them."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.sums = np.append(np.uint64(0), np.cumsum(mixed(words.astype(np.uint64) + np.uint64(1)) * powers(BASE, n)[:n]))
        self.shifts = powers(pow(BASE, -1, 1 << 64), n)
        self.free = np.ones(n, bool)

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of `length` words none of which is marked."""
        taken = np.append(0, np.cumsum(~self.free))
        starts = np.flatnonzero(taken[length:] == taken[:-length])
        return starts, (self.sums[starts + length] - self.sums[starts]) * self.shifts[starts]


def tiled_words(item: np.ndarray, text: np.ndarray, least: int = SEED) -> int:
    """Number of words of `item` covered by non-overlapping matches with `text`, the longest matches first."""
    one, other = RunningHashes(item), RunningHashes(text)

    def common(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        (starts, hashes), (places, sought) = one.unmarked(length), other.unmarked(length)
        return starts, hashes, places[np.isin(sought, hashes)], sought[np.isin(sought, hashes)]

    covered, longest = 0, min(len(item), len(text))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:  # a match of some length holds shorter ones
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[2]) else (low, middle - 1)
        longest = low
        if longest < least:
            break
        starts, hashes, places, sought = common(longest)
        for place, wanted in zip(places.tolist(), sought.tolist()):
            for start in starts[hashes == np.uint64(wanted)].tolist():
                a, b = slice(start, start + longest), slice(place, place + longest)
                if one.free[a].all() and other.free[b].all():
                    one.free[a] = other.free[b] = False
                    covered += longest
                    break
    return covered


class Items:
    """Benchmark items as numbered words, with their seeds."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.numbers: dict[str, int] = {}
        self.items = []
        seeds = []
        for item_id, text in rows:
            words = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in WORD.findall(text.lower())], np.int64)
            if len(words):
                found = self.seeds(words, min(SEED, len(words)))
                seeds.append((found, np.full(len(found), len(self.items))))
                self.items.append((item_id, words))
        self.lengths = sorted({min(SEED, len(words)) for _, words in self.items})
        hashes, owners = (np.concatenate(x) for x in zip(*seeds)) if seeds else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], owners[order]

    def seeds(self, words: np.ndarray, length: int) -> np.ndarray:
        total = np.full(max(0, len(words) - length + 1), length, np.uint64)
        for i in range(length):
            total = total * np.uint64(BASE) + words[i : i + len(total)].astype(np.uint64)
        return mixed(total)

    def found_in(self, text: str, coverage: float) -> list[tuple[int, float]]:
        """Items of which `text` covers at least this share, with the share."""
        found = WORD.findall(text.lower())
        words = np.fromiter(map(self.numbers.get, found, repeat(-1)), np.int64, len(found))
        unknown = np.append(0, np.cumsum(words < 0))
        seeds = np.concatenate([np.zeros(0, np.uint64), *(self.seeds(words, n)[unknown[n:] == unknown[:-n]] for n in self.lengths if len(words) >= n)])
        first, last = np.searchsorted(self.hashes, seeds), np.searchsorted(self.hashes, seeds, "right")
        met = {int(i) for a, b in {*zip(first[first < last].tolist(), last[first < last].tolist())} for i in self.owners[a:b]}
        shares = [(item_id, tiled_words(item, words, min(SEED, len(item))) / len(item)) for item_id, item in (self.items[i] for i in sorted(met))]
        return [(item_id, share) for item_id, share in shares if share >= coverage]


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """doc_id, item_id and coverage of every pair in which the document covers at least this share of the item's words.

    Words are compared in lower case without punctuation.  Items without words, with a null text or a null id aren't
    looked for; a null text has no words.  The benchmark goes to the tasks in blocks of bounded size, each held
    against all documents.
    """
    items = benchmark.select("item_id", "text").dropna()
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))
    documents = documents.select("doc_id", "text")

    def passes(block: int) -> DataFrame:
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(rows)
            for batch in batches:
                ids = iter(batch.column(0).to_pylist())
                for texts in text_slices(batch.column(1)):
                    found = [(doc_id, *pair) for text, doc_id in zip(texts, ids) for pair in known.found_in(text, coverage)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else ((), (), ()), (pa.int64(), pa.int64(), pa.float64()))], ["doc_id", "item_id", "coverage"])

        return documents.mapInArrow(match, "doc_id long, item_id long, coverage double")

    return reduce(DataFrame.unionAll, map(passes, range(blocks)))
