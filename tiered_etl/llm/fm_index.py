"""A compressed full-text index over sequences of words, searched backwards for many texts at once."""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, from one packed bit per level and position."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            bit = (symbols >> shift & 1).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            words = np.zeros(len(bit) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int32)[:-1]).astype(np.int32)
            self.levels.append((shift, words, before, len(bit) - int(bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])
        values = np.arange(1 << bits)
        self.starts = self.places(values, np.zeros(len(values), np.int64))

    def places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, words, before, zeros in self.levels:
            block = positions >> 6
            ones = before[block] + np.bitwise_count(words[block] & ((ONE << (positions & 63).astype(np.uint64)) - ONE))
            positions = np.where(symbols >> shift & 1, zeros + ones, positions - ones)
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self.places(symbols, positions) - self.starts[symbols]


class FMIndex:
    """An index of texts given one after another (`words`) with their lengths and the id of the document each is from.

    It answers for matches of up to `most` words, of at most 64.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, documents: np.ndarray, most: int):
        self.lengths, self.most = lengths, most
        distinct, numbers = np.unique(words, return_inverse=True)
        self.ends = np.cumsum(lengths + 1) - 1  # where each text's separator is
        text = np.zeros(len(words) + len(lengths), np.int32)
        text[np.delete(np.arange(len(text)), self.ends)] = numbers + 1
        order, ranks = self.sorted_suffixes(text)
        self.text = text
        self.smaller = np.append(0, np.cumsum(np.bincount(text, minlength=len(distinct) + 1)))
        self.matrix = WaveletMatrix(text[order - 1], max(1, int(len(distinct)).bit_length()))
        self.shorter = self.alike(order, ranks, most - 1)
        self.same = self.alike(order, ranks, most)
        own = np.repeat(documents, lengths + 1)[order]
        self.earliest = np.minimum.reduceat(own, self.same[0])

    def sorted_suffixes(self, text: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Suffixes in the order of their first 64 words, and the ranks by the first 1, 2, 4 ... words."""
        ranks, size, n = {1: text}, 1, len(text)
        while True:
            both = ranks[size].astype(np.int64) * n + np.roll(ranks[size], -size)
            order = np.argsort(both, kind="stable")
            if size == 32:
                return order, ranks
            size *= 2
            ranks[size] = np.empty(n, np.int32)
            ranks[size][order] = np.append(0, np.cumsum(both[order[1:]] != both[order[:-1]]))

    def alike(self, order: np.ndarray, ranks: dict[int, np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the groups of suffixes that agree in `size` words, and each suffix's group."""
        part = 1 << (size.bit_length() - 1)
        one, two = ranks[part][order], ranks[part][(order + size - part) % len(order)]
        new = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))
        return np.flatnonzero(new), np.cumsum(new) - 1

    def first_documents(self) -> list[np.ndarray]:
        """For each text and each run of `most` words in it: the smallest document id in which the run occurs.

        All texts are read from right to left in step.  The interval of suffixes that start with what has been read is
        narrowed by each word further left; once it matches `most` words it is reported, and then widened to those
        that agree in one word less.
        """
        n, most = len(self.text), self.most
        found = np.zeros(int(np.maximum(self.lengths - most + 1, 0).sum()), np.int64)
        offsets = np.append(0, np.cumsum(np.maximum(self.lengths - most + 1, 0)))
        low, high = np.zeros(len(self.lengths), np.int64), np.full(len(self.lengths), n, np.int64)
        starts, groups = self.shorter
        bounds = np.append(starts, n)
        active = np.arange(len(self.lengths))
        for step in range(1, int(self.lengths.max(initial=0)) + 1):
            active = active[self.lengths[active] >= step]
            word = self.text[self.ends[active] - step]
            low[active] = self.smaller[word] + self.matrix.rank(word, low[active])
            high[active] = self.smaller[word] + self.matrix.rank(word, high[active])
            if step >= most:
                found[offsets[active] + self.lengths[active] - step] = self.earliest[self.same[1][low[active]]]
                wider = groups[low[active]]
                low[active], high[active] = bounds[wider], bounds[wider + 1]
        return np.split(found, offsets[1:-1])
