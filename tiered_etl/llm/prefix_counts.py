"""Exact SentencePiece token counts at every prefix of a text.

The tokens of a BPE text end with one token whose left neighbour it can follow, and what is left of it is the
encoding of a shorter prefix.  So count(prefix) = count(prefix without its last token) + 1, which a table fills
from left to right.  No merge crosses from a word into the space before the next one, so the table is filled per
word and kept for words seen before.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tiered_etl.llm.slices import text_slices

CACHED_WORDS = 150_000
CACHED_PAIRS = 300_000
SPACE = "▁"


class PrefixCounts(dict):
    """For each word (its leading spaces included): the change in the token count at each character, as int8 bytes."""

    def __init__(self, model_path: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.vocab_size())
        self.scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        self.pieces = list(self.scores)
        self.endings = ahocorasick.Automaton()  # finds the tokens that end at each character
        for i, piece in enumerate(self.pieces):
            self.endings.add_word(piece, (i, len(piece)))
        self.endings.make_automaton()
        self.follows: dict[int, bool] = {}
        characters = set("".join(self.scores))
        if any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("a token of this model continues over a space, so words can't be counted one by one")
        self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if "\n" not in characters else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def merge(self, text: str) -> list[str]:
        """Join the neighbours with the best score, leftmost first, until none can be joined."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def can_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens side by side are what their joined text is encoded to."""
        pair = [self.pieces[left], self.pieces[right]]
        known = self.follows[left * len(self.pieces) + right] = self.merge("".join(pair)) == pair
        return known

    def __missing__(self, word: str) -> bytes:
        n, follows, base, done = len(word), self.follows, len(self.pieces), 0
        counts, last = [0] * (n + 1), [-1] * (n + 1)  # of the prefix of each length; -1: the start, or a character in bytes
        for end, (token, length) in self.endings.iter(word):
            end += 1
            if end <= done:
                continue
            for done in range(done + 1, end):
                counts[done] = counts[done - 1] + len(word[done - 1].encode())
            start = end - length
            if (left := last[start]) >= 0:
                fits = follows.get(left * base + token)
                if not (self.can_follow(left, token) if fits is None else fits):
                    done = end - 1
                    continue
            counts[end], last[end], done = counts[start] + 1, token, end
        for done in range(done + 1, n + 1):
            counts[done] = counts[done - 1] + len(word[done - 1].encode())
        self[word] = steps = bytes([b - a & 255 for a, b in zip(counts, counts[1:])])
        return steps

    def steps(self, text: str) -> np.ndarray:
        """The change in the token count at each character; their sum up to a character is the count there."""
        if not text:
            return np.zeros(0, np.int8)
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        found = np.frombuffer(b"".join([self[w] for w in words]), np.int8)
        if len(self) > CACHED_WORDS:
            self.clear()
        if len(self.follows) > CACHED_PAIRS:
            self.follows.clear()
        steps = found[1:].copy()
        steps[0] += found[0]  # the space put before every text
        return steps


@cache
def prefix_table(model_path: str) -> PrefixCounts:
    return PrefixCounts(model_path)


def prefix_counter(model_path: str) -> Callable[[Column], Column]:
    """A column function: text to `struct<n_tokens, steps>`; a null or empty text has no tokens.

    `steps` holds one signed byte per character, by which the number of tokens changes there, so the sum of the first
    n is the exact count of the first n characters.
    """

    @F.arrow_udf("struct<n_tokens: bigint, steps: binary>")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = prefix_table(model_path)
        for column in columns:
            steps = [table.steps(text) for texts in text_slices(column) for text in texts]
            totals = pa.array([int(s.sum(dtype=np.int64)) for s in steps], pa.int64())
            yield pa.StructArray.from_arrays([totals, pa.array([s.tobytes() for s in steps], pa.binary())], ["n_tokens", "steps"])

    return count


@F.arrow_udf(StringType())
def cut_to_budget(texts: pa.Array, steps: pa.Array, budgets: pa.Array) -> pa.Array:
    """The longest prefix of each text that has at most as many tokens as its budget, without encoding it again."""
    cut = []
    for text, changes, budget in zip(texts.to_pylist(), steps.to_pylist(), budgets.to_pylist()):
        within = np.flatnonzero(np.cumsum(np.frombuffer(changes or b"", np.int8), dtype=np.int64) <= (budget or 0))
        cut.append(None if text is None else text[: within[-1] + 1 if len(within) else 0])
    return pa.array(cut, pa.string())
