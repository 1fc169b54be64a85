"""Byte-level BPE: texts to token ids and back, for rank files in tiktoken's format.

Pieces are located without a regular expression.  Every character becomes a symbol of a small automaton, every
symbol is a function from state to state, and composing those functions is associative, so one scan over an array
gives the state before each character of many texts at once.  Pieces are then merged by rank, each distinct piece
once as long as it stays in the cache.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiered_etl.llm.slices import text_slices

CACHED_PIECES = 150_000
QUEUED_ABOVE = 200  # bytes of a piece from which on a queue finds the next merge sooner than a search
NONE = 1 << 30

LETTER, NUMBER, OTHER, SPACE, BLANK, END = range(6)  # classes of characters
# Symbols: what a character is, with what follows it where that matters.
IN_WORD, IN_NUMBER, IN_MARKS, SHORT_ENDING, LONG_ENDING, JOINING_SPACE, LONE_BLANK, BLANK_RUN, TEXT_END = range(9)
# States: what the piece before a character would accept.
FRESH, WORD, DIGITS, MARKS, JOINED, BLANKS, ONE_LEFT, TWO_LEFT = range(8)

# A symbol starts a new piece and leads to a state, except from the states listed, where it continues the piece.
STARTS_TO = {
    IN_WORD: WORD, IN_NUMBER: DIGITS, IN_MARKS: MARKS, SHORT_ENDING: ONE_LEFT, LONG_ENDING: TWO_LEFT,
    JOINING_SPACE: JOINED, LONE_BLANK: FRESH, BLANK_RUN: BLANKS, TEXT_END: FRESH,
}
CONTINUES = {
    IN_WORD: {WORD: WORD, JOINED: WORD, TWO_LEFT: ONE_LEFT, ONE_LEFT: FRESH},
    IN_NUMBER: {DIGITS: DIGITS, JOINED: DIGITS},
    IN_MARKS: {MARKS: MARKS, JOINED: MARKS},
    SHORT_ENDING: {MARKS: MARKS, JOINED: MARKS},
    LONG_ENDING: {MARKS: MARKS, JOINED: MARKS},
    BLANK_RUN: {BLANKS: BLANKS},
}


@cache
def character_classes() -> np.ndarray:
    """Class of every code point, by the Unicode tables of the installed tiktoken."""
    single = {bytes([i]): i for i in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)):
        found = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        for start in range(0, 0x110000, 0x800):  # a part at a time, as every byte found is a Python object for a while
            if not 0xD800 <= start < 0xE000:
                characters = bytes(found.encode_ordinary("".join(map(chr, range(start, start + 0x800))))).decode()
                classes[np.frombuffer(characters.encode("utf-32-le"), np.uint32)] = kind
    classes[ord(" ")] = SPACE
    return classes


@cache
def transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each symbol's function, the composition table of all functions, their results from FRESH, and piece starts."""
    step = np.array([[CONTINUES.get(s, {}).get(q, STARTS_TO[s]) for q in range(8)] for s in range(9)])
    starts = np.array([[q not in CONTINUES.get(s, {}) for q in range(8)] for s in range(9)])
    identity = tuple(range(8))
    found = {identity: 0} | {f: i + 1 for i, f in enumerate(dict.fromkeys(map(tuple, step.tolist())))}
    pending = list(found)
    while pending:
        first = pending.pop()
        for then in map(tuple, step.tolist()):
            both = tuple(then[q] for q in first)
            if both not in found:
                found[both] = len(found)
                pending.append(both)
    functions = list(found)
    compose = np.array([[found[tuple(g[q] for q in f)] for g in functions] for f in functions], np.uint16)
    of_symbol = np.array([found[tuple(f)] for f in step.tolist()], np.uint16)
    return of_symbol, compose, np.array([f[FRESH] for f in functions], np.uint8), starts


def scan(functions: np.ndarray, compose: np.ndarray, width: int = 256) -> np.ndarray:
    """For each position, the composition of all functions before it."""
    n, size = len(functions), len(compose)
    flat = compose.ravel()
    columns = -(-n // width)
    laid = np.zeros(columns * width, np.uint16)
    laid[:n] = functions
    laid = np.ascontiguousarray(laid.reshape(columns, width).T)
    before = np.zeros((width + 1, columns), np.uint16)
    for i in range(width):
        before[i + 1] = flat[before[i].astype(np.int32) * size + laid[i]]
    if columns > 1:
        entry = scan(before[width], compose, width)
        before = flat[entry.astype(np.int32) * size + before]
    return before[:width].T.ravel()[:n]


def symbols_of(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The automaton's symbol for each code point; `ends` are the positions of separators between texts."""
    classes = character_classes()[points]
    classes[ends] = END
    visible_next = np.append(classes[1:] <= OTHER, False)
    symbols = np.array([IN_WORD, IN_NUMBER, IN_MARKS, BLANK_RUN, BLANK_RUN, TEXT_END], np.uint8)[classes]
    symbols[(classes == SPACE) & visible_next] = JOINING_SPACE
    symbols[(classes == BLANK) & visible_next] = LONE_BLANK
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        padded = np.append(points, [0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_ENDING
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        symbols[quotes[long]] = LONG_ENDING
    return symbols


def piece_starts(joined: str, ends: np.ndarray) -> np.ndarray:
    """Positions in `joined` where a piece or a separator starts."""
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    of_symbol, compose, from_fresh, starts = transition_functions()
    symbols = symbols_of(points, ends)
    return np.flatnonzero(starts[symbols, from_fresh[scan(of_symbol[symbols], compose)]])


class Merges(dict):
    """Token ids of pieces, as int32 bytes, merged when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        self.ranks = read_ranks(path)

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self.ranks.get(raw)
        ids = [whole] if whole is not None else self.merge(raw)
        self[piece] = value = array("i", ids).tobytes()
        return value

    def merge(self, raw: bytes) -> list[int]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined."""
        if len(raw) > QUEUED_ABOVE:
            return self.merge_long(raw)
        get = self.ranks.get
        cuts = list(range(len(raw) + 1))
        ranks = [get(raw[i : i + 2], NONE) for i in range(len(raw) - 1)]
        while ranks and (best := min(ranks)) < NONE:
            i = ranks.index(best)
            del cuts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = get(raw[cuts[i] : cuts[i + 2]], NONE)
            if i:
                ranks[i - 1] = get(raw[cuts[i - 1] : cuts[i + 1]], NONE)
        return [get(raw[a:b]) for a, b in zip(cuts, cuts[1:])]

    def merge_long(self, raw: bytes) -> list[int]:
        """The same with a queue, so that the time for a piece of n bytes grows as n log n."""
        n, get = len(raw), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i, i + 2) for i in range(n - 1) if (r := get(raw[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, end = heapq.heappop(queue)
            middle = after[i]
            if middle < 0 or middle >= n or after[middle] != end:  # one of the two has been joined since
                continue
            after[i], after[middle] = end, -1
            if end < n:
                before[end] = i
                if (r := get(raw[i : after[end]])) is not None:
                    heapq.heappush(queue, (r, i, after[end]))
            if (left := before[i]) >= 0 and (r := get(raw[left:end])) is not None:
                heapq.heappush(queue, (r, left, end))
        ids, i = [], 0
        while i < n:
            ids.append(get(raw[i : after[i]]))
            i = after[i]
        return ids


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def merges(path: str) -> Merges:
    return Merges(path)


@cache
def token_bytes(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    found = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        found[rank] = token
    return found


def encode_texts(texts: list[str], known: Merges) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the texts one after another, and how many each text has."""
    joined = "\n".join([*texts, ""])
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = piece_starts(joined, ends)
    bounds = starts.tolist()
    pieces = [joined[a:b] for a, b in zip(bounds, [*bounds[1:], len(joined)])]
    at = np.searchsorted(starts, ends)
    for i in at.tolist():
        pieces[i] = ""  # the separators
    known[""] = b""
    found = [known[p] for p in pieces]
    sizes = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) // 4
    if len(known) > CACHED_PIECES:
        known.clear()
    return np.frombuffer(b"".join(found), np.int32), np.diff(sizes[at], prepend=0)


def coder(ranks_path: str) -> Callable[[Column], Column]:
    """A column function: text to its token ids, the offsets of the tokens, and the bytes that the ids stand for.

    `offsets` holds the byte at which each token starts and last the text's length, so that any run of tokens can be cut
    out of the text or of `decoded`.  A null or empty text has no tokens.  `ranks_path` must be readable on every
    executor.  One function does both directions, so a task needs one worker and one set of tables.
    """

    @F.arrow_udf("struct<ids: array<int>, offsets: array<int>, decoded: binary>")
    def code(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, tokens = merges(ranks_path), token_bytes(ranks_path)
        lengths = np.array([len(t) for t in tokens], np.int32)
        for texts in (t for column in columns for t in text_slices(column)):  # passed on a slice at a time
            ids, counts = encode_texts(texts, known)
            whole = b"".join([tokens[i] for i in ids.tolist()])
            ends = np.append(0, np.cumsum(lengths[ids], dtype=np.int64))
            firsts = np.append(0, np.cumsum(counts))
            own = np.repeat(np.arange(len(counts)), counts + 1)  # each text has one offset more than tokens
            offsets = ends[np.arange(len(own)) - own] - ends[firsts][own]
            bounds = ends[firsts].tolist()
            yield pa.StructArray.from_arrays([
                pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(ids)),
                pa.ListArray.from_arrays(pa.array(firsts + np.arange(len(firsts)), pa.int32()), pa.array(offsets.astype(np.int32))),
                pa.array([whole[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary())], ["ids", "offsets", "decoded"])

    return code


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, ids, offsets and decoded bytes of every text; other columns are left out, rows with a null id stay."""
    return documents.select("doc_id", coder(ranks_path)(F.col("text")).alias("coded")).select("doc_id", "coded.*")
