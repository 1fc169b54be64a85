"""Phrases whose words occur together more often than their parts suggest, mined per language.

Phrases are counted in suffix trees cut off at MOST words, which are built in parts.  Every word of the corpus starts a
suffix of up to MOST words.  Suffixes are dealt out by their first two words into as many groups as a set budget for each
asks for.  A group's suffixes in order are its part of the tree: those below a node follow each other, and a node's count
is the total of its leaves.

A phrase can't be frequent unless its words are, so suffixes end before the first rare word.  Suffixes hold a 64-bit hash
of each word; the words themselves come back for frequent phrases only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiered_etl.llm.id_filter import BITS, bitmap
from tiered_etl.llm.slices import text_slices
from tiered_etl.session import stored
from tiered_etl.llm.words import mixed, word_hashes

MOST = 4
SUFFIXES_PER_GROUP = 1_000_000
COUNTED_AT_ONCE = 300_000  # different words, or suffixes, that a task holds before it passes their counts on
HASHES = [f"word{k}" for k in range(1, MOST + 1)]
ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
NO_LANGUAGE = "und"


def pieces_of(text: str) -> list[list[bytes]]:
    """The words of each piece between punctuation marks, with A-Z in lower case."""
    return [words for piece in text.encode().lower().translate(ENDS).split(b"\n") if (words := piece.split())]


def keyed(lang: str, words: list[bytes]) -> np.ndarray:
    """A hash for each word that depends on the language too.

    The language's hash is mixed first, so that "de" in an English text differs from "en" in a German one.
    """
    return mixed(word_hashes(words) + mixed(word_hashes([lang.encode()])))


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, words (a single one), hash and n of the words in texts, summed over as many texts as memory allows."""
    counts: dict[str, Counter] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            words = list(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()), pa.array(keyed(lang, words).view(np.int64)), pa.array(list(found.values()), pa.int64())], ["lang", "words", "hash", "n"])
        counts.clear()

    for batch in batches:
        langs = iter(batch.column(0).to_pylist())
        for texts in text_slices(batch.column(1)):
            for text, lang in zip(texts, langs):
                counts.setdefault(lang, Counter()).update(chain.from_iterable(pieces_of(text)))
                if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
                    yield from passed_on()
    yield from passed_on()


def word_counts(texts: DataFrame) -> DataFrame:
    """lang, words (a single one), hash and n of every word."""
    counts = texts.mapInArrow(counted, "lang string, words binary, hash long, n long")
    return stored(counts.groupBy("lang", "words", "hash").agg(F.sum("n").alias("n")), "word-counts")


def suffixes(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Hashes of the words of every suffix of two to MOST words, and n, how often it occurs.

    A suffix ends before the first word that isn't `frequent`; 0 stands for each word that it lacks.
    """

    def starts(lang: str, text: str) -> np.ndarray:
        pieces = pieces_of(text)
        hashes = keyed(lang, [w for piece in pieces for w in piece])
        at = hashes % np.uint64(BITS)
        known = (frequent[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        number = np.repeat(np.arange(len(pieces)), [len(piece) for piece in pieces])
        length = known.astype(np.int64)
        for k in range(1, MOST):
            length[:-k] += (length[:-k] == k) & known[k:] & (number[k:] == number[:-k])
        found = np.flatnonzero(length > 1)
        padded = np.append(hashes.view(np.int64), np.zeros(MOST - 1, np.int64))
        return np.where(length[found] > np.arange(MOST)[:, None], padded[found + np.arange(MOST)[:, None]], 0)

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(held, axis=1)
        words = words[:, np.lexsort(words[::-1])]
        first = np.flatnonzero(np.append(True, (words[:, 1:] != words[:, :-1]).any(axis=0)))
        return pa.RecordBatch.from_arrays([*map(pa.array, words[:, first]), pa.array(np.diff(np.append(first, words.shape[1])))], [*HASHES, "n"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            langs = iter(batch.column(0).to_pylist())
            for texts in text_slices(batch.column(1)):
                for text, lang in zip(texts, langs):
                    held.append(starts(lang, text))
                    n += held[-1].shape[1]
                    if n > COUNTED_AT_ONCE:
                        yield summed(held)
                        held, n = [], 0
        if n:
            yield summed(held)

    return texts.mapInArrow(cut, ", ".join(f"{h} long" for h in HASHES) + ", n long")


def grouped(leaves: DataFrame, words: int) -> DataFrame:
    """`leaves` in groups by their first two words, in order, for a corpus of so many frequent `words`.

    Every node of two or more words thus lies in one group.  Suffixes are sorted on disk where they don't fit memory.
    """
    groups = max(1 + words // SUFFIXES_PER_GROUP, int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return leaves.repartition(groups, *HASHES[:2]).sortWithinPartitions(*HASHES)


def node_counter(least: int):
    """Reads the words' hashes and f of the nodes of two or more words from leaves in order, without rare ones.

    A node that may go on in another batch is passed on whatever its count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            *words, n = (column.to_numpy() for column in batch.columns)
            new = np.append(True, words[0][1:] != words[0][:-1])
            for depth in range(2, MOST + 1):
                new[1:] |= words[depth - 1][1:] != words[depth - 1][:-1]
                first = np.flatnonzero(new)
                totals = np.add.reduceat(n, first)
                passed = totals >= least
                passed[[0, -1]] = True
                passed &= words[depth - 1][first] != 0
                at = first[passed]
                path = [w[at] if k < depth else np.zeros(len(at), np.int64) for k, w in enumerate(words)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, path), pa.array(totals[passed])], [*HASHES, "f"])

    return count


def spelt(nodes: DataFrame, words: DataFrame) -> DataFrame:
    """lang, phrase, size and f of `nodes`, whose hashes are looked up in `words`."""
    path = nodes.select(*HASHES, "f", F.posexplode(F.filter(F.array(*HASHES), lambda h: h != 0)).alias("at", "hash"))
    path = path.join(words.select("hash", "lang", F.col("words").cast("string").alias("word")), "hash")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"])
    return path.groupBy(*HASHES, "f").agg(F.min("lang").alias("lang"), in_order.alias("w")).select("lang", F.array_join("w", " ").alias("phrase"), F.size("w").alias("size"), "f")


def phrase_counts(documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """lang, phrase, size and f of all phrases of up to MOST words that occur `least` times, and lang and n of all words."""
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text is not null")
    words = word_counts(texts)
    frequent = words.where(F.col("n") >= least)
    leaves = grouped(suffixes(texts, bitmap(frequent.select("hash"))), frequent.agg(F.sum("n")).first()[0] or 0)
    nodes = leaves.mapInArrow(node_counter(least), ", ".join(f"{h} long" for h in HASHES) + ", f long")
    nodes = nodes.groupBy(*HASHES).agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    counts = spelt(nodes, frequent).unionAll(frequent.select("lang", F.col("words").cast("string"), F.lit(1), "n"))
    return stored(counts, "phrase-counts"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def part(words: str, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(documents: DataFrame, least: int = 30, most_per_language: int = 2000, absorbed: int = 80) -> DataFrame:
    """The phrases of each language with the highest scores: lang, rank, phrase, a, l, r, n and score.

    a, l and r count the phrase and its two parts, cut where floor(2000000 a / (l + r)), the score, is lowest; n counts
    all words of the language.  Phrases have two to MOST words, occur at least `least` times, and don't cross
    punctuation or line ends.  One inside a longer phrase that has at least `absorbed` percent of its count is left out.
    Rows without a text count for nothing, those without a language make one of their own; repeated rows all count.
    """
    counts, totals = phrase_counts(documents, least)
    candidates = counts.where("size > 1").withColumn("w", F.split("phrase", " "))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: part("w", i, k))))
    longest = candidates.where("size > 2").select("lang", "f", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    free = candidates.join(longest, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("f"), F.lit(True)))
    cuts = free.select("lang", "phrase", F.col("f").alias("a"), "size", "w", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part("w", 1, F.col("k")).alias("first"), part("w", F.col("k") + 1, F.col("size")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("c"))
    order = Window.partitionBy("lang").orderBy(F.desc("c.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_per_language)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "c.l", "c.r", "n", "c.score")
