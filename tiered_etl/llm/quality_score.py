"""A quality classifier over statistics of whole texts.

Random Fourier features approximate a Gaussian kernel over the statistics.  Each partition sums its share of the
normal equations, their total is solved for ridge weights, and isotonic calibration turns the scores into
probabilities.  What reaches the Spark driver has a fixed size: one matrix and at most `BINS` calibration bins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tiered_etl.llm.slices import text_slices

STATISTICS = [
    "log_words", "mean_word_length", "distinct_words", "repeated_neighbours", "capitals", "digits", "punctuation",
    "log_lines", "distinct_lines", "mean_line_length",
]
FEATURES = 256
ROWS = 1000  # whose features are computed at once
BINS = 2000
CAPITALS, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def text_statistics(text: str) -> list[float]:
    """The values named in STATISTICS; shares are of words, bytes or lines."""
    words, lines, raw = text.split(), text.split("\n"), text.encode()
    n, size = max(1, len(words)), max(1, len(raw))
    share = lambda characters: (len(raw) - len(raw.translate(None, characters))) / size
    return [
        np.log1p(len(words)), np.log1p(len(text) / n), len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        share(CAPITALS), share(DIGITS), share(PUNCTUATION),
        np.log1p(len(lines)), len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)),
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Statistics of each text; a null text counts as an empty one."""
    for column in columns:
        rows = [text_statistics(text) for texts in text_slices(column) for text in texts]
        yield pa.array(rows, pa.list_(pa.float64()))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray  # raw scores, ascending
    chances: np.ndarray  # calibrated probability at each

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.centre) / self.scale @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -1, 2)

    def score(self, stats: Column) -> Column:
        """Column of probabilities that a text with these statistics is good."""
        return per_row(lambda rows: np.interp(self.raw(rows), self.levels, self.chances))(stats)


def per_row(function: Callable[[np.ndarray], np.ndarray]) -> Callable[[Column], Column]:
    @F.arrow_udf(DoubleType())
    def apply(stats: pa.Array) -> pa.Array:
        rows = matrix(stats, len(STATISTICS))
        return pa.array([x for i in range(0, len(rows), ROWS) for x in function(rows[i : i + ROWS])], pa.float64())

    return apply


def isotonic(levels: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing fit to the mean at each level: neighbours in the wrong order are pooled."""
    pools: list[list[float]] = []  # sum, count, levels
    for s, n in zip(sums, counts):
        pools.append([s, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat([s / n for s, n, _ in pools], [int(k) for _, _, k in pools])


def fit_quality(examples: DataFrame, ridge: float = 1e-3, width: float = 2.0, seed: int = 7) -> QualityModel:
    """Learn from `examples`: stats (as `statistics` gives them) and label (0 or 1); rows with a null are left out.

    Without any example every text scores 1, so nothing is rejected for want of labels.
    """
    examples = examples.select("stats", F.col("label").cast("double").alias("label")).dropna()
    moments = examples.agg(*(f(F.col("stats")[i]).alias(f"{f.__name__}{i}") for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS)))).first()
    known = np.array([x or 0.0 for x in moments]).reshape(2, -1)
    random = np.random.default_rng(seed)
    model = QualityModel(
        known[0], np.where(known[1] > 1e-9, known[1], 1.0), random.normal(size=(len(STATISTICS), FEATURES)) / width,
        random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0]), np.array([1.0]),
    )

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, len(b), ROWS)):
            rows = np.column_stack([model.features(matrix(batch.column(0), len(STATISTICS))), batch.column(1).to_numpy()])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], ["row", "sums"])

    sums = examples.mapInArrow(partial_sums, "row long, sums array<double>").groupBy("row").agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
    rows = sums.collect()  # as many rows as there are features, whatever the number of examples
    if not rows or moments[0] is None:
        return model
    total = np.array([r.sums.toArray() for r in sorted(rows)])
    gram, target = total[:-1, :-1], total[:-1, -1]
    model.weights = np.linalg.solve(gram + ridge * gram[-1, -1] / FEATURES * np.eye(FEATURES + 1), target)
    raw = examples.select(per_row(model.raw)("stats").alias("raw"), "label")
    bins = raw.groupBy(F.floor((F.col("raw") + 1) * BINS / 3).alias("bin")).agg(F.avg("raw"), F.sum("label"), F.count("*"))
    levels, goods, counts = np.array([r[1:] for r in sorted(bins.collect())], float).T
    model.levels, model.chances = levels, isotonic(levels, goods, counts)
    return model
