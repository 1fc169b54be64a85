"""Toxicity as ordered severity grades, by cumulative-link regression over word beginnings.

One set of weights serves all grades: P(grade > k) = sigmoid(w.x - threshold k), and the expected severity is the sum
of these chances.  The features are the first letters of words, so that inflected forms share one.

Labels only say toxic or not.  Toxic examples are graded 1 to GRADES by how much of the text its telling features make
up: up to the first quantile of that share, up to the second, and so on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from tiered_etl.llm.slices import text_slices
from tiered_etl.session import stored

GRADES = 3
LETTERS = 5
WORD = re.compile(r"\w+")


def beginnings(text: str) -> Counter:
    return Counter([w[:LETTERS] for w in WORD.findall(text.lower())])


@F.arrow_udf(ArrayType(StringType()))
def distinct_beginnings(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array([list(beginnings(t)) for texts in text_slices(column) for t in texts], pa.list_(pa.string()))


@dataclass
class SeverityModel:
    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def values(self, text: str) -> tuple[list[int], list[float]]:
        """Numbers and values of the features in a text: each one's count, damped, and raised in short texts."""
        counts = beginnings(text)
        damping = np.log(20 + counts.total())
        found = [f for f in counts if f in self.features] if len(counts) < len(self.features) else [f for f in self.features if f in counts]
        return [self.features[f] for f in found], [8 * np.log1p(counts[f]) / damping for f in found]

    def expected(self, text: str) -> float:
        at, values = self.values(text)
        return float(sigmoid(self.weights[at] @ np.array(values) - self.thresholds).sum()) if at else float(sigmoid(-self.thresholds).sum())

    def score(self, text: Column) -> Column:
        """Column of expected severities, 0 (clean) to GRADES; a null or empty text has no features and so scores lowest."""

        @F.arrow_udf(DoubleType())
        def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                yield pa.array([self.expected(t) for texts in text_slices(column) for t in texts], pa.float64())

        return apply(text)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int, penalty: float, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds, by gradient steps on the penalised likelihood of the grades.

    The features come as the coordinates of a sparse matrix.  The first threshold is free and each next one lies above
    it by a positive gap, so the thresholds stay ordered.
    """
    n = len(grades)
    over = np.arange(GRADES) < grades[:, None]  # whether a row's grade passes each threshold
    place = np.concatenate([np.zeros(width), [1.0], np.zeros(GRADES - 1)])
    mean, square = np.zeros_like(place), np.zeros_like(place)
    for step in range(1, steps + 1):
        weights, gaps = place[:width], np.exp(place[width + 1 :])
        thresholds = place[width] + np.append(0, np.cumsum(gaps))
        scores = np.bincount(rows, values * weights[columns], n)
        passed = np.hstack([np.ones((n, 1)), sigmoid(scores[:, None] - thresholds), np.zeros((n, 1))])
        own = np.maximum(passed[np.arange(n), grades] - passed[np.arange(n), grades + 1], 1e-12)
        slope = passed * (1 - passed)
        by_score = -(slope[np.arange(n), grades] - slope[np.arange(n), grades + 1]) / own
        by_threshold = np.zeros(GRADES)
        for k in range(GRADES):
            by_threshold[k] = (slope[:, k + 1] * ((grades == k + 1) * 1.0 - (grades == k)) / own).sum()
        gradient = np.concatenate([
            np.bincount(columns, values * by_score[rows], width) + penalty * weights,
            [by_threshold.sum()], gaps * np.cumsum(by_threshold[::-1])[::-1][1:],
        ]) / n
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        place -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return place[:width], place[width] + np.append(0, np.cumsum(np.exp(place[width + 1 :])))


def fit_severity(documents: DataFrame, labels: DataFrame, most_examples: int = 20_000, most_features: int = 2_000, penalty: float = 1.0) -> SeverityModel:
    """Learn from labelled documents (`labels`: doc_id, toxic), at most `most_examples` of them.

    Only these, picked by a hash of their ids, are gathered for the fit.  Features are the word beginnings that tell
    toxic from clean examples best.  Without toxic examples every text scores near 0.
    """
    chosen = (labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples))
    examples = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "severity-examples")
    n_toxic, n_clean = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    if not n_toxic or not n_clean:
        return SeverityModel({}, np.zeros(0), np.full(GRADES, 10.0))
    seen = examples.select("toxic", F.explode(distinct_beginnings("text")).alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    in_toxic, in_clean = (F.col("toxic") + 0.5) / (n_toxic + 1), (F.col("clean") + 0.5) / (n_clean + 1)
    telling = F.abs(F.log(in_toxic / in_clean)) * F.sqrt(F.col("toxic") + F.col("clean"))
    best = seen.where(F.col("toxic") + F.col("clean") >= 3).orderBy(telling.desc(), "feature").limit(most_features).withColumn("lift", in_toxic / in_clean).collect()
    model = SeverityModel({r.feature: i for i, r in enumerate(best)}, np.zeros(len(best)), np.zeros(GRADES))
    marks = {r.feature for r in best if r.lift >= 4}

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = iter(batch.column(0).to_pylist())
            for texts in text_slices(batch.column(1)):
                pairs = [model.values(t) for t in texts]
                shares = [sum(n for f, n in c.items() if f in marks) / max(1, c.total()) for c in map(beginnings, texts)]
                yield pa.RecordBatch.from_pydict({"toxic": [next(toxic) for _ in texts], "at": [p[0] for p in pairs], "values": [p[1] for p in pairs], "share": shares},
                                                 pa.schema([("toxic", pa.int32()), ("at", pa.list_(pa.int32())), ("values", pa.list_(pa.float32())), ("share", pa.float64())]))

    rows = examples.withColumn("toxic", F.col("toxic").cast("int")).mapInArrow(sparse, "toxic int, at array<int>, values array<float>, share double").toArrow()
    toxic, share = rows["toxic"].to_numpy(), rows["share"].to_numpy()
    cuts = np.quantile(share[toxic > 0], np.arange(1, GRADES) / GRADES)
    grades = np.where(toxic > 0, 1 + np.searchsorted(cuts, share), 0)
    at = rows["at"].combine_chunks()
    counts = at.value_lengths().to_numpy()
    model.weights, model.thresholds = fit_cumulative_link(
        np.repeat(np.arange(len(counts)), counts), at.flatten().to_numpy(), rows["values"].combine_chunks().flatten().to_numpy().astype(float), grades, len(best), penalty)
    return model
