"""Gold marts: grouped summaries with exact, half-up rounded sums and means.

A mart is a name, grouping keys and measures.  `summarize` runs one
`groupBy().agg()`; Spark aggregates partially before the shuffle, so a hot
key costs one row per map task.  NULL keys form their own group and absent
groups are not filled in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiered_etl.functions.numbers import exact, round_mean, round_sum


@dataclass(frozen=True)
class Measure:
    """`kind` is 'sum' or 'mean' of `column` (exact, rounded to `places`), or 'count' of rows."""

    name: str
    kind: str
    column: str | None = None
    places: int = 2


def sum_of(name: str, column: str, places: int = 2) -> Measure:
    return Measure(name, "sum", column, places)


def mean_of(name: str, column: str, places: int = 2) -> Measure:
    return Measure(name, "mean", column, places)


def count_rows(name: str) -> Measure:
    return Measure(name, "count")


@dataclass(frozen=True)
class Mart:
    name: str
    keys: list[str]
    measures: list[Measure]
    partition_by: tuple[str, ...] = ("route_date",)

    @property
    def columns(self) -> list[str]:
        return list(self.keys) + [m.name for m in self.measures]


def _partials(m: Measure) -> list[Column]:
    if m.kind == "count":
        return [F.count(F.lit(1)).alias(m.name)]
    if m.kind == "sum":
        return [F.sum(exact(m.column)).alias(f"_{m.name}_s")]
    if m.kind == "mean":
        return [F.sum(exact(m.column)).alias(f"_{m.name}_s"), F.count(exact(m.column)).alias(f"_{m.name}_n")]
    raise ValueError(f"unknown measure kind {m.kind!r}")


def _final(m: Measure) -> Column:
    if m.kind == "count":
        return F.col(m.name)
    if m.kind == "sum":
        return round_sum(f"_{m.name}_s", m.places).alias(m.name)
    return round_mean(f"_{m.name}_s", f"_{m.name}_n", m.places).alias(m.name)


def aggregate(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """Group by `keys` and compute `measures`; output is keys then measures."""
    partials = [p for m in measures for p in _partials(m)]
    return df.groupBy(*keys).agg(*partials).select(*keys, *[_final(m) for m in measures])


def summarize(df: DataFrame, mart: Mart, by: Sequence[str] = ()) -> DataFrame:
    """The mart over `df`, with `by` columns prepended to its keys (for example the batch)."""
    return aggregate(df, [*by, *mart.keys], mart.measures)


def _grouping_sets(marts: Sequence[Mart], by: Sequence[str]) -> tuple[list[str], list[list[str]], list[int]]:
    """All grouping columns of the marts, and each mart's own columns and `grouping_id`."""
    columns = list(dict.fromkeys([*by, *[k for m in marts for k in m.keys]]))
    sets = [[*by, *mart.keys] for mart in marts]
    ids = [sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in keys) for keys in sets]
    return columns, sets, ids


def summarize_many(df: DataFrame, marts: Sequence[Mart], by: Sequence[str] = (),
                   keep: Callable[[DataFrame], DataFrame] = lambda sums: sums) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Several marts from one scan of `df`: the shared aggregate and {name: table}.

    One `groupingSets` aggregate computes every mart's partial measures: Spark
    expands each row once per grouping set and aggregates partially before the
    shuffle, so the input is read once however many marts there are.  The
    tables are split out of the shared aggregate by `grouping_id`; a caller
    writing several of them gives `keep`, which stores the shared aggregate, whose
    size is the total number of output rows.
    """
    columns, sets, ids = _grouping_sets(marts, by)
    measures = list({(m.kind, m.column): m for mart in marts for m in mart.measures}.values())
    partial_names = {}
    partials = []
    for m in measures:
        slot = Measure(f"_{m.kind}_{m.column or 'rows'}", m.kind, m.column, m.places)
        partial_names[(m.kind, m.column)] = slot
        partials.extend(_partials(slot))
    combined = keep(df.groupingSets(sets, *columns).agg(*partials, F.grouping_id(*columns).alias("_set")))
    tables = {}
    for mart, keys, set_id in zip(marts, sets, ids):
        rows = combined.filter(F.col("_set") == F.lit(set_id))
        finals = []
        for m in mart.measures:
            slot = partial_names[(m.kind, m.column)]
            finals.append(_final(Measure(slot.name, m.kind, m.column, m.places)).alias(m.name))
        tables[mart.name] = rows.select(*keys, *finals)
    return combined, tables
