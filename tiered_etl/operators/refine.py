"""Row refinement: keep the latest version per key, guarded ratios, case normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], latest: Sequence[str],
                tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per `keys`: greatest `latest` values (NULL last), then the first row on `tie_break`.

    `tie_break` defaults to every other column in schema order, each ascending with
    NULL first and NaN above all numbers, so the winner never depends on how the
    input is partitioned, and exact copies collapse.

    Spark plans `row_number() == 1` with a partial group limit before the shuffle:
    each map task forwards at most one row per key, so a key repeated millions of
    times never sends its whole group to one task.
    """
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c not in latest]
    others = [c for c in df.columns if c not in keys and c not in latest and c not in tie_break]
    order = ([F.col(c).desc_nulls_last() for c in latest]
             + [F.col(c).asc_nulls_first() for c in [*tie_break, *others]])
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", first).filter(F.col("_rank") == 1).drop("_rank")


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator when the denominator is above zero (NaN counts as above), else NULL."""
    return F.when(denominator > 0, numerator / denominator)


def upper_case(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Full Unicode upper case in place; white space kept, NULL stays NULL."""
    return df.withColumns({c: F.upper(F.col(c)) for c in columns})
