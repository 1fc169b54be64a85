"""Named quality rules, row tagging, the valid/invalid split and rule counters.

A rule is a condition a good row meets.  A row fails a rule only when the
condition is FALSE: NULL passes, so a missing optional value is never an
error on its own (presence is its own `required` rule).  Spark orders NaN
above every number, so NaN passes lower bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERRORS = "validation_errors"
REASON = "validation_reason"


@dataclass(frozen=True)
class Rule:
    """A named condition; `build()` gives a column that is TRUE or NULL for a good row.

    The condition is built on use, so rules can be declared before a session exists.
    """

    name: str
    build: Callable[[], Column]

    @property
    def condition(self) -> Column:
        return self.build()

    def passed(self) -> Column:
        return F.coalesce(self.condition, F.lit(True))

    def failed(self) -> Column:
        return ~self.passed()


def at_least(name: str, column: str, minimum: float) -> Rule:
    return Rule(name, lambda: F.col(column) >= F.lit(minimum))


def within(name: str, column: str, low: float, high: float) -> Rule:
    return Rule(name, lambda: F.col(column).between(low, high))


def precedes(name: str, start: str, end: str) -> Rule:
    """Start strictly before end; equal values fail."""
    return Rule(name, lambda: F.col(start) < F.col(end))


def required(column: str, prefix: str = "required_") -> Rule:
    return Rule(f"{prefix}{column}", lambda: F.col(column).isNotNull())


def unparsed(name: str, corrupt_column: str) -> Rule:
    """Fails when the source line did not parse (the corrupt-record column is set)."""
    return Rule(name, lambda: F.col(corrupt_column).isNull())


def errors_column(rules: Sequence[Rule]) -> Column:
    """array<string> of the failed rule names, in rule order; empty, never NULL."""
    return F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in rules]))


def all_passed(rules: Sequence[Rule]) -> Column:
    return reduce(lambda a, b: a & b, [r.passed() for r in rules])


def tag(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add validation_errors and validation_reason (names joined by ',')."""
    return df.withColumn(ERRORS, errors_column(rules)).withColumn(REASON, F.array_join(F.col(ERRORS), ","))


def flags(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """The `keep` columns and one boolean per rule, TRUE when the row passes it."""
    return df.select(*keep, *[r.passed().alias(r.name) for r in rules])


def accepted(df: DataFrame, rules: Sequence[Rule], drop: Sequence[str] = ()) -> DataFrame:
    """Rows failing no rule, without the `drop` columns."""
    return df.filter(all_passed(rules)).drop(*drop)


def rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows failing at least one rule, with validation_errors and validation_reason."""
    return tag(df.filter(~all_passed(rules)), rules)


def rule_counts(df: DataFrame, rules: Sequence[Rule], by: Sequence[str]) -> DataFrame:
    """Per group: valid_rows, invalid_rows and one failure count per rule, in one pass."""
    good = all_passed(rules)
    return df.groupBy(*by).agg(
        F.count_if(good).alias("valid_rows"),
        F.count_if(~good).alias("invalid_rows"),
        *[F.count_if(r.failed()).alias(r.name) for r in rules],
    )
