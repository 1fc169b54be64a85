"""Exact decimal arithmetic for money and distance measures.

Amounts arrive as doubles that were written with at most six decimal places.
Summing doubles drifts, and rounding a double mean disagrees between engines
(1.005 may become 1.00 or 1.01).  These helpers take each value as the decimal
it was written with, aggregate exactly, and round half up only at the end.
NaN and infinite values cannot be represented as decimals and are left out; a
finite value too large for the decimal is an error, never left out silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type a measure is aggregated in: up to 10^32 with six places.
EXACT_TYPE = "decimal(38,6)"
# Scale of EXACT_TYPE, used to turn a decimal sum into an integer count of units.
EXACT_SCALE = 6


def exact(c: Column | str) -> Column:
    """The double as the decimal it was written with; NULL for NaN, infinity or NULL."""
    c = F.col(c) if isinstance(c, str) else c
    amount = c.cast("double")
    finite = F.abs(amount) < F.lit(float("inf"))
    error = F.raise_error(F.concat(F.lit("amount too large to sum exactly: "), amount.cast("string"))).cast(EXACT_TYPE)
    return F.when(finite, F.coalesce(c.try_cast(EXACT_TYPE), error))


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of the finite values, NULL if there are none."""
    return F.sum(exact(c))


def exact_count(c: Column | str) -> Column:
    """Aggregate: number of finite, non-NULL values."""
    return F.count(exact(c))


def round_sum(total: Column | str, places: int = 2) -> Column:
    """An exact decimal sum rounded half up (away from zero) and returned as a double."""
    total = F.col(total) if isinstance(total, str) else total
    return F.round(total, places).cast("double")


def round_mean(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Mean of `count` values summing to `total`, rounded half up exactly, as a double.

    The total is divided in steps that decimals hold exactly whatever its size: first
    its whole part by `count`, then what remains, in units of 10^-6.  With r such
    units left over, the places after the point are
    floor((2 * r * 10^places + n * 10^6) / (2 * n * 10^6)).
    """
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    n = count.cast("decimal(18,0)")
    size = F.abs(total)
    whole = F.floor(size).cast("decimal(38,0)")
    rest = F.pmod(whole, n)
    mean = ((whole - rest) / n).cast("decimal(38,0)")
    left = (rest.cast("decimal(18,0)") * F.lit(10**EXACT_SCALE)
            + ((size - whole).cast("decimal(7,6)") * F.lit(10**EXACT_SCALE)).cast("decimal(7,0)")).cast("decimal(26,0)")
    num = (left * F.lit(2 * 10**places)).cast("decimal(37,0)") + n * F.lit(10**EXACT_SCALE)
    den = n * F.lit(2 * 10**EXACT_SCALE)
    parts = ((num - F.pmod(num, den)) / den).cast("decimal(20,0)")
    value = F.concat((mean.cast("decimal(34,0)") * F.lit(10**places) + parts).cast("string"), F.lit(f"e-{places}")).cast("double")
    return F.when(count > 0, F.when(total < 0, -value).otherwise(value))
