"""Lasting changes in a vendor's daily revenue, told from ordinary ups and downs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered_etl.plans.profiles import multi_batch_vendor_revenue
from tiered_etl.sources.tables import trip_records
from tiered_etl.trips import BATCH

# A change counts as lasting if it holds for this many days.
LEAST_DAYS = 7
# What each period adds to the cost of a cut, as a share of the whole series' sum of squares.
PERIOD_COST = Fraction(1, 20)


def period_starts(values: list[int], least: int = LEAST_DAYS) -> list[int]:
    """Where the periods of a series start in its cheapest cut into periods of at least `least` values.

    A cut costs the squared differences from each period's mean, and PERIOD_COST of the uncut series' for each period.
    Of equal costs fewer periods win, then earlier starts.  The best cut of every beginning of the series is built from
    shorter ones; doubles pick the candidates and exact fractions decide between those that are nearly equal.
    """
    n = len(values)
    middle = sum(values) // n
    centred = [v - middle for v in values]
    sums, squares = [0], [0]
    for v in centred:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)

    def spread(start: int, end: int) -> Fraction:
        return squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start)

    whole = spread(0, n)
    if n < 2 * least or not whole:
        return [0]
    # In units of the whole series' spread, so that the same doubles arise whatever the currency.
    root = float(whole) ** 0.5
    s = np.array([float(v) / root for v in sums])
    q = np.array([float(v / whole) for v in map(Fraction, squares)])
    rough = np.full(n + 1, np.inf)
    best: list[tuple | None] = [None] * (n + 1)
    rough[0], best[0] = 0.0, (Fraction(0), 0, [])
    for end in range(least, n + 1):
        starts = np.arange(0, end - least + 1)
        cost = rough[starts] + (q[end] - q[starts]) - (s[end] - s[starts]) ** 2 / (end - starts)
        near = starts[cost <= cost.min() + 1e-9]
        best[end] = min((best[i][0] + spread(i, end) + PERIOD_COST * whole, best[i][1] + 1, [*best[i][2], i]) for i in map(int, near))
        rough[end] = float(best[end][0] / whole)
    return best[n][2]


def revenue_periods(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Periods of steady revenue per vendor between two dates: vendor_id, first_date, last_date, mean_fare.

    `daily` holds vendor_id, route_date and total_fare, one row per vendor and day; days without a row count as 0.  A task
    gets one vendor's days, so its work depends on the calendar and not on the number of trips.
    """
    days = (last - first).days + 1

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        cents = [0] * days
        for day, fare in zip(series["route_date"], series["total_fare"]):
            if first <= day <= last and not pd.isna(fare):
                cents[(day - first).days] = int(Decimal(repr(float(fare))).scaleb(2))
        starts = period_starts(cents)
        ends = [*starts[1:], days]
        return pd.DataFrame({
            "vendor_id": [series["vendor_id"].iloc[0]] * len(starts),
            "first_date": [first + dt.timedelta(i) for i in starts],
            "last_date": [first + dt.timedelta(i - 1) for i in ends],
            "mean_fare": [float(Fraction(sum(cents[i:j]), 100 * (j - i))) for i, j in zip(starts, ends)],
        })

    return daily.select("vendor_id", "route_date", "total_fare").groupBy("vendor_id").applyInPandas(
        periods, "vendor_id string, first_date date, last_date date, mean_fare double")


def vendor_revenue_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's periods of steady daily revenue over the delivered dates, each trip counted once across batches."""
    first, last = trip_records(spark, root).agg(F.min(BATCH), F.max(BATCH)).first()
    daily = multi_batch_vendor_revenue(spark, root)
    return revenue_periods(daily, first or dt.date.min, last or dt.date.min)
