"""Traffic between zones, lasting changes in revenue and releases of trips, each against a plain version."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from helpers import at, data_root
from tiered_etl.plans.breaks import period_starts, revenue_periods, vendor_revenue_breaks
from tiered_etl.plans.flows import importance_of_zones, shareable_pairs, zone_importance
from tiered_etl.plans.profiles import kept_across_batches, multi_batch_vendor_revenue
from tiered_etl.plans.release import AXES, PLACES, anonymous_trip_release, hidden_in_groups, with_group_ranges
from tiered_etl.sources.tables import trip_records


def solved(trips: list[tuple]) -> dict[str, tuple]:
    """Long-run shares as the solution of the dense system of equations."""
    known = [t for t in trips if None not in t]
    spellings = Counter(name for t in known for name in t)
    best = {}
    for name, n in spellings.items():
        form = name.strip(" ").lower()
        best[form] = min(best.get(form, (0, "")), (-n, name))
    forms = sorted(best)
    moves = np.zeros((len(forms), len(forms)))
    for a, b in known:
        moves[forms.index(a.strip(" ").lower()), forms.index(b.strip(" ").lower())] += 1
    arrivals, leaving = moves.sum(axis=0), moves.sum(axis=1, keepdims=True)
    chance = np.where(leaving > 0, 0.85 * moves / np.maximum(leaving, 1) + 0.15 / len(forms), 1 / len(forms))
    equations = np.vstack([chance.T - np.eye(len(forms)), np.ones(len(forms))])
    shares = np.linalg.lstsq(equations, np.array([0.0] * len(forms) + [1.0]), rcond=None)[0]
    return {best[f][1]: (shares[i], arrivals[i]) for i, f in enumerate(forms)}


def check_importance(found: list, trips: list[tuple]) -> None:
    want = solved(trips)
    assert {r.zone for r in found} == set(want) and len(found) == len(want)
    for r in found:
        assert r.importance == pytest.approx(want[r.zone][0], rel=1e-8) and r.arrivals == want[r.zone][1]
    assert sum(r.importance for r in found) == pytest.approx(1)


def test_importance_equals_the_dense_solution(spark):
    draw = random.Random(3)
    trips = [(draw.choice("AabBCDé"), draw.choice(["a", "A ", "c", "E", "É", "end"])) for _ in range(400)]
    trips += [("left", "right"), (None, "a"), ("nowhere", None), ("", "A")]
    rows = spark.createDataFrame(trips, "pickup_zone string, dropoff_zone string")
    found = importance_of_zones(rows).collect()
    check_importance(found, trips)
    assert {r.zone: r.importance for r in importance_of_zones(rows.unionAll(rows)).collect()} == pytest.approx({r.zone: r.importance for r in found})
    assert importance_of_zones(rows.limit(0)).count() == 0


def test_importance_of_the_delivered_zones(spark):
    root = os.path.join(data_root(), "odd")
    trips = [tuple(r) for r in kept_across_batches(trip_records(spark, root)).select("pickup_zone", "dropoff_zone").collect()]
    check_importance(zone_importance(spark, root).collect(), trips)


def test_shared_pairs_equal_pairing_in_order(spark):
    draw = random.Random(4)
    midnight = at(2, 0)
    rows = [("a", "b", midnight + dt.timedelta(minutes=m)) for m in (-4, 0, 4)]  # three in a chain across midnight
    rows += [("b", "a", midnight + dt.timedelta(minutes=m)) for m in (0, 4, 8, 12)]
    rows += [("c", "c", midnight), ("c", "c", midnight + dt.timedelta(minutes=5)), ("d", "d", midnight), ("d", "d", midnight + dt.timedelta(minutes=5, microseconds=1))]
    rows += [(draw.choice("xy"), draw.choice("xyz"), midnight + dt.timedelta(seconds=draw.randrange(-90_000, 90_000))) for _ in range(3000)]
    want = {}
    by_route = defaultdict(list)
    for a, b, start in rows:
        by_route[a, b].append(start)
    for route, starts in by_route.items():
        starts.sort()
        i = pairs = 0
        while i + 1 < len(starts):
            near = starts[i + 1] - starts[i] <= dt.timedelta(minutes=5)
            pairs, i = pairs + near, i + 1 + near
        want[route] = (len(starts), pairs)
    assert want["a", "b"] == (3, 1) and want["b", "a"] == (4, 2) and want["c", "c"] == (2, 1) and want["d", "d"] == (2, 0)
    trips = spark.createDataFrame([*rows, (None, "a", midnight)], "pickup_zone string, dropoff_zone string, tpep_pickup_datetime timestamp")
    assert {(r[0], r[1]): (r[2], r[3]) for r in shareable_pairs(trips).collect()} == want


def every_cut(values: list[int], least: int) -> list[int]:
    """The cheapest of all cuts, each tried."""
    def cost(start: int, end: int) -> Fraction:
        mean = Fraction(sum(values[start:end]), end - start)
        return sum(((v - mean) ** 2 for v in values[start:end]), Fraction(0))

    n, cuts = len(values), [[0]]
    for starts in cuts:  # grows while it is read
        cuts += [[*starts, i] for i in range(starts[-1] + least, n - least + 1)]
    return min((sum(cost(i, j) for i, j in zip(s, [*s[1:], n])) + Fraction(len(s), 20) * cost(0, n), len(s), s) for s in cuts)[2]


def test_periods_equal_trying_all_cuts():
    draw = random.Random(5)
    for _ in range(150):
        least = draw.choice([2, 3])
        values = [draw.choice([0, 0, 5, 100]) + draw.randrange(3) * draw.choice([0, 1]) for _ in range(draw.randrange(1, 15))]
        assert period_starts(values, least) == every_cut(values, least), values
    assert period_starts([7] * 40) == [0] and period_starts([0] * 7 + [9] * 7) == [0, 7] and period_starts([0] * 6 + [9] * 7) == [0]


def test_planted_breaks_are_dated(spark):
    first = dt.date(2024, 1, 1)
    draw = random.Random(6)
    daily = [(None, first + dt.timedelta(i), round((100 if i < 40 else 300 if i < 75 else 50) + draw.random() * 20, 2)) for i in range(120)]
    daily += [("late", first + dt.timedelta(500), 9.0), ("few", first, None)]
    rows = revenue_periods(spark.createDataFrame(daily, "vendor_id string, route_date date, total_fare double"), first, first + dt.timedelta(119)).collect()
    assert [r.first_date for r in sorted(rows, key=lambda r: r.first_date) if r.vendor_id is None] == [first + dt.timedelta(i) for i in (0, 40, 75)]
    assert {tuple(r) for r in rows if r.vendor_id} == {(v, first, first + dt.timedelta(119), 0.0) for v in ("late", "few")}


def test_periods_cover_every_vendor(spark):
    root = os.path.join(data_root(), "sf0.001")
    rows = vendor_revenue_breaks(spark, root).collect()
    days = [r[0] for r in trip_records(spark, root).select("ingestion_date").distinct().collect()]
    by_vendor = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.first_date):
        by_vendor[r.vendor_id].append(r)
    assert set(by_vendor) == {r[0] for r in multi_batch_vendor_revenue(spark, root).select("vendor_id").distinct().collect()}
    for periods in by_vendor.values():
        assert periods[0].first_date == min(days) and periods[-1].last_date == max(days)
        assert all(a.last_date + dt.timedelta(1) == b.first_date for a, b in zip(periods, periods[1:]))


def check_release(trips: list, released: list) -> None:
    """Every rule of a release, with each trip held against each group."""
    def micros(moment: dt.datetime) -> int:
        return round(moment.timestamp() * 1_000_000)

    groups = Counter((micros(r.pickup_from), micros(r.pickup_to), *r[2:10], r.group_trips) for r in released)
    assert all(n == g[-1] >= 10 for g, n in groups.items())
    finite = [all(t[p] is not None and abs(t[p]) < float("inf") for p in PLACES) for t in trips]
    kept = Counter()
    for placed in (True, False):
        points = np.array([[micros(t.tpep_pickup_datetime), *[t[p] if placed else 0.0 for p in PLACES]] for t, f in zip(trips, finite) if f == placed]).reshape(-1, len(AXES))
        if len(points) < 10:
            continue
        kept.update(repr((t.trip_distance, t.fare_amount)) for t, f in zip(trips, finite) if f == placed)
        within = np.zeros(len(points), int)
        for g in groups:
            if (g[2] is not None) != placed:
                continue
            ranges = np.array([x if x is not None else 0.0 for x in g[:10]]).reshape(5, 2)
            inside = ((points >= ranges[:, 0]) & (points <= ranges[:, 1])).all(axis=1)
            assert inside.sum() == g[-1]
            within += inside
            for axis in range(5):
                values = np.sort(points[inside, axis])
                assert (points[inside, axis].min(), points[inside, axis].max()) == tuple(ranges[axis])
                assert not any(values[i - 1] < values[i] for i in range(10, len(values) - 9))
        assert (within == 1).all()
    assert Counter(repr((r.trip_distance, r.fare_amount)) for r in released) == kept


@pytest.mark.parametrize("most", [200, 50_000])
def test_released_trips_are_hidden(spark, most):
    draw = random.Random(7)
    rows = []
    for i in range(3000):
        place = [draw.choice([-73.9, round(draw.gauss(-73.9, 0.1), 4)]), draw.choice([0.0, -0.0, 40.7]), draw.gauss(0, 1), 40.0]
        if i % 50 == 0:
            place[draw.randrange(4)] = draw.choice([None, float("nan"), float("inf")])
        rows.append((at(1 + draw.randrange(20), draw.randrange(24), micro=i % 3), *place, float(i), 1.0))
    rows += [(at(3, 3), 1.0, 2.0, 3.0, 4.0, 5.0, None)] * 900  # a very frequent trip
    trips = spark.createDataFrame(rows, f"tpep_pickup_datetime timestamp, {', '.join(f'{p} double' for p in PLACES)}, trip_distance double, fare_amount double")
    check_release(trips.collect(), hidden_in_groups(trips, most=most).collect())


def test_small_tables_are_not_released(spark):
    kept = kept_across_batches(trip_records(spark, os.path.join(data_root(), "odd")))
    assert hidden_in_groups(kept.limit(9)).count() == 0 and hidden_in_groups(kept.limit(0)).count() == 0


def test_delivered_trips_are_hidden(spark):
    root = os.path.join(data_root(), "odd")
    check_release(kept_across_batches(trip_records(spark, root)).collect(), anonymous_trip_release(spark, root).collect())


def test_many_small_groups_take_little_time():
    rng = np.random.default_rng(5)
    part = pd.DataFrame(rng.random((40_000, 5)), columns=AXES).assign(placed=True, trips=1)
    started = time.process_time()
    found = with_group_ranges(part, 10)
    assert time.process_time() - started < 6
    assert len(found) == len(part) and found.group_trips.between(10, 19).all()
    for axis in AXES:
        assert (found[axis].between(found[f"{axis}_from"], found[f"{axis}_to"])).all()
    groups = found.groupby([f"{axis}_{end}" for axis in AXES for end in ("from", "to")])
    assert (groups.group_trips.first() == groups.size()).all()
