"""Misspelt names, hotspots, stored summaries and fares as known on a day, each against a plain version."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

import pytest
from tiered_etl.plans.silver import silver_trips
from tiered_etl.plans.zones import corrected_names, hotspots


def one_error(a: str, b: str) -> bool:
    """Whether one removed, added, replaced or swapped character turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] or (a[i : i + 2] == b[i : i + 2][::-1] and a[i + 2 :] == b[i + 2 :])


def names_put_right(texts: list[str]) -> set[tuple]:
    """Every form compared with every other."""
    rows, forms, spelling = Counter(texts), Counter(), {}
    for text, n in rows.items():
        form = text.strip(" ").lower()
        forms[form] += n
        spelling[form] = min(spelling.get(form, (0, "")), (-n, text))
    right = {}
    for form, n in forms.items():
        better = [(-m, other) for other, m in forms.items() if m >= 5 * n and one_error(form, other)]
        right[form] = min(better)[1] if better else form
    def end(form):
        return form if right[form] == form else end(right[form])
    return {(text, n, spelling[end(text.strip(" ").lower())][1]) for text, n in rows.items()}


def test_misspelt_names_equal_comparing_all(spark):
    draw = random.Random(1)
    texts = ["Harbour"] * 700 + ["harbour "] * 90 + ["Harbor"] * 60 + ["Harbr"] * 6 + ["Hrbr"] + ["Éa中b"] * 40 + ["Éab中", "éa中", "a", "", " ", "b", "ab", "ba"] + ["ab"] * 9
    for _ in range(300):
        text = list(draw.choice(["Harbour", "Old Mill", "Mill Pond", "Éa中b"]))
        i = draw.randrange(len(text))
        text[i : i + 2] = draw.choice([text[i : i + 2][::-1], text[i : i + 1], [*text[i : i + 2], "x"], ["y"]])
        texts.append("".join(text))
    names = spark.createDataFrame([(t,) for t in [*texts, None]], "zone string")
    assert set(map(tuple, corrected_names(names, "zone").collect())) == names_put_right(texts)
    assert corrected_names(names.limit(0), "zone").count() == 0


def dense_areas(points: list[tuple]) -> set[tuple]:
    cells = Counter((int(Decimal(str(y)) * 1000 // 1) if y >= 0 else -int(-(Decimal(str(y)) * 1000) // 1) - (Decimal(str(y)) * 1000 % 1 != 0),
                     int(Decimal(str(x)) * 1000 // 1) if x >= 0 else -int(-(Decimal(str(x)) * 1000) // 1) - (Decimal(str(x)) * 1000 % 1 != 0))
                    for x, y in points if x is not None and y is not None and abs(x) < float("inf") and abs(y) < float("inf") and (x, y) != (0, 0))
    left = {c for c, n in cells.items() if 2 * n * len(cells) >= 3 * sum(cells.values())}
    found = set()
    while left:
        area, waiting = [], [left.pop()]
        while waiting:
            y, x = waiting.pop()
            area.append((y, x))
            near = {(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)} & left
            left -= near
            waiting += near
        found.add((*min(area), len(area), sum(cells[c] for c in area)))
    return found


def test_hotspots_equal_a_search_over_cells(spark):
    draw = random.Random(2)
    points = [(round(-73.99 + draw.gauss(0, 0.004), 6), round(0.002 + draw.gauss(0, 0.004), 6)) for _ in range(3000)]
    points += [(-73.9, 40.7)] * 500 + [(None, 1.0), (float("nan"), 1.0), (float("inf"), 1.0), (0.0, 0.0), (0.0, 1.0)]
    rows = spark.createDataFrame(points, "pickup_longitude double, pickup_latitude double")
    assert set(map(tuple, hotspots(rows).collect())) == dense_areas(points)
    assert hotspots(rows.limit(0)).count() == 0
