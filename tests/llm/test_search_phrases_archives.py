"""Ranked search, collocations and page archives against plain versions, over small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tiered_etl.llm import phrases, ranked_search, warc

WORDS = ["The", "mill", "river", "of", "stone", "é", "a\x01b", "中", "x-y", "under", "12"]


def prose(draw: random.Random, n: int) -> str:
    return "".join(draw.choice(WORDS) + draw.choice([" "] * 9 + ["\t", ". ", "\n", ";"]) for _ in range(n))


def odd_texts(seed: int) -> list[str | None]:
    draw = random.Random(seed)
    return [None, "", " \n", "...", "mill " * 20_000, *["the mill of stone"] * 40, *(prose(draw, draw.randint(1, 90)) for _ in range(300))]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def matches(texts: list[str | None], items: dict[int, str]) -> set[tuple]:
    """Every document scored for every item."""
    found = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))) for i, t in enumerate(texts)}
    found = {i: c for i, c in found.items() if c}
    n, total = len(found), sum(c.total() for c in found.values())
    best = set()
    for item, text in items.items():
        scores = Counter()
        for term in set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in found.values()) + 1)))
            for i, c in found.items():
                scores[i] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * (10 + 90 * c.total() * n // total)))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        best |= {(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    return best


@pytest.mark.parametrize("block", [1 << 13, 7])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "DOCUMENTS", block)
    texts = odd_texts(1)
    items = {3: "Mill STONE?", 4: "unheard words", 5: "中 é a river of 12 x", 6: "", 7: " ".join(WORDS)}
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "mill", 1)], "doc_id long, text string, rank int")
    asked = spark.createDataFrame([(i, t, 1) for i, t in items.items()] + [(None, "mill", 1), (9, None, 1)], "item_id long, text string, doc_id int")
    assert set(map(tuple, ranked_search.best_documents(documents, asked).collect())) == matches(texts, items)
    assert ranked_search.best_documents(documents.limit(0), asked).count() == 0 == ranked_search.best_documents(documents, asked.limit(0)).count()


def collocated(rows: list[tuple], least: int, most: int) -> set[tuple]:
    """Every phrase counted and scored."""
    totals, counts = Counter(), {}
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    best = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        best |= {(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)}
    return best


@pytest.mark.parametrize("group", [1_000_000, 40])
def test_collocations_equal_counting_every_phrase(spark, monkeypatch, group):
    monkeypatch.setattr(phrases, "SUFFIXES_PER_GROUP", group)
    monkeypatch.setattr(phrases, "COUNTED_AT_ONCE", 200)
    rows = [((None, "en", "fr")[i % 3], text) for i, text in enumerate(odd_texts(2))]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    assert set(map(tuple, phrases.collocations(documents, 5, 50).collect())) == collocated(rows, 5, 50)
    assert phrases.collocations(documents.limit(0)).count() == 0


def test_words_that_name_another_language_stay_apart(spark):
    rows = [("en", "vin de table")] * 6 + [("de", "ein en suite bad")] * 7 + [(None, "de en")] * 5 + [("en", "und so")] * 5
    documents = spark.createDataFrame(rows, "lang string, text string")
    assert set(map(tuple, phrases.collocations(documents, 5, 50).collect())) == collocated(rows, 5, 50)


def archived(rows: list[tuple], least_bytes: int) -> list[tuple]:
    found = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        largest = max(i for i, _, h in rows if (h or "") == (html or ""))
        revisits = len(payload) >= least_bytes and largest != page_id
        found.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisits else "response", largest if revisits else None))
    return sorted(found, key=repr)


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_archives_read_back(spark, scratch, monkeypatch, least_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    draw = random.Random(3)
    rows = [(1, None, None), (2, "http://a.example/\r\nx: y", ""), (3, "http://b.example/é", "long\r\n\r\n" * 90_000), (4, "", "WARC/1.1\r\n"), (5, "u", "same"), (5, "u", "same")]
    rows += [(i, f"http://c.example/{i}", draw.choice(["same", "also the same", "\r\n\r\n", prose(draw, 200)])) for i in range(10, 150)]
    pages = spark.createDataFrame([(*r, "x") for r in [*rows, (None, "u", "no id")]], "page_id long, url string, html string, archive string")
    index = warc.archive_pages(pages.repartition(3), scratch, least_bytes)
    assert sorted(map(tuple, warc.read_records(index).collect()), key=repr) == archived(rows, least_bytes)
    assert warc.read_records(warc.archive_pages(pages.limit(0), scratch)).count() == 0
    for archive, members in Counter(r.archive for r in index.collect()).items():  # members follow each other without gaps
        with gzip.open(archive) as whole:
            for _ in range(members):
                warc.next_record(whole)
            assert not whole.read().strip()
