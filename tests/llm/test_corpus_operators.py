"""Corpus operators against plain-Python versions, over small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from tiered_etl.llm import byte_bpe, licences, prefix_counts, quality_score, severity, shards
from tiered_etl.llm.benchmark_overlap import benchmark_overlap, tiled_words
from tiered_etl.llm.fm_index import FMIndex
from tiered_etl.llm.near_duplicates import MEMBERS_PER_TASK, candidate_links, dealt_lists, near_duplicates
from tiered_etl.llm.repeated_passages import without_repeats
from tiered_etl.llm.vector_links import vector_links

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "\t", "a", "B", "é", "中", "1", "٣", "!", "?.", "　", "😀", "\x1c", "\x85", "ing", "the", "\r", "▁", "<s>", "<0x0A>"]
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts(n: int) -> list[str | None]:
    draw = random.Random(5)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 40))) for _ in range(n)]
    return [None, "", " ", "\n\n", "a" * 30_000, " " * 500, "word " * 5_000, texts[0], *texts]


def prose(draw: random.Random, n: int) -> list[str]:
    return [draw.choice(["river", "stone", "Light", "over", "under", "mill", "the", "of"]) + str(draw.randint(0, 60)) for _ in range(n)]


def documents(spark, texts):
    """The texts with ids in order, columns whose names clash with results, and a row without an id."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, n_tokens int")


def test_bpe_equals_tiktoken_and_decodes(spark):
    texts = odd_texts(500)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    rows = {r.doc_id: r for r in byte_bpe.encode_documents(documents(spark, texts), RANKS).collect()}
    for i, text in enumerate(texts):
        raw, at = (text or "").encode(), rows[i].offsets
        assert rows[i].ids == library.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == raw
        assert [raw[a:b] for a, b in zip(at, at[1:])] == library.decode_tokens_bytes(rows[i].ids)


def test_character_classes_cover_every_code_point():
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    texts = ["".join(f"a{chr(c)}1" for c in range(s, s + 4000) if not 0xD800 <= c < 0xE000) for s in range(0, 0x20000, 4000)]
    ids, counts = byte_bpe.encode_texts(texts, byte_bpe.merges(RANKS))
    assert ids.tolist() == [i for t in texts for i in library.encode_ordinary(t)]


def test_prefix_counts_equal_sentencepiece(spark):
    library, table = sentencepiece.SentencePieceProcessor(model_file=PIECES), prefix_counts.prefix_table(PIECES)
    texts = odd_texts(300)
    for text in texts[8:150]:
        assert np.cumsum(table.steps(text), dtype=int).tolist() == [len(library.encode(text[:i])) for i in range(1, len(text) + 1)]
    counted = documents(spark, texts).select("doc_id", "text", prefix_counts.prefix_counter(PIECES)("text").alias("c"))
    cut = counted.select("doc_id", "c.n_tokens", prefix_counts.cut_to_budget("text", "c.steps", F.lit(7)).alias("cut")).collect()
    for row in cut:
        if row.doc_id is not None:
            text = texts[row.doc_id]
            assert row.n_tokens == len(library.encode(text or ""))
            assert row.cut is None if text is None else text.startswith(row.cut) and len(library.encode(row.cut)) <= 7


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(2)
    base = [prose(draw, n) for n in (60, 200, 9, 3)]
    texts = [None, "", " \n", "one two", "one two", "ONE TWO"]
    for words in base * 12:
        words = list(words)
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}
    assert near_duplicates(documents(spark, []).where("doc_id is not null")).count() == 0


def test_no_task_gets_a_whole_long_list(spark):
    n = 2 * MEMBERS_PER_TASK
    sets = spark.range(n).select(F.col("id").alias("doc_id"), F.lit(9).alias("n_shingles"), F.array(F.lit(7)).alias("listed"), F.lit(b"").alias("sketch"))
    tasks = dealt_lists(sets).groupBy("value", "one", "other").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()
    assert len(tasks) == 10 and all(t.n == t.docs <= 1.1 * MEMBERS_PER_TASK for t in tasks)


def test_members_of_a_long_list_meet_by_one_shared_number(spark):
    draw = np.random.default_rng(9)
    sketches = [np.sort(draw.integers(0, 1 << 32, 32, np.uint32)) for _ in range(2_500)]
    sketches[2_400] = sketches[3]
    rows = [(i, 1 << (i % 60 if i != 2_400 else 3), [7, 100 + i], s.tobytes()) for i, s in enumerate(sketches)]
    sets = spark.createDataFrame(rows, "doc_id long, n_shingles long, listed array<long>, sketch binary")
    assert {tuple(sorted(r)) for r in candidate_links(sets, 0.8).collect()} == {(3, 2_400)}


def test_repeated_passages_equal_a_scan_of_all_windows(spark):
    draw = random.Random(3)
    shared = [prose(draw, n) for n in (50, 70, 49, 400)]
    texts = [None, "", "\t"] + ["\n".join(prose(draw, draw.randint(0, 60)) + draw.choice(shared) + prose(draw, draw.randint(0, 60))) for _ in range(40)]
    texts += [texts[5], "again " * 300, "again " * 200]
    seen, want = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone, windows = set(), [tuple(words[s : s + 50]) for s in range(len(words) - 49)]
        for s, window in enumerate(windows):
            if seen.setdefault(window, i) < i:
                gone |= set(range(s, s + 50))
        want[i] = (len(words), len(gone), [w for j, w in enumerate(words) if j not in gone])
    rows = without_repeats(documents(spark, texts)).where("doc_id is not null").select("doc_id", "cut.*").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in rows} == want


def test_index_finds_the_first_document():
    words = np.array([1, 2, 3, 4, 9, 2, 3, 4, 5, 2, 3], np.uint64)
    index = FMIndex(words, np.array([4, 5, 2]), np.array([7, 3, 1]), most=3)
    assert [f.tolist() for f in index.first_documents()] == [[7, 3], [3, 3, 3], []]


def test_benchmark_items_are_found_in_any_order(spark):
    draw = random.Random(4)
    items = [prose(draw, 40) for _ in range(6)]
    turned = items[0][20:] + prose(draw, 30) + items[0][:20]
    texts = [None, "", " ".join(prose(draw, 300)), " ".join(prose(draw, 50) + items[1]).upper() + "!", " ".join(turned), " ".join(items[2][:12])]
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (8, None), (None, "x"), (9, "too short")], "item_id long, text string")
    assert {tuple(r) for r in benchmark_overlap(documents(spark, texts), benchmark).collect()} == {(3, 1, 1.0), (4, 0, 1.0)}
    assert benchmark_overlap(documents(spark, texts), benchmark.limit(0)).count() == 0
    assert tiled_words(np.arange(10), np.array([5, 6, 7, 8, 9, 0, 1, 2, 3, 4])) == 10


def test_short_benchmark_items_are_found_whole(spark):
    items = ["Who built the mill?", "天空为什么是蓝色的？", "river", "?!", "one two three four five"]
    texts = ["They asked: who built the mill, and when?", "who built the old mill", "问题。天空为什么是蓝色的？因为散射。", "A River.", "who built", "zero one two three four", "one two three four five"]
    found = benchmark_overlap(documents(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 0, 1.0), (2, 1, 1.0), (3, 2, 1.0), (6, 4, 1.0)]


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 16))
    vectors = [(c + draw.normal(size=16) * 0.12).tolist() for c in centres for _ in range(15)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, [float("nan")] * 16, [None] * 16, [], None, [1.0, 0.0]]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links(spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<float>"), 0.95).collect()}
    rows = np.array(vectors[:302], np.float32).astype(float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    linked = rows @ rows.T >= 0.95
    component = np.arange(302)
    for _ in range(302):
        component = np.where(linked, component, 999).min(1)
    assert found == {i: (int(linked[i].sum()) - 1, int(component[i])) for i in range(302)} | {i: (0, i) for i in range(302, len(vectors))}


@pytest.mark.parametrize("n", [0, 1, 2, 7, 8, 100])
def test_search_among_splitters_equals_counting_them(spark, n):
    draw = random.Random(n)
    splitters = sorted(draw.randint(-50, 50) for _ in range(n))
    keys = spark.createDataFrame([(k,) for k in range(-55, 56)], "key long")
    found = keys.select("key", shards.splitters_up_to(F.col("key"), splitters)).collect()
    assert all(r[1] == sum(s <= r[0] for s in splitters) for r in found)


def test_shards_are_even_and_gapless(spark):
    draw = random.Random(6)
    texts = [None, "", *["copied text of one group"] * 900, *[" ".join(prose(draw, draw.randint(1, 60))) for _ in range(900)]]
    rows = shards.sharded(documents(spark, texts).where("doc_id is not null"), 7).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(7)]
    assert len(rows) == len(texts) and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(7):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert shards.sharded(documents(spark, []).where("doc_id is not null"), 7).count() == 0


def test_licences_by_canonical_text(spark):
    mit = "Copyright (c) 2020 Some One\n\n" + licences.TEXTS["MIT"].upper().replace(",", " ,")
    texts = [None, "", mit, "A story.\nLicenced under the Apache Licence, version 2.0\nThe end.", "MIT is a school", "released under the mit license", "Released under the MIT License and more"]
    found = {r.doc_id: (r.license_id, r.notices) for r in licences.licences_in(documents(spark, texts), licences.known_licences(spark)).collect()}
    assert found == {0: (None, []), 1: (None, []), 2: ("MIT", []), 3: (None, ["Apache-2.0"]), 4: (None, []), 5: ("MIT", ["MIT"]), 6: (None, [])}


def test_long_licences_are_known_whole(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"]
    texts = []
    for name in names:
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as file:
            texts.append(file.read().replace("\n", "\r\n"))
    texts.append(texts[0].split("APPENDIX")[0])
    found = licences.licences_in(documents(spark, texts), licences.known_licences(spark)).collect()
    assert {r.doc_id: r.license_id for r in found} == dict(enumerate([*names, "Apache-2.0"]))


def test_licences_with_titles_and_copyright_statements(spark):
    mit = licences.TEXTS["MIT"]  # the owners are made up
    whole = ["MIT License\n\nCopyright (c) 2024 Jane Doe\n\n", "Copyright (c) Jane Doe\n\n", "The MIT License (MIT)\n\nCopyright Jane Doe Inc. and others\nAll rights reserved.\n\n", "© Jane Doe\n"]
    lines = ["Copyright 2024 Acme. Licensed under the Apache License, Version 2.0.", "Copyright (c) Acme Inc. Apache License 2.0"]
    found = licences.licences_in(documents(spark, [*(w + mit for w in whole), *(f"A story.\n{line}\nThe end." for line in lines)]), licences.known_licences(spark)).collect()
    found = {r.doc_id: (r.license_id, r.notices) for r in found}
    assert [found[i][0] for i in range(4)] == ["MIT"] * 4
    assert [found[i] for i in (4, 5)] == [(None, ["Apache-2.0"])] * 2


def test_licences_are_known_however_lines_are_broken(spark):
    known = licences.known_licences(spark).where("length(text) > 500").collect()
    texts = {(r.license_id, re.sub(r"(?mi)^\W*(copyright\W*(\(c\)|\[)|all rights reserved).*$", "", r.text)) for r in known}
    broken = [(i, re.sub(r"\s+(?=copyright|\(c\)|©)|(?<=\bthe)\s+|(?<=\bversion)\s+", "\n", " ".join(text.split()), flags=re.I)) for i, text in texts]
    found = {r.doc_id: r.license_id for r in licences.licences_in(documents(spark, [t for _, t in broken]), licences.known_licences(spark)).collect()}
    assert found == {n: i for n, (i, _) in enumerate(broken)}


def test_quality_is_learnt_from_statistics(spark):
    draw = random.Random(7)
    texts = [" ".join(prose(draw, draw.randint(5, 80))) for _ in range(400)]
    texts = [t if i % 2 else "!!! ".join(t.upper().split()) for i, t in enumerate(texts)] + [None, ""]
    stats = spark.createDataFrame([*enumerate(texts)], "i long, text string").select("i", quality_score.statistics("text").alias("stats"), (F.col("i") % 2).alias("label"))
    model = quality_score.fit_quality(stats.where("i < 200"))
    scores = {r.i: r.score for r in stats.select("i", model.score(F.col("stats")).alias("score")).collect()}
    assert all((scores[i] >= 0.5) == i % 2 for i in range(200, 400)) and all(0 <= s <= 1 for s in scores.values())
    assert quality_score.fit_quality(stats.limit(0)).chances.tolist() == [1.0]


def test_severity_is_learnt_from_words(spark):
    draw = random.Random(8)  # "grumblefoo" stands for an insult; all texts are made up
    texts = [" ".join(prose(draw, 40) + ["grumblefoo"] * (i % 3)) for i in range(300)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = severity.fit_severity(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    right = sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(150, 300))
    assert right >= 0.95 * 150 and max(scores[300], scores[301]) < 0.5
    assert severity.fit_severity(docs, labels.limit(0)).expected("anything") < 0.01


@pytest.mark.parametrize("text", ["kept words", ""])
def test_digest_of_kept_words(spark, text):
    row = without_repeats(documents(spark, [text])).where("doc_id = 0").select(F.sha2("cut.text", 256).alias("h")).first()
    assert row.h == hashlib.sha256(text.encode()).hexdigest()
