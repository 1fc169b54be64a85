"""The stages of the corpus pipeline on made-up documents, odd rows among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, cut string, _id long, label int, row string"
ITEM = "why does the old mill by the river turn more slowly in the dry months of late summer than in spring"


def prose(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(["river", "stone", "light", "over", "under", "mill", "the", "of"]) + str(draw.randint(0, 60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    found = [prose(draw, 120) for _ in range(30)]
    passage = prose(draw, 60)
    found[7] = found[6] + " end"
    found[8], found[9] = found[8] + " " + passage, passage + " " + found[9]
    found[10] += " " + ITEM
    return [*found, None, "", " \n", "long " + prose(draw, 60_000)]


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", None, len(t or ""), "mine", i, 3, "r") for i, t in enumerate(texts)]
    rows += [(8, "another text under a known id", None, "s", 29, None, None, None, None), (None, "no id", "en", "s", 5, "c", 1, 1, "r"), rows[3]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)] + [(None, 1, 0), (31, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_clean_documents_and_all_columns(spark, tables, texts, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = stage(spark, docs, tables)
    assert found.schema.names == docs.schema.names
    rows = found.collect()
    gone = {"MinHash near-dedup": {7}, "benchmark decontamination": {10}}.get(name, set())
    assert set(range(30)) - {r.doc_id for r in rows} == gone
    assert all((r.cut, r.row) == ("mine", "r") for r in rows if r.doc_id in (1, 2))
    changed = {r.doc_id for r in rows if r.doc_id is not None and r.text not in (texts[r.doc_id], "another text under a known id")}
    assert changed == ({7, 9} if name == "substring dedup" else set())
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_pipeline_encodes_what_is_left(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in rows} >= set(range(30)) - {7, 10} and not {7, 10} & {r.doc_id for r in rows}
    assert all(r.decodes and r.n_tokens == len(r.ids) for r in rows)
