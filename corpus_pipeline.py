"""From raw documents to token ids: each stage works on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered_etl.llm.benchmark_overlap import benchmark_overlap
from tiered_etl.llm.byte_bpe import coder
from tiered_etl.llm.near_duplicates import near_duplicates
from tiered_etl.llm.quality_score import fit_quality, statistics
from tiered_etl.llm.queries import KEPT_FROM
from tiered_etl.llm.repeated_passages import without_repeats
from tiered_etl.session import stored
from tiered_etl.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labelled ones among them, doesn't reject."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    stats = docs.select("doc_id", statistics("text").alias("stats"))
    model = fit_quality(stored(stats.join(labels, "doc_id").select("stats", "label"), "quality-examples"))
    return docs.where(model.score(statistics("text")) >= KEPT_FROM)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near copies."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def repeats_cut(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that repeat an earlier one's; n_chars, if there, follows the text.

    A column called `cut` comes back unchanged.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    cut = without_repeats(rows)
    values = {c: F.col(f"row.`{c}`") for c in docs.columns} | {"text": F.col("cut.text")}
    if "n_chars" in values:
        values["n_chars"] = F.when(F.col("cut.n_removed") > 0, F.length("cut.text")).otherwise(values["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[value.alias(c) for c, value in values.items()])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't give away a benchmark item."""
    leaks = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token ids of each text, how many there are, and whether they decode to the text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = docs.select("doc_id", "text", coder(ranks)(F.col("text")).alias("c"))
    decodes = F.col("c.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "c.ids", F.size("c.ids").alias("n_tokens"), decodes.alias("decodes"))


STAGES = [
    ("quality classifier", good_documents),
    ("MinHash near-dedup", one_of_near_copies),
    ("substring dedup", repeats_cut),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`, each one's result written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
