"""Each operator applied to a whole table; every function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiered_etl.llm import benchmark_overlap, byte_bpe, licences, near_duplicates, phrases, prefix_counts, quality_score, ranked_search, repeated_passages, severity, shards, vector_links, warc
from tiered_etl.session import new_work_dir, stored
from tiered_etl.sources.tables import read_table

KEPT_FROM = 0.3
TOXIC_FROM = 0.4
TOKEN_LIMIT = 4096
SHARDS = 40


def held_out(doc_id: str) -> Column:
    """Whether a document is kept out of training: a fifth of them, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out fifth."""
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    stats = stored(documents.select("doc_id", quality_score.statistics("text").alias("stats")), "quality-statistics")
    examples = stats.where(~held_out("doc_id")).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    score = quality_score.fit_quality(examples).score(F.col("stats"))
    return stats.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= KEPT_FROM).cast("int"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of every document, its nearest grade, and whether it counts as toxic."""
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = severity.fit_severity(documents, labels)
    scored = documents.select("doc_id", model.score(F.col("text")).alias("expected_severity"))
    return scored.select("doc_id", "expected_severity", F.round("expected_severity").cast("int").alias("grade"), (F.col("expected_severity") >= TOXIC_FROM).cast("int").alias("toxic"))


def document_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as counts and digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_bpe.encode_documents(read_table(spark, tables, "documents"), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of SentencePiece tokens of every document, and whether it is over the limit of a training window."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = read_table(spark, tables, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                                            prefix_counts.prefix_counter(model)(F.col("text")).alias("counts"))
    return counted.select("doc_id", "n_bytes", F.col("counts.n_tokens").alias("n_tokens"), (F.col("counts.n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, each with its smallest doc_id as the one to keep."""
    found = near_duplicates.near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, similarity=0.85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def embedding_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings of a cosine of 0.95 or more with others: how many, and the smallest vec_id of the group as the one to keep."""
    found = vector_links.vector_links(read_table(spark, tables, "embeddings"), cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that repeat 50 or more words of an earlier one, and a digest of what is left without them."""
    cut = repeated_passages.without_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("cut.text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the benchmark items it gives away, the greatest share of an item that it covers, and whether there is any."""
    documents = read_table(spark, tables, "documents")
    found = benchmark_overlap.benchmark_overlap(documents, read_table(spark, tables, "benchmark"))
    items = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("coverage").alias("coverage"))
    return documents.select("doc_id").join(items, "doc_id", "left").select(
        "doc_id", F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"), F.coalesce("coverage", F.lit(0.0)).alias("coverage"), F.col("coverage").isNotNull().alias("contaminated"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence that each document is, or that its lines name."""
    return licences.licences_in(read_table(spark, tables, "documents"), licences.known_licences(spark))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and slot, with shards of nearly equal bytes."""
    found = shards.sharded(read_table(spark, tables, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents whose words match each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), 10)


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return phrases.collocations(read_table(spark, tables, "documents"), least=30, most_per_language=2000)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """What WARC archives of all pages, written with equal contents stored once, say about each page when read back."""
    return warc.read_records(warc.archive_pages(read_table(spark, tables, "pages"), new_work_dir(spark, "page-archives")))
