"""Corpus jobs over the tables of one folder, ``job(spark, tables_dir)``, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import archives, decontamination, near_vectors, packing, pii, quality, resampling, sharding, simhash, substrings, token_store, url_filter
from claimscope.session import new_work_dir
from claimscope.sources.tables import read_table

#: Texts with a lower score count as bad.
GOOD_SCORE = 0.3
URL_RULES = [url_filter.Rule("allow", "com/"), url_filter.Rule("block", "example.com/en/"), url_filter.Rule("allow", "www.example.com/en/"),
             url_filter.Rule("block", "net/es/"), url_filter.Rule("block", "net/fr/")]


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality by its most similar labelled texts."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model).select(
        F.col("id").alias("doc_id"), quality.held_out("id").alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to binary shards, read them back and list what each document holds."""
    folder = new_work_dir(spark, "tokens")
    token_store.write_shards(read_table(spark, tables_dir, "documents"), folder)
    return token_store.read_shards(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 20 words or more that an earlier place has too."""
    kept = substrings.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark documents that share ten consecutive words with a benchmark item."""
    found = decontamination.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def near_vectors_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings of the same label whose cosine similarity is at least 0.93, and keep one of each group."""
    found = near_vectors.link_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents out to shards of at most 8 MB of text."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document."""
    found = pii.find_private(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), *pii.count_kinds(F.col("known")), F.sha2(pii.span_list(F.col("known")), 256).alias("base_sha256"),
                        pii.span_list(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents' tokens into training sequences of at most 4096 tokens."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return packed.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits, directly or through others."""
    found = simhash.near_copies(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents with at least 20 words, by how much their words are like those of the benchmark."""
    found = resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, equal ones once, and read the archives back."""
    pages = read_table(spark, tables_dir, "pages")
    kind = pages.schema["page_id"].dataType
    found = archives.read_archives(spark, archives.write_archives(pages, new_work_dir(spark, "archives")))
    return found.select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "intact")
