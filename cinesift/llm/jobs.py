"""Each operator over a folder of Parquet tables, as a function of (session, folder)."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm import (decontamination, mixing, near_duplicates, phrases, quality, secret_scan, sharding, token_files,
                          url_filter, warc, whitening)
from cinesift.session import scratch_path

SHARDS = 24
PHRASES_PER_LANGUAGE = 2000
EMBEDDING_COMPONENTS = 8
URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``pages`` as web archives and list what the archives hold."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.archive_index(spark, path)


def tokenize(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` to binary files and list where each document lies."""
    path = scratch_path(spark, "token-ids")
    token_files.write_token_files(docs, path, tokenizer_file())
    return token_files.token_index(spark, path)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of ``documents`` and their index."""
    return tokenize(spark, table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the adaptive quality verdict of every document."""
    return quality.document_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of ``benchmark``, with the items and the similarity."""
    return decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        "doc_id", "item_id", "similarity", "start")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    return mixing.mixing_plan(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def scan_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials, keys and signed tokens in every document."""
    return secret_scan.summarize_secrets(secret_scan.scan_secrets(table(spark, folder, "documents")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of nearly equal bytes and a slot in it for every document."""
    assigned = sharding.number_in_shards(sharding.assign_shards(table(spark, folder, "documents"), SHARDS))
    return assigned.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow the URL of every page."""
    return url_filter.filter_urls(table(spark, folder, "pages"), URL_RULES, url_filter.labelled_urls(spark))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest document id that links reach."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return phrases.find_phrases(table(spark, folder, "documents"), PHRASES_PER_LANGUAGE)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of every complete embedding, uncorrelated and of variance one."""
    vectors = table(spark, folder, "embeddings").selectExpr("vec_id", f"{whitening.fixed_point('embedding')} AS vector")
    return whitening.whiten(vectors, "vector", EMBEDDING_COMPONENTS).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
