"""Corpus jobs over the tables of one folder; each takes ``(spark, tables_dir)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm import (byte_bpe, lexical_search, line_dedup, mixing, quality_rules, repeated_spans, sharding,
                            shingle_join, simhash, url_filters)
from panelworks.llm.frames import bound_batches
from panelworks.session import materialize
from panelworks.sources.tables import read_table

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SHARDS = 8
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
             ("net/fr/", "block")]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard out of eight, its position there, and its shard once a ninth is added."""
    docs = read_table(spark, tables_dir, "documents")
    tree = sharding.balanced_tree(SHARDS)
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.shard_of(F.col("doc_id"), tree).alias("shard"),
        sharding.shard_of(F.col("doc_id"), sharding.with_new_region(tree)).alias("grown_shard"))
    return sharding.with_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path with the URL rule that decides on it and the verdict."""
    pages = read_table(spark, tables_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "rule string, action string")
    urls = pages.select("page_id", url_filters.url_host(F.col("url")).alias("host"),
                        url_filters.url_path(F.col("url")).alias("path"))
    return url_filters.judge(urls, rules).select("page_id", "host", "path", "rule", "verdict")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    return line_dedup.drop_repeated_lines(docs)


def plain_word_quality(size: Column, text: Column) -> Column:
    """Sampling weight of a document: 1 for word lengths of ordinary prose, lower the further they are from it."""
    length = F.length(text) / F.greatest(size, F.lit(1))
    return F.greatest(F.lit(0.1), F.lit(1.0) - F.abs(length - 6.0) / 6.0)


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2 and 3 in turn over the sources in code point order, a missing source last."""
    place = F.expr("row_number() OVER (ORDER BY source NULLS LAST)")
    return docs.select("source").distinct().withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def mix_by_source(docs: DataFrame) -> DataFrame:
    """``docs`` with the figures of a mix by words, its sources weighted 1, 2 and 3 in turn."""
    size = word_count(F.col("text"))
    return mixing.mix(docs, source_weights(docs), size, plain_word_quality(size, F.col("text")),
                      F.struct("doc_id", F.xxhash64("text")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with the size and target of its source."""
    mixed = mix_by_source(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"),
                        (F.col("mix_size") * F.col("mix_copies")).cast("long").alias("taken"))


def documents_without_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes belong to 100-byte strings that stand earlier, and a digest of the others."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_spans.drop_repeated_spans(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among the near duplicates it is linked to."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text measures and whether it passes the base rule and the proven cutoffs of its language."""
    docs = read_table(spark, tables_dir, "documents")
    bound_batches(spark)
    measured = materialize(docs.select("doc_id", "lang", quality_rules.measures("text").alias("measures")))
    judged = quality_rules.judge(measured, read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
                         "measures.n_repeat_words", "base_failed", "kept")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the bytes that they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    bpe = byte_bpe.ByteBpe(spark, vocabulary_file())
    encoded = bpe.encode(docs).select("doc_id", "token_ids", bpe.bytes(F.col("token_ids")).alias("decoded"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of five-word shingles and the smallest id among the documents that share most of them."""
    return shingle_join.similar_texts(read_table(spark, tables_dir, "documents"))


def searched_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each benchmark item, the ten documents that share most of its weighted terms."""
    found = lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                                  query_id="item_id")
    return found.withColumnRenamed("query_id", "item_id")


def vocabulary_file() -> str:
    """The multilingual byte-level vocabulary in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
