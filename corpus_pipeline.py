"""From raw documents to token ids: quality rules, line dedup, near-duplicate removal, source mixing and encoding.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm import byte_bpe, jobs, line_dedup, mixing, quality_rules, simhash
from panelworks.session import run_folder
from panelworks.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 3


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rule and the proven cutoffs of their language."""
    measured = docs.withColumn("_measures", quality_rules.measures("text"))
    judged = quality_rules.judge(measured, read_table(spark, tables_dir, "labels"), "_measures")
    return judged.where("kept").select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those left without a text go."""
    left = line_dedup.drop_repeated_lines(docs).where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def different_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=SHINGLE_WORDS, most_bits=MOST_BITS)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, so that sources come near their target shares."""
    mixed = jobs.mix_by_source(docs).where("mix_copies > 0")
    return mixed.withColumn("_copy", F.explode(F.expr("sequence(1, mix_copies)"))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids, and whether they decode to its very text."""
    bpe = byte_bpe.ByteBpe(spark, jobs.vocabulary_file())
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"))
    exact = bpe.bytes(F.col("token_ids")) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                          exact.alias("decodes_exactly"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near duplicates", different_documents),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared folder and read back."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
