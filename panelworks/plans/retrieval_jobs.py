"""Document, index and retrieval jobs.

Panels become text documents (one summary, one per country, one per
year); documents become overlapping chunks; chunks become vectors; questions
are encoded the same way and matched exactly against the stored vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import documents, retrieval
from panelworks.operators.panel import standard_panel
from panelworks.plans.energy_reports import energy_panel, population
from panelworks.session import materialize, stored
from panelworks.sources.tables import read_table


def summary_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary document of the raw energy table."""
    return documents.summary_document(read_table(spark, tables_dir, "energy_raw"))


def country_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per country: span, latest value, per-capita value and growth."""
    panel = energy_panel(spark, tables_dir)
    facts = documents.country_facts(panel, population(spark, tables_dir))
    return documents.country_documents(facts, notes=documents.quality_notes(panel))


def year_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per year: its ten largest consumers and the all-country total."""
    return documents.year_documents(energy_panel(spark, tables_dir))


def chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus table cut into chunks of at most 1,000 characters."""
    return documents.chunk_documents(read_table(spark, tables_dir, "documents"))


def _with_chunk_id(chunks: DataFrame) -> DataFrame:
    """Chunks named by a hash of document and number, which any document id and any number of chunks fit."""
    return chunks.withColumn("chunk_id", F.xxhash64("doc_id", "chunk_no"))


def spread_chunks(chunks: DataFrame) -> DataFrame:
    """Hash chunks over all shuffle partitions before they are encoded.

    Chunks leave the cutter in their documents' partitions, so a partition
    holding a few very long documents would encode all their chunks in one
    task.  The partition count is given explicitly so adaptive execution
    does not merge the partitions back for being small in bytes: encoding
    costs CPU, not I/O.
    """
    n = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(n, "doc_id", "chunk_no")


def corpus_vectors(spark: SparkSession, tables_dir: str, encoder="hashing") -> DataFrame:
    """Chunks of the corpus table with their vectors and metadata."""
    docs = read_table(spark, tables_dir, "documents")
    chunks = _with_chunk_id(documents.chunk_documents(docs, keep=["lang", "source"]))
    return retrieval.encode(spread_chunks(chunks), encoder)


def embed_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vector per corpus chunk, stored with its text and metadata."""
    return corpus_vectors(spark, tables_dir).select(
        "chunk_id", "doc_id", "chunk_no", "start", "lang", "source", "text", "embedding")


def retrieve_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored vector used as a question, its four nearest other vectors."""
    vecs = read_table(spark, tables_dir, "embeddings")
    return retrieval.nearest_neighbours(vecs, vecs, k=4, query_id="vec_id", corpus_id="vec_id",
                                        exclude_same_id=True)


RETRIEVE_TOP_K_SQL = """
WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings WHERE embedding IS NOT NULL),
x AS (SELECT vec_id, generate_subscripts(v, 1) AS i, unnest(v) AS x FROM e),
d AS (SELECT a.vec_id AS question_id, b.vec_id, sum((a.x - b.x) * (a.x - b.x)) AS dist
      FROM x a JOIN x b ON a.i = b.i AND a.vec_id <> b.vec_id GROUP BY a.vec_id, b.vec_id)
SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY dist, vec_id) AS INT) AS rank,
       vec_id, dist
FROM d QUALIFY rank <= 4
"""


def _question_hits(spark: SparkSession, tables_dir: str, index: DataFrame, k: int = 4) -> DataFrame:
    questions = retrieval.encode(read_table(spark, tables_dir, "questions"), text_col="question")
    return retrieval.nearest_neighbours(questions, index, k=k, query_id="question_id", corpus_id="chunk_id")


def assemble_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's nearest corpus chunks joined in rank order into the prompt template."""
    index = materialize(corpus_vectors(spark, tables_dir))
    hits = _question_hits(spark, tables_dir, index)
    return retrieval.assemble_context(hits, index, read_table(spark, tables_dir, "questions"))


def source_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three retrieved corpus chunks per question, cut to 200 characters."""
    index = materialize(corpus_vectors(spark, tables_dir))
    hits = _question_hits(spark, tables_dir, index)
    return retrieval.source_previews(hits, index, keep=["doc_id", "chunk_no"])


def panel_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary, country and year documents of the energy panel as one corpus.

    ``doc_id`` is a hash of the document's type and its country or year, so it stays the
    same when documents are added and needs no numbering over all of them.
    """
    # No document names a region.
    panel = stored(standard_panel(read_table(spark, tables_dir, "energy_raw"), keep=()).drop("loaded_at"))
    summary = summary_document(spark, tables_dir).select("doc_type", "text")
    countries = documents.country_documents(documents.country_facts(panel, population(spark, tables_dir)),
                                            notes=documents.quality_notes(panel))
    years = documents.year_documents(panel)
    docs = (summary.unionByName(countries.select(F.lit("country").alias("doc_type"), "country", "text"), allowMissingColumns=True)
            .unionByName(years.select(F.lit("year").alias("doc_type"), "year", "text"), allowMissingColumns=True))
    return docs.select(F.xxhash64("doc_type", "country", "year").alias("doc_id"), "doc_type", "country", "year", "text")


def retrieval_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel documents cut into chunks and encoded, with their metadata, ready to store."""
    docs = panel_documents(spark, tables_dir)
    chunks = _with_chunk_id(documents.chunk_documents(docs, keep=["doc_type", "country", "year"]))
    return retrieval.encode(spread_chunks(chunks)).select("chunk_id", "doc_id", "chunk_no", "start", "doc_type", "country",
                                           "year", "text", "embedding")


def answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asked question with its four nearest panel chunks as context and the filled prompt."""
    index = materialize(retrieval_index_job(spark, tables_dir))
    hits = _question_hits(spark, tables_dir, index)
    return retrieval.assemble_context(hits, index, read_table(spark, tables_dir, "questions"))
