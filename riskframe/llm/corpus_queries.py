"""The corpus operators over the tables of a folder: documents, labels, benchmark, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import (
    alignment,
    archives,
    centroids,
    contamination,
    grammar,
    jaccard,
    language,
    lattice,
    mixing,
    personal_data,
    quality,
    secrets,
    toxicity,
)
from riskframe.session import new_output_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    documents = table(spark, tables_dir, "documents")
    return quality.score_quality(documents, quality.train_quality(documents, table(spark, tables_dir, "labels")))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, plain and disguised."""
    return personal_data.find_personal_data(table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    documents = table(spark, tables_dir, "documents")
    return language.identify_language(documents, language.train_language_model(documents))


def measure_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark."""
    return contamination.measure_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    documents = table(spark, tables_dir, "documents")
    return toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, table(spark, tables_dir, "labels")))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, each distinct content scanned once."""
    return secrets.find_secrets(table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    return archives.archive_pages(table(spark, tables_dir, "pages"), new_output_dir(spark, "web-archive"))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label, counted and grouped."""
    return lattice.link_embeddings(table(spark, tables_dir, "embeddings"))


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their four-word shingles."""
    return jaccard.link_documents(table(spark, tables_dir, "documents"), words=4, percent=85)


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen k-means clusters of the embeddings, in exact integers."""
    return centroids.cluster_vectors(table(spark, tables_dir, "embeddings"))


def store_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents written to compressed shards and read back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_output_dir(spark, "token-shards")
    grammar.write_shards(table(spark, tables_dir, "documents"), path, tokenizer)
    return grammar.read_documents(spark, path)


def align_tokenizers(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer match in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks, model = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return alignment.align_tokenizers(table(spark, tables_dir, "documents"), ranks, model)
