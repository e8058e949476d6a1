"""The corpus operators over a folder of tables: one function (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrollkit.llm import (languages, main_text as pages_text, mixing, ngram_join, page_archive, prefix_bpe, quality,
                           token_archive, toxicity, vector_duplicates)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return pages_text.extract_pages(_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much a weighted mix of sources takes of every document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings with equal labels."""
    return vector_duplicates.similar_vectors(_table(spark, folder, "embeddings"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids in compressed token files."""
    return token_archive.archived_tokens(_table(spark, folder, "documents"))


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return prefix_bpe.encode_documents(_table(spark, folder, "documents"))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record in a content-addressed web archive."""
    return page_archive.archived_pages(_table(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word n-grams."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality.quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return languages.predict_languages(_table(spark, folder, "documents"))
