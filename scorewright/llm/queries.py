"""The operators of this package applied to whole tables below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.llm.collocations import collocations
from scorewright.llm.decontamination import contaminated
from scorewright.llm.exact_dedup import exact_dedup
from scorewright.llm.jaccard_join import jaccard_join
from scorewright.llm.language_id import language_of_documents
from scorewright.llm.license_scan import license_scan
from scorewright.llm.line_dedup import line_dedup
from scorewright.llm.packing import pack
from scorewright.llm.page_text import main_text
from scorewright.llm.repeated_passages import without_repeated_passages
from scorewright.llm.secret_scan import secret_scan


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, so that they can be masked before training."""
    return secret_scan(table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, and of the spans of mixed ones."""
    return language_of_documents(table(spark, sf_dir, "documents"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    return main_text(table(spark, sf_dir, "pages"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stands for its exact copies."""
    return exact_dedup(table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, which training must not see."""
    return contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def license_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document names."""
    return license_scan(table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return jaccard_join(table(spark, sf_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, each repeated line left in one place only."""
    return line_dedup(table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack(table(spark, sf_dir, "documents"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The most telling fixed phrases of each language."""
    return collocations(table(spark, sf_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing passages of earlier documents leaves of each document."""
    return without_repeated_passages(table(spark, sf_dir, "documents")).drop("kept")
