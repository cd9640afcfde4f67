"""From raw documents to packed training sequences, in stages that each write their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.decontamination import contaminated
from scorewright.llm.jaccard_join import jaccard_join
from scorewright.llm.language_id import language_of_documents
from scorewright.llm.line_dedup import line_dedup
from scorewright.llm.packing import pack
from scorewright.llm.tables import if_small, settled

LEAST_SCORE = 0.2  # share and certainty below which a document counts as in no known language


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``rejected`` (doc_id); rows with a null id stay."""
    return docs.join(if_small(settled(rejected.select("doc_id").distinct(), "rejected")), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labels know; empty ones and those without letters go."""
    return _without(docs, language_of_documents(docs).where((F.col("lang_pred") == "und") | (F.col("score") < LEAST_SCORE)))


def lines_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat elsewhere."""
    return line_dedup(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies: the one with the smallest id."""
    return _without(docs, jaccard_join(docs).where("doc_id <> class_id"))


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return _without(docs, contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack(docs)


STAGES = [
    ("language", known_language),
    ("lines", lines_once),
    ("near copies", one_of_each_class),
    ("benchmark", no_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
