"""Small tables of documents for the tests, some with names and values that invite mistakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns beside the usual ones, named like columns that operators make themselves.
EXTRA = ("digest", "key", "n", "id", "root", "line", "items", "score", "class_id", "block", "_dropped")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, lang)."""
    full = [(*row, *[None] * (3 - len(row)), "made-up", len(row[1] or "")) for row in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null and repeated rows, empty and very long texts, ties, and clashing column names."""
    long_text = "A made-up line that goes on for a while, without an end in sight.\n" * 3000
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, long_text), (5, long_text), (6, "..."), (7, "漢字かな"), (7, "漢字かな"),
            (8, "one two three"), (9, "one two three"), (10, "<|end|>\\ \x00   🙂")]
    docs = documents(spark, rows)
    return docs.selectExpr("*", *[f"'x' AS {name}" for name in EXTRA])
