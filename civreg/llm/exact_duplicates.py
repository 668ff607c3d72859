"""Exact duplicates by progressive refinement.

Texts that share neither length nor first characters cannot be equal.  The
first pass counts ``(length, hash of the first characters)``; only rows whose
pair occurs again have their whole text hashed, in the second pass.  Counts
are combined before they are shuffled, so a text held by a third of all rows
costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civreg.llm.text import LOWER, UPPER, folded, read_table

PREFIX_CHARACTERS = 64


def repeated_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = PREFIX_CHARACTERS
) -> DataFrame:
    """``(text_sha256, keep_id, group_size)`` for every text that more than one row holds.

    Texts are equal when they agree after folding A-Z; a null text is empty.
    The row with the largest id is the one to keep.  Rows repeated with their
    id count as members of the group.
    """
    start = F.translate(F.substring(F.col(text_col), 1, prefix), UPPER, LOWER)
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).alias("length"),
        F.xxhash64(F.coalesce(start, F.lit(""))).alias("start"))
    alike = sized.groupBy("length", "start").agg(F.count("*").alias("n")).where("n > 1")
    return (
        sized.join(alike, ["length", "start"], "left_semi")
        .groupBy(F.sha2(folded("text"), 256).alias("text_sha256"))
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its text's digest, the row that stays for it, and whether this is that row."""
    digests = docs.select(F.col(id_col), F.sha2(folded(text_col), 256).alias("text_sha256"))
    return digests.join(repeated_texts(docs, id_col, text_col), "text_sha256", "left").select(
        id_col,
        F.coalesce("keep_id", id_col).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col(id_col), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_exact_duplicates(read_table(spark, folder, "documents"))


#: The same result in DuckDB.
EXACT_DUPLICATE_DOCUMENTS_SQL = """
WITH d AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
           AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""
