"""Prepare a text corpus for training, in five stages.

Each stage is ``(name, function)``; a function takes the session, the documents
that the stage before it kept, and the folder of the source tables.  Its result
is written as Parquet and read again for the next stage.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civreg.llm.decontamination import benchmark_leaks
from civreg.llm.language import UNKNOWN, fit, identify
from civreg.llm.line_dedup import drop_repeated_lines
from civreg.llm.mixing import mix_documents
from civreg.llm.near_duplicates import near_duplicates
from civreg.llm.text import read_table, staged

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter.

    A missing language is filled in, unless there are no labelled documents to learn from.
    """
    model = fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = identify(docs.select(COLUMNS).withColumn("body", F.col("text")), model, text_col="body")
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def drop_lines_said_before(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which nothing is left."""
    kept = drop_repeated_lines(docs).where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S"))
    changed = F.col("lines_dropped") > 0
    return kept.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(
        COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    gone = near_duplicates(docs).where(~F.col("kept")).select(F.col("id").alias("doc_id"))
    return docs.join(gone, "doc_id", "left_anti").select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_leaks(docs, read_table(spark, folder, "benchmark")).select(F.col("id").alias("doc_id"))
    return docs.join(leaks, "doc_id", "left_anti").select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, each with how many times it is repeated; rows without an id share theirs."""
    taken = mix_documents(docs).where("mix_taken > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(
        F.max(F.col("mix_taken") / F.col("size")).cast("int").alias("repeats"))
    return docs.select(COLUMNS).join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id"))).drop("taken_id")


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_lines_said_before),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
