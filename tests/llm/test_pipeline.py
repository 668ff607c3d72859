"""The pipeline's stages on rows with nulls, repeats and clashing columns.  All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Many words, so that unrelated texts share few of them in the same order.
ENDS = ("den", "fil", "gor", "han", "jus", "mar", "pel")
WORDS = [a + b + c for a in ("ka", "lo", "mi", "re", "su") for b in ENDS for c in ENDS]


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    near = prose(1).split()
    near[30] = "other"
    leak = prose(99, 40)
    texts = {1: prose(1), 2: " ".join(near), 3: None, 4: "", 5: "12 34", 6: prose(6), 7: prose(7) + " " + leak + " " + prose(8),
             9: prose(9), 10: prose(10, 5000)}
    rows = [(i, t, "en" if i % 2 else None, None if i == 6 else "web", None, "x") for i, t in texts.items()]
    rows += [rows[7], (None, prose(11), None, None, None, "x"), (None, None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_decides_on_its_own_input(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == corpus_pipeline.COLUMNS
        left[name] = sorted((r.doc_id or 0) for r in kept.select("doc_id").collect())
    assert left == {
        "language": [0, 1, 2, 6, 7, 9, 9, 10],
        "lines": [0, 0, 1, 2, 3, 4, 5, 6, 7, 9, 9, 10],
        "near_duplicates": [0, 0, 1, 3, 4, 5, 6, 7, 9, 9, 10],
        "benchmark": [0, 0, 1, 2, 3, 4, 5, 6, 9, 9, 10],
    }


def test_texts_stay_when_no_language_is_known(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 1, 2, 6, 7, 9, 9, 10]
    assert all(r.lang is None for r in kept)


def test_mix_keeps_rows_single(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder).collect()
    assert all(1 <= r.repeats <= 3 for r in mixed)
    assert sum(r.doc_id == 9 for r in mixed) in (0, 2)


def test_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
