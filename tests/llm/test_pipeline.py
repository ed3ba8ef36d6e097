"""Every stage on small invented documents with odd rows."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

from corpus import SCHEMA, corpus


@pytest.fixture(scope="module")
def folder(spark, scratch):
    path = os.path.join(scratch, f"tables-{uuid.uuid4().hex}")
    rows = corpus()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    # labels and benchmark items are made up for the test
    marks = [(r.doc_id, int(k % 9 == 0)) for k, r in enumerate(rows)] + [(None, 1), (3, None)]
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    held = " ".join(next(r.text for r in rows if r.text and len(r.text.split()) > 5000).split()[100:130])
    spark.createDataFrame([(1, held), (2, None), (3, "short")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_the_columns_and_accept_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema == docs.schema, name
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_one_document_of_each_near_duplicate_group_stays(spark, folder):
    text = " ".join(f"w{k}" for k in range(100))
    near = text.replace("w99", "other")
    rows = [(7, text), (5, near), (5, near), (9, text), (None, text), (1, None), (1, None), (2, ""), (3, "alone here")]
    kept = pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(5, near), (1, None), (1, None), (2, ""), (3, "alone here")], key=str)


def test_documents_with_benchmark_items_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert docs.count() - kept.count() == 1
    assert kept.filter(F.size(F.split("text", " ")) > 5000).isEmpty()


def test_whole_run_takes_words_near_each_target(spark, folder):
    mixed = pipeline.run(spark, folder)
    by_source = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert by_source and all(abs(r.taken - r.target) <= 1 for r in by_source)
    assert mixed.filter("taken > 2 * size").isEmpty()
