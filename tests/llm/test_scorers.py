import os

import numpy as np
from corpus import SCHEMA, corpus

from lendwise.llm.quality import chances, score_quality
from lendwise.llm.toxicity import score_toxicity


def area(scores: np.ndarray, positive: np.ndarray) -> float:
    """The chance that a positive text scores above another."""
    a, b = scores[positive], scores[~positive]
    return float((a[:, None] > b[None, :]).mean() + (a[:, None] == b[None, :]).mean() / 2)


def test_toxicity_of_held_out_documents(spark, sf_small):
    docs, labels = (spark.read.parquet(os.path.join(sf_small, f"{t}.parquet")) for t in ("documents", "labels"))
    got = score_toxicity(docs, labels)
    rated = got.filter("held_out").join(labels, "doc_id").toPandas()
    assert area(rated["score"].to_numpy(), rated["toxic"].to_numpy() == 1) > 0.9
    assert ((rated["predicted"] == 1) & (rated["toxic"] == 0)).sum() <= 2


def test_labels_of_held_out_documents_are_not_used(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    labels = docs.selectExpr("doc_id", "cast(text like '%the%' as int) as toxic")
    held = "coalesce(crc32(cast(doc_id as string)) % 3 = 1, false)"
    flipped = labels.selectExpr("doc_id", f"if({held}, 1 - toxic, toxic) as toxic")
    once, again = (sorted(map(str, score_toxicity(docs, x).collect())) for x in (labels, flipped))
    assert once == again and len(once) == docs.count()


def test_quality_ranks_labelled_documents(spark, sf_small):
    docs, labels = (spark.read.parquet(os.path.join(sf_small, f"{t}.parquet")) for t in ("documents", "labels"))
    rated = score_quality(docs).join(labels, "doc_id").toPandas()
    assert area(rated["score"].to_numpy(), rated["quality"].to_numpy() == 1) > 0.9


def test_chances_follow_the_better_labellers():
    patterns = np.arange(3**5)
    rng = np.random.default_rng(0)
    good = rng.random(20000) < 0.8
    right = [0.95, 0.95, 0.9, 0.6, 0.55]
    seen = np.zeros(20000, dtype=int)
    for p in right:
        seen = seen * 3 + np.where(rng.random(20000) < p, good, ~good) + 1
    found = chances(patterns, np.bincount(seen, minlength=3**5).astype(float))[seen] > 0.5
    assert (found == good).mean() > 0.97


def test_empty_tables_and_no_examples(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, none).filter("predicted = 1").count() == 0
    assert score_toxicity(docs.limit(0), none).count() == 0
    assert score_quality(docs.limit(0)).count() == 0
    assert score_quality(docs).filter("score is null").count() == 0
