"""Score texts for toxicity from confirmed toxic examples and unlabelled text.

No clean examples are used.  The risk of calling text clean is measured on
unlabelled text and corrected by the share of toxic documents in it (the class
prior); where the correction would make it negative, the step is taken the other
way, which keeps the model from learning the examples by heart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.linear import BUCKETS, Samples, score_texts, sigmoid, train, training_texts, word_features
from lendwise.llm.rows import row_key

TOXIC_EXAMPLES = 2000
UNLABELLED_EXAMPLES = 5000
LEAST_EXAMPLES = 3
LEAST_RATIO = 3.0


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of all ids, of which labels are never used."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train_from_toxic_examples(texts: pa.Table, toxic: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias from texts of which those marked `toxic` are confirmed and the
    others unlabelled.  Only features seen in `LEAST_EXAMPLES` toxic texts, and
    `LEAST_RATIO` times as often there as elsewhere, get a weight."""
    samples = Samples(texts, word_features)
    n_toxic, n_rest = toxic.sum(), (~toxic).sum()
    among_toxic, among_rest = samples.texts_with(toxic), samples.texts_with(~toxic)
    telling = (among_toxic >= LEAST_EXAMPLES) & (among_toxic / n_toxic >= LEAST_RATIO * (among_rest + 1) / n_rest)
    samples.keep(samples.used[telling])
    as_clean = np.where(toxic, -prior / n_toxic, 1 / n_rest)

    def slope(scores: np.ndarray) -> np.ndarray:
        chance = sigmoid(scores)
        if (as_clean * np.logaddexp(0, scores)).sum() < 0:
            return -as_clean * chance
        return as_clean * chance + np.where(toxic, prior / n_toxic * (chance - 1), 0)

    return train(samples, slope, steps=150, rate=0.3, decay=1e-6)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """row_key, doc_id, held_out, score and predicted of every row of `docs` (doc_id, text).

    `labels` (doc_id, toxic) marks confirmed toxic documents with 1.  Rows that
    `held_out` picks are never learned from.  Training reads at most about
    `TOXIC_EXAMPLES` toxic and `UNLABELLED_EXAMPLES` other documents; every text is
    scored whole.  Without toxic examples all scores are close to 0.  A null or
    empty text gets the score of a text without telling words.  Other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.filter(~held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    weights, bias = np.zeros(BUCKETS, dtype=np.float32), -10.0
    if prior > 0:
        confirmed = training_texts(known.filter("toxic = 1").select("doc_id").distinct(), TOXIC_EXAMPLES)
        toxic = texts.join(F.broadcast(confirmed), "doc_id", "left_semi").select("text").toArrow()
        rest = training_texts(texts.filter(~held_out() & F.col("doc_id").isNotNull()), UNLABELLED_EXAMPLES).select("text").toArrow()
        if len(toxic) and len(rest):
            marks = np.arange(len(toxic) + len(rest)) < len(toxic)
            weights, bias = train_from_toxic_examples(pa.concat_tables([toxic, rest]), marks, min(prior, 0.5))
    return (score_texts(texts.select(row_key().alias("row_key"), "doc_id", held_out().alias("held_out"), "text"), word_features,
                        weights, bias, "row_key long, doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
