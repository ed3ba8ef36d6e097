"""Score the quality of texts without any labels.

Simple labellers vote on every document, or abstain: on symbols, runs of symbols,
capitals, word length and words without letters.  Expectation-maximisation over the counts of
all vote patterns estimates how often each labeller is right, which gives every
pattern a chance of being good text.  A linear scorer over hashed surface features
learns these chances from a bounded sample and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.arrow_text import WHITESPACE, Words, segment_sums, text_slices
from lendwise.llm.linear import BUCKETS, BYTE_KINDS, Samples, score_texts, sigmoid, surface_features, train, training_texts

EXAMPLES = 6000

LABELLERS = {
    # name: (measure, good up to, poor from)
    "symbols per word": (lambda m: m["symbols"] / m["words"], 0.25, 1.0),
    "capitals among letters": (lambda m: m["capitals"] / np.maximum(m["letters"], 1), 0.15, 0.5),
    "words without letters": (lambda m: m["bare"] / m["words"], 0.05, 0.2),
    "bytes per word": (lambda m: m["bytes"] / m["words"], 9.0, 12.0),
    "symbol runs per word": (lambda m: m["runs"] / m["words"], 0.05, 0.3),
}


def votes(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """One number per text: a digit to base 3 for each labeller, 0 abstains, 1 poor, 2 good."""
    words = Words(data, text_offsets, WHITESPACE, hashed=False)
    kinds = BYTE_KINDS[data]
    symbol = (kinds == 3) & ~np.isin(data, [*WHITESPACE, *b".,;:'-"])
    run = symbol.copy()
    run[1:] &= symbol[:-1]
    total = np.concatenate([[0], np.cumsum(kinds != 3)])
    bare = total[words.ends] == total[words.starts]
    measures = {"words": np.maximum(words.counts(), 1), "bytes": np.diff(text_offsets), "bare": segment_sums(bare, words.offsets)}
    for name, marks in {"symbols": symbol, "runs": run, "capitals": kinds == 0, "letters": kinds < 2}.items():
        measures[name] = segment_sums(marks, text_offsets)
    out = np.zeros(len(text_offsets) - 1, dtype=np.int64)
    for measure, good, poor in LABELLERS.values():
        x = measure(measures)
        out = out * 3 + np.where(words.counts() == 0, 0, np.where(x <= good, 2, np.where(x >= poor, 1, 0)))
    return out


def chances(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance of good text for each vote pattern, by expectation-maximisation.
    It starts from the majority of votes."""
    digits = np.stack([patterns // 3**k % 3 for k in range(len(LABELLERS))])
    good = (1 + (digits == 2).sum(0)) / (2 + (digits > 0).sum(0))
    for _ in range(rounds):
        prior = np.clip((good * counts).sum() / counts.sum(), 0.01, 0.99)
        log_odds = np.full(len(patterns), np.log(prior / (1 - prior)))
        for vote in digits:
            for v in range(3):
                is_v = (vote == v) * counts
                in_good = (0.5 + (is_v * good).sum()) / (1.5 + (counts * good).sum())
                in_poor = (0.5 + (is_v * (1 - good)).sum()) / (1.5 + (counts * (1 - good)).sum())
                log_odds += (vote == v) * np.log(in_good / in_poor)
        good = sigmoid(log_odds)
    return good


def score_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and kept of every row of `docs`
    (doc_id, text).

    Votes are counted over all documents; the scorer trains on at most about
    `EXAMPLES` of them.  Null and empty texts get the score of the model's bias.
    An empty table gives an empty result.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, at in text_slices(batch):
                pattern, n = np.unique(votes(data, at), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(n)], ["pattern", "n"])

    # one row per pattern: at most 3 to the number of labellers
    table = texts.select("text").mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toPandas()
    weights, bias = np.zeros(BUCKETS, dtype=np.float32), 0.0
    if len(table):
        patterns, counts = table["pattern"].to_numpy(), table["n"].to_numpy(dtype=float)
        chance = np.full(3 ** len(LABELLERS), 0.5)
        chance[patterns] = chances(patterns, counts)
        sample = training_texts(texts.filter("doc_id is not null"), EXAMPLES).select("text").toArrow()
        good = np.concatenate([np.zeros(0), *(chance[votes(data, at)] for b in sample.to_batches() for _, data, at in text_slices(b))])
        if len(good):
            weights, bias = train(Samples(sample, surface_features), lambda f: (sigmoid(f) - good) / len(good),
                                  steps=150, rate=0.1, decay=1e-5)
    return (score_texts(texts, surface_features, weights, bias, "doc_id long, score double")
            .withColumn("kept", F.col("score") >= threshold))
