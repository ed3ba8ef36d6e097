"""A linear scorer over hashed words and word beginnings, trained with numpy on a
bounded sample and applied to whole texts of any number of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.arrow_text import (
    NON_LETTERS,
    SMALL_SLICE,
    WHITESPACE,
    Words,
    byte_codes,
    mix,
    prefix_hash,
    range_hash,
    segment_sums,
    text_slices,
)

BUCKETS = 1 << 20
BEGINNINGS = (4, 5)
"""Bytes of a word that count as features beside the whole word; they join inflected forms."""

BYTE_KINDS = np.full(256, 4, dtype=np.uint8)
BYTE_KINDS[:128] = 3
BYTE_KINDS[0x30:0x3A], BYTE_KINDS[0x41:0x5B], BYTE_KINDS[0x61:0x7B] = 2, 0, 1

Features = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def word_features(data: np.ndarray, text_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features, their offsets by text, and the words in each text."""
    words = Words(data, text_offsets, NON_LETTERS)
    kinds = [words.hashes, *(mix(words.beginnings(n) + np.uint64(n)) for n in BEGINNINGS)]
    buckets = (np.stack(kinds, axis=1).ravel() % np.uint64(BUCKETS)).astype(np.int64)
    return buckets, words.offsets * len(kinds), words.counts()


def surface_features(data: np.ndarray, text_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `word_features`, but of the look of words: their last three bytes, and the
    kinds (capital, small, digit, symbol, other) of their first three."""
    words = Words(data, text_offsets, WHITESPACE, hashed=False)
    raw, kind = prefix_hash(byte_codes(data)), prefix_hash(byte_codes(BYTE_KINDS[data]))
    kinds = [range_hash(raw, np.maximum(words.ends - 3, words.starts), words.ends),
             mix(range_hash(kind, words.starts, np.minimum(words.starts + 3, words.ends)) + np.uint64(1))]
    buckets = (np.stack(kinds, axis=1).ravel() % np.uint64(BUCKETS)).astype(np.int64)
    return buckets, words.offsets * len(kinds), words.counts()


def _scale(counts: np.ndarray) -> np.ndarray:
    """Divides the sum of a text's word weights, so that long texts don't score high for length alone."""
    return np.sqrt(np.maximum(counts, 1)).astype(np.float64)


class Samples:
    """Texts as hashed words, held in memory for training."""

    def __init__(self, texts: pa.Table, features: Features):
        cells, scales, n = [np.zeros(0, dtype=np.int64)], [np.zeros(0)], 0
        times = [np.zeros(0, dtype=np.float32)]
        for batch in texts.to_batches():
            for part, data, at in text_slices(batch):
                buckets, offsets, counts = features(data, at)
                row = n + np.repeat(np.arange(part.num_rows), np.diff(offsets))
                cell, often = np.unique(row * BUCKETS + buckets, return_counts=True)
                cells.append(cell)
                times.append(often.astype(np.float32))
                scales.append(_scale(counts))
                n += part.num_rows
        self.scale = np.concatenate(scales)
        cells = np.concatenate(cells)
        self.row, self.bucket = (cells // BUCKETS).astype(np.int32), (cells % BUCKETS).astype(np.int32)
        del cells
        self.value = np.concatenate(times) / self.scale[self.row].astype(np.float32)
        self._index()

    def _index(self) -> None:
        places = np.bincount(self.bucket, minlength=BUCKETS) > 0
        self.used = np.flatnonzero(places)
        self.column = (np.cumsum(places, dtype=np.int32) - 1)[self.bucket]

    def keep(self, buckets: np.ndarray) -> None:
        """Forget all features but these."""
        known = np.zeros(BUCKETS, dtype=bool)
        known[buckets] = True
        kept = known[self.bucket]
        self.row, self.bucket, self.value = self.row[kept], self.bucket[kept], self.value[kept]
        self._index()

    def __len__(self) -> int:
        return len(self.scale)

    def texts_with(self, rows: np.ndarray) -> np.ndarray:
        """For each feature in `used`, how many of the texts marked in `rows` have it."""
        return np.bincount(self.column, rows[self.row], minlength=len(self.used))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], minlength=len(self))

    def gradient(self, by_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * by_row[self.row], minlength=len(self.used))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def train(samples: Samples, slope: Callable[[np.ndarray], np.ndarray], steps: int, rate: float, decay: float) -> tuple[np.ndarray, float]:
    """Weights for all buckets and a bias, by Adam.  `slope` gives the derivative of
    the risk by each sample's score."""
    w = np.zeros(len(samples.used) + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        by_row = slope(samples.scores(w[:-1]) + w[-1])
        g = np.append(samples.gradient(by_row) + decay * w[:-1], by_row.sum())
        first = 0.9 * first + 0.1 * g
        second = 0.99 * second + 0.01 * g * g
        w -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-10)
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[samples.used] = w[:-1]
    return weights, float(w[-1])


def training_texts(docs: DataFrame, most: int, seed: int = 1) -> DataFrame:
    """About `most` rows of `docs`, chosen by a hash of their ids: the same ones in every run."""
    place = F.xxhash64(F.lit(seed), "doc_id")
    last = docs.select(place.alias("place")).orderBy("place").limit(most).agg(F.max("place")).first()[0]
    return docs.filter(place <= F.lit(last))


def score_texts(docs: DataFrame, features: Features, weights: np.ndarray, bias: float, schema: str) -> DataFrame:
    """The columns of `docs` but `text`, and `score` between 0 and 1.  `schema` names the result."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in text_slices(batch, size=SMALL_SLICE):
                buckets, offsets, counts = features(data, at)
                scores = sigmoid(segment_sums(model.value[buckets].astype(np.float64), offsets) / _scale(counts) + bias)
                kept = [k for k, name in enumerate(part.schema.names) if name != "text"]
                yield pa.RecordBatch.from_arrays([part.column(k) for k in kept] + [pa.array(scores)],
                                                 [part.schema.names[k] for k in kept] + ["score"])

    return docs.mapInArrow(score, schema)
