"""Find license notices in texts by a set-similarity join with known wordings.

A wording matches a text block (a run of as many words) when the block holds at
least `THRESHOLD` of its distinct words.  Words are ordered by their frequency in
all documents.  A block that reaches the threshold must hold one of the few rarest
words of the wording, so only blocks around those are looked at (prefix filter).
Blocks with too few known words are passed over (length filter), and so are those
where a rarer word, already tried, would have found them (positional filter).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.arrow_text import NON_LETTERS, Words, text_slices, word_hash

THRESHOLD = 0.8

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
"""Phrases whose words must stand one after the other to give a base label."""

WORDINGS = {
    "licensed under the gnu general public license version 3": "gpl-3",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "you may not use this file except in compliance with the license": "apache-2",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "licensed under a creative commons attribution noncommercial license": "cc-by-nc",
}
"""Wordings that give a label where a block resembles them."""


class Wording:
    def __init__(self, text: str, label: str, rank: dict[int, int]):
        self.label, self.is_phrase = label, text in PHRASES
        self.words = np.array([word_hash(w) for w in text.split()], dtype=np.uint64)
        self.rarest_first = sorted({int(w) for w in self.words}, key=lambda w: (rank[w], w))
        self.needed = math.ceil(THRESHOLD * len(self.rarest_first) - 1e-9)
        self.prefix = self.rarest_first[: len(self.rarest_first) - self.needed + 1]

    def matches(self, hashes: np.ndarray, known_before: np.ndarray, at: int, low: int, high: int) -> tuple[float, list[int]]:
        """The best containment in blocks of the text [low, high) around the word `at`,
        which is in the prefix, and where the wording stands word for word."""
        n, best, exact = len(self.words), 0.0, []
        if known_before[min(high, at + n)] - known_before[max(low, at - n + 1)] < self.needed:
            return best, exact
        tried = self.prefix[: self.prefix.index(int(hashes[at]))]
        for start in range(max(low, at - n + 1), max(low, min(at, high - n)) + 1):
            block = hashes[start : min(start + n, high)]
            held = set(block.tolist())
            if not held.isdisjoint(tried):
                continue
            share = sum(w in held for w in self.rarest_first) / len(self.rarest_first)
            if share >= THRESHOLD - 1e-9:
                best = max(best, share)
                if np.array_equal(block, self.words):
                    exact.append(start)
        return best, exact


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score
    of every row of `docs` (doc_id, text).

    n_base counts the places where a phrase stands word for word; first_word and
    last_word are the smallest and largest of them, or null.  base_labels come from
    these; labels adds those of wordings that a block resembles.  Both are distinct,
    sorted and joined by commas, and empty without a match.  score is the largest
    share of a wording's words in a matching block, 0 without one.  A null text counts
    as empty.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wordings = PHRASES | WORDINGS
    vocabulary = np.unique(np.array([word_hash(w) for text in wordings for w in text.split()], dtype=np.uint64))

    def known(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        return place, vocabulary[place] == hashes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for _, data, at in text_slices(batch):
                place, is_known = known(Words(data, at, NON_LETTERS).hashes)
                total += np.bincount(place[is_known], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "n"])

    # one row for each word of the wordings
    counted = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    rank = dict.fromkeys(vocabulary.tolist(), 0) | {int(vocabulary[r.word]): r.n for r in counted}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word = defaultdict(list)
        for wording in (Wording(text, label, rank) for text, label in wordings.items()):
            for word in wording.prefix:
                by_word[word].append(wording)
        starters = np.isin(vocabulary, np.array(list(by_word), dtype=np.uint64))
        for batch in batches:
            for part, data, at in text_slices(batch):
                words = Words(data, at, NON_LETTERS)
                place, is_known = known(words.hashes)
                before = np.concatenate([[0], np.cumsum(is_known)])
                n = part.num_rows
                base, every, score, exact = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n), defaultdict(set)
                hits = np.flatnonzero(is_known & starters[place])
                for hit, text in zip(hits.tolist(), (np.searchsorted(words.offsets, hits, side="right") - 1).tolist(), strict=True):
                    low, high = int(words.offsets[text]), int(words.offsets[text + 1])
                    for wording in by_word[int(words.hashes[hit])]:
                        share, starts = wording.matches(words.hashes, before, hit, low, high)
                        if share:
                            every[text].add(wording.label)
                            score[text] = max(score[text], share)
                        if starts and wording.is_phrase:
                            base[text].add(wording.label)
                            exact[text].update((start - low, wording.label) for start in starts)
                places = [[p for p, _ in exact[k]] if k in exact else [] for k in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(words.counts().astype(np.int64)), pa.array([len(p) for p in places], pa.int64()),
                     pa.array([min(p, default=None) for p in places], pa.int64()), pa.array([max(p, default=None) for p in places], pa.int64()),
                     pa.array([",".join(sorted(x)) for x in base], pa.string()), pa.array([",".join(sorted(x)) for x in every], pa.string()),
                     pa.array(score)],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return texts.mapInArrow(scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                  "base_labels string, labels string, score double")
