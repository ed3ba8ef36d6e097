"""Rank documents for search items by the words they share.

1. Every document is cut down to its bag: how often it has each word of the items.
2. Documents with the same bag, and the same allowance for length, score alike for
   every item.  Such a class is found by hash and confirmed by comparing the bags in
   full.  Each class is scored once.
3. An item's best classes, with ties in the order of their smallest ids, hold all of
   its best documents: each class before another has a document before all of the
   other's.  Only these classes are expanded to their members, by ascending id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.arrow_text import NON_LETTERS, Words, text_slices
from lendwise.llm.rows import sent_if_small, stored

BEST = 20
ITEM_BYTES = 4 << 20
"""Items of about this size are searched together; more take several passes."""
NO_ID = np.iinfo(np.int64).max
ENTRY = np.dtype([("word", "<i4"), ("times", "<i4")])


def _bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n (words in the whole text) and bag of every row: an `ENTRY` for each word of
    the (sorted) vocabulary that it has."""
    words_sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words_sent.value
        for batch in batches:
            for part, data, at in text_slices(batch):
                words = Words(data, at, NON_LETTERS)
                place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                hit = np.flatnonzero(known[place] == words.hashes)
                row = np.searchsorted(words.offsets, hit, side="right") - 1
                cells, times = np.unique(row * len(known) + place[hit], return_counts=True)
                entries = np.empty(len(cells), dtype=ENTRY)
                entries["word"], entries["times"] = cells % len(known), times
                ends = np.searchsorted(cells, np.arange(part.num_rows + 1) * len(known)) * ENTRY.itemsize
                bags = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(entries)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words.counts()), bags.cast(pa.binary())], ["doc_id", "n", "bag"])

    return docs.mapInArrow(count, "doc_id long, n long, bag binary")


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All entries of some bags, and how many each bag has."""
    sizes = np.array([len(bag) for bag in bags.to_pylist()], dtype=np.int64) // ENTRY.itemsize
    return np.frombuffer(b"".join(bags.to_pylist()), dtype=ENTRY), sizes


def _documents_with(bags: DataFrame) -> dict[int, int]:
    """How many documents have each word of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(_entries(batch.column(0))[0]["word"], minlength=len(total))
            found[: len(total)] += total
            total = found
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], ["word", "documents"])

    found = bags.select("bag").mapInArrow(count, "word long, documents long")
    return dict(found.groupBy("word").agg(F.sum("documents")).toPandas().itertuples(index=False, name=None))


def _best_rows(item: np.ndarray, score: np.ndarray, first: np.ndarray, best: int) -> np.ndarray:
    """Places of the `best` rows of each item: greatest score, then smallest id."""
    order = np.lexsort((first, -score, item))
    begins = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - begins < best]


def _score(classes: DataFrame, items: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, best: int) -> DataFrame:
    """item, score, first, m and bag of the best classes, for each item and partition.
    `items` has the key of each item, its words and how often it has each."""
    sent = classes.sparkSession.sparkContext.broadcast((items, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = sent.value
        kept = None
        for batch in batches:
            first, m = (batch.column(k).fill_null(NO_ID).to_numpy() for k in (0, 1))
            entries, sizes = _entries(batch.column(2))
            if not len(sizes):
                continue
            times = entries["times"].astype(np.int64)
            word = entries["word"]
            worth = weights[word] * ((1_000_000_000 * times) // (1000 * times + 12 * np.repeat(m, sizes)))
            starts = np.cumsum(sizes) - sizes
            rows, scores, keys = [], [], []
            asked = np.zeros(len(weights), dtype=np.int64)
            for key, words, often in items:
                asked[words] = often
                total = np.add.reduceat(worth * asked[word], starts)
                asked[words] = 0
                least = max(np.partition(total, -best)[-best], 1) if len(total) > best else 1
                found = np.flatnonzero(total >= least)
                found = found[_best_rows(np.zeros(len(found)), total[found], first[found], best)]
                rows.append(found)
                scores.append(total[found])
                keys.append(np.full(len(found), key))
            rows, scores, keys = np.concatenate(rows), np.concatenate(scores), np.concatenate(keys)
            found = pa.table([pa.array(keys), pa.array(scores), pa.array(first[rows]), pa.array(m[rows]), batch.column(2).take(pa.array(rows))],
                             names=["item", "score", "first", "m", "bag"])
            kept = pa.concat_tables([kept, found]) if kept else found
            kept = kept.take(pa.array(_best_rows(*(kept[c].to_numpy() for c in ("item", "score", "first")), best)))
        if kept:
            yield from kept.combine_chunks().to_batches()

    return classes.select("first", "m", "bag").mapInArrow(score, "item long, score long, first long, m long, bag binary")


def _search(docs: DataFrame, items: pa.Table, best: int) -> DataFrame:
    """item, rank, doc_id and score for items (item, text), which are few."""
    wanted = []
    for batch in items.to_batches():
        for part, data, at in text_slices(batch):
            words = Words(data, at, NON_LETTERS)
            wanted += zip(part.column(0).to_pylist(), np.split(words.hashes, words.offsets[1:-1]), strict=True)
    vocabulary = np.unique(np.concatenate([np.zeros(1, dtype=np.uint64), *(words for _, words in wanted)]))
    bags = stored(_bags(docs, vocabulary))
    n_docs, n_words = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for word, documents in _documents_with(bags).items():
        weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * documents + 1)))
    places = [(key, *np.unique(np.searchsorted(vocabulary, words), return_counts=True)) for key, words in wanted]

    length = F.expr(f"75 + (25 * n * {n_docs}L) div {max(n_words, 1)}L")
    members = bags.filter("octet_length(bag) > 0").select("doc_id", length.alias("m"), "bag")
    classes = members.groupBy("m", "bag").agg(F.min("doc_id").alias("first"))
    leading = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    top = stored(_score(classes, places, weights, best).withColumn("place", F.row_number().over(leading))
                 .filter(F.col("place") <= best).select("item", "score", "m", "bag"))
    ascending = Window.partitionBy("m", "bag").orderBy(F.asc_nulls_last("doc_id"))
    expanded = (members.join(sent_if_small(stored(top.select("m", "bag").distinct())), ["m", "bag"], "left_semi")
                .withColumn("place", F.row_number().over(ascending)).filter(F.col("place") <= best).drop("place"))
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (expanded.join(top, ["m", "bag"]).withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= best).select("item", "rank", "doc_id", "score"))


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the `best` documents for each item.

    `docs` has doc_id and text, `items` item_id and text.  Words are lower-cased (A to Z)
    runs of letters and digits.  With N documents that have words, L words in all, n in
    the document, and df documents with the word, a word that the document has tf times adds
    w * ((1000000000 * tf) div (1000 * tf + 12 * m)) each time the item has it, where
    w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))) and m = 75 + (25 * n * N) div L.

    Documents with a score of 0 are left out; equal scores go by ascending doc_id, nulls
    last.  Every row of `docs` is a document, also repeated ones.  Items alike in id and
    text count as one; of an id with several texts, each gets its own ranks.  Null and
    empty texts match nothing.  Other columns are ignored.
    """
    asked = stored(items.select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id", "text")))
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(math.ceil(total / ITEM_BYTES), 1)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [_search(texts, asked.filter(F.pmod("item", F.lit(passes)) == k).select("item", "text").toArrow(), best)
             for k in range(passes)]
    return reduce(DataFrame.union, found).join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
