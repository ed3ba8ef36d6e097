"""Link documents whose sets of word shingles are nearly equal.

1. Every text becomes the set of its shingle hashes.  Equal sets are one node.
2. MinHash values, `ROWS` to a band, put nodes into buckets.  Two sets with a
   similarity of 0.8 share none of the `BANDS` buckets with a chance of 3 in a
   million.  Linking each node to the smallest one in its buckets, unchecked,
   gives neighbourhoods outside which no links exist.
3. Neighbourhoods are compared in blocks of bounded size.  Pairs not yet joined
   compare signatures batch by batch and part as soon as the posterior chance of
   reaching the threshold falls below `MISS`; survivors are settled on full sets.
   Only links that join two clusters leave the block, so copies are never expanded
   into all pairs.
4. Components of these links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.arrow_text import SMALL_SLICE, WHITESPACE, Words, mix, text_slices
from lendwise.llm.graph import components
from lendwise.llm.rows import row_key, sent_if_small, stored

BANDS, ROWS = 42, 6
BATCH = 24
MISS = 1e-6
BLOCK_SHINGLES = 1_000_000
"""Shingles in one block of a neighbourhood; a task compares two blocks at a time."""

_K = BANDS * ROWS
_rng = np.random.default_rng(20)
_XOR = _rng.integers(0, 1 << 32, _K, dtype=np.uint32)
_ODD = _rng.integers(0, 1 << 31, _K, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """For slices of the batch: the sorted distinct shingle hashes of each text, one
    text after the other, and their offsets."""
    for part, data, at in text_slices(batch, size=SMALL_SLICE):
        words = Words(data, at, WHITESPACE)
        n = len(words.hashes)
        rolled = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            rolled[: n - k] = mix(rolled[: n - k] * np.uint64(3) + words.hashes[k:]) if k < n else 0
        sets = []
        for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
            if b - a >= size:
                sets.append(np.unique(rolled[a : b - size + 1]))
            elif b > a:  # too few words for a shingle: the whole sequence is one
                whole = np.uint64(b - a)
                for h in words.hashes[a:b]:
                    whole = mix(np.array([whole], dtype=np.uint64) * np.uint64(5) + h)[0]
                sets.append(np.array([whole], dtype=np.uint64))
            else:
                sets.append(np.zeros(0, dtype=np.uint64))
        yield part, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of MinHash values for each set; sets must not be empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(offsets) - 1, _K), dtype=np.uint32)
    for k in range(_K):
        out[:, k] = np.minimum.reduceat((short ^ _XOR[k]) * _ODD[k], offsets[:-1])
    return out


@cache
def least_matches(threshold: float, miss: float = MISS) -> list[tuple[int, int]]:
    """(values compared, matches needed) after each batch: with fewer, the posterior
    chance that the similarity reaches the threshold is under `miss`, from a uniform prior."""
    grid = (np.arange(4000) + 0.5) / 4000
    out = []
    for n in range(BATCH, _K + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= threshold].sum() >= miss * density.sum():
                out.append((n, m))
                break
    return out


def links_in_block(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (i, j) that join each set to the first one connected with it by links.  Two sets
    are linked if 100 times their intersection is at least `percent` times their union."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marks = np.zeros(ids.max() + 1, dtype=bool)
    signed, steps = signatures(np.concatenate(sets), offsets[:-1].tolist() + [offsets[-1]]), least_matches(percent / 100)
    cluster = np.arange(n)
    for i in range(n - 1):
        others = i + 1 + np.flatnonzero(cluster[i + 1 :] != cluster[i])
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
        matches = np.zeros(len(others), dtype=np.int64)
        for upto, needed in steps:
            if not len(others):
                break
            cols = slice(upto - BATCH, upto)
            matches += (signed[others, cols] == signed[i, cols]).sum(axis=1)
            others, matches = others[matches >= needed], matches[matches >= needed]
        if not len(others):
            continue
        marks[own := ids[offsets[i] : offsets[i + 1]]] = True
        for j in others[np.argsort(-matches, kind="stable")]:
            if cluster[j] != cluster[i]:
                common = np.count_nonzero(marks[ids[offsets[j] : offsets[j + 1]]])
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    cluster[cluster == cluster[j]] = cluster[i]
        marks[own] = False
    _, first, cluster = np.unique(cluster, return_index=True, return_inverse=True)
    return [(int(first[cluster[j]]), j) for j in range(n) if first[cluster[j]] != j]


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """row_key, doc_id, n_shingles, component_id, kept and cluster of every row of `docs`
    (doc_id, text).

    Two documents are linked when they share at least `percent` of all distinct
    shingles of `shingle_words` lower-cased words.  component_id is the smallest
    doc_id reachable over links; `kept` marks the row that bears it.  A text with
    fewer words is a single shingle; one without words, or null, is linked with
    nothing and keeps its own id.  Null ids are never the smallest; a group without
    ids has a null component_id and keeps its rows.  Rows that repeat an id are not
    told apart.  Other columns are ignored.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shingles, offsets in shingle_sets(batch, shingle_words):
                n = np.diff(offsets)
                some = np.flatnonzero(n)
                set_id = np.zeros(len(n), dtype=np.uint64)
                buckets = np.zeros((len(n), BANDS), dtype=np.uint64)
                if len(some):
                    starts = offsets[:-1][some]
                    set_id[some] = mix(np.add.reduceat(mix(shingles), starts) * np.uint64(31) + n[some].astype(np.uint64))
                    signed = signatures(shingles, np.append(starts, len(shingles))).astype(np.uint64).reshape(len(some), BANDS, ROWS)
                    key = np.arange(BANDS, dtype=np.uint64)[None, :]
                    for r in range(ROWS):
                        key = mix(key * np.uint64(7) + signed[:, :, r])
                    buckets[some] = key
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.where(n > 0, BANDS, 0))]), pa.int32()),
                    pa.array(buckets[some].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(n.astype(np.int64)), pa.array(set_id.view(np.int64)), lists],
                    ["row_key", "doc_id", "n_shingles", "set_id", "buckets"])

    texts = docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(texts.mapInArrow(describe, "row_key long, doc_id long, n_shingles long, set_id long, buckets array<long>"))

    in_buckets = rows.select("set_id", F.explode("buckets").alias("bucket"))
    hubs = (in_buckets.groupBy("bucket").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last"))
            .filter("hub != last").select("bucket", "hub"))
    near = components(in_buckets.join(hubs, "bucket").select(F.col("set_id").alias("a"), F.col("hub").alias("b")))

    # one text stands for each set; large neighbourhoods are dealt out in blocks
    members = (rows.groupBy("set_id").agg(F.min("row_key").alias("row_key"), F.max("n_shingles").alias("n"))
               .join(near.withColumnRenamed("node", "set_id"), "set_id"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    dealt = stored(members.join(blocks, "component").select("row_key", "set_id", "component", "blocks", own.alias("own")))
    tasks = (texts.select("row_key", "text").join(sent_if_small(dealt), "row_key").dropDuplicates(["row_key"])
             .withColumn("other", F.explode(F.expr(
                 "if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x != own))")))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(table: pa.Table) -> pa.Table:
        sets, nodes = [], []
        for batch in table.combine_chunks().to_batches():
            for part, shingles, offsets in shingle_sets(batch, shingle_words):
                sets += np.split(shingles, offsets[1:-1])
                nodes += part.column(0).to_pylist()
        order = sorted(range(len(nodes)), key=nodes.__getitem__)
        links = links_in_block([sets[k] for k in order], percent)
        return pa.table({side: pa.array([nodes[order[link[k]]] for link in links], pa.int64()) for k, side in enumerate("ab")})

    links = (tasks.select("set_id", "text", "component", "low", "high")
             .groupBy("component", "low", "high").applyInArrow(compare, "a long, b long"))
    groups = components(links)

    least = rows.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    named = least.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    ids = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component_of = named.join(ids, "component").select("set_id", "component_id", "component")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (rows.drop("buckets").join(component_of, "set_id", "left")
            .select("row_key", "doc_id", "n_shingles", component_id.alias("component_id"),
                    F.when(F.col("n_shingles") > 0, F.col("component")).alias("cluster"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
