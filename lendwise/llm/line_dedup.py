"""Delete passages that occur earlier in the corpus, wherever in a line they begin.

A window is a string of `MIN_WORDS` words.  Its anchor is the one with the smallest
hash among the strings of `GRAM` words in it, so equal windows have equal anchors at
the same place.  Neighbouring windows with the same anchor form a stretch.

Stretches with an anchor found more than once are compared whole; copies inside a
longer passage end here.  Where stretches differ around the same anchor, the first
of each kind is sent to that anchor once, with the hashes of its windows, and matches
are extended from there word by word to both sides up to where they end.  Every window
but its first occurrence is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendwise.llm.arrow_text import SMALL_SLICE, WHITESPACE, Words, byte_codes, mix, prefix_hash, range_hash, text_slices
from lendwise.llm.rows import row_key, sent_if_small, stored

MIN_WORDS = 50
GRAM = 8
STRETCHES_TOGETHER = 20_000
"""An anchor with more stretches is split: each part of it compares some of their windows."""
WINDOWS_TOGETHER = 1_000_000
WINDOW = np.dtype([("hash", "<u8"), ("offset", "<u2")])
"""A window and its place in the stretch."""
WORD = re.compile(rb"[^\x09-\x0D ]+")


def word_stretches(data: np.ndarray, text_offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """text, first word (counted within the text), number of windows, anchor and
    contents of every stretch, and the hashes of all windows, stretch by stretch."""
    words = Words(data, text_offsets, WHITESPACE, hashed=False)
    n, gram = len(words.starts), min(GRAM, min_words)
    last = np.repeat(words.offsets[1:], words.counts())
    windows = np.flatnonzero(np.arange(n) + min_words <= last)
    if not len(windows):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none.view(np.uint64)
    prefix = prefix_hash(range_hash(prefix_hash(byte_codes(data)), words.starts, words.ends))
    place = np.arange(n - gram + 1)
    grams = range_hash(prefix, place, place + gram)
    least = grams & np.uint64(0xFFFFFFFF00000000) | place.astype(np.uint64)
    choices, reach = min_words - gram + 1, 1
    while 2 * reach <= choices:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    at = (np.minimum(least[windows], least[windows + choices - reach]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    sizes = np.diff(np.append(new, len(windows)))
    low, at = windows[new], at[new]
    contents = mix(range_hash(prefix, low, low + sizes + min_words - 1) + (at - low).astype(np.uint64))
    text = np.searchsorted(words.offsets, low, side="right") - 1
    return text, low - words.offsets[text], sizes, grams[at], contents, range_hash(prefix, windows, windows + min_words)


def _stretches(texts: DataFrame, min_words: int) -> DataFrame:
    """All stretches of `texts` (row_key, doc_id, text): low is the first word, n the number of windows."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in text_slices(batch, size=SMALL_SLICE):
                text, low, sizes, anchors, contents, _ = word_stretches(data, at, min_words)
                rows = part.select([0, 1]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(low.astype(np.int32)), pa.array(sizes.astype(np.int32)),
                     pa.array(anchors.view(np.int64)), pa.array(contents.view(np.int64))],
                    ["row_key", "doc_id", "low", "n", "anchor", "contents"])

    return texts.mapInArrow(find, "row_key long, doc_id long, low int, n int, anchor long, contents long")


def _windows(texts: DataFrame, min_words: int, parts: int) -> DataFrame:
    """The windows of those stretches of `texts` (row_key, doc_id, text, lows, pieces) that begin at one
    of `lows`.  Stretches with the same anchor go to the same part, or its windows to as many as `pieces` says."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in text_slices(batch, size=SMALL_SLICE):
                text, low, sizes, anchors, _, hashes = word_stretches(data, at, min_words)
                lows = part.column(3)
                wanted = np.repeat(np.arange(len(lows)), lows.value_lengths().to_numpy()) << 32 | lows.flatten().to_numpy()
                order = np.argsort(wanted)
                known, pieces = wanted[order], part.column(4).flatten().to_numpy()[order]
                place = np.minimum(np.searchsorted(known, text << 32 | low), len(known) - 1)
                chosen = known[place] == text << 32 | low
                stretch = np.repeat(np.arange(len(sizes)), sizes)
                windows = np.empty(len(hashes), dtype=WINDOW)
                windows["hash"], windows["offset"] = hashes, np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                kept = np.flatnonzero(chosen[stretch])
                stretch, windows = stretch[kept], windows[kept]
                piece = windows["hash"] % pieces[place[stretch]].astype(np.uint64)
                order = np.lexsort((windows["offset"], piece, stretch))
                stretch, piece, windows = stretch[order], piece[order], windows[order]
                new = np.flatnonzero(np.append(True, (stretch[1:] != stretch[:-1]) | (piece[1:] != piece[:-1]))[: len(stretch)])
                some = stretch[new]
                rows = part.select([0, 1]).take(pa.array(text[some]))
                ends = np.append(new, len(windows)).astype(np.int32) * WINDOW.itemsize
                yield pa.RecordBatch.from_arrays(
                    [pa.array((mix(anchors[some] + piece[new]) % np.uint64(parts)).astype(np.int64)), rows.column(0), rows.column(1),
                     pa.array(low[some].astype(np.int32)),
                     pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(ends), pa.py_buffer(windows)])],
                    ["part", "row_key", "doc_id", "low", "windows"])

    return texts.mapInArrow(find, "part long, row_key long, doc_id long, low int, windows binary")


def _repeats(stretches: pa.Table, min_words: int) -> pa.Table:
    """row_key, low and high of the words in windows that another stretch, or an earlier place, has first."""
    stretches = stretches.sort_by([("row_key", "ascending"), ("low", "ascending")])
    ids = stretches["doc_id"]
    order = np.lexsort((ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy()))  # keeps the order of equal ids
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    packed = stretches["windows"].to_pylist()
    windows = np.frombuffer(b"".join(packed), dtype=WINDOW)
    stretch = np.repeat(np.arange(len(packed)), [len(x) // WINDOW.itemsize for x in packed])
    place, hashes = rank[stretch] << 16 | windows["offset"], windows["hash"]
    order = np.lexsort((place, hashes))
    later = np.zeros(len(order), dtype=bool)
    later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    at = np.flatnonzero(later)
    begins = np.append(True, (stretch[at[1:]] != stretch[at[:-1]]) | (place[at[1:]] != place[at[:-1]] + 1))[: len(at)]
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    low = stretches["low"].to_numpy()[stretch[at[first]]]
    return pa.table({"row_key": stretches["row_key"].take(pa.array(stretch[at[first]])),
                     "low": pa.array((low + windows["offset"][at[first]]).astype(np.int32)),
                     "high": pa.array((low + windows["offset"][at[last]] + min_words).astype(np.int32))})


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """row_key and drops of every row of `docs` (doc_id, text) that loses words:
    drops holds the first and end word of each run to delete, one after the other."""
    place = F.struct("doc_id", "row_key", "low")
    several = F.count(F.lit(1)).alias("times")
    texts = docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = stored(_stretches(texts, min_words))
    pieces = F.when(F.min("contents") != F.max("contents"), F.ceil(F.count(F.lit(1)) / STRETCHES_TOGETHER)).otherwise(0).cast("int")
    shared = marks.groupBy("anchor").agg(several, pieces.alias("pieces")).filter("times > 1").select("anchor", "pieces")
    near = stored(marks.join(sent_if_small(stored(shared)), "anchor").drop("anchor"))
    first = stored(near.groupBy("contents", "pieces", "n").agg(F.min(place).alias("first"), several))
    copies = (near.join(sent_if_small(stored(first.filter("times > 1").select("contents", "first"))), "contents")
              .filter(place > F.col("first"))
              .select("row_key", "low", (F.col("low") + F.col("n") + min_words - 1).alias("high")))

    varied = first.filter("pieces > 0")
    parts = -(-(varied.agg(F.sum("n")).first()[0] or 1) // WINDOWS_TOGETHER)
    kinds = stored(varied.groupBy("first.row_key").agg(F.collect_list(F.struct("first.low", "pieces")).alias("kinds"))
                   .select("row_key", "kinds.low", "kinds.pieces"))
    windows = _windows(texts.join(sent_if_small(kinds), "row_key").select("row_key", "doc_id", "text", "low", "pieces"), min_words, parts)
    within = windows.groupBy("part").applyInArrow(lambda table: _repeats(table, min_words), "row_key long, low int, high int")
    return (copies.union(within).groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("runs"))
            .select("row_key", F.flatten(F.transform("runs", lambda r: F.array(r["low"], r["high"]))).alias("drops")))


def _cut(text: str, runs: np.ndarray) -> tuple[str, int]:
    """The text without these runs of words, and the number of lines that lost any."""
    lines = text.encode().split(b"\n")
    spans = [[m.span() for m in WORD.finditer(line)] for line in lines]
    drop = np.zeros(sum(map(len, spans)), dtype=bool)
    for low, high in zip(runs[::2], runs[1::2], strict=True):
        drop[low:high] = True
    kept, changed, at, gone = [], 0, 0, False
    for line, words in zip(lines, spans, strict=True):
        lost = drop[at : at + len(words)]
        at += len(words)
        gone = bool(lost.all()) if words else gone  # blank lines go with the line before them
        changed += gone or bool(lost.any())
        if gone:
            continue
        if lost.any():
            # each word that stays keeps the space after it, unless it is now the last
            ends = [start for start, _ in words[1:]] + [len(line)]
            stay = np.flatnonzero(~lost)
            pieces = [line[words[k][0] : ends[k]] for k in stay]
            if lost[-1]:
                pieces[-1] = line[slice(*words[stay[-1]])]
            line = line[: words[0][0]] + b"".join(pieces)
        kept.append(line)
    return b"\n".join(kept).decode(), changed


@F.pandas_udf(StructType().add("text", "string").add("lines", "integer"))
def _without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
    cut = [(None, 0) if runs is None else _cut(text, runs) for text, runs in zip(texts, drops, strict=True)]
    return pd.DataFrame({"text": [text for text, _ in cut], "lines": pd.Series([n for _, n in cut], dtype="int32")})


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`doc` (a struct of all columns of `docs`), `text` (what is left of it) and
    `removed_lines` for every row of `docs`, which needs doc_id and text.

    A word goes when it lies in a passage of at least `min_words` words that also
    occurs earlier: in a row with a smaller doc_id, or further up in the same text.
    Null ids come first.  Passages may begin and end within lines.  Their words must
    agree byte by byte; the space and line feeds between them may differ.  A line
    without any words left goes, and a blank line goes with the line before it;
    `removed_lines` counts these and the lines that lost some words.  Rows alike in
    id and text count as one and change alike.  Shorter repeats stay.  Null and empty
    texts stay as they are; a text that was repeated in full becomes empty.
    """
    found = sent_if_small(stored(repeated_runs(docs, min_words))).withColumnRenamed("row_key", "found_key")
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    return (rows.join(found, F.col("key") == F.col("found_key"), "left")
            # texts that lose nothing don't go through Python
            .withColumn("left", _without(F.when(F.col("drops").isNotNull(), F.col("doc.text")), F.col("drops")))
            .select("doc", F.coalesce("left.text", "doc.text").alias("text"), F.col("left.lines").alias("removed_lines")))
