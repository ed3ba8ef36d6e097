"""Remove long strings that also occur in earlier documents, wherever they begin.

Every string of `SPAN` bytes has an anchor: the one with the smallest hash among
the `ANCHOR`-byte strings in it.  Equal strings have equal anchors at the same
place, and neighbouring strings mostly share one, so a text has about one anchor
in 18 bytes.  The string around an anchor that its neighbours cover is a stretch.

1. Texts are dealt out to shelves.  Each shelf sends the set of its anchors, by
   hash, to be compared with those of other shelves.
2. Stretches around anchors that several documents have are sent out once per
   shelf.  Those of one anchor are sorted by what follows and by what precedes it;
   the lengths shared with neighbours in both orders show which strings of `SPAN`
   bytes are equal, and the smallest id that has each.
3. Each shelf marks the bytes of its texts that such strings cover.

A passage in very many documents leaves a shelf once, so no task ever holds a row
for each of them.  Shelves and hash ranges number `spark.sql.shuffle.partitions`.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.arrow_text import byte_codes, mix, prefix_hash, range_hash, text_slices
from lendwise.llm.rows import row_key
from lendwise.llm.suffix_sort import Suffixes

SPAN = 50
ANCHOR = 16
OFFSETS = SPAN - ANCHOR + 1
BATCH = 10_000
NO_ID = np.iinfo(np.int64).max


def _anchor_hash(prefix: np.ndarray, at: np.ndarray) -> np.ndarray:
    return range_hash(prefix, at, at + ANCHOR)


def _content_hash(prefix: np.ndarray, starts: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal for equal stretches with the anchor at the same place."""
    return mix(range_hash(prefix, starts, ends) + (at - starts).astype(np.uint64))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for sizes[0] places, then the same for the others."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if max(total, int(starts.max(initial=0)) + int(sizes.max(initial=0))) < 2**31 else np.int64
    return np.repeat((starts - ends + sizes).astype(kind), sizes) + np.arange(total, dtype=kind)


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int, dtype: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, n * np.dtype(dtype).itemsize, "zstd", asbytes=True), dtype)


class Stretches:
    """Those of several texts: `text`, `starts`, `ends` and place `at` of the anchor,
    hash `anchors` of the anchor and `contents` of the whole stretch."""

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray):
        n = len(data)
        lengths = np.diff(text_offsets)
        change = np.zeros(n + 1, dtype=np.int8)
        long = lengths >= SPAN
        change[text_offsets[:-1][long]] = 1
        change[text_offsets[1:][long] - SPAN + 1] -= 1
        strings = np.flatnonzero(np.cumsum(change[:-1], dtype=np.int8))
        self.anchors = self.contents = np.zeros(0, dtype=np.uint64)
        self.text = self.starts = self.ends = self.at = np.zeros(0, dtype=np.int64)
        if not len(strings):
            return
        prefix = prefix_hash(byte_codes(data))
        place = np.arange(n - ANCHOR + 1)
        least = range_hash(prefix, place, place + ANCHOR) & np.uint64(0xFFFFFFFF00000000) | place.astype(np.uint64)
        reach = 1
        while 2 * reach <= OFFSETS:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[: n - SPAN + 1], least[OFFSETS - reach :][: n - SPAN + 1])
        at = (least[strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        self.at, self.starts = at[new], strings[new]
        self.ends = strings[np.append(new[1:], len(strings)) - 1] + SPAN
        self.text = np.searchsorted(text_offsets, self.starts, side="right") - 1
        self.anchors = _anchor_hash(prefix, self.at)
        self.contents = _content_hash(prefix, self.starts, self.at, self.ends)


def _slices(table: pa.Table):
    """Stretches, ids and the rest for each slice of a shelf's texts."""
    for batch in table.to_batches():
        for part, data, at in text_slices(batch):
            ids = part.column(part.schema.get_field_index("doc_id")).fill_null(NO_ID).to_numpy()
            yield part, data, at, ids, Stretches(data, at)


def _joined(table: pa.Table, column: str, dtype: str) -> np.ndarray:
    """All arrays of a binary column, one after the other."""
    return np.concatenate([np.zeros(0, dtype), *(np.frombuffer(x.as_buffer(), dtype) for x in table[column] if x.is_valid)])


def _dealt(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts by part, and where each part begins in it."""
    part = (mix(hashes) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _smallest(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of each one's smallest value, and whether it has several values."""
    order = np.lexsort((values, keys))
    new = np.append(True, keys[order][1:] != keys[order][:-1]) if len(keys) else np.zeros(0, dtype=bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(keys)) - 1 if len(keys) else first
    return keys[order][first], order[first], values[order][first] != values[order][last]


def equal_strings(data: np.ndarray, starts: np.ndarray, at: np.ndarray, ends: np.ndarray, anchors: np.ndarray,
                  ids: np.ndarray) -> np.ndarray:
    """For each stretch (sorted by anchor) and each offset of the anchor in a string,
    the smallest id of a stretch that has the same string; `NO_ID` where it has none."""
    n = len(anchors)
    out = np.full((n, OFFSETS), NO_ID)
    backward = data[::-1]
    classes = []
    for suffixes in (Suffixes(data, at, ends), Suffixes(backward, len(data) - at, len(data) - starts)):
        order, shared = suffixes.sort(anchors)
        classes.append((order, shared))

    def alike(side: int, length: int) -> np.ndarray:
        """Numbers that are equal for stretches which agree over this length."""
        order, shared = classes[side]
        number = np.empty(n, dtype=np.int64)
        number[order] = np.cumsum(shared < length)
        return number

    for offset in range(OFFSETS):
        has = np.flatnonzero((at - starts >= offset) & (ends - at >= SPAN - offset))
        if len(has):
            key = alike(0, SPAN - offset)[has] * (n + 1) + alike(1, offset)[has]
            order = np.argsort(key, kind="stable")
            new = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
            least = np.minimum.reduceat(ids[has][order], new)
            out[has[order], offset] = np.repeat(least, np.diff(np.append(new, len(has))))
    return out


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """row_key, doc_id, n_bytes, n_removed, n_spans, kept_sha256 and text (what is left)
    of every row of `docs` (doc_id, text).

    A byte goes when it lies in a string of `SPAN` bytes of UTF-8 that also begins in a
    document with a smaller doc_id; strings are judged on the input.  n_spans counts the
    runs of removed bytes.  Repeats within a document, and among rows with the same id,
    stay.  Rows without an id come last and take nothing from each other.  A null text
    counts as empty.  A character that loses some of its bytes only is replaced in
    `text`; the digest covers the exact bytes.  Other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shelf = F.pmod(F.xxhash64("row_key"), F.lit(parts)).cast("int")
    texts = (docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
             .withColumn("shelf", shelf))

    def send_anchors(table: pa.Table) -> pa.Table:
        found = [(s.anchors, ids[s.text]) for _, _, _, ids, s in _slices(table)]
        keys, _, several = _smallest(np.concatenate([i for _, i in found]), np.concatenate([a for a, _ in found]))
        order, bounds = _dealt(keys, parts)
        keys, several = keys[order], several[order]
        return pa.table({
            "part": pa.array(np.arange(parts), pa.int32()), "shelf": pa.array([table["shelf"][0].as_py()] * parts, pa.int32()),
            "anchors": pa.array([keys[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary()),
            "several": pa.array([several[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())})

    def find_shared(table: pa.Table) -> pa.Table:
        anchors, several = _joined(table, "anchors", "u8"), _joined(table, "several", "?")
        known, back, count = np.unique(anchors, return_inverse=True, return_counts=True)
        shared = count > 1
        shared[back[several]] = True
        answers = [np.frombuffer(x.as_buffer(), "u8") for x in table["anchors"]]
        return pa.table({"shelf": table["shelf"],
                         "anchors": pa.array([x[shared[np.searchsorted(known, x)]].tobytes() for x in answers], pa.binary())})

    def send_stretches(table: pa.Table, answers: pa.Table) -> pa.Table:
        shared = np.sort(_joined(answers, "anchors", "u8"))
        found = []
        for _, data, _, ids, s in _slices(table) if len(shared) else ():
            keep = np.flatnonzero(shared[np.minimum(np.searchsorted(shared, s.anchors), len(shared) - 1)] == s.anchors)
            _, first, _ = _smallest(ids[s.text[keep]], s.contents[keep])
            keep = keep[first]
            sizes = s.ends[keep] - s.starts[keep]
            found.append((s.anchors[keep], s.contents[keep], ids[s.text[keep]], s.at[keep] - s.starts[keep], sizes,
                          data[_ranges(s.starts[keep], sizes)]))
        if not found:
            return empty_stretches
        anchors, contents, ids, left, sizes, data = (np.concatenate(x) for x in zip(*found, strict=True))
        begins = np.cumsum(sizes) - sizes
        _, first, _ = _smallest(ids, contents)
        order, bounds = _dealt(anchors[first], parts)
        rows = {name: [] for name in empty_stretches.column_names}
        for part, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            k = first[order[a:b]]
            values = (part, table["shelf"][0].as_py(), len(k), int(sizes[k].sum()), _packed(ids[k]), left[k].astype("u1").tobytes(),
                      sizes[k].astype("u1").tobytes(), _packed(data[_ranges(begins[k], sizes[k])]))
            for name, value in zip(rows, values, strict=True):
                rows[name].append(value)
        return pa.table(rows, schema=empty_stretches.schema)

    def compare(table: pa.Table) -> pa.Table:
        sent = []
        for row in table.select(["n", "bytes", "ids", "lefts", "sizes", "data"]).to_pylist():
            ids, data = _unpacked(row["ids"], row["n"], "i8"), _unpacked(row["data"], row["bytes"], "u1")
            left, sizes = (np.frombuffer(row[name], "u1").astype("i8") for name in ("lefts", "sizes"))
            starts, prefix = np.cumsum(sizes) - sizes, prefix_hash(byte_codes(data))
            sent.append((_anchor_hash(prefix, starts + left), _content_hash(prefix, starts, starts + left, starts + sizes), ids, left, sizes, data))
        anchors, contents, ids, left, sizes, data = (np.concatenate(x) for x in zip(*sent, strict=True))
        starts = np.cumsum(sizes) - sizes
        known, first, _ = _smallest(ids, contents)
        order = np.argsort(anchors[first], kind="stable")
        in_order = anchors[first[order]]
        least = np.empty((len(first), OFFSETS), dtype=np.int64)
        low = 0
        while low < len(order):  # some thousand at a time, all stretches of an anchor together
            high = int(np.searchsorted(in_order, in_order[min(low + BATCH, len(order)) - 1], side="right"))
            some = order[low:high]
            k = first[some]
            begin = np.cumsum(sizes[k]) - sizes[k]
            least[some] = equal_strings(data[_ranges(starts[k], sizes[k])], begin, begin + left[k], begin + sizes[k], anchors[k], ids[k])
            low = high
        # runs of neighbouring strings with the same smallest id, from the first string of the stretch on
        least = least[:, ::-1]
        run = least != NO_ID
        run[:, 1:] &= least[:, 1:] != least[:, :-1]
        stretch, low = np.nonzero(run)
        ends = np.append(low[1:], 0)
        last = np.append(stretch[1:] != stretch[:-1], True) if len(stretch) else np.zeros(0, dtype=bool)
        until = OFFSETS - np.argmax(least[:, ::-1] != NO_ID, axis=1)
        high = np.where(last, until[stretch], ends[: len(stretch)])
        begin = np.searchsorted(stretch, np.arange(len(first)), side="left")
        count = np.bincount(stretch, minlength=len(first))
        base = low[begin[stretch]]
        runs = np.zeros(len(stretch), dtype=RUN)
        runs["contents"], runs["id"], runs["low"], runs["high"] = known[stretch], least[stretch, low], low - base, high - base
        out = []
        for _, asked, *_ in sent:
            place = np.searchsorted(known, asked)
            out.append(runs[_ranges(begin[place], count[place])].tobytes())
        return pa.table({"shelf": table["shelf"], "runs": pa.array(out, pa.binary())})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        runs = _joined(answers, "runs", RUN)
        runs = runs[np.argsort(runs["contents"], kind="stable")]
        keys, out = runs["contents"].copy(), []
        for part, data, at, ids, s in _slices(table):
            begin = np.searchsorted(keys, s.contents, side="left")
            n = np.searchsorted(keys, s.contents, side="right") - begin
            stretch = np.repeat(np.arange(len(n)), n)
            mine = runs[_ranges(begin, n)]
            earlier = mine["id"] < ids[s.text[stretch]]
            starts = s.starts[stretch][earlier]
            change = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(change, starts + mine["low"][earlier], 1)
            np.add.at(change, starts + mine["high"][earlier] - 1 + SPAN, -1)
            gone = np.cumsum(change[:-1]) > 0
            rows = []
            for a, b in zip(at, at[1:], strict=False):
                drop = gone[a:b]
                left = data[a:b][~drop].tobytes()
                rows.append((b - a, int(drop.sum()), int(np.count_nonzero(drop[1:] & ~drop[:-1]) + drop[:1].sum()),
                             hashlib.sha256(left).hexdigest(), left.decode(errors="replace")))
            columns = [pa.array(x, kind) for x, kind in
                       zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)]
            out.append(pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns],
                                                  ["row_key", "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]))
        return pa.Table.from_batches(out)

    sent = (texts.groupBy("shelf").applyInArrow(send_anchors, "part int, shelf int, anchors binary, several binary")
            .groupBy("part").applyInArrow(find_shared, "shelf int, anchors binary"))
    stretches = texts.groupBy("shelf").cogroup(sent.groupBy("shelf")).applyInArrow(
        send_stretches, "part int, shelf int, n long, bytes long, ids binary, lefts binary, sizes binary, data binary")
    found = stretches.groupBy("part").applyInArrow(compare, "shelf int, runs binary")
    return texts.groupBy("shelf").cogroup(found.groupBy("shelf")).applyInArrow(
        remove, "row_key long, doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")


RUN = np.dtype([("contents", "u8"), ("id", "i8"), ("low", "u1"), ("high", "u1")])
"""Strings low to high of a stretch, of which the document with this id is the first to have each."""

empty_stretches = pa.schema([("part", pa.int32()), ("shelf", pa.int32()), ("n", pa.int64()), ("bytes", pa.int64())] + [
    (name, pa.binary()) for name in ("ids", "lefts", "sizes", "data")]).empty_table()
