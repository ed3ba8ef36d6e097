import hashlib
import random

import numpy as np
from corpus import SCHEMA, corpus

from lendwise.llm.repeated_text import SPAN, remove_repeated_text
from lendwise.llm.suffix_sort import Suffixes


def test_suffixes_sort_like_byte_strings():
    rng = random.Random(4)
    data = bytes(rng.choice(b"ab\xff") for _ in range(3000))
    starts = np.array([rng.randrange(2900) for _ in range(700)])
    ends = np.minimum(starts + [rng.randrange(80) for _ in starts], 3000)
    groups = np.sort([rng.choice([1, 1, 1, 2, 3, 5 + k]) for k in range(700)])
    order, shared = Suffixes(np.frombuffer(data, np.uint8), starts, ends).sort(groups)
    strings = [data[a:b] for a, b in zip(starts, ends, strict=True)]
    want = sorted(range(700), key=lambda k: (groups[k], strings[k], k))
    assert order.tolist() == want
    for k in range(1, 700):
        a, b = strings[want[k - 1]], strings[want[k]]
        common = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        assert shared[k] == (common if groups[k] == groups[k - 1] else -1)


def without_repeats(rows: list) -> list[tuple]:
    """Looks up every string of all documents."""
    last = float("inf")
    first, out = {}, []
    texts = [(last if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in rows]
    for i, text in texts:
        for k in range(len(text) - SPAN + 1):
            s = text[k : k + SPAN]
            first[s] = min(first.get(s, last), i)
    for r, (i, text) in zip(rows, texts, strict=True):
        drop = np.zeros(len(text) + 1, dtype=bool)
        for k in range(len(text) - SPAN + 1):
            if first[text[k : k + SPAN]] < i:
                drop[k : k + SPAN] = True
        left = bytes(b for b, gone in zip(text, drop, strict=False) if not gone)
        spans = int((drop[:-1] & ~drop[1:]).sum())
        out.append((r.doc_id, len(text), int(drop.sum()), spans, hashlib.sha256(left).hexdigest()))
    return out


def test_removed_bytes_equal_those_of_a_full_lookup(spark):
    rows = corpus(n=80)
    rows += [r.__class__(**(r.asDict() | {"doc_id": 1000 + k, "text": "é" * k})) for k, r in enumerate(rows[:60])]
    got = remove_repeated_text(spark.createDataFrame([tuple(r) for r in rows], SCHEMA)).collect()
    want = without_repeats(rows)
    assert sorted((tuple(r)[1:6] for r in got), key=str) == sorted(want, key=str)
    assert sum(w[2] > 0 for w in want) > 20


def test_empty_tables_and_texts(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    assert remove_repeated_text(docs.limit(0)).count() == 0
    assert {r.n_removed for r in remove_repeated_text(docs.filter("text is null or text = ''")).collect()} == {0}
