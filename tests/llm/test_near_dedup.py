import random
import re

import pytest
from corpus import SCHEMA, corpus, unique_ids

from lendwise.llm.near_dedup import near_duplicate_groups

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[k : k + size]) for k in range(len(words) - size + 1))


def groups(texts: dict[int, str], size: int) -> dict[int, tuple]:
    """Compares every pair."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    root = {i: i for i in sets}
    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, size):
    rows = unique_ids(corpus(n=120))
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), shingle_words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == groups({r.doc_id: r.text for r in rows}, size)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("lendwise.llm.near_dedup.BLOCK_SHINGLES", 2000)
    rng = random.Random(5)
    base = [f"v{k}" for k in range(90)]
    texts = {}
    for i in range(200):  # edits around the threshold: many pairs lie just below it
        words = list(base)
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(90)] = f"u{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    got = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == groups(texts, 2)


def test_odd_rows(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    got = near_duplicate_groups(docs)
    assert got.count() == docs.count()
    assert got.filter("n_shingles = 0 and not kept").count() == 0
    assert near_duplicate_groups(docs.limit(0)).count() == 0
