import math
import re
from collections import Counter

from corpus import SCHEMA, corpus

from lendwise.llm import lexical_search
from lendwise.llm.lexical_search import search_documents


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked(docs, items, best):
    """Scores every document for every item."""
    bags = [(r.doc_id, Counter(terms(r.text))) for r in docs]
    df = Counter(word for _, bag in bags for word in bag)
    n_docs, n_words = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    out = set()
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            m = 75 + (25 * bag.total() * n_docs) // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * ((10**9 * bag[w]) // (1000 * bag[w] + 12 * m))
                        for w in terms(text) if w in bag)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scored[:best], 1)}
    return out


def test_ranks_equal_those_of_full_scoring(spark, monkeypatch):
    rows = corpus() + corpus(seed=4)[:40]
    copies = [r for r in rows if r.text][20].asDict()
    rows += [type(rows[0])(**(copies | {"doc_id": 5000 - k})) for k in range(30)]  # more copies than ranks
    items = [(1, copies["text"]), (2, "the w1 w2 W2 the nowhere"), (3, None), (4, ""), (5, "nowhere"), (6, "Über déjà one"), (None, "two"), (2, "the w1 w2 W2 the nowhere")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int")
    want = ranked(rows, dict.fromkeys(items), 7)
    assert {tuple(r) for r in search_documents(docs, benchmark, best=7).collect()} == want
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 100)
    got = search_documents(docs, benchmark, best=7).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(corpus(), SCHEMA), spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
