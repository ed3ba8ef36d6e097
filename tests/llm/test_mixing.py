import re
from collections import defaultdict

import pytest
from corpus import SCHEMA, corpus

from lendwise.llm.mixing import mix_sources


def filled(sizes: list[int], weights: list[float], total: float) -> list[float]:
    """Share out by weight again and again, cutting off at twice the size."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(t for k, t in enumerate(targets) if k not in open_)
        w = sum(weights[k] for k in open_)
        over = {k for k in open_ if left * weights[k] / w > 2 * sizes[k]}
        for k in open_:
            targets[k] = 2.0 * sizes[k] if k in over else left * weights[k] / w
        if not over:
            break
        open_ -= over
    return targets


def test_taken_words_meet_targets(spark):
    rows = corpus(n=200)
    result = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(result) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    for r in result:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
        assert r.source_size == sizes[r.source]
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = filled([sizes[s] for s in names], [3, 1, 2, 3, 1], 1.5 * sum(sizes.values()))
    assert [target[s] for s in names] == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)


def test_reruns_agree_and_empty_tables_pass(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    once, again = (sorted(map(str, mix_sources(d).collect())) for d in (docs, docs.repartition(13)))
    assert once == again
    assert mix_sources(docs.limit(0)).count() == 0
    assert {r.taken for r in mix_sources(docs.filter("text = ''")).collect()} == {0}
