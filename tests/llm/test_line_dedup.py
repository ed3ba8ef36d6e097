import random

import pytest
from corpus import SCHEMA, corpus

from lendwise.llm import line_dedup
from lendwise.llm.line_dedup import drop_repeated_lines


def without_repeats(texts: dict[int, str], least: int) -> dict[int, str]:
    """Looks up every run of enough words among all earlier ones."""
    seen, out = set(), {}
    for i in sorted(texts):
        words, drop = texts[i].split(), set()
        for low in range(len(words) - least + 1):
            run = tuple(words[low : low + least])
            drop |= set(range(low, low + least)) if run in seen else set()
            seen.add(run)
        kept, at, gone = [], 0, False
        for line in texts[i].split("\n"):
            left = [word for k, word in enumerate(line.split(), at) if k not in drop]
            at += len(line.split())
            gone = not left if line.split() else gone
            kept += [] if gone else [" ".join(left)]
        out[i] = "\n".join(kept)
    return out


@pytest.mark.parametrize("together", [20_000, 2])
def test_later_runs_go_whole(spark, monkeypatch, together):
    monkeypatch.setattr(line_dedup, "STRETCHES_TOGETHER", together)
    monkeypatch.setattr(line_dedup, "WINDOWS_TOGETHER", 100 * together)
    rng = random.Random(2)
    pool = [" ".join(f"{rng.choice('abcdef')}{k}" for _ in range(rng.choice([0, 1, 4, 8, 60]))) for k in range(40)]
    texts = {i: "\n".join(pool[(start + k) % 40] if rng.random() < 0.9 else f"own {i} {k}" for k in range(rng.randint(1, 15)))
             for i, start in ((i, rng.randrange(40)) for i in range(80))}
    got = drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), min_words=20).collect()
    want = without_repeats(texts, 20)
    assert {r.doc.doc_id: r.text for r in got} == want
    assert any(want[i] != texts[i] for i in want)


def test_odd_rows(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    got = drop_repeated_lines(docs).collect()
    assert len(got) == docs.count()
    assert all(r.text == r.doc.text for r in got if not r.removed_lines)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_passages_within_longer_lines_go(spark):
    passage = " ".join(f"p{k}" for k in range(55))
    broken = passage.replace("p20 ", "p20\n")
    texts = [f"one {passage} two", f"Three four {passage} five.\nSix", f"seven\neight {broken} nine", " ".join(passage.split()[:49])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("Three four five.\nSix", 1), 2: ("seven\neight\nnine", 2), 3: (texts[3], 0)}
