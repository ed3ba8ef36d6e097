"""Small invented documents for the tests, with copies, near copies, shared lines and odd rows."""

import random

from pyspark.sql import Row

SCHEMA = "doc_id long, text string, source string, row_key long, score double, kept boolean, target double"
"""The last four columns bear names that the operators also use."""


def corpus(seed: int = 3, n: int = 60) -> list[Row]:
    rng = random.Random(seed)
    words = ["Ti", "and", "the", "über", "of", "déjà", "in", "on"] + [f"w{k}" for k in range(300)]
    sentence = lambda k: " ".join(rng.choices(words, k=k))
    shared = sentence(60)
    texts = [None, "", " \n ", "one", "One", "two words", "two words", "!!! ???", "\n\n\n", "x" * 70]
    for _ in range(n):
        lines = [sentence(rng.randint(3, 40)) for _ in range(rng.randint(1, 6))]
        if rng.random() < 0.2:
            lines.insert(rng.randint(0, len(lines)), shared)
        texts.append("\n".join(lines))
    for _ in range(n // 2):  # copies, some with replaced words
        copy = rng.choice(texts[10:])
        parts = copy.split(" ")
        for _ in range(rng.choice([0, 1, 2, 5])):
            parts[rng.randrange(len(parts))] = rng.choice(words)
        texts.append(" ".join(parts))
    texts.append(" ".join(sentence(50) for _ in range(150)))  # very long
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [Row(doc_id=i * 3, text=t, source=rng.choice(["b", "a", "ä", None, "B"]), row_key=1, score=0.5, kept=None, target=1.0)
            for i, t in zip(order, texts, strict=True)]
    rows += [rows[12], rows[13]]  # repeated rows
    return rows + [Row(doc_id=None, text=rows[14].text, source="a", row_key=None, score=None, kept=True, target=None)]


def unique_ids(rows: list[Row]) -> list[Row]:
    """The first row of each id, without null ids."""
    return list({r.doc_id: r for r in reversed(rows) if r.doc_id is not None}.values())
