import os
from itertools import product

import numpy as np
import pytest
from corpus import SCHEMA, corpus
from pyspark.sql import functions as F

from lendwise.llm.language_id import Lattice, Pieces, identify_languages, read_vocabulary, word_rows


def test_chances_sum_over_all_cuts():
    pieces = Pieces([b" a", b"ab", b"abb", b"bb", b"b b", b"X"])
    chances = np.where(pieces.is_piece, np.random.default_rng(0).random(len(pieces.is_piece)), 0)[:, None]
    words, row, offsets = word_rows(np.frombuffer(b"Abb, ab abb", dtype=np.uint8), np.array([0, 5, 11]))
    assert offsets.tolist() == [0, 1, 3] and row[0] == row[2] != row[1]
    got = Lattice(words, pieces.table(), pieces.is_piece).totals(chances)[row[0], 0]
    table, word, want = pieces.table(), words[row[0]], 0.0
    for cuts in product([False, True], repeat=3):  # " abb" has three places to cut
        node, chance = 0, 1.0
        for symbol, cut in zip(word, [*cuts, True], strict=False):
            node = table[node, symbol] if node >= 0 else -1
            if cut:
                chance *= chances[node, 0] if node >= 0 else 0
                node = 0
        want += chance
    assert got == pytest.approx(want)


def test_expected_pieces_cover_every_word():
    pieces = Pieces(read_vocabulary())
    words, _, _ = word_rows(np.frombuffer("the library überall".encode(), dtype=np.uint8), np.array([0, 20]))
    chances = np.repeat((pieces.is_piece / pieces.is_piece.sum())[:, None], 2, axis=1)
    used = Lattice(words, pieces.table(), pieces.is_piece).expected(chances, np.ones((len(words), 2)))
    depth = np.zeros(len(pieces.is_piece))
    for node, parent in enumerate(pieces.parent, 1):
        depth[node] = depth[parent] + 1
    assert depth @ used == pytest.approx([len(" the library überall".encode())] * 2)


def test_held_out_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    got = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out").toPandas()
    assert (got["lang"] == got["lang_pred"]).mean() > 0.98


def test_labels_of_held_out_documents_are_not_used(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA).selectExpr("*", "if(text like '%the%', 'a', 'b') as lang")
    changed = docs.withColumn("lang", F.expr("if(crc32(cast(doc_id as string)) % 3 = 1, 'c', lang)"))
    once, again = (sorted(map(str, identify_languages(x).collect())) for x in (docs, changed))
    assert once == again and len(once) == docs.count()


def test_odd_texts(spark):
    texts = ["the library and the books", "die Bücherei und das Buch", None, "", "12 !? €", "漢字", "x" * 5000, "the"]
    rows = [(3 * k, t, lang) for k, (t, lang) in enumerate(zip(texts, ["en", "de", "en", "en", "en", None, None, None], strict=True))] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {6, 9, 12}
    assert all(0 <= r.score <= 1 for r in got)
    assert identify_languages(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs.selectExpr("doc_id", "text", "cast(null as string) as lang")).collect()} == {"und"}
