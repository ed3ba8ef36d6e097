import itertools
import random

from pyspark.sql import functions as F

from lendwise.llm.decontaminate import MASKS, benchmark_overlaps


def test_verbatim_and_altered_items_are_found(spark):
    rng = random.Random(1)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = {k: text(rng.randint(15, 60)) for k in range(20)}
    docs, want = [(900, None), (901, ""), (902, "too short"), (903, " ".join(text(40000)))], set()
    for i in range(200):
        words = text(rng.randint(20, 200))
        if i % 2:
            item = rng.randrange(20)
            copy = [f"u{i}" if n % 9 == i % 9 and i % 4 == 1 else w for n, w in enumerate(items[item])]
            at = rng.randint(0, len(words))
            words[at:at] = copy
            want.add((i, item))
        docs.append((i, ", ".join(words).upper()))
    docs.append(docs[5])
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as shift")
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()] + [(50, None), (51, "a b c"), (3, " ".join(items[3]))],
                                      "item_id long, text string")
    got = benchmark_overlaps(docs, benchmark)
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == sorted(want)
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
    assert benchmark_overlaps(docs.limit(0), benchmark).count() == 0


def test_no_place_or_pattern_of_replaced_words_is_missed(spark):
    rng = random.Random(4)
    items = {n: [f"i{n}x{k}" for k in range(n)] for n in (9, 10, 13, 16, 20)}
    replaced = {9: 1, 10: 2, 13: 2, 16: 3, 20: 4}
    docs = []
    for n, item in items.items():
        gone = [set(), *itertools.combinations(range(n), replaced[n])]
        for places in gone if len(gone) < 700 else [gone[0], *rng.sample(gone, 700)]:
            for before in (0, 1):
                copy = ["other" if k in places else word for k, word in enumerate(item)]
                docs.append((len(docs), n, " ".join(["before"] * before + copy + ["after"])))
    docs = spark.createDataFrame(docs, "doc_id long, n long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = benchmark_overlaps(docs, benchmark).select("doc_id", F.col("item_id").alias("n"))
    assert docs.select("doc_id", "n").exceptAll(found).collect() == []


def test_masks_meet_any_thirteen_of_twenty_words():
    windows = [sum(1 << k + at for k, bit in enumerate(mask) if bit == "1") for mask in MASKS for at in range(21 - len(mask))]
    for places in itertools.combinations(range(20), 13):
        agree = sum(1 << k for k in places)
        assert any(agree & window == window for window in windows), places


def test_short_items_count_where_all_their_words_agree(spark):
    texts = ["x one two three y", "ONE, two: three", "one two x three", "x a b c d e f g h", "a b c d e f g x", "six", "x six", "(one) two three", "...x, one two three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(3, "One two three?"), (8, "a b c d e f g h"), (1, "six")], "item_id long, text string")
    got = benchmark_overlaps(docs, benchmark).select("doc_id", "item_id", "matched_words", "first_word").collect()
    assert sorted(map(tuple, got)) == [(0, 3, 3, 1), (1, 3, 3, 0), (3, 8, 8, 1), (5, 1, 1, 0), (6, 1, 1, 1), (7, 3, 3, 0), (8, 3, 3, 1)]


def test_a_long_text_with_many_hits(spark):
    item = [f"i{k}" for k in range(15)]
    text = " ".join(" ".join([f"x{k}", *item]) for k in range(3000))
    docs = spark.createDataFrame([(1, text), (2, "i1 i2 i3")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = benchmark_overlaps(docs, benchmark).select("doc_id", "item_id", "matched_words", "first_word").collect()
    assert list(map(tuple, got)) == [(1, 7, 15, 1)]


def test_scattered_agreement_with_a_long_item_is_no_match(spark):
    item = [f"i{k}" for k in range(1000)]
    scattered = [word if k % 20 < 5 else "other" for k, word in enumerate(item)]
    passage = [word if 500 <= k < 520 and k % 3 else "other" for k, word in enumerate(item)]
    docs = spark.createDataFrame([(0, " ".join(scattered)), (1, " ".join(passage))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [r.doc_id for r in benchmark_overlaps(docs, benchmark).collect()] == [1]
