"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

A word with a mark at its end is turned around in all ways: of `word$`, these are
`word$`, `ord$w`, `rd$wo` and so on.  Two words that differ in one character have
rotations that begin alike and end in that character, and a word that lacks it has a
rotation that is just this beginning.  Sorted by beginning, such rotations
stand together, in groups no larger than the alphabet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.rows import stored

LEAST_LETTERS = 7
LEAST_TIMES = 2
RATIO = 10

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """doc_id and word for each run of at least so many letters in the texts of `docs`,
    lower-cased from A to Z.  Null and empty texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", UPPER, LOWER).alias("word"))


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and best (less, near) for every word of `words` (word, n; each word
    once) that has near ones: how many, and the most frequent of them, with `less` the
    negative of its n; of equal ones the first in code-point order."""
    length = F.length("word")
    # a place from 0 on is a whole rotation; a negative one leaves out the character at its end
    turned = (words.withColumn("at", F.explode(F.sequence(-length, length)))
              .withColumn("whole", F.col("at") >= 0)
              .withColumn("head", F.expr("substring(word, 1, if(whole, at, -at - 1))"))
              .withColumn("tail", F.expr("substring(word, if(whole, at, -at) + 1)"))
              # in a run of equal characters, leaving out any one gives the same word: the first counts
              .withColumn("counts", F.expr("whole or at = -1 or right(head, 1) != substring(word, -at, 1)"))
              .select(F.concat("tail", F.lit("$"), "head").alias("beginning"), "word", "n", "whole", "counts"))
    group = Window.partitionBy("beginning")
    near = F.expr("""filter(members, x -> x.word != word and
        (x.whole = whole or (x.counts and counts)))""")
    found = (turned.withColumn("size", F.count(F.lit(1)).over(group)).filter("size > 1")
             .withColumn("members", F.collect_list(F.struct((-F.col("n")).alias("less"), "word", "whole", "counts")).over(group))
             .select("word", near.alias("near")).filter("size(near) > 0")
             .select("word", F.size("near").alias("n_near"), F.expr("array_min(transform(near, x -> struct(x.less as less, x.word as near)))").alias("best")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(occurrences: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES,
                      ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word that has at least `least_letters`
    characters and occurs `least_times` times in `occurrences` (word, one row each time).

    Two words are near if they differ by one inserted, deleted or replaced character;
    n_near counts the near ones.  form is the most frequent of them (of equal ones
    the first in code-point order) if it occurs at least `ratio` times as often as the word,
    else null, as is form_n, its count.  root is found by following forms to the last.
    Null words don't count.  Other columns are ignored.
    """
    words = stored(occurrences.filter(F.length("word") >= least_letters).groupBy("word")
                   .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_times))
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")).alias("best")))

    # each round doubles the steps taken; a form is `ratio` times as frequent, so there are few
    roots = stored(found.filter("best is not null").select("word", F.col("best.near").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return (found.join(roots, "word", "left")
            .select("word", F.col("best.near").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
                    (-F.col("best.less")).alias("form_n")))
