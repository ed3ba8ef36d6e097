"""Find benchmark items in documents, also where some words were replaced.

Spaced seeds hash a few words out of some consecutive ones; the words at the
other places may differ.  All places of the items and of the documents are
hashed.  Where hashes meet, item and document are laid over each other at that
shift and the words that agree are counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.rows import row_key, sent_if_small, stored

MASKS = ("11011", "1001011", "10100011")
"""However the words that agree are spread, one of these finds `MIN_WORDS` of them
within `STRETCH` places, and `MIN_SHARE` of an item of `MIN_ALTERED` or more words."""
MIN_ALTERED = 9
"""Items under this many words must agree in full."""
MIN_WORDS = 13
STRETCH = 20
MIN_SHARE = 0.8

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def _seeds(df: DataFrame, key: str, masks: Sequence[str]) -> DataFrame:
    """key, place and seed for each of the masks at every word of `words`."""
    def hashed(mask: str) -> str:
        kept = ", ".join(f"get(words, place + {k})" for k, bit in enumerate(mask) if bit == "1")
        return f"if(place + {len(mask)} <= size(words), xxhash64('{mask}', {kept}), null)"

    # one row per word first: generated code then hashes the words around it
    return (df.select(key, "words", F.posexplode("words").alias("place", "word"))
            .select(key, "place", F.explode(F.expr(f"array({', '.join(map(hashed, masks))})")).alias("seed"))
            .filter("seed is not null"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
                       min_share: float = MIN_SHARE, stretch: int = STRETCH) -> DataFrame:
    """One row for each document and benchmark item that it holds: row_key, doc_id,
    item_id, matched_words, item_words and first_word (where the item begins in the
    document, in words from 0; negative if its start is cut off).

    An item counts as held if, laid over the document at some shift, `min_words` of
    its words agree within `stretch` consecutive ones, or `min_share` of them for items
    too short for that.  matched_words counts the whole item at that shift.  Words are
    lower-cased runs of letters and digits.  Items under nine words count only where
    all their words agree.  Null and empty texts match nothing.
    Rows alike in id and text count as one; other columns are ignored.
    """
    items = stored(benchmark.select("item_id", words_of(F.col("text")).alias("item"))
                   .filter("size(item) > 0").distinct()
                   .withColumn("item_key", F.xxhash64("item_id", "item")))
    words = items.select("item_key", F.col("item").alias("words"))
    seeds = _seeds(words.filter(F.size("words") >= MIN_ALTERED), "item_key", MASKS)
    short = [n for (n,) in words.select(F.size("words").alias("n")).filter(F.col("n") < MIN_ALTERED).distinct().collect()]
    for n in short:  # at most eight
        seeds = seeds.union(_seeds(words.filter(F.size("words") == n), "item_key", ["1" * n]))
    seeds = stored(seeds.withColumnRenamed("place", "item_place"))
    texts = docs.select("doc_id", "text", row_key().alias("row_key"))
    hits = (_seeds(texts.select("row_key", words_of(F.col("text")).alias("words")), "row_key", [*MASKS, *("1" * n for n in short)])
            .join(sent_if_small(seeds), "seed")
            .select("row_key", "item_key", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    # a text meets all of its hits at once
    by_text = stored(hits.join(sent_if_small(items), "item_key").groupBy("row_key")
                     .agg(F.collect_list(F.struct("item_key", "item_id", "item", "shift")).alias("hits")))

    agreeing = F.expr("""filter(
        sequence(greatest(0, -shift), least(size(item), size(words) - shift) - 1),
        j -> words[j + shift] = item[j])""")
    needed = F.when(F.size("item") < MIN_ALTERED, F.size("item")).otherwise(
        F.least(F.lit(min_words), F.ceil(F.size("item") * min_share)))
    found = (texts.join(sent_if_small(by_text), "row_key")
             .select("row_key", "doc_id", words_of(F.col("text")).alias("words"), "hits")
             .select("row_key", "doc_id", "words", F.explode("hits").alias("hit"))
             .select("row_key", "doc_id", "words", "hit.*")
             .withColumn("agreeing", agreeing)
             .withColumn("matched_words", F.size("agreeing"))
             .withColumn("item_words", F.size("item"))
             .withColumn("needed", needed.cast("int"))
             .filter(F.expr(f"""exists(
                 transform(slice(agreeing, needed, size(item)), (last, k) -> last - agreeing[k] < {stretch}), near -> near)""")))
    return (found.groupBy("row_key", "doc_id", "item_key", "item_id", "item_words")
            .agg(F.max(F.struct("matched_words", (-F.col("shift")).alias("back"))).alias("best"))
            .select("row_key", "doc_id", "item_id", "best.matched_words", "item_words", (-F.col("best.back")).alias("first_word")))
