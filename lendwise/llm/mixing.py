"""Mix sources of documents to target weights, in words.

Whole passes over a source come first; what remains of its target is filled by
weighted sampling without repetition: document i draws u ** (1 / quality) with
u uniform, documents are taken in falling order of that key, and the one that
crosses the target is cut there.  Running totals are formed in two steps, over
`CELLS` ranges of keys and then within each range, so a large source is never
sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.rows import row_key, stored

CELLS = 4096
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[%&*#$!|]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_passes: float) -> DataFrame:
    """Adds `target` to one row per source (source, source_size).

    Sources in order of their names (null last) weigh `weights`, repeating, and
    share `share` times all words.  No target exceeds `max_passes` times its
    source; what is cut off goes to the others by weight.  In order of the ratio of
    this ceiling to weight, the sources at their ceiling come first, so running
    totals give the level at which all others are filled.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_ratio = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    levels = (sizes.withColumn("weight", weight)
              .withColumn("ceiling", F.col("source_size") * F.lit(float(max_passes)))
              .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("place", F.row_number().over(by_ratio))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)))
                          / F.sum("weight").over(onward)))
    first_open = F.min(F.when(F.col("ceiling") > F.col("level") * F.col("weight"), F.struct("place", "level"))).over(everything)
    return (levels.withColumn("open_level", first_open["level"])
            .withColumn("target", F.least("ceiling", F.coalesce(F.col("open_level") * F.col("weight"), F.col("ceiling"))))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                max_passes: float = 2, seed: int = 7) -> DataFrame:
    """row_key, doc_id, source, size, source_size, target and taken of every row of
    `docs` (doc_id, text, source).

    Size is the number of words; a null text has none.  `taken` counts the words
    that the mix takes of the row, repeats included, and sums to its source's target,
    rounded.  Documents with many runs of symbols weigh less.  The draw depends on
    the seed, the id and the text alone.  A null source is a source of its own;
    other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    symbols = F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0))
    rows = stored(docs.select(row_key().alias("row_key"), "doc_id", "source", size.alias("size"), symbols.alias("symbols")))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "row_key"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    quality = 1 / (1 + 4 * F.col("symbols") / F.greatest("size", F.lit(1)))
    drawn = (rows.withColumn("draw", F.pow(uniform, 1 / quality))
             # the fourth root spreads the keys of good and poor documents over all cells
             .withColumn("cell", F.floor((1 - F.pow("draw", F.lit(0.25))) * CELLS).cast("int"))
             .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))

    cells = drawn.groupBy("source_key", "source", "cell").agg(F.sum("size").alias("cell_size"))
    earlier = Window.partitionBy("source_key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sources = cells.groupBy("source_key", "source").agg(F.sum("cell_size").alias("source_size"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, max_passes).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), "source_size", "target")
    budgets = (cells.select("source_key", "cell", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)).alias("before_cell"))
               .join(targets, "source_key"))

    within = (Window.partitionBy("source_key", "cell").orderBy(F.desc("draw"), "doc_id", "row_key")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    left = F.round("target").cast("long") - F.col("passes") * F.col("source_size") - F.col("before")
    return (drawn.withColumn("in_cell", F.sum("size").over(within) - F.col("size"))
            .join(budgets, ["source_key", "cell"])
            .withColumn("passes", passes)
            .withColumn("before", F.col("before_cell") + F.col("in_cell"))
            .select("row_key", "doc_id", "source", "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + F.least("size", F.greatest(left, F.lit(0)))).cast("long").alias("taken")))
