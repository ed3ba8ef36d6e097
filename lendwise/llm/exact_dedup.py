"""Find texts that are identical, by merging sorted runs of their digests.

Each input partition gives one run: its SHA-256 digests in order, each with the
largest id that has it and the number of rows.  In every round the runs of `FAN_IN`
neighbouring partitions merge into one, until a single run is left.  Every merge is
spread over many tasks by digest, and a text which fills a third of the table takes
one row in each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.rows import stored

FAN_IN = 16


def _merged(runs: DataFrame) -> DataFrame:
    """One row per run and digest.  The largest value of a struct is found by a sort
    aggregation: rows are sorted and merged before they are sent, and again on arrival."""
    return (runs.groupBy("run", "digest", "n_bytes")
            .agg(F.max("top").alias("top"), F.sum("copies").alias("copies")))


def duplicate_groups(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of `docs`
    (doc_id, text).

    Texts are equal when their UTF-8 bytes are; a null text equals an empty one.
    The row with the largest doc_id of each group stays, and rows with a null id
    stay only where no row of the group has an id.  When the id that stays occurs
    on several rows of the group, one of them is kept.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"))

    last = docs.select(F.spark_partition_id().alias("run")).agg(F.max("run")).first()[0] or 0
    runs = rows.select(F.spark_partition_id().alias("run"), "digest", "n_bytes",
                       F.struct("doc_id").alias("top"), F.lit(1).cast("long").alias("copies"))
    while last >= fan_in:
        runs = _merged(runs.withColumn("run", F.floor(F.col("run") / fan_in)))
        last //= fan_in
    # stored, so that the join below shuffles both sides and a very large group can be split
    groups = stored(_merged(runs.withColumn("run", F.lit(0)))
                    .select("digest", "n_bytes", F.col("top.doc_id").alias("keep_id"), F.col("copies").alias("group_size")))

    first = F.col("copy") == 1
    return (rows.groupBy("digest", "n_bytes", "doc_id").agg(F.count(F.lit(1)).alias("copies"))
            .join(groups, ["digest", "n_bytes"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "keep_id", "group_size",
                    (first & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
