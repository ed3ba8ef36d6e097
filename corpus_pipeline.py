"""Turn raw documents into a training mix.

Each stage takes the session, the documents that its predecessor kept and the data
folder.  All but the last return documents with the same columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.decontaminate import benchmark_overlaps
from lendwise.llm.line_dedup import drop_repeated_lines
from lendwise.llm.mixing import mix_sources
from lendwise.llm.near_dedup import near_duplicate_groups
from lendwise.llm.rows import row_key, rows_with, sent_if_small, stored
from lendwise.llm.toxicity import score_toxicity
from lendwise.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic."""
    scores = score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return rows_with(docs, scores.filter("predicted = 1").select(F.col("row_key").alias("key")), "left_anti")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier document has."""
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    return drop_repeated_lines(docs).select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, and
    all documents without words."""
    groups = stored(near_duplicate_groups(docs)).filter("cluster is not null")
    chosen = stored(groups.groupBy("cluster").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")).select("first.row_key"))
    # the keys that go are far fewer than those that stay
    copies = groups.join(chosen, "row_key", "left_anti").select(F.col("row_key").alias("key")).distinct()
    repeated = (groups.join(chosen, "row_key").groupBy(F.col("row_key").alias("key")).count()
                .filter("count > 1").select("key"))
    return (rows_with(docs, copies.union(repeated), "left_anti")
            .union(rows_with(docs, repeated).dropDuplicates(["doc_id", "text"])))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = benchmark_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows_with(docs, found.select(F.col("row_key").alias("key")).distinct(), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the words that it takes of each (repeats counted)."""
    taken = (mix_sources(docs).filter("taken > 0").groupBy(F.col("row_key").alias("key"))
             .agg(F.max("size").alias("size"), F.max("target").alias("target"), F.max("taken").alias("taken")))
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("size", "target", "taken")]
    return rows.join(sent_if_small(stored(taken)), "key").select(*kept, "size", "target", "taken")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table.  Each result is written as Parquet to a new
    folder beside the checkpoints and read back, so a lost executor costs one stage.
    A stage's folder goes once the next one is written; the last stays."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            _delete(spark, f"{folder}/{number - 1}")
    return docs
