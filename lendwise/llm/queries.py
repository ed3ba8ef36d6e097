"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.decontaminate import benchmark_overlaps
from lendwise.llm.exact_dedup import duplicate_groups
from lendwise.llm.language_id import identify_languages
from lendwise.llm.lexical_search import search_documents
from lendwise.llm.license_scan import scan_licenses
from lendwise.llm.line_dedup import drop_repeated_lines
from lendwise.llm.mixing import mix_sources
from lendwise.llm.near_dedup import near_duplicate_groups
from lendwise.llm.quality import score_quality
from lendwise.llm.repeated_text import remove_repeated_text
from lendwise.llm.toxicity import score_toxicity
from lendwise.llm.url_rules import judge_urls

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages"), rules)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs."""
    found = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text."""
    return duplicate_groups(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    found = score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return found.select("doc_id", "held_out", "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def documents_without_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier ones already have, and a digest of the rest."""
    found = remove_repeated_text(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    found = benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "matched_words", "item_words", "first_word")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, learned without labels."""
    return score_quality(_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    found = drop_repeated_lines(_table(spark, data_dir, "documents"))
    return found.select(F.col("doc.doc_id").alias("doc_id"), "text", "removed_lines")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share the most telling words with each benchmark item."""
    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from labelled ones."""
    return identify_languages(_table(spark, data_dir, "documents"))
