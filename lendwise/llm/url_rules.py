"""Judge URLs by allow and block rules on hosts and paths.

Each URL is expanded into expressions, one for every shape (labels in the host,
length of the path) that occurs among the rules: the last labels of its host
followed by the start of its path.  Expressions meet rules in an equi-join on
the first digits of their SHA-256 digests; full digests then confirm each
meeting, and the longest confirmed rule decides.  Equal pairs of host and path
start are judged once, however many pages share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.rows import stored

PREFIX_DIGITS = 8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of `pages` (page_id, url).

    `rules` has host, path and verdict (allow or block).  A rule fits its host and
    all subdomains, if the URL's path starts with the rule's path.  The longest
    rule wins; of equal rules with different verdicts, block.  Pages that no rule
    fits get a null rule and the default verdict.  A null URL, or one without
    `://`, has an empty host and path.  Rules with a null host or path fit nothing.
    Repeated pages are each judged; other columns are ignored.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rules = (rules.select(F.concat("host", "path").alias("rule"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length"), "verdict")
             .filter("rule is not null"))
    # one row per shape: at most the labels of the longest host times the longest path
    shapes = [(r.labels, r.path_length) for r in rules.select("labels", "path_length").distinct().collect()]
    if not shapes:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    longest = max(n for _, n in shapes)
    split = split.withColumn("path_start", F.substring("path", 1, longest))

    expressions = F.array_distinct(F.array(*[
        F.concat(F.substring_index("host", ".", -labels), F.substring("path_start", 1, length)) for labels, length in shapes]))
    expanded = (split.select("host", "path_start").distinct()
                .withColumn("expression", F.explode(expressions))
                .withColumn("digest", F.sha2("expression", 256))
                .withColumn("digest_start", F.substring("digest", 1, PREFIX_DIGITS)))
    keyed = (rules.withColumn("rule_digest", F.sha2("rule", 256))
             .withColumn("digest_start", F.substring("rule_digest", 1, PREFIX_DIGITS)))
    # stored, so that the join below shuffles both sides and the pages of a very large host can be split
    best = stored(expanded.join(keyed, "digest_start").filter("digest = rule_digest")
            .groupBy("host", "path_start")
            .agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
            .select("host", "path_start", "best.rule", "best.verdict"))
    return (split.join(best, ["host", "path_start"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
