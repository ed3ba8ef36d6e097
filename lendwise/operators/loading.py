"""Screening rows on load: keep the rows that satisfy a table's declared
constraints, and set the others aside with a reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import trimmed_length
from lendwise.schema import TableSpec


@dataclass
class Screened:
    clean: DataFrame      # one row per loaded row
    rejected: DataFrame   # rejected distinct rows with a `reason` column
    flagged: DataFrame    # every distinct row with its `reason` ("" when loaded)


def screen_rows(df: DataFrame, spec: TableSpec) -> Screened:
    """Exact repeated rows are loaded once.  A distinct row is rejected when
    its key is null, when another distinct row has the same key (every such
    row is rejected), when a string is over its declared limit, or when a
    required column is null.

    One aggregation by key finds the rows of a key that are all alike; whole rows are
    fetched again only for keys where they differ."""
    row, key = F.struct(*spec.columns), F.col(spec.key)
    per_key = df.where(key.isNotNull()).groupBy(spec.key).agg(F.min(row).alias("_least"), F.max(row).alias("_greatest"))
    alike = F.col("_least").eqNullSafe(F.col("_greatest"))
    differing = df.join(per_key.where(~alike).select(spec.key), spec.key, "left_semi").select(*spec.columns).distinct()
    rows = (per_key.where(alike).select("_least.*", F.lit(False).alias("_conflict"))
            .unionByName(differing.withColumn("_conflict", F.lit(True)))
            .unionByName(df.where(key.isNull()).select(*spec.columns).distinct().withColumn("_conflict", F.lit(False))))
    reasons = [
        F.when(F.col(spec.key).isNull(), F.lit(f"null {spec.key}")),
        F.when(F.col("_conflict"), F.lit(f"{spec.key} held by differing rows")),
    ]
    for c, n in spec.limits.items():
        reasons.append(F.when(trimmed_length(c) > n, F.lit(f"{c} longer than {n}")))
    for c in spec.required:
        if c != spec.key:
            reasons.append(F.when(F.col(c).isNull(), F.lit(f"null {c}")))
    flagged = (rows.withColumn("_reasons", F.filter(F.array(*reasons), lambda r: r.isNotNull()))
               .select(*spec.columns, F.array_join("_reasons", "; ").alias("reason")))
    return Screened(
        clean=flagged.where(F.col("reason") == "").select(*spec.columns),
        rejected=flagged.where(F.col("reason") != ""),
        flagged=flagged,
    )
