"""Bulk data-quality checks: the table constraints, applied to whole tables.

A transactional database checks keys, references, lengths and NOT NULL row by
row as rows arrive.  Here each rule is one set-based job that returns the
offending rows (or a count per rule), so a loader can quarantine them and a
change job can refuse a batch that has any.  Each check shuffles as little
as it can: keys and counts first, whole rows only where a key is in doubt.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import trimmed_length
from lendwise.schema import CIRCULATION, FOREIGN_KEYS, TableSpec


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or held by more than one row, with the number
    of rows and of distinct whole rows holding them (1 means exact copies only).

    Only the key column is shuffled to find the violating keys (a partial
    count per executor first); whole rows are compared only for the rows of
    those keys, which a semi join picks out before the second aggregation."""
    counts = (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
              .where(F.col(key).isNull() | (F.col("row_count") > 1)))
    bad_keys = counts.where(F.col(key).isNotNull()).select(key)
    suspects = df.join(bad_keys, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    distinct_rows = (suspects.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows")))
    return (counts.join(distinct_rows, counts[key].eqNullSafe(distinct_rows[key]), "inner")
            .select(counts[key], counts["row_count"], distinct_rows["distinct_rows"]))


def check_primary_keys(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = CIRCULATION) -> DataFrame:
    """Null or repeated primary keys of every table, as (table_name, key_value, row_count, distinct_rows)."""
    frames = []
    for spec in specs:
        v = key_violations(tables[spec.name], spec.key)
        frames.append(v.select(F.lit(spec.name).alias("table_name"),
                               F.col(spec.key).cast("string").alias("key_value"),
                               "row_count", "distinct_rows"))
    return _union_all(frames)


def orphans(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null child values that equal no parent key, with their row counts."""
    counts = (child.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(F.col(key).alias("_parent_key"))
    return counts.join(keys, counts[col] == keys["_parent_key"], "left_anti")


def check_foreign_keys(tables: Mapping[str, DataFrame], references=FOREIGN_KEYS) -> DataFrame:
    """Orphan values of every declared reference, as (reference, child_value, row_count)."""
    frames = []
    for child, col, parent, key in references:
        o = orphans(tables[child], col, tables[parent], key)
        frames.append(o.select(F.lit(f"{child}.{col}").alias("reference"),
                               F.col(col).cast("string").alias("child_value"), "row_count"))
    return _union_all(frames)


def length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per row and string column longer than its declared limit
    (trailing spaces do not count), in a single pass over the table."""
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 trimmed_length(c).alias("length"), F.lit(n).alias("limit"))
        for c, n in spec.limits.items()
    ])
    offending = F.filter(checks, lambda s: s["length"] > s["limit"])
    return (df.select(F.col(spec.columns[0]).cast("string").alias("row_key"), offending.alias("_bad"))
            .where(F.size("_bad") > 0)
            .select(F.lit(spec.name).alias("table_name"), F.explode("_bad").alias("_v"), "row_key")
            .select("table_name", F.col("_v.column_name").alias("column_name"), "row_key",
                    F.col("_v.value").alias("value"), F.col("_v.length").cast("int").alias("length")))


def check_varchar_lengths(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = CIRCULATION) -> DataFrame:
    return _union_all([length_violations(tables[s.name], s) for s in specs if s.limits])


def check_required_columns(tables: Mapping[str, DataFrame], specs: tuple[TableSpec, ...] = CIRCULATION) -> DataFrame:
    """Null count of every required column: one row per (table, column), zeros included."""
    frames = []
    for spec in specs:
        counts = tables[spec.name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required])
        pairs = ", ".join(f"'{c}', `{c}`" for c in spec.required)
        frames.append(counts.selectExpr(
            f"'{spec.name}' AS table_name",
            f"stack({len(spec.required)}, {pairs}) AS (column_name, null_rows)"))
    return _union_all(frames).select("table_name", "column_name", F.col("null_rows").cast("long"))


def check_book_status_values(books: DataFrame) -> DataFrame:
    """Books whose status is null or not exactly 'yes' or 'no'."""
    return books.where(F.col("status").isNull() | ~F.col("status").isin("yes", "no"))


def check_delete_blockers(cancellations: DataFrame, issued: DataFrame, returns: DataFrame, fines: DataFrame) -> DataFrame:
    """Cancelled loans that exist and have return rows (which block the
    delete), with the fines that the delete would cascade to."""
    wanted = cancellations.select("issued_id").distinct()
    # The large tables are filtered by the (small) set of cancelled ids
    # before anything is aggregated.
    wanted = issued.select("issued_id").join(wanted, "issued_id", "left_semi").distinct()
    ret = (returns.select("issued_id").join(wanted, "issued_id", "left_semi")
           .groupBy("issued_id").agg(F.count(F.lit(1)).alias("return_rows")))
    fin = (fines.select("issued_id").join(wanted, "issued_id", "left_semi")
           .groupBy("issued_id").agg(F.count(F.lit(1)).alias("_fines")))
    return (wanted.join(ret, "issued_id", "inner")
            .join(fin, "issued_id", "left")
            .select("issued_id", "return_rows", F.coalesce("_fines", F.lit(0)).cast("long").alias("fine_rows")))


def check_return_dates(returns: DataFrame, issued: DataFrame) -> DataFrame:
    """Return rows dated before the loan they close."""
    r = returns.where(F.col("return_date").isNotNull()).select("return_id", "issued_id", "return_date")
    i = issued.where(F.col("issued_date").isNotNull()).select(F.col("issued_id").alias("_iid"), "issued_date")
    return (r.join(i, r["issued_id"] == i["_iid"], "inner")
            .where(F.col("return_date") < F.col("issued_date"))
            .select("return_id", "issued_id", "issued_date", "return_date",
                    F.datediff("issued_date", "return_date").cast("int").alias("days_early")))


def check_loan_title_mismatch(issued: DataFrame, books: DataFrame) -> DataFrame:
    """Loans whose copied title differs from the book's current title (a null title differs)."""
    i = issued.where(F.col("issued_book_name").isNotNull()).select(
        "issued_id", "issued_book_isbn", "issued_book_name")
    b = books.select("isbn", "book_title")
    return (i.join(b, i["issued_book_isbn"] == b["isbn"], "inner")
            .where(~F.col("issued_book_name").eqNullSafe(F.col("book_title")))
            .select("issued_id", "issued_book_isbn", "issued_book_name", "book_title"))


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column of one table."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `_rows` - `_n{i}`, `_d{i}`" for i, c in enumerate(cols))
    return stats.selectExpr(
        f"'{name}' AS table_name", "_rows AS rows",
        f"stack({len(cols)}, {pairs}) AS (column_name, nulls, distinct_values)",
    ).select("table_name", "column_name", F.col("rows").cast("long"),
             F.col("nulls").cast("long"), F.col("distinct_values").cast("long"))


def profile_tables(tables: Mapping[str, DataFrame], names: list[str] | None = None) -> DataFrame:
    names = names or list(tables)
    return _union_all([profile_table(tables[n], n) for n in names])


def null_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a null in any of `cols` (columns declared NOT NULL)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def type_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values that do not fit their declared type, one row per row and column:
    text that is not a date or a number, or a number too large for its
    decimal precision.  Columns already of the declared type always fit."""
    declared = {f.name: f.dataType for f in spec.schema.fields}
    actual = dict(df.dtypes)
    tried = [c for c in df.columns if c in declared and actual[c] != declared[c].simpleString()]
    if not tried:
        return df.sparkSession.createDataFrame(
            [], "column_name string, value string, declared_type string")
    checks_ = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.lit(declared[c].simpleString()).alias("declared_type"),
                 (F.col(c).isNotNull() & F.col(c).try_cast(declared[c]).isNull()).alias("bad"))
        for c in tried
    ])
    return (df.select(F.filter(checks_, lambda s: s["bad"]).alias("_bad"))
            .where(F.size("_bad") > 0)
            .select(F.explode("_bad").alias("_v"))
            .select("_v.column_name", "_v.value", "_v.declared_type"))


# References whose child rows are deleted with the parent instead of blocking it.
CASCADING = {("fines", "issued_id")}


def delete_blockers(tables: Mapping[str, DataFrame], table: str, doomed_keys: DataFrame,
                    references=FOREIGN_KEYS) -> DataFrame:
    """Child rows that stop the rows of `table` with the given keys from being
    deleted, per declared reference (cascading references excluded), as
    (reference, child_value, row_count).  `doomed_keys` has the keys in its
    first column."""
    keys = doomed_keys.select(F.col(doomed_keys.columns[0]).alias("_doomed")).distinct()
    frames = []
    for child, col, parent, _ in references:
        if parent != table or (child, col) in CASCADING:
            continue
        c = tables[child].select(col).join(keys, F.col(col) == F.col("_doomed"), "left_semi")
        frames.append(c.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(f"{child}.{col}").alias("reference"),
                              F.col(col).cast("string").alias("child_value"), "row_count"))
    if not frames:
        return doomed_keys.sparkSession.createDataFrame([], "reference string, child_value string, row_count bigint")
    return _union_all(frames)
