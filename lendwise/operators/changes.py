"""Batch changes to the circulation tables: inserts, merges, updates and deletes.

Parquet tables are not edited in place.  Each change is computed as a new
table (plus a report of what was refused, blocked or unmatched); the job
layer writes the new table as a new version and switches to it only after the
write succeeded.  A change is validated as a whole batch with set-based
checks before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import as_date, trimmed_length
from lendwise.operators.checks import CASCADING, delete_blockers
from lendwise.operators.reports import BOOK_COLUMNS, MEMBER_COLUMNS
from lendwise.schema import BOOKS, FOREIGN_KEYS, SPECS, TableSpec
from lendwise.session import ensure_checkpoint_dir


@dataclass
class BookBatch:
    """Outcome of an all-or-nothing insert of catalogue arrivals."""

    books: DataFrame          # the resulting books table
    violations: DataFrame     # offending arrival rows, with a reason
    accepted: bool


def row_violations(existing: DataFrame, rows: DataFrame, spec: TableSpec,
                   parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Rows of an insert batch that break a rule of the table, one row per
    offending batch row with every rule it breaks.

    Rules: a null key, a key already in the table, a key held by two or more
    batch rows, a string over its declared limit (trailing spaces do not
    count), a null in a required column, or a value that refers to no row of one
    of the `parents` (tables by name).  Only the keys of the batch are looked up
    in the tables."""
    key = spec.key
    arriving = rows.where(F.col(key).isNotNull()).select(key).distinct()
    known = (existing.select(key).join(arriving, key, "left_semi").distinct()
             .select(F.col(key).alias("_known")).withColumn("_in_table", F.lit(True)))
    repeats = (rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_rep"))
               .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    a = (rows.join(known, rows[key] == known["_known"], "left")
         .join(repeats, rows[key] == repeats["_rep"], "left"))
    reasons = [
        F.when(F.col(key).isNull(), F.lit(f"null {key}")),
        F.when(F.col("_in_table"), F.lit(f"{key} already in {spec.name}")),
        F.when(F.col("_n").isNotNull(), F.lit(f"{key} repeated in batch")),
    ]
    for c, n in spec.limits.items():
        reasons.append(F.when(trimmed_length(c) > n, F.lit(f"{c} longer than {n}")))
    for c in spec.required:
        if c != key:
            reasons.append(F.when(F.col(c).isNull(), F.lit(f"null {c}")))
    for child, col, parent, parent_key in FOREIGN_KEYS:
        if child == spec.name and parent in (parents or {}):
            wanted = rows.select(F.col(col).alias(parent_key)).distinct()
            found = (parents[parent].select(parent_key).join(wanted, parent_key, "left_semi").distinct()
                     .select(F.col(parent_key).alias(f"_parent_{col}")))
            a = a.join(found, rows[col] == found[f"_parent_{col}"], "left")
            reasons.append(F.when(F.col(col).isNotNull() & F.col(f"_parent_{col}").isNull(), F.lit(f"{col} not in {parent}")))
    return (a.withColumn("_reasons", F.filter(F.array(*reasons), lambda r: r.isNotNull()))
            .where(F.size("_reasons") > 0)
            .select(*rows.columns, F.array_join("_reasons", "; ").alias("reason")))


def arrival_violations(books: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Catalogue arrivals that break a key or length rule of books."""
    return row_violations(books, arrivals, BOOKS)


@dataclass
class Insert:
    """Outcome of an all-or-nothing insert."""

    table: DataFrame          # the resulting table
    violations: DataFrame     # offending batch rows, with a reason
    accepted: bool


def insert_rows(existing: DataFrame, rows: DataFrame, spec: TableSpec,
                parents: Mapping[str, DataFrame] | None = None) -> Insert:
    """Append a batch to a table after checking every row, or append nothing.
    References are checked against the tables given in `parents`."""
    violations = row_violations(existing, rows, spec, parents)
    accepted = violations.isEmpty()
    result = existing.select(*spec.columns)
    if accepted:
        result = result.unionByName(rows.select(*spec.columns))
    return Insert(result, violations, accepted)


def insert_missing(existing: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Append the batch rows whose key is not in the table yet, one per key
    (the smallest row when a key repeats in the batch), so a rerun adds nothing."""
    cols = existing.columns
    fresh = (rows.where(F.col(key).isNotNull())
             .join(existing.select(F.col(key).alias("_known")), F.col(key) == F.col("_known"), "left_anti"))
    one = fresh.groupBy(key).agg(F.min(F.struct(*cols)).alias("_row")).select("_row.*")
    return existing.unionByName(one.select(*cols))


def update_rows(df: DataFrame, predicate, values: dict, spec: TableSpec | None = None) -> DataFrame:
    """Set columns on the rows where `predicate` is true; a row where it is
    null or false is left as it is.  `values` maps columns to literals or
    column expressions (evaluated on the row before the update).  With `spec`, a
    new value that is too long, or null in a required column, fails the job that
    writes the table."""
    hit = F.coalesce(predicate, F.lit(False))

    def checked(c: str, value: Column) -> Column:
        if spec and c in spec.required:
            value = F.coalesce(value, F.raise_error(F.lit(f"null {c}")))
        if spec and c in spec.limits:
            too_long = trimmed_length(value) > spec.limits[c]
            value = F.when(too_long, F.raise_error(F.lit(f"{c} longer than {spec.limits[c]}"))).otherwise(value)
        return value

    return df.withColumns({c: F.when(hit, checked(c, v if isinstance(v, Column) else F.lit(v))).otherwise(F.col(c))
                           for c, v in values.items()})


@dataclass
class Update:
    """Outcome of an all-or-nothing update."""

    table: DataFrame          # the resulting table
    violations: DataFrame     # rows that the update would have broken, with a reason
    accepted: bool


def update_checked(df: DataFrame, predicate: Column, values: dict, spec: TableSpec,
                   parents: Mapping[str, DataFrame] | None = None) -> Update:
    """Set columns like `update_rows`, but change nothing if any changed row would then break a rule of
    the table: the rules of an insert, with the rows that stay as they are as the table."""
    hit = F.coalesce(predicate, F.lit(False))
    rest = df.where(~hit).select(*spec.columns)
    changed = update_rows(df.where(hit), F.lit(True), values).select(*spec.columns)
    violations = row_violations(rest, changed, spec, parents)
    accepted = violations.isEmpty()
    return Update(rest.unionByName(changed) if accepted else df.select(*spec.columns), violations, accepted)


def delete_rows(df: DataFrame, predicate) -> DataFrame:
    """Remove the rows where `predicate` is true; a row where it is null stays."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


@dataclass
class Delete:
    """Outcome of an all-or-nothing delete."""

    tables: dict[str, DataFrame]   # the changed tables by name; none if blocked
    blockers: DataFrame            # reference, child_value, row_count of rows in the way
    accepted: bool


def delete_referenced_rows(tables: Mapping[str, DataFrame], name: str, predicate) -> Delete:
    """Delete the rows of one table where `predicate` is true, with the fines of
    deleted loans, or delete nothing if other rows refer to any of them."""
    key = SPECS[name].key
    doomed = tables[name].where(predicate).select(key).distinct()
    blockers = delete_blockers(tables, name, doomed)
    if not blockers.isEmpty():
        return Delete({}, blockers, False)
    changed = {name: delete_rows(tables[name], predicate)}
    for child, col, parent, _ in FOREIGN_KEYS:
        if parent == name and (child, col) in CASCADING:
            changed[child] = (tables[child].join(doomed.select(F.col(key).alias(col)), col, "left_anti")
                              .select(*tables[child].columns))
    return Delete(changed, blockers, True)


def apply_fine_defaults(fines: DataFrame, as_of=None) -> DataFrame:
    """Fill the columns a new fine may omit: fine_date with the day of the
    run and is_paid with false.  A column that is present keeps its values,
    nulls included."""
    out = fines
    if "fine_date" not in out.columns:
        out = out.withColumn("fine_date", F.lit(as_date(as_of)))
    if "is_paid" not in out.columns:
        out = out.withColumn("is_paid", F.lit(False))
    return out


def insert_new_books(books: DataFrame, arrivals: DataFrame) -> BookBatch:
    """Append every arrival to books, or nothing if any arrival breaks a rule."""
    result = insert_rows(books, arrivals, BOOKS)
    return BookBatch(result.table, result.violations, result.accepted)


def insert_missing_books(books: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add one row per arriving ISBN not yet in books (earliest arrival, then the
    smallest title, then the smallest author, nulls last); a rerun adds nothing."""
    fresh = (arrivals.where(F.col("isbn").isNotNull())
             .join(books.select(F.col("isbn").alias("_known")), F.col("isbn") == F.col("_known"), "left_anti"))
    # min over this key picks the earliest arrival, then smallest title and
    # author, with nulls after every value.
    key = F.struct(F.col("received_at"),
                   F.col("book_title").isNull(), F.col("book_title"),
                   F.col("author").isNull(), F.col("author"))
    first = (fresh.groupBy("isbn")
             .agg(F.min_by(F.struct(*[F.col(c) for c in BOOK_COLUMNS]), key).alias("_row"))
             .select("_row.*"))
    return books.select(*BOOK_COLUMNS).unionByName(first)


def upsert_books(books: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge arrivals into books by ISBN: the latest arrival (then greatest title,
    then greatest author, nulls lowest) replaces all rows of its ISBN or is added."""
    key = F.struct(F.col("received_at"),
                   F.col("book_title").isNotNull(), F.col("book_title"),
                   F.col("author").isNotNull(), F.col("author"))
    winners = (arrivals.where(F.col("isbn").isNotNull()).groupBy("isbn")
               .agg(F.max_by(F.struct(*[F.col(c) for c in BOOK_COLUMNS]), key).alias("_row"))
               .select("_row.*"))
    kept = books.join(winners.select(F.col("isbn").alias("_w")), F.col("isbn") == F.col("_w"), "left_anti")
    return kept.select(*BOOK_COLUMNS).unionByName(winners)


@dataclass
class MemberUpdate:
    members: DataFrame       # the resulting members table
    unmatched: DataFrame     # updates naming no member


def update_member_addresses(members: DataFrame, updates: DataFrame) -> MemberUpdate:
    """Set each member's address to that of their update with the greatest
    change_id (a null address clears it); other members stay as they are."""
    # Rows with equal change_id are copies, so the maximum of
    # (change_id, address) is the address of the latest change.
    latest = (updates.groupBy(F.col("member_id").alias("_mid"))
              .agg(F.max(F.struct("change_id", "member_address")).alias("_latest")))
    m = members.join(latest, members["member_id"] == latest["_mid"], "left")
    new_members = m.select(
        "member_id", "member_name",
        F.when(F.col("_mid").isNotNull(), F.col("_latest.member_address"))
        .otherwise(F.col("member_address")).alias("member_address"),
        "reg_date")
    unmatched = updates.join(members.select(F.col("member_id").alias("_known")),
                             F.col("member_id") == F.col("_known"), "left_anti")
    return MemberUpdate(new_members.select(*MEMBER_COLUMNS), unmatched)


@dataclass
class LoanDelete:
    issued: DataFrame        # the resulting loans
    fines: DataFrame         # the resulting fines (fines of deleted loans removed)
    blocked: DataFrame       # cancelled loan ids kept because they have returns
    deleted_ids: DataFrame   # loan ids removed


def delete_cancelled_loans(issued: DataFrame, cancellations: DataFrame, returns: DataFrame, fines: DataFrame) -> LoanDelete:
    """Delete cancelled loans (all copies) unless a return row blocks them,
    cascading the delete to their fines."""
    # Loans and returns are filtered by the (small) set of cancelled ids, so
    # the large tables are scanned once and never aggregated as a whole.
    requested = cancellations.select("issued_id").distinct()
    cancelled = issued.select("issued_id").join(requested, "issued_id", "left_semi").distinct()
    blocked = returns.select("issued_id").join(cancelled, "issued_id", "left_semi").distinct()
    doomed = cancelled.join(blocked, "issued_id", "left_anti")
    return LoanDelete(
        issued=issued.join(doomed, "issued_id", "left_anti").select(*issued.columns),
        fines=fines.join(doomed, "issued_id", "left_anti").select(*fines.columns),
        blocked=blocked,
        deleted_ids=doomed,
    )


@dataclass
class Deduped:
    clean: DataFrame         # one row per key
    conflicts: DataFrame     # every input row whose key is held by differing rows


def dedupe_by_key(df: DataFrame, key: str) -> Deduped:
    """Keep one copy of exact repeats; set aside keys held by differing rows.
    Rows without a key are never in conflict.

    One aggregation by key finds both: all rows of a key are alike if its least
    row equals its greatest."""
    ensure_checkpoint_dir(df.sparkSession)
    row = F.struct(*df.columns)
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(row).alias("_least"), F.max(row).alias("_greatest")).checkpoint()
    alike = F.col("_least").eqNullSafe(F.col("_greatest"))
    conflicting = per_key.where(~alike).select(key)
    return Deduped(
        clean=per_key.where(alike).select("_least.*").unionByName(df.where(F.col(key).isNull()).distinct()),
        conflicts=df.join(conflicting, key, "left_semi")
        .withColumn("reason", F.lit(f"{key} held by differing rows")),
    )
