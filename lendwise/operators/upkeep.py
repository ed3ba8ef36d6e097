"""Upkeep of the loan tables: archiving closed loans, book availability from the
loan records, and the wide loan table that reports build on."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import as_date
from lendwise.session import ensure_checkpoint_dir
from lendwise.operators.changes import dedupe_by_key
from lendwise.schema import AMOUNT_SUM


@dataclass
class Split:
    archived: dict[str, DataFrame]
    kept: dict[str, DataFrame]


def split_closed_loans(issued: DataFrame, returns: DataFrame, fines: DataFrame, cutoff: _dt.date | str) -> Split:
    """Part the three tables into rows of closed loans and all others.

    A loan is closed when it was returned and each of its rows has an issue date
    before `cutoff`.  Its returns and fines go with it, so no reference breaks."""
    ensure_checkpoint_dir(issued.sparkSession)
    dated_before = F.coalesce(F.col("issued_date") < F.lit(as_date(cutoff)), F.lit(False))
    closed = (issued.groupBy("issued_id").agg(F.bool_and(dated_before).alias("_old")).where("_old")
              .join(returns.select("issued_id"), "issued_id", "left_semi").select("issued_id").checkpoint())
    tables = {"issued_status": issued, "return_status": returns, "fines": fines}
    return Split(
        archived={name: df.join(closed, "issued_id", "left_semi").select(*df.columns) for name, df in tables.items()},
        kept={name: df.join(closed, "issued_id", "left_anti").select(*df.columns) for name, df in tables.items()})


def refresh_book_status(books: DataFrame, issued: DataFrame, returns: DataFrame) -> DataFrame:
    """Books with status 'no' while one of their loans is open, 'yes' once all are
    returned, and their old status if they were never lent."""
    returned = returns.select(F.col("issued_id").alias("_returned")).distinct()
    loans = (issued.where(F.col("issued_book_isbn").isNotNull())
             .join(returned, F.col("issued_id") == F.col("_returned"), "left")
             .groupBy(F.col("issued_book_isbn").alias("_lent")).agg(F.bool_or(F.col("_returned").isNull()).alias("_open")))
    status = F.when(F.col("_open"), F.lit("no")).when(~F.col("_open"), F.lit("yes")).otherwise(F.col("status"))
    return (books.join(loans, F.col("isbn") == F.col("_lent"), "left")
            .withColumn("status", status).select(*books.columns))


def _agreed(column: str):
    """The value that all rows of a group hold, else null."""
    same = (F.count(column) == F.count(F.lit(1))) & (F.min(column) == F.max(column))
    return F.when(same, F.min(column)).alias(column)


def loan_facts(issued: DataFrame, employees: DataFrame, books: DataFrame, returns: DataFrame, fines: DataFrame) -> DataFrame:
    """One wide row per loan, with the branch that lent it, its book, return and fines.

    Repeated loan rows count once and loans with conflicting rows are left out.
    Everything joined in is first reduced to one row per key, so no loan is doubled.
    Returns and fines come first: they share the key by which the loans already lie."""
    loans = dedupe_by_key(issued, "issued_id").clean
    back = returns.groupBy("issued_id").agg(F.min("return_date").alias("return_date"), F.lit(False).alias("_open"))
    fined = fines.groupBy("issued_id").agg(F.count(F.lit(1)).alias("fines"), F.sum("fine_amount").alias("fine_amount"))
    staff = employees.groupBy(F.col("emp_id").alias("issued_emp_id")).agg(_agreed("branch_id"))
    catalogue = books.groupBy(F.col("isbn").alias("issued_book_isbn")).agg(_agreed("category"), _agreed("rental_price"))
    return (loans.join(back, "issued_id", "left").join(fined, "issued_id", "left")
            .join(staff, "issued_emp_id", "left").join(catalogue, "issued_book_isbn", "left")
            .select("issued_id", "issued_date", "issued_member_id", "issued_book_isbn", "issued_emp_id",
                    "branch_id", "category", "rental_price",
                    F.coalesce("_open", F.lit(True)).alias("is_open"), "return_date",
                    F.coalesce("fines", F.lit(0)).cast("long").alias("fines"),
                    F.coalesce("fine_amount", F.lit(0)).cast(AMOUNT_SUM).alias("fine_amount")))
