"""Column expressions and small DataFrame building blocks shared by the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 250_000


def as_date(value: _dt.date | str | None) -> _dt.date:
    """A date parameter: a `date`, an ISO string, or None for today (read once)."""
    if value is None:
        return _dt.date.today()
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def trimmed_length(col: Column | str) -> Column:
    """Length in characters after removing trailing spaces, as VARCHAR(n) counts it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.rtrim(c))


def month_text(col: Column | str) -> Column:
    """Calendar month of a date, written yyyy-MM."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM")


def open_loans(issued: DataFrame, returns: DataFrame) -> DataFrame:
    """Loan rows whose issued_id has no return row at all; return dates play no part."""
    return issued.join(returns.select("issued_id"), "issued_id", "left_anti").select(*issued.columns)


def with_loan_branch(issued: DataFrame, employees: DataFrame) -> DataFrame:
    """Loan rows plus the branch of their issuing employee (null when unknown)."""
    emp = employees.select(F.col("emp_id").alias("_emp_id"), F.col("branch_id"))
    return (issued.join(emp, issued["issued_emp_id"] == emp["_emp_id"], "left")
            .select(*[issued[c] for c in issued.columns], emp["branch_id"]))


def parts_for(table: DataFrame) -> int:
    """The number of partitions that gives each about ROWS_PER_PART rows of a table.

    Spark itself joins shuffled partitions up to a size in compressed bytes.  Ids compress so
    well that one task would then hold millions of them."""
    return -(-table.count() // ROWS_PER_PART) or 1
