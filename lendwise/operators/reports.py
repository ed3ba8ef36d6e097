"""Circulation reports: the analysis and manipulation reports of the library.

Every report is a function from DataFrames to a lazy DataFrame, with the
library's usual values as default parameters.  Joins are exact: case, spaces
and Unicode as stored, and nulls never match.

Scale notes.  `issued_status` (loans) and `return_status` (returns) are the
fact tables; books, members, employees and branches are dimensions.  Where a
report only needs a count or a sum per book or per employee, loans are first
aggregated to one row per key (a partial aggregate on every executor, then one
shuffle of the small per-key results), and only those rows meet the dimension.
This keeps the large side out of the join and absorbs hot keys such as a
best-selling ISBN or the self-service kiosk account.  Dimension joins are left
to adaptive execution, which broadcasts a side only when its measured size is
under the broadcast threshold and otherwise sort-merges (splitting skewed
partitions).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import as_date, open_loans

BOOK_COLUMNS = ["isbn", "book_title", "category", "rental_price", "status", "author", "publisher"]
MEMBER_COLUMNS = ["member_id", "member_name", "member_address", "reg_date"]


def loans_per_isbn(issued: DataFrame, *extra_keys: str) -> DataFrame:
    """Loan rows per (issued_book_isbn, extra keys): `_loans` counts rows and
    `_loan_ids` counts non-null issued_id.  Rows with a null ISBN are dropped,
    since a null never matches a book."""
    return (issued.where(F.col("issued_book_isbn").isNotNull())
            .groupBy("issued_book_isbn", *extra_keys)
            .agg(F.count(F.lit(1)).alias("_loans"), F.count("issued_id").alias("_loan_ids")))


def _priced(counts: DataFrame, books: DataFrame, *book_cols: str) -> DataFrame:
    """Per-ISBN loan counts paired with every books row of that ISBN."""
    b = books.select("isbn", "rental_price", *[c for c in book_cols if c not in ("isbn", "rental_price")])
    return counts.join(b, counts["issued_book_isbn"] == b["isbn"], "inner")


def books_in_category(books: DataFrame, category: str = "History") -> DataFrame:
    """Books of one category, compared exactly; every matching row is returned."""
    return books.where(F.col("category") == F.lit(category)).select(*BOOK_COLUMNS)


def income_by_category(books: DataFrame, issued: DataFrame) -> DataFrame:
    """Rental income and loans per category over all loans, returned or not,
    highest income first.  Categories never lent are absent."""
    pairs = _priced(loans_per_isbn(issued), books, "category")
    return (pairs.groupBy("category")
            .agg(F.sum(F.col("rental_price") * F.col("_loans")).alias("total_income"),
                 F.sum("_loans").cast("long").alias("books_quantity"))
            .orderBy(F.col("total_income").desc_nulls_first()))


def members_registered(members: DataFrame, start: _dt.date | str = "2021-06-01", days: int = 180) -> DataFrame:
    """Members registered from `start` to `start + days`, both ends included, oldest first."""
    first = as_date(start)
    last = first + _dt.timedelta(days=days)
    return (members.where(F.col("reg_date").between(F.lit(first), F.lit(last)))
            .select(*MEMBER_COLUMNS).orderBy(F.col("reg_date").asc()))


def employee_managers(employees: DataFrame, branch: DataFrame) -> DataFrame:
    """Each employee with the manager of their branch (possibly themselves).
    Employees without a known branch, or whose branch has no known manager, drop out."""
    e = employees.select("emp_id", "emp_name", "branch_id").alias("e")
    b = branch.select("branch_id", "manager_id").alias("b")
    m = employees.select(F.col("emp_id").alias("m_id"), F.col("emp_name").alias("manager_name")).alias("m")
    return (e.join(b, F.col("e.branch_id") == F.col("b.branch_id"), "inner")
            .join(m, F.col("m.m_id") == F.col("b.manager_id"), "inner")
            .select(F.col("e.emp_id"), F.col("e.emp_name"), F.col("b.manager_id"), F.col("m.manager_name")))


def expensive_books(books: DataFrame, min_price: float = 5.5) -> DataFrame:
    """Books priced strictly above `min_price`; repeated rows are kept."""
    return books.where(F.col("rental_price") > F.lit(float(min_price))).select(*BOOK_COLUMNS)


def unreturned_books(issued: DataFrame, books: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct (isbn, title, author, category) of books with at least one open loan."""
    open_isbns = open_loans(issued.select("issued_id", "issued_book_isbn"), returns).select("issued_book_isbn")
    b = books.select("isbn", "book_title", "author", "category")
    return b.join(open_isbns, b["isbn"] == open_isbns["issued_book_isbn"], "left_semi").distinct()


def overdue_loans(
    issued: DataFrame,
    returns: DataFrame,
    members: DataFrame,
    books: DataFrame,
    as_of: _dt.date | str | None = None,
    loan_days: int = 30,
    grace_days: int = 30,
) -> DataFrame:
    """Open loans more than `grace_days` past their due date (issue + `loan_days`)."""
    today = as_date(as_of)
    # days_past_due > grace_days  <=>  issued_date < today - loan_days - grace_days;
    # written on the column itself so the scan can skip old row groups.
    cutoff = today - _dt.timedelta(days=loan_days + grace_days)
    loans = issued.where(F.col("issued_date") < F.lit(cutoff)).select(
        "issued_id", "issued_member_id", "issued_book_isbn", "issued_date")
    overdue = open_loans(loans, returns)
    m = members.select("member_id", "member_name")
    b = books.select("isbn", "book_title")
    due = F.date_add(F.col("issued_date"), loan_days)
    return (overdue.join(m, overdue["issued_member_id"] == m["member_id"], "inner")
            .join(b, overdue["issued_book_isbn"] == b["isbn"], "inner")
            .select("member_id", "member_name", "book_title", "issued_date",
                    F.date_format(due, "yyyy-MM-dd").alias("due_date"),
                    F.datediff(F.lit(today), due).cast("int").alias("days_past_due")))


def branch_performance(
    branch: DataFrame, employees: DataFrame, issued: DataFrame, returns: DataFrame, books: DataFrame
) -> DataFrame:
    """Loans issued, returned and not returned per branch, and revenue from
    returned loans (null when none).  A loan with two return rows counts twice."""
    # Return rows per loan: one row per issued_id instead of one per return,
    # so the loan side meets a table with unique keys and no fan-out.
    ret = (returns.groupBy("issued_id").agg(F.count(F.lit(1)).alias("_returns")))
    emp = employees.select(F.col("emp_id"), F.col("branch_id").alias("_emp_branch"))
    br = branch.select("branch_id")
    b = books.select("isbn", "rental_price")
    loans = issued.select("issued_id", "issued_emp_id", "issued_book_isbn")
    rows = (loans.join(emp, loans["issued_emp_id"] == emp["emp_id"], "inner")
            .join(br, F.col("_emp_branch") == br["branch_id"], "inner")
            .join(b, loans["issued_book_isbn"] == b["isbn"], "inner")
            .join(ret, "issued_id", "left")
            .select("branch_id", "rental_price", F.coalesce("_returns", F.lit(0)).alias("r")))
    return (rows.groupBy("branch_id")
            .agg(F.sum(F.greatest(F.col("r"), F.lit(1))).cast("long").alias("books_issued"),
                 F.sum("r").cast("long").alias("books_returned"),
                 F.count_if(F.col("r") == 0).cast("long").alias("books_not_returned"),
                 F.sum(F.when(F.col("r") > 0, F.col("rental_price") * F.col("r"))).alias("revenue"))
            .orderBy("branch_id"))


def active_members(
    members: DataFrame, issued: DataFrame, start: _dt.date | str = "2024-03-01", end: _dt.date | str = "2024-03-21"
) -> DataFrame:
    """Members with at least one loan issued from `start` to `end`, both included."""
    borrowers = (issued.where(F.col("issued_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
                 .select("issued_member_id"))
    return (members.join(borrowers, members["member_id"] == borrowers["issued_member_id"], "left_semi")
            .select(*MEMBER_COLUMNS))


def top_employees(
    employees: DataFrame, issued: DataFrame, books: DataFrame, k: int = 3, min_loans: int = 2
) -> DataFrame:
    """Top `k` employees by rental revenue among those with at least `min_loans`
    loans; a null revenue ranks first and ties go to the smaller emp_id."""
    counts = loans_per_isbn(issued.where(F.col("issued_emp_id").isNotNull()), "issued_emp_id")
    counts = counts.join(employees.select("emp_id"), counts["issued_emp_id"] == F.col("emp_id"))  # repeated rows count each time
    pairs = _priced(counts, books)
    return (pairs.groupBy(F.col("issued_emp_id").alias("emp_id"))
            .agg(F.sum("_loans").cast("long").alias("books_issued"),
                 F.sum(F.col("rental_price") * F.col("_loans")).alias("total_revenue"))
            .where(F.col("books_issued") >= F.lit(min_loans))
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("emp_id").asc())
            .limit(k))


def lookup_by_key(table: DataFrame, key: str, keys: DataFrame | list) -> DataFrame:
    """Rows of `table` whose `key` equals one of `keys` (a list or a DataFrame
    whose first column holds the keys).  Repeated keys do not double rows."""
    if isinstance(keys, DataFrame):
        first = keys.columns[0]
        k = keys.select(F.col(first).alias("_key"))
        return table.join(k, table[key] == k["_key"], "left_semi")
    return table.where(F.col(key).isin(list(keys)))


def loans_by_employee(issued: DataFrame, emp_id: str = "E104") -> DataFrame:
    """Books lent by one employee; repeated rows are kept."""
    return (issued.where(F.col("issued_emp_id") == F.lit(emp_id))
            .select("issued_book_isbn", "issued_book_name"))


def busy_employees(issued: DataFrame, more_than: int = 1) -> DataFrame:
    """Issuing employee ids (null and unknown ids included) with more than `more_than` loans."""
    return (issued.groupBy("issued_emp_id").agg(F.count(F.lit(1)).alias("books_amount"))
            .where(F.col("books_amount") > F.lit(more_than)))


def book_issued_count(books: DataFrame, issued: DataFrame) -> DataFrame:
    """Loans per (isbn, title), most lent first; books never lent are absent."""
    pairs = _priced(loans_per_isbn(issued), books, "book_title")
    return (pairs.groupBy("isbn", "book_title")
            .agg(F.sum("_loan_ids").cast("long").alias("book_count"))
            .orderBy(F.col("book_count").desc()))


def open_loans_report(issued: DataFrame, returns: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Every open loan row with the days it has been out."""
    today = as_date(as_of)
    cols = ["issued_id", "issued_member_id", "issued_book_isbn", "issued_emp_id", "issued_date"]
    return (open_loans(issued.select(*cols), returns)
            .select(*cols, F.datediff(F.lit(today), F.col("issued_date")).cast("int").alias("days_open")))


def late_returns(returns: DataFrame, issued: DataFrame, loan_days: int = 30) -> DataFrame:
    """Return rows that came back after the loan's due date, with days late."""
    r = returns.where(F.col("return_date").isNotNull()).select("return_id", "issued_id", "return_date")
    i = issued.where(F.col("issued_date").isNotNull()).select(
        F.col("issued_id").alias("_iid"), "issued_member_id", "issued_date")
    due = F.date_add(F.col("issued_date"), loan_days)
    return (r.join(i, r["issued_id"] == i["_iid"], "inner")
            .where(F.col("return_date") > due)
            .select("return_id", "issued_id", "issued_member_id", "issued_date", "return_date",
                    F.datediff(F.col("return_date"), due).cast("int").alias("days_late")))


def books_never_lent(books: DataFrame, issued: DataFrame) -> DataFrame:
    lent = issued.select("issued_book_isbn")
    return books.join(lent, books["isbn"] == lent["issued_book_isbn"], "left_anti").select(*BOOK_COLUMNS)


def members_without_loans(members: DataFrame, issued: DataFrame) -> DataFrame:
    borrowers = issued.select("issued_member_id")
    return (members.join(borrowers, members["member_id"] == borrowers["issued_member_id"], "left_anti")
            .select(*MEMBER_COLUMNS))


def employees_without_loans(employees: DataFrame, issued: DataFrame) -> DataFrame:
    issuers = issued.select("issued_emp_id")
    return (employees.join(issuers, employees["emp_id"] == issuers["issued_emp_id"], "left_anti")
            .select(*employees.columns))
