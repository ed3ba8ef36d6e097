"""Circulation analytics beyond the standard reports: activity over time,
income by branch and publisher, fines, loan durations, staffing and ranking.

Same conventions as `lendwise.operators.reports`: exact matching, loans
reduced to per-key counts before they meet a dimension, and windows only over
groups whose size is bounded by a dimension or by the calendar.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import as_date, month_text, open_loans, parts_for, with_loan_branch
from lendwise.functions.sequence import number_in_order
from lendwise.operators.reports import _priced, loans_per_isbn
from lendwise.schema import AMOUNT_SUM


def daily_circulation(issued: DataFrame, returns: DataFrame, employees: DataFrame) -> DataFrame:
    """Loans issued and returns received per (branch, day); a null branch is a group."""
    loans = with_loan_branch(issued.select("issued_id", "issued_date", "issued_emp_id"), employees)
    issued_per_day = (loans.where(F.col("issued_date").isNotNull())
                      .groupBy("branch_id", F.col("issued_date").alias("day"))
                      .agg(F.count(F.lit(1)).alias("loans_issued"))
                      .withColumn("returns", F.lit(0).cast("long")))
    # A return takes the branch of every loan row with its issued_id (a
    # return for an unknown loan has no branch).
    loan_branch = loans.select(F.col("issued_id").alias("_iid"), "branch_id")
    r = returns.where(F.col("return_date").isNotNull()).select("issued_id", "return_date")
    returned_per_day = (r.join(loan_branch, r["issued_id"] == loan_branch["_iid"], "left")
                        .groupBy("branch_id", F.col("return_date").alias("day"))
                        .agg(F.count(F.lit(1)).alias("returns"))
                        .withColumn("loans_issued", F.lit(0).cast("long")))
    return (issued_per_day.unionByName(returned_per_day)
            .groupBy("branch_id", "day")
            .agg(F.sum("loans_issued").cast("long").alias("loans_issued"),
                 F.sum("returns").cast("long").alias("returns")))


def monthly_income_by_branch(issued: DataFrame, employees: DataFrame, books: DataFrame) -> DataFrame:
    """Loans and rental income per (branch, month of issue), over all loans."""
    dated = issued.where(F.col("issued_date").isNotNull() & F.col("issued_emp_id").isNotNull())
    counts = loans_per_isbn(dated.withColumn("month", month_text("issued_date")), "issued_emp_id", "month")
    emp = employees.select("emp_id", "branch_id")
    pairs = _priced(counts.join(emp, counts["issued_emp_id"] == emp["emp_id"], "inner"), books)
    return (pairs.groupBy("branch_id", "month")
            .agg(F.sum("_loans").cast("long").alias("loans"),
                 F.sum(F.col("rental_price") * F.col("_loans")).alias("income")))


def member_activity_summary(members: DataFrame, issued: DataFrame, returns: DataFrame) -> DataFrame:
    """Per member: loans, open loans and the date of the last loan."""
    returned_ids = returns.select("issued_id").distinct().withColumn("_returned", F.lit(True))
    loans = (issued.where(F.col("issued_member_id").isNotNull())
             .select("issued_id", "issued_member_id", "issued_date")
             .join(returned_ids, "issued_id", "left"))
    per_member = (loans.groupBy("issued_member_id")
                  .agg(F.count(F.lit(1)).alias("_loans"),
                       F.count_if(F.col("_returned").isNull()).alias("_open"),
                       F.max("issued_date").alias("last_issued_date")))
    m = members.select("member_id")
    return (m.join(per_member, m["member_id"] == per_member["issued_member_id"], "left")
            .select("member_id",
                    F.coalesce("_loans", F.lit(0)).cast("long").alias("loans"),
                    F.coalesce("_open", F.lit(0)).cast("long").alias("open_loans"),
                    "last_issued_date"))


def unpaid_fines_by_member(fines: DataFrame, issued: DataFrame) -> DataFrame:
    """Number and exact total of unpaid fines per member of the fined loan."""
    unpaid = fines.where(F.col("is_paid") == F.lit(False)).select("issued_id", "fine_amount")
    # Only loans that carry an unpaid fine are looked at: the loans are cut
    # down by a semi join with the fined ids before the distinct.
    owners = (issued.where(F.col("issued_member_id").isNotNull())
              .select("issued_id", "issued_member_id")
              .join(unpaid.select("issued_id"), "issued_id", "left_semi")
              .select(F.col("issued_id").alias("_iid"), F.col("issued_member_id").alias("member_id"))
              .distinct())
    return (unpaid.join(owners, unpaid["issued_id"] == owners["_iid"], "inner")
            .groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("unpaid_fines"),
                 F.sum("fine_amount").cast(AMOUNT_SUM).alias("unpaid_amount")))


def fines_by_month(fines: DataFrame) -> DataFrame:
    """Fines per month of fine_date, with the amount split by payment state."""
    zero = F.lit(0).cast(AMOUNT_SUM)

    def amount_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("fine_amount"))).cast(AMOUNT_SUM), zero)

    return (fines.where(F.col("fine_date").isNotNull())
            .groupBy(month_text("fine_date").alias("fine_month"))
            .agg(F.count(F.lit(1)).alias("fines"),
                 F.coalesce(F.sum("fine_amount").cast(AMOUNT_SUM), zero).alias("total_amount"),
                 amount_where(F.col("is_paid") == F.lit(True)).alias("paid_amount"),
                 amount_where(F.col("is_paid") == F.lit(False)).alias("unpaid_amount"),
                 amount_where(F.col("is_paid").isNull()).alias("unknown_amount")))


def publisher_income(books: DataFrame, issued: DataFrame) -> DataFrame:
    """Rental income and loans per publisher, over all loans."""
    pairs = _priced(loans_per_isbn(issued), books, "publisher")
    return (pairs.groupBy("publisher")
            .agg(F.sum(F.col("rental_price") * F.col("_loans")).alias("total_income"),
                 F.sum("_loans").cast("long").alias("loans")))


def author_popularity(books: DataFrame, issued: DataFrame) -> DataFrame:
    """Loans and distinct borrowers per author.

    Counted in two steps, per (author, member) and then per author, so an
    author with very many borrowers is still spread over many tasks.  Loans
    are dealt out by their number, so no task holds more of them in a larger library."""
    parts = parts_for(issued)
    loans = issued.select("issued_id", "issued_book_isbn", "issued_member_id").repartition(parts, "issued_book_isbn", "issued_member_id")
    counts = loans_per_isbn(loans, "issued_member_id")
    pairs = _priced(counts, books, "author").repartition(parts, "author", "issued_member_id")
    per_member = (pairs.groupBy("author", "issued_member_id")
                  .agg(F.sum("_loans").alias("_loans")))
    return (per_member.groupBy("author")
            .agg(F.sum("_loans").cast("long").alias("loans"),
                 F.count("issued_member_id").alias("borrowers")))


def _returned_pairs(issued: DataFrame, returns: DataFrame) -> DataFrame:
    """(issued_book_isbn, days_out) for every loan-return pair with both dates
    and a non-negative duration."""
    i = issued.where(F.col("issued_date").isNotNull() & F.col("issued_book_isbn").isNotNull()).select(
        "issued_id", "issued_date", "issued_book_isbn")
    r = returns.where(F.col("return_date").isNotNull()).select(F.col("issued_id").alias("_rid"), "return_date")
    return (i.join(r, i["issued_id"] == r["_rid"], "inner")
            .select("issued_book_isbn", F.datediff("return_date", "issued_date").alias("days_out"))
            .where(F.col("days_out") >= 0))


def loan_duration_by_category(issued: DataFrame, returns: DataFrame, books: DataFrame) -> DataFrame:
    """Returned loans per category with the mean and longest days out."""
    per_isbn = (_returned_pairs(issued, returns)
                .groupBy("issued_book_isbn")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("days_out").alias("_days"),
                     F.max("days_out").alias("_max")))
    b = books.select("isbn", "category")
    return (per_isbn.join(b, per_isbn["issued_book_isbn"] == b["isbn"], "inner")
            .groupBy("category")
            .agg(F.sum("_n").cast("long").alias("returns"),
                 (F.sum("_days") / F.sum("_n")).cast("double").alias("avg_days"),
                 F.max("_max").cast("int").alias("max_days")))


def staff_cost_by_branch(employees: DataFrame, branch: DataFrame) -> DataFrame:
    """Headcount and salary total per employees.branch_id, plus branches with no staff."""
    staffed = (employees.groupBy("branch_id")
               .agg(F.count(F.lit(1)).alias("staff"), F.sum("salary").alias("total_salary")))
    empty = (branch.join(employees.select(F.col("branch_id").alias("_b")),
                         branch["branch_id"] == F.col("_b"), "left_anti")
             .select("branch_id", F.lit(0).cast("long").alias("staff"),
                     F.lit(None).cast("double").alias("total_salary")))
    return staffed.unionByName(empty)


def repeat_borrowing(issued: DataFrame) -> DataFrame:
    """(member, ISBN) pairs lent more than once, with first and last issue date."""
    return (issued.where(F.col("issued_member_id").isNotNull() & F.col("issued_book_isbn").isNotNull())
            .groupBy("issued_member_id", "issued_book_isbn")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.min("issued_date").alias("first_date"),
                 F.max("issued_date").alias("last_date"))
            .where(F.col("loans") > 1))


def top_books_per_category(books: DataFrame, issued: DataFrame, k: int = 5, spread: int = 64) -> DataFrame:
    """The `k` most lent ISBNs of every category (ties to the smaller ISBN).

    Ranked in two rounds: first within (category, hash bucket of the ISBN),
    keeping `k` per bucket, then within the category over at most
    `k * spread` survivors, so a category holding most of the catalogue never
    lands in one task."""
    pairs = _priced(loans_per_isbn(issued), books, "category")
    per_book = pairs.groupBy("category", "isbn").agg(F.sum("_loans").cast("long").alias("loans"))
    order = [F.col("loans").desc(), F.col("isbn").asc()]
    bucket = F.pmod(F.xxhash64("isbn"), F.lit(spread))
    first = (per_book.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("category", "_bucket").orderBy(*order)))
             .where(F.col("_r") <= k))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("category").orderBy(*order)))
            .where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), "isbn", "loans"))


def overdue_by_branch(
    issued: DataFrame, returns: DataFrame, employees: DataFrame,
    as_of: _dt.date | str | None = None, loan_days: int = 30, grace_days: int = 30,
) -> DataFrame:
    """Overdue open loan rows per branch (null included) and the worst days past due."""
    today = as_date(as_of)
    cutoff = today - _dt.timedelta(days=loan_days + grace_days)
    loans = issued.where(F.col("issued_date") < F.lit(cutoff)).select("issued_id", "issued_date", "issued_emp_id")
    overdue = with_loan_branch(open_loans(loans, returns), employees)
    past_due = F.datediff(F.lit(today), F.date_add("issued_date", loan_days))
    return (overdue.groupBy("branch_id")
            .agg(F.count(F.lit(1)).alias("overdue_loans"), F.max(past_due).cast("int").alias("max_days_past_due")))


def status_vs_open_loans(books: DataFrame, issued: DataFrame, returns: DataFrame) -> DataFrame:
    """Books marked available while out on loan, or unavailable with no open loan."""
    open_counts = (open_loans(issued.select("issued_id", "issued_book_isbn"), returns)
                   .where(F.col("issued_book_isbn").isNotNull())
                   .groupBy("issued_book_isbn").agg(F.count(F.lit(1)).alias("_open")))
    b = books.where(F.col("status").isin("yes", "no")).select("isbn", "status")
    joined = (b.join(open_counts, b["isbn"] == open_counts["issued_book_isbn"], "left")
              .select("isbn", "status", F.coalesce("_open", F.lit(0)).cast("long").alias("open_loans")))
    issue = (F.when((F.col("status") == "yes") & (F.col("open_loans") > 0), F.lit("lent_but_yes"))
             .when((F.col("status") == "no") & (F.col("open_loans") == 0), F.lit("not_lent_but_no")))
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull())


def duplicate_returns(returns: DataFrame) -> DataFrame:
    """Loans with two or more distinct return ids."""
    return (returns.select("issued_id", "return_id", "return_date").repartition(parts_for(returns), "issued_id")
            .groupBy("issued_id")
            .agg(F.count_distinct("return_id").alias("return_ids"),
                 F.min("return_date").alias("first_return"),
                 F.max("return_date").alias("last_return"))
            .where(F.col("return_ids") >= 2))


def return_isbn_mismatch(returns: DataFrame, issued: DataFrame) -> DataFrame:
    """Return rows whose ISBN differs from the ISBN of the loan they close."""
    r = returns.where(F.col("return_book_isbn").isNotNull()).select("return_id", "issued_id", "return_book_isbn")
    i = issued.where(F.col("issued_book_isbn").isNotNull()).select(
        F.col("issued_id").alias("_iid"), "issued_book_isbn")
    return (r.join(i, r["issued_id"] == i["_iid"], "inner")
            .where(F.col("return_book_isbn") != F.col("issued_book_isbn"))
            .select("return_id", "issued_id", "return_book_isbn", "issued_book_isbn"))


def member_loan_sequence(issued: DataFrame) -> DataFrame:
    """Each member's loans numbered in time order, with days since the previous loan.

    Uses the balanced numbering of `number_in_order`, so a member who holds a
    large share of all loans is numbered by many tasks."""
    loans = (issued.where(F.col("issued_member_id").isNotNull() & F.col("issued_date").isNotNull())
             .select("issued_member_id", "issued_id", "issued_date").distinct())
    numbered = number_in_order(loans, ["issued_date", "issued_id"], ["issued_member_id"],
                               previous_cols=["issued_date"], number_col="loan_number")
    return numbered.select(
        "issued_member_id", "issued_id", "issued_date", "loan_number",
        F.datediff("issued_date", "previous_issued_date").cast("int").alias("days_since_previous"))


def request_demand_by_book(requests: DataFrame) -> DataFrame:
    """Requests, distinct members and first/last request time per requested ISBN."""
    return (requests.where(F.col("isbn").isNotNull())
            .groupBy("isbn")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("member_id").alias("members"),
                 F.min("requested_at").alias("first_requested"),
                 F.max("requested_at").alias("last_requested")))


def members_by_registration_month(members: DataFrame) -> DataFrame:
    """New members per registration month and the running total.  The window
    runs over the per-month counts, one row per calendar month."""
    monthly = (members.where(F.col("reg_date").isNotNull())
               .groupBy(month_text("reg_date").alias("reg_month"))
               .agg(F.count(F.lit(1)).alias("new_members")))
    running = Window.orderBy("reg_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_members", F.sum("new_members").over(running).cast("long"))


def employee_rank_in_branch(employees: DataFrame, issued: DataFrame) -> DataFrame:
    """Employees ranked within their branch by loans issued; ties share a rank."""
    per_emp = (issued.where(F.col("issued_emp_id").isNotNull())
               .groupBy("issued_emp_id").agg(F.count(F.lit(1)).alias("_loans")))
    e = employees.where(F.col("branch_id").isNotNull()).select("branch_id", "emp_id")
    loans = (e.join(per_emp, e["emp_id"] == per_emp["issued_emp_id"], "left")
             .select("branch_id", "emp_id", F.coalesce("_loans", F.lit(0)).cast("long").alias("loans")))
    w = Window.partitionBy("branch_id").orderBy(F.col("loans").desc())
    return loans.withColumn("rank", F.rank().over(w).cast("int"))


def employee_branch_details(employees: DataFrame, branch: DataFrame) -> DataFrame:
    """Each employee with their branch's address, contact number and manager.

    Employees with a null or unknown branch are kept with null branch
    details; a branch whose manager is unknown gives a null manager name."""
    e = employees.select("emp_id", "emp_name", "position", F.col("branch_id").alias("_branch"))
    b = branch.select("branch_id", "branch_address", "contact_no", "manager_id")
    m = employees.select(F.col("emp_id").alias("_manager"), F.col("emp_name").alias("manager_name"))
    return (e.join(b, e["_branch"] == b["branch_id"], "left")
            .join(m, F.col("manager_id") == F.col("_manager"), "left")
            .select("emp_id", "emp_name", "position", F.col("_branch").alias("branch_id"),
                    "branch_address", "contact_no", "manager_id", "manager_name"))


def fine_recovery_by_branch(fines: DataFrame, issued: DataFrame, employees: DataFrame) -> DataFrame:
    """Fines assessed and paid per branch of the loan's issuing employee.

    A fine counts once for each distinct branch among the loan rows with its
    issued_id (null branch for unknown employees); fines of unknown loans are
    left out.  paid_share is paid_amount / total_amount, null when the total
    is zero."""
    f = fines.select("issued_id", "fine_amount", "is_paid")
    fined_loans = issued.select("issued_id", "issued_emp_id").join(f.select("issued_id"), "issued_id", "left_semi")
    loan_branch = (with_loan_branch(fined_loans, employees)
                   .select(F.col("issued_id").alias("_iid"), "branch_id").distinct())
    joined = f.join(loan_branch, f["issued_id"] == loan_branch["_iid"], "inner")
    zero = F.lit(0).cast(AMOUNT_SUM)
    out = (joined.groupBy("branch_id")
           .agg(F.count(F.lit(1)).alias("fines"),
                F.coalesce(F.sum("fine_amount").cast(AMOUNT_SUM), zero).alias("total_amount"),
                F.coalesce(F.sum(F.when(F.col("is_paid") == F.lit(True), F.col("fine_amount"))).cast(AMOUNT_SUM),
                           zero).alias("paid_amount")))
    return out.withColumn(
        "paid_share",
        F.when(F.col("total_amount") != 0, (F.col("paid_amount") / F.col("total_amount")).cast("double")))


def member_fine_history(fines: DataFrame, issued: DataFrame) -> DataFrame:
    """Per member and month of fine_date: fines assessed and their amounts by
    payment state.

    A fine belongs to every distinct non-null member among the loan rows with
    its issued_id; fines of unknown loans belong to nobody.  Only loans that
    carry a fine are looked at."""
    f = fines.where(F.col("fine_date").isNotNull()).select("issued_id", "fine_date", "fine_amount", "is_paid")
    owners = (issued.where(F.col("issued_member_id").isNotNull())
              .select("issued_id", "issued_member_id")
              .join(f.select("issued_id"), "issued_id", "left_semi")
              .select(F.col("issued_id").alias("_iid"), F.col("issued_member_id").alias("member_id"))
              .distinct())
    zero = F.lit(0).cast(AMOUNT_SUM)

    def amount_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("fine_amount"))).cast(AMOUNT_SUM), zero)

    return (f.join(owners, f["issued_id"] == owners["_iid"], "inner")
            .groupBy("member_id", month_text("fine_date").alias("fine_month"))
            .agg(F.count(F.lit(1)).alias("fines"),
                 F.coalesce(F.sum("fine_amount").cast(AMOUNT_SUM), zero).alias("total_amount"),
                 amount_where(F.col("is_paid") == F.lit(True)).alias("paid_amount"),
                 amount_where(F.col("is_paid") == F.lit(False)).alias("unpaid_amount")))


def borrower_retention(issued: DataFrame) -> DataFrame:
    """How many members of each cohort (month of first loan) borrow in later months.

    Loans are first reduced to one row per member and month, so a member with very
    many loans is a few rows in the window."""
    month = F.trunc("issued_date", "month")
    active = (issued.where(F.col("issued_member_id").isNotNull() & F.col("issued_date").isNotNull())
              .select("issued_member_id", month.alias("month")).distinct()
              .withColumn("cohort", F.min("month").over(Window.partitionBy("issued_member_id"))))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = (active.groupBy("cohort", since.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_members"))
              .withColumn("cohort_size", F.max(F.when(F.col("months_since") == 0, F.col("active_members")))
                          .over(Window.partitionBy("cohort"))))
    return counts.select(month_text("cohort").alias("cohort_month"), "months_since", "cohort_size", "active_members",
                         (F.col("active_members") / F.col("cohort_size")).alias("retention"))
