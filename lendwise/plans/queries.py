"""Named jobs over one data folder: each takes (spark, data_dir) and returns a DataFrame.

These are the entry points a scheduler calls.  They read the circulation
tables from `data_dir` with their declared schemas, run one operator with the
library's standard parameters and, where the job stores or changes a table,
write it to the `TableStore` that belongs to `data_dir`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators import analytics, checkout, checks, estimates, fines, models, related, reports
from lendwise.schema import BATCHES, CIRCULATION
from lendwise.sources.tables import Library, TableStore

# The reporting day used by the standard runs of the date-dependent jobs.
AS_OF = _dt.date(2024, 7, 1)
# The kiosk account that issues a large share of loans.
KIOSK_EMP_ID = "E13"


def _lib(spark: SparkSession, data_dir: str) -> Library:
    return Library(spark, data_dir)


def books_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.books_in_category(_lib(spark, data_dir).books)


def income_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return reports.income_by_category(lib.books, lib.issued_status)


def members_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.members_registered(_lib(spark, data_dir).members)


def employee_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return reports.employee_managers(lib.employees, lib.branch)


def expensive_books(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    store = TableStore.for_data(spark, data_dir)
    return store.save_snapshot(reports.expensive_books(lib.books), "expensive_books")


def unreturned_books(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return reports.unreturned_books(lib.issued_status, lib.books, lib.return_status)


def overdue_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return reports.overdue_loans(lib.issued_status, lib.return_status, lib.members, lib.books, as_of=AS_OF)


def branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return reports.branch_performance(lib.branch, lib.employees, lib.issued_status, lib.return_status, lib.books)


def active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    store = TableStore.for_data(spark, data_dir)
    return store.save_snapshot(reports.active_members(lib.members, lib.issued_status), "active_members")


def top_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return reports.top_employees(lib.employees, lib.issued_status, lib.books)


def loans_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loans_by_employee(_lib(spark, data_dir).issued_status, emp_id=KIOSK_EMP_ID)


def busy_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busy_employees(_lib(spark, data_dir).issued_status)


def book_issued_count(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    store = TableStore.for_data(spark, data_dir)
    stored = store.save_snapshot(reports.book_issued_count(lib.books, lib.issued_status), "book_issued_count")
    return stored.orderBy(F.desc("book_count"))  # files keep no order


def lookup_loans_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return reports.lookup_by_key(lib.issued_status, "issued_id", lib.loan_cancellations.select("issued_id"))


def open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return reports.open_loans_report(lib.issued_status, lib.return_status, as_of=AS_OF)


def late_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return reports.late_returns(lib.return_status, lib.issued_status)


def books_never_lent(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return reports.books_never_lent(lib.books, lib.issued_status)


def members_without_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return reports.members_without_loans(lib.members, lib.issued_status)


def employees_without_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return reports.employees_without_loans(lib.employees, lib.issued_status)


# Analytics ------------------------------------------------------------------

def daily_circulation(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.daily_circulation(lib.issued_status, lib.return_status, lib.employees)


def monthly_income_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.monthly_income_by_branch(lib.issued_status, lib.employees, lib.books)


def member_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.member_activity_summary(lib.members, lib.issued_status, lib.return_status)


def unpaid_fines_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.unpaid_fines_by_member(lib.fines, lib.issued_status)


def fines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fines_by_month(_lib(spark, data_dir).fines)


def publisher_income(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.publisher_income(lib.books, lib.issued_status)


def author_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.author_popularity(lib.books, lib.issued_status)


def loan_duration_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.loan_duration_by_category(lib.issued_status, lib.return_status, lib.books)


def staff_cost_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.staff_cost_by_branch(lib.employees, lib.branch)


def repeat_borrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.repeat_borrowing(_lib(spark, data_dir).issued_status)


def top_books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.top_books_per_category(lib.books, lib.issued_status)


def overdue_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.overdue_by_branch(lib.issued_status, lib.return_status, lib.employees, as_of=AS_OF)


def status_vs_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.status_vs_open_loans(lib.books, lib.issued_status, lib.return_status)


def duplicate_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_returns(_lib(spark, data_dir).return_status)


def return_isbn_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.return_isbn_mismatch(lib.return_status, lib.issued_status)


def member_loan_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.member_loan_sequence(_lib(spark, data_dir).issued_status)


def request_demand_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.request_demand_by_book(_lib(spark, data_dir).checkout_requests)


def members_by_registration_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.members_by_registration_month(_lib(spark, data_dir).members)


def employee_rank_in_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.employee_rank_in_branch(lib.employees, lib.issued_status)


# Checks ---------------------------------------------------------------------

def _circulation(lib: Library) -> dict[str, DataFrame]:
    return {s.name: lib.table(s.name) for s in CIRCULATION}


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_primary_keys(_circulation(_lib(spark, data_dir)))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_foreign_keys(_circulation(_lib(spark, data_dir)))


def check_varchar_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_varchar_lengths(_circulation(_lib(spark, data_dir)))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_required_columns(_circulation(_lib(spark, data_dir)))


def check_book_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_book_status_values(_lib(spark, data_dir).books)


def check_delete_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return checks.check_delete_blockers(lib.loan_cancellations, lib.issued_status, lib.return_status, lib.fines)


def check_return_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return checks.check_return_dates(lib.return_status, lib.issued_status)


def check_loan_title_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return checks.check_loan_title_mismatch(lib.issued_status, lib.books)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return checks.profile_tables({s.name: lib.table(s.name) for s in CIRCULATION + BATCHES})


# Estimates and samples ------------------------------------------------------

def approx_distinct_borrowers_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return estimates.approx_distinct_borrowers_by_branch(lib.issued_status, lib.employees)


def approx_loan_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return estimates.approx_loan_duration_quantiles(lib.issued_status, lib.return_status, lib.books)


def approx_popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.popular_books(_lib(spark, data_dir).issued_status)


def sample_loans_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return estimates.sample_loans_by_branch(lib.issued_status, lib.employees)


# Models ---------------------------------------------------------------------

def overdue_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return models.overdue_risk(lib.issued_status, lib.return_status, lib.members)


def book_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return models.book_recommendations(lib.issued_status, lib.books, lib.members)


def related_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return related.related_books(_lib(spark, data_dir).archive_loans)


def loan_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return models.loan_demand_forecast(lib.issued_status, lib.employees)


def employee_branch_details(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.employee_branch_details(lib.employees, lib.branch)


def fine_recovery_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.fine_recovery_by_branch(lib.fines, lib.issued_status, lib.employees)


def member_fine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return analytics.member_fine_history(lib.fines, lib.issued_status)


def borrower_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.borrower_retention(_lib(spark, data_dir).issued_status)


def audit_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return fines.audit_fines(lib.issued_status, lib.return_status, lib.fines)


def checkout_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    lib = _lib(spark, data_dir)
    return checkout.issue_books(lib.checkout_requests, lib.books, lib.issued_status, lib.members, lib.employees,
                                as_of=AS_OF).refusals
