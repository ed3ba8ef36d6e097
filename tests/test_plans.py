"""Physical plans of the reports and checks: no cartesian products, no
nested-loop joins, no row-at-a-time Python, and pruned scans."""

import contextlib
import io

import pytest

from lendwise.plans import queries as q

# Report, analytics and check jobs: read-only plans built from the tables.
READ_ONLY = [
    "books_in_category", "income_by_category", "members_registered", "employee_managers", "unreturned_books",
    "overdue_loans", "branch_performance", "top_employees", "loans_by_employee", "busy_employees",
    "lookup_loans_by_key", "open_loans", "late_returns", "books_never_lent", "members_without_loans",
    "employees_without_loans", "daily_circulation", "monthly_income_by_branch", "member_activity_summary",
    "unpaid_fines_by_member", "fines_by_month", "publisher_income", "author_popularity",
    "loan_duration_by_category", "staff_cost_by_branch", "repeat_borrowing", "top_books_per_category",
    "overdue_by_branch", "status_vs_open_loans", "duplicate_returns", "return_isbn_mismatch",
    "request_demand_by_book", "members_by_registration_month", "employee_rank_in_branch",
    "check_primary_keys", "check_foreign_keys", "check_varchar_lengths", "check_required_columns",
    "check_book_status_values", "check_delete_blockers", "check_return_dates", "check_loan_title_mismatch",
    "profile_tables", "approx_distinct_borrowers_by_branch", "approx_loan_duration_quantiles",
    "sample_loans_by_branch", "employee_branch_details", "fine_recovery_by_branch", "member_fine_history",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_pairs_or_python_rows(spark, sf_tiny, name):
    plan = _plan(getattr(q, name)(spark, sf_tiny))
    for op in FORBIDDEN:
        assert op not in plan


def test_overdue_filter_reaches_the_scan(spark, sf_tiny):
    plan = _plan(q.overdue_loans(spark, sf_tiny))
    assert "LessThan(issued_date,2024-05-02)" in plan
    assert "ReadSchema: struct<issued_id:string,issued_member_id:string,issued_date:date,issued_book_isbn:string>" in plan
