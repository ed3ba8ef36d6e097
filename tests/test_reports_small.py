"""Reports on a few hand-made rows, with the rows and order they must give."""

import datetime as dt

import pytest

from lendwise.operators import reports
from lendwise.operators.related import related_books
from lendwise.schema import SPECS

DAY = dt.date(2024, 7, 1)


@pytest.fixture(scope="module")
def tables(spark):
    def book(isbn, price):
        return (isbn, f"title {isbn}", "c", price, "yes", "a", "p")

    def loan(issued_id, member, days_ago, isbn, emp):
        return (issued_id, member, None, days_ago and DAY - dt.timedelta(days=days_ago), isbn, emp)

    def back(return_id, issued_id):
        return (return_id, issued_id, None, None, None)

    rows = {
        "branch": [("B2", None, None, None), ("B1", None, None, None), ("B3", None, None, None)],
        "employees": [("E1", "n", "p", 1.0, "B1"), ("E2", "n", "p", 1.0, "B2"), ("E3", "n", "p", 1.0, None),
                    ("E4", "n", "p", 1.0, "B2")],
        "books": [book("I1", 5.0), book("I2", None), book("I3", 2.0)],
        "members": [("C1", "Ann", None, None), ("C2", None, None, None)],
        "issued_status": [
            loan("L1", "C1", 100, "I1", "E1"),   # returned twice: counts twice
            loan("L2", "C1", 61, "I3", "E1"),    # 31 days past due
            loan("L3", "C2", 60, "I3", "E2"),    # 30 days past due: not overdue yet
            loan("L4", "C2", None, "I2", "E2"),  # no date, no price
            loan("L5", "C9", 90, "I1", "E3"),    # unknown member, employee without branch
            loan("L6", "C2", 70, "I2", "E4"),
            loan("L6", "C2", 70, "I2", "E4"),    # a repeated row
            loan("L7", "C1", 80, "I404", None),  # unknown book
        ],
        "return_status": [back("R1", "L1"), back("R2", "L1"), back("R3", "L4"), back("R4", "L404")],
    }
    return {name: spark.createDataFrame(data, SPECS[name].schema) for name, data in rows.items()}


def test_branch_performance(tables):
    got = reports.branch_performance(tables["branch"], tables["employees"], tables["issued_status"],
                                     tables["return_status"], tables["books"])
    assert [tuple(r) for r in got.collect()] == [("B1", 3, 2, 1, 10.0), ("B2", 4, 1, 3, None)]


def test_top_employees(tables):
    got = reports.top_employees(tables["employees"], tables["issued_status"], tables["books"])
    # E4 has no known revenue and ranks first; E3 has one loan only
    assert [tuple(r) for r in got.collect()] == [("E4", 2, None), ("E1", 2, 7.0), ("E2", 2, 2.0)]


def test_overdue_loans(tables):
    got = reports.overdue_loans(tables["issued_status"], tables["return_status"], tables["members"], tables["books"], as_of=DAY)
    late = ("C2", None, "title I2", dt.date(2024, 4, 22), "2024-05-22", 40)
    assert sorted(map(tuple, got.collect())) == [("C1", "Ann", "title I3", dt.date(2024, 5, 1), "2024-05-31", 31), late, late]


def test_related_books_with_accounts_that_borrow_everything(spark):
    everything = [(m, f"I{b}") for m in ("school", "ward") for b in range(30)]
    loans = [("school", "X1"), ("school", "X2"), ("C1", "X1"), ("C1", "X2"), ("C1", "X2"), ("C2", "X1"),  # two in common, of three
             ("school", "Y1"), ("C3", "Y1"), (None, "X1"), (None, "Y1"), ("C1", None)]  # one reader in common with the others
    df = spark.createDataFrame(everything + loans, "member_id string, isbn string")
    got = [tuple(r) for r in related_books(df, k=2).orderBy("isbn", "rank").collect()]
    first = sorted(f"I{b}" for b in range(30))[:3]
    want = [(i, n, r, 2, 1.0) for i in sorted({i for _, i in everything})
            for n, r in enumerate([x for x in first if x != i][:2], 1)]
    assert got == want + [("X1", 1, "X2", 2, 2 / 3), ("X2", 1, "X1", 2, 2 / 3)]
    assert related_books(df.limit(0)).count() == 0
