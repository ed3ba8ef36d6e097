"""Estimates stay within their stated bounds of the exact answers."""

import math
import os

import duckdb
import pytest

from lendwise.plans import queries as q


def _duck(data_dir):
    con = duckdb.connect()
    for t in ("issued_status", "return_status", "books", "employees"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_borrowers_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = dict(_duck(d).execute("""
        SELECT e.branch_id, count(DISTINCT i.issued_member_id)
        FROM issued_status i LEFT JOIN employees e ON e.emp_id = i.issued_emp_id GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in q.approx_distinct_borrowers_by_branch(spark, d).collect()}
    assert set(got) == set(exact)
    for branch, n in exact.items():
        assert abs(got[branch] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_tolerance(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = _duck(d).execute("""
        SELECT b.category, r.return_date - i.issued_date AS days
        FROM issued_status i JOIN return_status r ON r.issued_id = i.issued_id
        JOIN books b ON b.isbn = i.issued_book_isbn
        WHERE i.issued_date IS NOT NULL AND r.return_date IS NOT NULL
          AND r.return_date - i.issued_date >= 0""").fetchall()
    values = {}
    for cat, days in rows:
        values.setdefault(cat, []).append(days)
    got = {r["category"]: r for r in q.approx_loan_duration_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat]["returns"] == n
        for qv, col in ((0.5, "median_days"), (0.9, "p90_days")):
            v = got[cat][col]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            target = qv * n
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_popular_books_bounds(spark, sf_small):
    con = _duck(sf_small)
    exact = dict(con.execute(
        "SELECT issued_book_isbn, count(*) FROM issued_status WHERE issued_book_isbn IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r[0]: r[1] for r in q.approx_popular_books(spark, sf_small).collect()}
    for isbn, c in exact.items():
        if c >= 0.0001 * n:
            assert isbn in got
        if c < 0.00005 * n:
            assert isbn not in got
    for isbn, est in got.items():
        assert exact[isbn] <= est <= exact[isbn] + 0.00005 * n


def test_sample_size_per_branch_and_reproducible(spark, sf_small):
    con = _duck(sf_small)
    sizes = dict(con.execute("""
        SELECT e.branch_id, count(*) FROM issued_status i LEFT JOIN employees e ON e.emp_id = i.issued_emp_id
        GROUP BY 1""").fetchall())
    sample = q.sample_loans_by_branch(spark, sf_small)
    rows = sample.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, q.sample_loans_by_branch(spark, sf_small).collect()))
    got = {}
    for r in rows:
        got[r["branch_id"]] = got.get(r["branch_id"], 0) + 1
    for branch, n in sizes.items():
        k = got.get(branch, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01) + 1
    assert sample.columns[-1] == "branch_id"
