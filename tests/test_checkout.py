"""Batch checkout equals deciding the requests one at a time in request_seq order."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from lendwise.operators.checkout import issue_books
from lendwise.schema import BOOKS, CHECKOUT_REQUESTS, EMPLOYEES, ISSUED_STATUS, MEMBERS
from lendwise.sources.tables import Library


def one_by_one(requests, books, issued, members, employees):
    """Plain Python statement of the rules, processing one request at a time."""
    status = {}
    for b in books:
        status.setdefault(b["isbn"], []).append(b["status"])
    available = {isbn for isbn, ss in status.items() if isbn is not None and all(s == "yes" for s in ss)}
    used_ids = {r["issued_id"] for r in issued}
    member_ids = {m["member_id"] for m in members}
    emp_ids = {e["emp_id"] for e in employees}
    limits = {"issued_id": 15, "member_id": 15, "isbn": 30, "emp_id": 15}
    out = {}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        isbn = r["isbn"]
        if isbn is None or isbn not in available:
            out[r["request_seq"]] = "not_available"
            continue
        too_long = any(r[c] is not None and len(r[c].rstrip(" ")) > n for c, n in limits.items())
        if (r["issued_id"] is None or r["issued_id"] in used_ids
                or (r["member_id"] is not None and r["member_id"] not in member_ids)
                or (r["emp_id"] is not None and r["emp_id"] not in emp_ids) or too_long):
            out[r["request_seq"]] = "rejected"
            continue
        out[r["request_seq"]] = "issued"
        available.discard(isbn)
        used_ids.add(r["issued_id"])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_equals_one_by_one_on_tables(spark, data_root, folder):
    lib = Library(spark, os.path.join(data_root, folder))
    result = issue_books(lib.checkout_requests, lib.books, lib.issued_status, lib.members, lib.employees,
                         as_of="2024-07-01")
    got = {r["request_seq"]: r["outcome"] for r in result.outcomes.collect()}
    expected = one_by_one(lib.checkout_requests.collect(), lib.books.collect(), lib.issued_status.collect(),
                          lib.members.collect(), lib.employees.collect())
    assert got == expected
    issued_isbns = {r["isbn"] for r in result.outcomes.where("outcome = 'issued'").collect()}
    marked = {r["isbn"] for r in result.books.where(F.col("isbn").isin(list(issued_isbns))).collect()
              if r["status"] == "no"}
    assert marked == issued_isbns
    assert result.issued.count() == lib.issued_status.count() + len(issued_isbns)


def test_random_batches_with_repeated_ids(spark):
    # Invented small batches: few ISBNs and few proposed ids, so requests
    # compete on both and chains of lost ids occur.
    rng = random.Random(7)
    books = [("I%d" % i, "T%d" % i, "c", 1.0, rng.choice(["yes", "yes", "yes", "no", None, "YES"]), "a", "p")
             for i in range(12)]
    members = [("C%d" % i, "m", "addr", dt.date(2020, 1, 1)) for i in range(5)]
    employees = [("E%d" % i, "e", "clerk", 1.0, "B1") for i in range(3)]
    issued = [("L0", "C1", "T1", dt.date(2024, 1, 1), "I1", "E1")]
    ids = ["L0", "L1", "L2", "L3", "L4", "L5", None, "L" + "9" * 20]
    requests = []
    for seq in range(1, 401):
        requests.append((seq, dt.datetime(2024, 6, 24), rng.choice(ids), rng.choice(["C1", "C2", "C9", None]),
                         rng.choice(["I%d" % i for i in range(14)] + [None]), rng.choice(["E1", "E2", "E7", None])))
    rng.shuffle(requests)
    dfs = [spark.createDataFrame(rows, spec.schema) for rows, spec in
           ((requests, CHECKOUT_REQUESTS), (books, BOOKS), (issued, ISSUED_STATUS), (members, MEMBERS),
            (employees, EMPLOYEES))]
    result = issue_books(*dfs, as_of="2024-07-01")
    got = {r["request_seq"]: r["outcome"] for r in result.outcomes.collect()}
    expected = one_by_one(*[d.collect() for d in dfs])
    assert got == expected


def test_three_requests_for_one_book(spark):
    books = spark.createDataFrame([("X", "Title", "c", 2.0, "yes", "a", "p")], BOOKS.schema)
    members = spark.createDataFrame([("C1", "m", "a", dt.date(2020, 1, 1))], MEMBERS.schema)
    employees = spark.createDataFrame([("E1", "e", "p", 1.0, "B1")], EMPLOYEES.schema)
    issued = spark.createDataFrame([], ISSUED_STATUS.schema)
    requests = spark.createDataFrame([
        (1, dt.datetime(2024, 6, 24), "N1", "C404", "X", "E1"),   # unknown member
        (2, dt.datetime(2024, 6, 24), "N2", "C1", "X", "E1"),
        (3, dt.datetime(2024, 6, 24), "N3", "C1", "X", None),
        (4, dt.datetime(2024, 6, 24), "N4", "C1", "NOPE", "E1"),  # unknown ISBN
    ], CHECKOUT_REQUESTS.schema)
    result = issue_books(requests, books, issued, members, employees, as_of="2024-07-01")
    got = {r["request_seq"]: r["outcome"] for r in result.outcomes.collect()}
    assert got == {1: "rejected", 2: "issued", 3: "not_available", 4: "not_available"}
    loan = result.issued.collect()
    assert [(r["issued_id"], r["issued_book_name"], r["issued_date"]) for r in loan] == [
        ("N2", "Title", dt.date(2024, 7, 1))]
    assert result.books.first()["status"] == "no"
