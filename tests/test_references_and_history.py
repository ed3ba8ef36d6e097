import hashlib
import hmac
import os

import pytest

from lendwise.operators.history import anonymous_loans
from lendwise.sources.tables import Library


def test_readers_can_be_told_apart_but_not_named(spark, sf_tiny):
    lib = Library(spark, sf_tiny)
    secret = "made up for the test"
    got = anonymous_loans(lib.issued_status, lib.employees, secret)
    branch = {r.emp_id: r.branch_id for r in lib.employees.collect()}
    key = hashlib.sha256(secret.encode()).digest()
    want = [(r.issued_member_id and hmac.new(key, r.issued_member_id.encode(), "sha256").hexdigest(), branch.get(r.issued_emp_id),
             r.issued_date and r.issued_date.strftime("%Y-%m"), r.issued_book_isbn) for r in lib.issued_status.collect()]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    other = anonymous_loans(lib.issued_status, lib.employees, "another")
    assert got.select("reader").intersect(other.select("reader")).where("reader is not null").count() == 0
