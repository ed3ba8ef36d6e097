"""Refusal reasons, offline uploads, archiving and day-by-day runs, against plain loops
that handle one request, batch or day at a time."""

import datetime as dt
import os
import shutil

import pytest

from lendwise.operators.uploads import import_uploads
from lendwise.plans import jobs, queries, runs
from lendwise.schema import ISSUED_STATUS
from lendwise.sources.tables import Library, TableStore


def too_long(row, limits):
    return any(row[c] is not None and len(row[c].rstrip(" ")) > n for c, n in limits.items())


def decide(requests, status, used, members, employees):
    """{request_seq: (outcome, reason, taken_by)}; marks books and loan ids as taken."""
    limits = {"issued_id": 15, "member_id": 15, "isbn": 30, "emp_id": 15}
    out, taken = {}, {}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        isbn = r["isbn"]
        if isbn is None or isbn not in status or isbn in taken or status[isbn] != {"yes"}:
            reason = ("no_isbn" if isbn is None else "unknown_isbn" if isbn not in status
                      else "taken" if isbn in taken else "book_status")
            out[r["request_seq"]] = ("not_available", reason, taken.get(isbn))
            continue
        reason = ("too_long" if too_long(r, limits) else "no_loan_id" if r["issued_id"] is None
                  else "loan_id_used" if r["issued_id"] in used
                  else "unknown_member" if r["member_id"] not in members | {None}
                  else "unknown_employee" if r["emp_id"] not in employees | {None} else None)
        out[r["request_seq"]] = ("rejected" if reason else "issued", reason, None)
        if not reason:
            taken[isbn] = r["request_seq"]
            used.add(r["issued_id"])
    for isbn in taken:
        status[isbn] = {"no"}
    return out


def facts(lib):
    status = {}
    for b in lib.books.collect():
        status.setdefault(b.isbn, set()).add(b.status)
    return (status, {r.issued_id for r in lib.issued_status.collect()},
            {r.member_id for r in lib.members.collect()}, {r.emp_id for r in lib.employees.collect()})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refusals_tell_the_first_reason(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    lib = Library(spark, path)
    expected = decide(lib.checkout_requests.collect(), *facts(lib))
    got = {r[0]: tuple(r)[1:] for r in queries.checkout_refusals(spark, path).collect()}
    assert got == {seq: e for seq, e in expected.items() if e[0] != "issued"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_uploads_equal_handling_one_batch_at_a_time(spark, data_root, folder):
    lib = Library(spark, os.path.join(data_root, folder))
    isbns, used, members, employees = facts(lib)
    batches, expected, loans = {}, {}, []
    for r in lib.loan_uploads.collect():
        batches.setdefault(r.batch_no, []).append(r)
    for number, rows in sorted(batches.items()):
        ids = [r.issued_id for r in rows]
        ok = (None not in ids and len(set(ids)) == len(ids) and not used & set(ids)
              and not any(too_long(r, ISSUED_STATUS.limits) or r.issued_member_id not in members | {None}
                          or r.issued_book_isbn not in {*isbns, None} or r.issued_emp_id not in employees | {None} for r in rows))
        expected[number] = (len(rows), ok)
        if ok:
            used |= set(ids)
            loans += [tuple(r)[2:] for r in rows]
    result = import_uploads(lib.loan_uploads, lib.issued_status, lib.members, lib.books, lib.employees)
    assert {r.batch_no: (r.loans, r.accepted) for r in result.batches.collect()} == expected
    assert sorted(map(tuple, result.new_loans.collect()), key=repr) == sorted(loans, key=repr)
    assert {r.batch_no for r in result.refused.collect()} == {n for n, (_, ok) in expected.items() if not ok}


def test_days_continue_from_the_day_before_and_after_a_stop(spark, sf_tiny, scratch):
    folder = os.path.join(scratch, "days")
    shutil.copytree(sf_tiny, folder)
    lib, store = Library(spark, folder), TableStore.for_data(spark, folder)
    status, used, members, employees = facts(lib)
    returned = {r.issued_id for r in lib.return_status.collect()}
    fined = {r.issued_id for r in lib.fines.collect()}
    issue = {}
    for r in lib.issued_status.collect():
        if r.issued_date and r.issued_id not in returned:
            issue[r.issued_id] = min(r.issued_date, issue.get(r.issued_id, r.issued_date))
    requests = lib.checkout_requests.selectExpr("*", "to_date(requested_at) AS day").collect()
    expected = []
    for day in (dt.date(2024, 6, 24) + dt.timedelta(days=k) for k in range(3)):
        outcomes = [o[0] for o in decide([r for r in requests if r.day == day], status, used, members, employees).values()]
        late = {i: (day - d).days - 30 for i, d in issue.items() if i not in fined and (day - d).days > 60}
        fined |= set(late)
        expected.append((day, len(outcomes), *map(outcomes.count, ("issued", "not_available", "rejected")), len(late), sum(late.values())))

    runs.library_days(spark, folder, "2024-06-24", "2024-06-25")  # as if stopped after two days
    first_days = store.paths("library_days")
    got = runs.library_days(spark, folder, "2024-06-24", "2024-06-26")
    assert sorted(map(tuple, got.collect())) == expected
    assert store.paths("library_days")[:2] == first_days
    assert store.read("issued_status").count() == lib.issued_status.count() + sum(e[2] for e in expected)
    fines = [r.issued_id for r in store.read("fines").collect()]
    assert len(fines) == lib.fines.count() + sum(e[5] for e in expected)


def test_archiving_again_doubles_nothing(spark, sf_tiny, scratch):
    folder = os.path.join(scratch, "archive")
    shutil.copytree(sf_tiny, folder)
    store = TableStore.for_data(spark, folder)
    for _ in range(2):
        report = {r.table_name: r for r in jobs.archive_closed_loans(spark, folder).collect()}
        for name, r in report.items():
            assert store.read(f"archived_{name}").count() == r.rows_archived
            assert store.read(name).count() == r.rows_kept
    assert report["issued_status"].rows_archived > 0


def test_every_daily_fine_run_leaves_a_version(spark, sf_tiny):
    last = jobs.late_fines_daily_runs(spark, sf_tiny)
    store = TableStore.for_data(spark, sf_tiny)
    for day in ("2024-07-01", "2024-07-10"):
        seen = store.read("fines", f"daily-fine-run-{day}")
        old = Library(spark, sf_tiny).fines.count()
        added = last.where(f"fine_date <= '{day}'").orderBy("fine_id")
        assert seen.count() >= old
        assert {r.fine_id for r in seen.collect()} >= {r.fine_id for r in added.collect()}
