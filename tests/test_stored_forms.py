"""Jobs over stored forms of the tables give what the same jobs give from the plain tables."""

import datetime as dt
import os
import shutil

import pytest
from lendwise.operators.uploads import correct_loans, import_uploads
from lendwise.plans import queries
from lendwise.schema import ISSUED_STATUS
from lendwise.sources.layout import laid_out, rows_with_ids
from lendwise.sources.tables import Library


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _scan_metric(df, name):
    """Sum of a metric over all file scans of an executed DataFrame."""
    df._jdf.queryExecution().executedPlan().executeCollect()
    leaves, total = df._jdf.queryExecution().executedPlan().collectLeaves(), 0
    for k in range(leaves.size()):
        leaf = leaves.apply(k)
        if leaf.metrics().contains(name):
            total += leaf.metrics().apply(name).value()
    return total


def test_open_loans_need_no_shuffle_and_lookups_read_little(spark, sf_small, monkeypatch):
    issued, returns = (laid_out(spark, sf_small, name) for name in ("issued_status", "return_status"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = issued.join(returns.select("issued_id"), "issued_id", "left_anti")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    ids = issued.orderBy("issued_id").select("issued_id").limit(3)
    found = rows_with_ids(issued, ids)
    assert "PushedFilters: [In(issued_id" in found._jdf.queryExecution().executedPlan().toString()
    # three ids lie in three of the eight buckets at most
    assert 0 < _scan_metric(found, "numOutputRows") < issued.count() / 2
    monkeypatch.setattr("lendwise.sources.layout.FILTER_KEYS", 2)
    assert _rows(rows_with_ids(issued, ids)) == _rows(found)


def _corrected(uploads, batches, loans, known):
    """Applies refused batches one by one."""
    accepted = {r.batch_no for r in batches if r.accepted}
    limits = {c: n for c, n in ISSUED_STATUS.limits.items()}
    held, source, out = {}, {}, []
    for r in uploads:
        if r.batch_no in accepted:
            held[r.issued_id], source[r.issued_id] = tuple(r)[2:], r.batch_no
    for batch in sorted({r.batch_no for r in uploads} - accepted):
        rows = [r for r in uploads if r.batch_no == batch]
        ids = [r.issued_id for r in rows]
        fine = all(
            ids.count(r.issued_id) == 1 and source.get(r.issued_id, batch) < batch
            and all(r[c] is None or r[c] in values for c, values in known.items())
            and all(r[c] is None or len(r[c].rstrip(" ")) <= n for c, n in limits.items()) for r in rows)
        changed = sum(held[r.issued_id] != tuple(r)[2:] for r in rows) if fine else 0
        if fine:
            held |= {r.issued_id: tuple(r)[2:] for r in rows}
        out.append((batch, len(rows), fine, changed))
    return out, sorted([*map(tuple, loans), *held.values()], key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections_equal_those_made_one_by_one(spark, data_root, folder):
    lib = Library(spark, os.path.join(data_root, folder))
    tables = (lib.issued_status, lib.members, lib.books, lib.employees)
    uploads = lib.loan_uploads
    if folder == "sf0.01":  # made-up batches: two later corrections of one loan, then one that names an unknown loan
        good = import_uploads(uploads, *tables).new_loans.limit(2).collect()
        extra = [(10**9 + k, 10**9 + n, *tuple(row)) for k, (n, row) in enumerate(
            [(1, (good[0][0], None, "x", *good[0][3:])), (2, (good[0][0], None, "x", *good[0][3:])), (2, good[1]), (3, ("no such", *good[1][1:])), (3, good[0]), (4, good[0])])]
        uploads = uploads.union(spark.createDataFrame(extra, uploads.schema)).repartition(3)
    got = correct_loans(uploads, *tables)
    known = {"issued_member_id": {r[0] for r in lib.members.select("member_id").collect()},
             "issued_book_isbn": {r[0] for r in lib.books.select("isbn").collect()},
             "issued_emp_id": {r[0] for r in lib.employees.select("emp_id").collect()}}
    batches, loans = _corrected(uploads.collect(), import_uploads(uploads, *tables).batches.collect(), lib.issued_status.collect(), known)
    assert _rows(got.batches) == sorted(batches, key=repr)
    assert _rows(got.loans) == loans
