"""Generic table operations: typed loads, store create/drop, row checks and row changes."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendwise.operators import changes, checks
from lendwise.schema import BOOKS, FINES, ISSUED_STATUS, MEMBERS, RETURN_STATUS
from lendwise.sources.tables import TableStore, empty_table, load_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_rows_casts_text_and_fills_omitted_columns(spark):
    df = load_rows(spark, [("IS1", "2024-03-10", "C1"), ("IS2", None, None)],
                   ["issued_id", "issued_date", "issued_member_id"], ISSUED_STATUS)
    assert df.schema == ISSUED_STATUS.schema
    assert _rows(df) == [("IS1", "C1", None, dt.date(2024, 3, 10), None, None),
                         ("IS2", None, None, None, None, None)]


def test_store_create_snapshot_and_drop(spark, scratch):
    store = TableStore(spark, f"{scratch}/store-create-drop")
    assert not store.has("members")
    created = store.create(MEMBERS)
    assert created.count() == 0 and created.columns == MEMBERS.columns
    store.save_snapshot(spark.createDataFrame([("C1", "m", "a", None)], MEMBERS.schema), "members", "v2")
    assert store.read("members").count() == 1
    store.drop("members")
    assert not store.has("members")
    # Dropping records a tombstone; the written version is still readable by name.
    assert store.read("members", "v2").count() == 1


def test_null_and_type_violations(spark):
    raw = spark.createDataFrame([("F1", "2024-02-30", "12.50"), ("F2", "2024-02-01", "123456.00"),
                                 ("F3", None, "x")], "issued_id string, fine_date string, fine_amount string")
    bad = sorted((r["column_name"], r["value"]) for r in checks.type_violations(raw, FINES).collect())
    assert bad == [("fine_amount", "123456.00"), ("fine_amount", "x"), ("fine_date", "2024-02-30")]
    nulls = checks.null_violations(raw, ["issued_id", "fine_date"]).collect()
    assert [r["issued_id"] for r in nulls] == ["F3"]


def test_delete_blockers_follow_declared_references(spark):
    d = dt.date(2024, 1, 1)
    tables = {
        "issued_status": spark.createDataFrame([("L1", "C1", "t", d, "B1", "E1"), ("L2", "C2", "t", d, "B2", "E1")],
                                               ISSUED_STATUS.schema),
        "return_status": spark.createDataFrame([("R1", "L1", None, d, "B1")],
                                               "return_id string, issued_id string, return_book_name string, "
                                               "return_date date, return_book_isbn string"),
        "fines": spark.createDataFrame([(1, "L2", d, Decimal("1.00"), True)], FINES.schema),
        "employees": spark.createDataFrame([], "emp_id string, emp_name string, position string, "
                                               "salary double, branch_id string"),
    }
    keys = spark.createDataFrame([("B1",), ("B2",)], "isbn string")
    got = {(r["reference"], r["child_value"]): r["row_count"]
           for r in checks.delete_blockers(tables, "books", keys).collect()}
    assert got == {("issued_status.issued_book_isbn", "B1"): 1, ("issued_status.issued_book_isbn", "B2"): 1,
                   ("return_status.return_book_isbn", "B1"): 1}
    loans = spark.createDataFrame([("L2",)], "issued_id string")
    # Fines cascade with their loan, so they never block it.
    assert checks.delete_blockers(tables, "issued_status", loans).count() == 0


def test_insert_rows_all_or_nothing(spark):
    members = spark.createDataFrame([("C1", "m", "a", None)], MEMBERS.schema)
    good = spark.createDataFrame([("C2", "n", "b", None)], MEMBERS.schema)
    bad = spark.createDataFrame([("C3", "n", "b", None), ("C1", "dup", "b", None), (None, "x", "y", None)],
                                MEMBERS.schema)
    ok = changes.insert_rows(members, good, MEMBERS)
    assert ok.accepted and ok.table.count() == 2
    refused = changes.insert_rows(members, bad, MEMBERS)
    assert not refused.accepted and _rows(refused.table) == _rows(members)
    assert sorted(r["member_name"] for r in refused.violations.collect()) == ["dup", "x"]


def test_insert_missing_rerun_adds_nothing(spark):
    books = spark.createDataFrame([("B1", "t", "c", 1.0, "yes", "a", "p")], BOOKS.schema)
    batch = spark.createDataFrame([("B1", "t2", "c", 1.0, "yes", "a", "p"), ("B2", "u", "c", 1.0, "yes", "a", "p"),
                                   ("B2", "v", "c", 1.0, "yes", "a", "p")], BOOKS.schema)
    once = spark.createDataFrame(changes.insert_missing(books, batch, "isbn").collect(), BOOKS.schema)
    assert sorted(r["isbn"] for r in once.collect()) == ["B1", "B2"]
    assert _rows(changes.insert_missing(once, batch, "isbn")) == _rows(once)


def test_update_and_delete_leave_null_predicate_rows_alone(spark):
    df = spark.createDataFrame([("C1", "yes"), ("C2", None), ("C3", "no")], "member_id string, status string")
    updated = changes.update_rows(df, F.col("status") == "yes", {"status": "no"})
    assert _rows(updated) == [("C1", "no"), ("C2", None), ("C3", "no")]
    kept = changes.delete_rows(df, F.col("status") == "no")
    assert sorted(r["member_id"] for r in kept.collect()) == ["C1", "C2"]


def test_fine_defaults_fill_only_omitted_columns(spark):
    omitted = spark.createDataFrame([("L1", Decimal("3.00"))], "issued_id string, fine_amount decimal(6,2)")
    filled = changes.apply_fine_defaults(omitted, as_of="2024-07-01").first()
    assert filled["fine_date"] == dt.date(2024, 7, 1) and filled["is_paid"] is False
    explicit = spark.createDataFrame([("L1", None)], "issued_id string, is_paid boolean")
    assert changes.apply_fine_defaults(explicit, as_of="2024-07-01").first()["is_paid"] is None


def test_empty_table_has_declared_schema(spark):
    assert empty_table(spark, FINES).schema == FINES.schema


def test_insert_refuses_unknown_references(spark):
    members = load_rows(spark, [("C1", "Ann")], ["member_id", "member_name"], MEMBERS)
    loans = empty_table(spark, ISSUED_STATUS)
    columns = ["issued_id", "issued_member_id"]
    rows = load_rows(spark, [("L1", "C1"), ("L2", "C9"), ("L3", None)], columns, ISSUED_STATUS)
    refused = changes.insert_rows(loans, rows, ISSUED_STATUS, {"members": members})
    assert not refused.accepted
    assert [(r.issued_id, r.reason) for r in refused.violations.collect()] == [("L2", "issued_member_id not in members")]
    accepted = changes.insert_rows(loans, rows.where("issued_id != 'L2'"), ISSUED_STATUS, {"members": members})
    assert accepted.accepted and accepted.table.count() == 2


def test_update_fails_on_values_that_do_not_fit(spark):
    members = load_rows(spark, [("C1", "Ann"), ("C2", "Bo")], ["member_id", "member_name"], MEMBERS)
    limit = MEMBERS.limits["member_name"]
    is_ann = F.col("member_id") == "C1"
    fits = changes.update_rows(members, is_ann, {"member_name": "x" * limit + "  "}, MEMBERS)
    assert fits.where("member_name like 'x%'").count() == 1
    with pytest.raises(Exception, match="member_name longer than"):
        changes.update_rows(members, is_ann, {"member_name": "x" * (limit + 1)}, MEMBERS).collect()
    with pytest.raises(Exception, match="null member_id"):
        changes.update_rows(members, is_ann, {"member_id": F.lit(None).cast("string")}, MEMBERS).collect()


def test_update_is_refused_whole_for_repeated_keys_and_unknown_references(spark):
    members = load_rows(spark, [("C1", "Ann"), ("C2", "Bo")], ["member_id", "member_name"], MEMBERS)
    taken = changes.update_checked(members, F.col("member_id") == "C1", {"member_id": "C2"}, MEMBERS)
    both = changes.update_checked(members, F.lit(True), {"member_id": "C3"}, MEMBERS)
    assert not taken.accepted and not both.accepted and _rows(taken.table) == _rows(members)
    assert [r.reason for r in taken.violations.collect()] == ["member_id already in members"]
    assert {r.reason for r in both.violations.collect()} == {"member_id repeated in batch"}
    loans = load_rows(spark, [("L1", "C1"), ("L2", "C1"), ("L3", None)], ["issued_id", "issued_member_id"], ISSUED_STATUS)
    moved = changes.update_checked(loans, F.col("issued_member_id") == "C1", {"issued_member_id": "C2"}, ISSUED_STATUS, {"members": members})
    assert moved.accepted and sorted(str(r.issued_member_id) for r in moved.table.collect()) == ["C2", "C2", "None"]
    unknown = changes.update_checked(loans, F.col("issued_id") != "L3", {"issued_member_id": "C9"}, ISSUED_STATUS, {"members": members})
    assert not unknown.accepted and unknown.violations.count() == 2


def test_delete_is_blocked_by_returns_and_takes_fines_along(spark):
    tables = {
        "issued_status": load_rows(spark, [("L1",), ("L2",)], ["issued_id"], ISSUED_STATUS),
        "return_status": load_rows(spark, [("R1", "L1")], ["return_id", "issued_id"], RETURN_STATUS),
        "fines": load_rows(spark, [(1, "L1"), (2, "L2")], ["fine_id", "issued_id"], FINES),
    }
    blocked = changes.delete_referenced_rows(tables, "issued_status", F.col("issued_id").isin("L1", "L2"))
    assert not blocked.accepted and not blocked.tables
    assert [r.child_value for r in blocked.blockers.collect()] == ["L1"]
    done = changes.delete_referenced_rows(tables, "issued_status", F.col("issued_id") == "L2")
    assert done.accepted
    assert [r.issued_id for r in done.tables["issued_status"].collect()] == ["L1"]
    assert [r.fine_id for r in done.tables["fines"].collect()] == [1]
