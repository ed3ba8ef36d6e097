"""Batch changes on small hand-built tables: refusals, laws and edge cases."""

import datetime as dt
from decimal import Decimal

from lendwise.operators import changes
from lendwise.schema import BOOK_ARRIVALS, BOOKS, FINES, ISSUED_STATUS, LOAN_CANCELLATIONS, MEMBER_UPDATES, MEMBERS, RETURN_STATUS

TS = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _books(spark, rows):
    return spark.createDataFrame(rows, BOOKS.schema)


def _arrivals(spark, rows):
    return spark.createDataFrame(rows, BOOK_ARRIVALS.schema)


def test_insert_new_books_refuses_whole_batch(spark):
    books = _books(spark, [("B1", "t", "c", 1.0, "yes", "a", "p")])
    arrivals = _arrivals(spark, [
        ("B2", "t2", "c", 1.0, "yes", "a", "p", TS),
        ("B1", "dup of existing", "c", 1.0, "yes", "a", "p", TS),
        ("B3", "x" * 61, "c", 1.0, "yes", "a", "p", TS),
        ("B4", "ok", "c", 1.0, "yes   ", "a", "p", TS),   # trailing spaces do not count
    ])
    batch = changes.insert_new_books(books, arrivals)
    assert not batch.accepted
    assert _rows(batch.books) == _rows(books)
    reasons = {r["isbn"]: r["reason"] for r in batch.violations.collect()}
    assert set(reasons) == {"B1", "B3"}
    assert "already in books" in reasons["B1"] and "book_title" in reasons["B3"]


def test_insert_new_books_accepts_clean_batch(spark):
    books = _books(spark, [("B1", "t", "c", 1.0, "yes", "a", "p")])
    arrivals = _arrivals(spark, [("B2", "t2", "c", None, None, None, None, TS)])
    batch = changes.insert_new_books(books, arrivals)
    assert batch.accepted
    assert _rows(batch.books) == _rows(_books(spark, [("B1", "t", "c", 1.0, "yes", "a", "p"),
                                                      ("B2", "t2", "c", None, None, None, None)]))


def test_insert_missing_books_picks_earliest_and_rerun_adds_nothing(spark):
    books = _books(spark, [("B1", "t", "c", 1.0, "yes", "a", "p")])
    later = TS + dt.timedelta(hours=1)
    arrivals = _arrivals(spark, [
        ("B2", "late", "c", 1.0, "yes", "a", "p", later),
        ("B2", None, "c", 2.0, "yes", "a", "p", TS),        # null title sorts last
        ("B2", "early", "c", 3.0, "yes", "a", "p", TS),
        ("B1", "exists", "c", 1.0, "yes", "a", "p", TS),
        (None, "no isbn", "c", 1.0, "yes", "a", "p", TS),
    ])
    once = changes.insert_missing_books(books, arrivals)
    assert _rows(once) == _rows(_books(spark, [("B1", "t", "c", 1.0, "yes", "a", "p"),
                                               ("B2", "early", "c", 3.0, "yes", "a", "p")]))
    once = spark.createDataFrame(once.collect(), BOOKS.schema)
    assert _rows(changes.insert_missing_books(once, arrivals)) == _rows(once)


def test_upsert_replaces_all_copies_and_is_idempotent(spark):
    books = _books(spark, [("B1", "old", "c", 1.0, "yes", "a", "p"), ("B1", "old", "c", 1.0, "yes", "a", "p"),
                           ("B9", "keep", "c", 1.0, "no", "a", "p"), ("B9", "keep", "c", 1.0, "no", "a", "p")])
    arrivals = _arrivals(spark, [("B1", "A", "c", 2.0, "yes", "z", "p", TS),
                                 ("B1", "B", "c", 3.0, "yes", None, "p", TS),
                                 ("B5", "new", "c", 4.0, "yes", "a", "p", TS)])
    merged = changes.upsert_books(books, arrivals)
    expected = [("B1", "B", "c", 3.0, "yes", None, "p"), ("B5", "new", "c", 4.0, "yes", "a", "p"),
                ("B9", "keep", "c", 1.0, "no", "a", "p"), ("B9", "keep", "c", 1.0, "no", "a", "p")]
    assert _rows(merged) == sorted(expected, key=repr)
    merged = spark.createDataFrame(merged.collect(), BOOKS.schema)
    assert _rows(changes.upsert_books(merged, arrivals)) == _rows(merged)


def test_address_update_latest_change_wins_even_null(spark):
    members = spark.createDataFrame([("C1", "n", "a1", None), ("C2", "n", "a2", None)], MEMBERS.schema)
    updates = spark.createDataFrame([(1, "C1", " new", TS), (3, "C1", None, TS - dt.timedelta(days=1)),
                                     (3, "C1", None, TS - dt.timedelta(days=1)), (2, "C9", "x", TS)],
                                    MEMBER_UPDATES.schema)
    result = changes.update_member_addresses(members, updates)
    assert _rows(result.members) == _rows(spark.createDataFrame([("C1", "n", None, None), ("C2", "n", "a2", None)],
                                                                MEMBERS.schema))
    assert [r["member_id"] for r in result.unmatched.collect()] == ["C9"]


def test_delete_blocked_by_return_and_cascading_to_fines(spark):
    d = dt.date(2024, 1, 1)
    issued = spark.createDataFrame([("L1", "C1", "t", d, "B", "E"), ("L1", "C1", "t", d, "B", "E"),
                                    ("L2", "C1", "t", d, "B", "E"), ("L3", "C1", "t", d, "B", "E")],
                                   ISSUED_STATUS.schema)
    returns = spark.createDataFrame([("R1", "L2", None, d, None)], RETURN_STATUS.schema)
    fines = spark.createDataFrame([(1, "L1", d, Decimal("31.00"), True), (2, "L3", d, Decimal("5.00"), False),
                                   (3, "GHOST", d, Decimal("2.50"), None)], FINES.schema)
    cancels = spark.createDataFrame([("L1", TS, "r"), ("L1", TS, "r"), ("L2", TS, "r"), ("GHOST", TS, "r")],
                                    LOAN_CANCELLATIONS.schema)
    result = changes.delete_cancelled_loans(issued, cancels, returns, fines)
    assert sorted(r["issued_id"] for r in result.issued.collect()) == ["L2", "L3"]
    assert sorted(r["fine_id"] for r in result.fines.collect()) == [2, 3]
    assert [r["issued_id"] for r in result.blocked.collect()] == ["L2"]


def test_dedupe_keeps_one_copy_and_sets_conflicts_aside(spark):
    d = dt.date(2024, 1, 1)
    issued = spark.createDataFrame([("L1", "C1", "t", d, "B", "E"), ("L1", "C1", "t", d, "B", "E"),
                                    ("L2", "C1", "t", d, "B", "E"), ("L2", "C1 ", "t", d, "B", "E"),
                                    ("L3", None, None, None, None, None)], ISSUED_STATUS.schema)
    result = changes.dedupe_by_key(issued, "issued_id")
    assert sorted(r["issued_id"] for r in result.clean.collect()) == ["L1", "L3"]
    assert sorted(r["issued_id"] for r in result.conflicts.collect()) == ["L2", "L2"]
