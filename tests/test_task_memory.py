"""What a task holds in memory stays the same when the tables grow."""

import pytest

from lendwise.functions import columns
from lendwise.operators import analytics, fines, related
from lendwise.schema import BOOKS, FINES, ISSUED_STATUS, RETURN_STATUS
from lendwise.sources.tables import load_rows


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_returns_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(columns, "ROWS_PER_PART", 10)
    rows = [(f"RS{k}", f"IS{k // 2}", f"2024-03-{k % 28 + 1:02d}") for k in range(60)] + [("RS90", "IS90", None)] * 2
    found = analytics.duplicate_returns(load_rows(spark, rows, ["return_id", "issued_id", "return_date"], RETURN_STATUS))
    assert found.rdd.getNumPartitions() == 7
    assert {(r.issued_id, r.return_ids) for r in found.collect()} == {(f"IS{k}", 2) for k in range(30)}


def test_loans_of_authors_are_dealt_out_by_their_number(spark, monkeypatch, capsys):
    monkeypatch.setattr(columns, "ROWS_PER_PART", 10)
    loans = [(f"IS{k}", f"B{k % 3}", f"C{k % 5}" if k % 4 else None) for k in range(60)] + [("IS90", None, "C1")]
    books = [("B0", "Ann"), ("B1", "Ann"), ("B2", None)]
    found = analytics.author_popularity(load_rows(spark, books, ["isbn", "author"], BOOKS),
                                        load_rows(spark, loans, ["issued_id", "issued_book_isbn", "issued_member_id"], ISSUED_STATUS))
    assert _plan(found, capsys).count("REPARTITION_BY_NUM") == 2
    assert {tuple(r) for r in found.collect()} == {("Ann", 40, 5), (None, 20, 5)}


@pytest.mark.parametrize(("sent", "join"), [(10, "BroadcastHashJoin"), (0, "ShuffledHashJoin")])
def test_fines_are_audited_without_sorting_all_loans(spark, monkeypatch, capsys, sent, join):
    monkeypatch.setattr(fines, "SENT_IDS", sent)
    loans = [("IS1", "2024-01-01"), ("IS2", "2024-01-01"), ("IS2", None), ("IS3", "2024-01-01")]
    given = [("1", "IS1", "2024-03-31", "60.00"), ("2", "IS2", "2024-03-31", "60.00"), ("3", "IS9", "2024-03-31", "1.00"),
             ("4", "IS1", "2024-03-31", "60.00")]
    found = fines.audit_fines(load_rows(spark, loans, ["issued_id", "issued_date"], ISSUED_STATUS),
                              load_rows(spark, [("RS1", "IS2", "2024-02-01")], ["return_id", "issued_id", "return_date"], RETURN_STATUS),
                              load_rows(spark, given, ["fine_id", "issued_id", "fine_date", "fine_amount"], FINES))
    semi = [line for line in _plan(found, capsys).splitlines() if "LeftSemi" in line]
    assert len(semi) == 2 and all(join in line for line in semi)
    assert {tuple(r) for r in found.collect()} == {(2, "IS2", "already_returned"), (3, "IS9", "unknown_loan"), (4, "IS1", "second_fine")}


def test_pairs_of_books_are_found_in_places_of_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(related, "BOOKS_PER_PLACE", 7)
    monkeypatch.setattr(related, "ROWS_PER_PART", 100)
    loans = [(reader, f"I{book:02d}") for reader in ("school", "ward", "club") for book in range(30)] + [("C1", "X1"), ("school", "X1")]
    found = related.related_books(spark.createDataFrame(loans, "member_id string, isbn string"), k=40)
    assert _plan(found, capsys).count("REPARTITION_BY_NUM") == 2
    assert {(r.isbn, r.related_isbn, r.common_readers) for r in found.collect()} == {
        (f"I{a:02d}", f"I{b:02d}", 3) for a in range(30) for b in range(30) if a != b}
    assert found.count() == 30 * 29
