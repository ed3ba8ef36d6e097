"""Laws and edge cases of late-fine assessment."""

import datetime as dt
from decimal import Decimal

import pytest

from lendwise.operators.fines import apply_late_fines, late_fines_daily_runs
from lendwise.schema import FINES, ISSUED_STATUS, RETURN_STATUS
from lendwise.sources.tables import Library


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_second_run_adds_nothing(spark, sf_tiny):
    lib = Library(spark, sf_tiny)
    once = apply_late_fines(lib.issued_status, lib.return_status, lib.fines, as_of="2024-07-01")
    once = spark.createDataFrame(once.collect(), FINES.schema)
    twice = apply_late_fines(lib.issued_status, lib.return_status, once, as_of="2024-07-01")
    assert _sorted_rows(once) == _sorted_rows(twice)
    assert once.count() > lib.fines.count()


def test_daily_runs_equal_running_day_by_day(spark, sf_tiny):
    lib = Library(spark, sf_tiny)
    current = spark.createDataFrame(lib.fines.collect(), FINES.schema)
    day = dt.date(2024, 7, 1)
    while day <= dt.date(2024, 7, 6):
        current = spark.createDataFrame(
            apply_late_fines(lib.issued_status, lib.return_status, current, as_of=day).collect(), FINES.schema)
        day += dt.timedelta(days=1)
    closed = late_fines_daily_runs(lib.issued_status, lib.return_status, lib.fines, "2024-07-01", "2024-07-06")
    assert _sorted_rows(closed) == _sorted_rows(current)


def _loans(spark, rows):
    return spark.createDataFrame(rows, ISSUED_STATUS.schema)


def test_edges_of_overdue(spark):
    as_of = dt.date(2024, 7, 1)
    loans = _loans(spark, [
        ("A", "C1", "t", as_of - dt.timedelta(days=60), "I", "E"),   # 30 days past due: not fined
        ("B", "C1", "t", as_of - dt.timedelta(days=61), "I", "E"),   # 31 days past due: fined 31.00
        ("C", None, "t", as_of - dt.timedelta(days=100), "I", "E"),  # null member is still fined
        ("D", "C1", "t", as_of - dt.timedelta(days=100), "I", "E"),  # returned late: never fined
        ("E", "C1", "t", None, "I", "E"),                            # no date: not fined
    ])
    returns = spark.createDataFrame([("R1", "D", None, as_of + dt.timedelta(days=5), None)], RETURN_STATUS.schema)
    fines = spark.createDataFrame([(7, "Z", dt.date(2024, 1, 1), Decimal("2.50"), None)], FINES.schema)
    out = apply_late_fines(loans, returns, fines, as_of=as_of)
    rows = {r["issued_id"]: r for r in out.collect()}
    assert set(rows) == {"Z", "B", "C"}
    assert rows["B"]["fine_amount"] == Decimal("31.00") and rows["B"]["fine_id"] == 8
    assert rows["C"]["fine_amount"] == Decimal("70.00") and rows["C"]["fine_id"] == 9
    assert rows["B"]["is_paid"] is True and rows["B"]["fine_date"] == as_of
    assert rows["Z"]["is_paid"] is None


def test_amount_over_limit_fails_the_run(spark):
    loans = _loans(spark, [("OLD", "C1", "t", dt.date(1990, 1, 1), "I", "E")])
    returns = spark.createDataFrame([], RETURN_STATUS.schema)
    fines = spark.createDataFrame([], FINES.schema)
    with pytest.raises(Exception):
        apply_late_fines(loans, returns, fines, as_of="2024-07-01").collect()


def test_empty_inputs_keep_schema(spark):
    loans = _loans(spark, [])
    returns = spark.createDataFrame([], RETURN_STATUS.schema)
    fines = spark.createDataFrame([], FINES.schema)
    out = apply_late_fines(loans, returns, fines, as_of="2024-07-01")
    assert out.count() == 0
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in FINES.schema.fields]
