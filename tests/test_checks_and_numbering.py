"""Planted constraint violations are found; balanced numbering equals a plain window."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from lendwise.functions.sequence import dense_ids, number_in_order
from lendwise.operators import checks
from lendwise.schema import BRANCH, BOOKS, CIRCULATION, EMPLOYEES, FINES, ISSUED_STATUS, MEMBERS, RETURN_STATUS


def _tables(spark):
    d = dt.date(2024, 1, 1)
    return {
        "branch": spark.createDataFrame([("B1", "E1", "1 Main St", "+1-555"), ("B2", None, "x" * 31, None)],
                                        BRANCH.schema),
        "employees": spark.createDataFrame([("E1", "Ann", "Manager", 1.0, "B1"), ("E2", "Bob", "Clerk", None, "B7"),
                                            ("E3", "Cy", "Clerk", None, None)], EMPLOYEES.schema),
        "books": spark.createDataFrame([("I1", "T", "c", 1.0, "yes", "a", "p"), ("I1", "T", "c", 1.0, "yes", "a", "p"),
                                        ("I2", "T2", "c", 1.0, "no", "a", "p"), ("I2", "T2", "c", 2.0, "Yes", "a", "p"),
                                        (None, "T3", "c", 1.0, "yes", "a", "p")], BOOKS.schema),
        "members": spark.createDataFrame([("C1", "m", "addr", d), ("C" + "1" * 15, "m", "addr   ", d)],
                                         MEMBERS.schema),
        "issued_status": spark.createDataFrame([("L1", "C1", "T", d, "I1", "E1"), ("L2", "C1 ", "T", d, "I9", None),
                                                ("L3", None, None, d, None, "E404")], ISSUED_STATUS.schema),
        "return_status": spark.createDataFrame([("R1", "L1", None, d - dt.timedelta(days=2), None),
                                                ("R2", "L404", None, d, "I1")], RETURN_STATUS.schema),
        "fines": spark.createDataFrame([(1, "L1", d, Decimal("1.00"), None), (1, "L2", d, Decimal("1.00"), None)],
                                       FINES.schema),
    }


def test_primary_keys(spark):
    got = {(r["table_name"], r["key_value"]): (r["row_count"], r["distinct_rows"])
           for r in checks.check_primary_keys(_tables(spark)).collect()}
    assert got == {("books", "I1"): (2, 1), ("books", "I2"): (2, 2), ("books", None): (1, 1), ("fines", "1"): (2, 2)}


def test_foreign_keys_flag_orphans_and_accept_nulls(spark):
    got = {(r["reference"], r["child_value"]): r["row_count"]
           for r in checks.check_foreign_keys(_tables(spark)).collect()}
    assert got == {
        ("employees.branch_id", "B7"): 1,
        ("issued_status.issued_member_id", "C1 "): 1,
        ("issued_status.issued_book_isbn", "I9"): 1,
        ("issued_status.issued_emp_id", "E404"): 1,
        ("return_status.issued_id", "L404"): 1,
    }


def test_lengths_ignore_trailing_spaces(spark):
    got = sorted((r["table_name"], r["column_name"], r["length"])
                 for r in checks.check_varchar_lengths(_tables(spark)).collect())
    assert got == [("branch", "branch_address", 31), ("members", "member_id", 16)]


def test_required_columns_give_one_row_each(spark):
    got = {(r["table_name"], r["column_name"]): r["null_rows"]
           for r in checks.check_required_columns(_tables(spark)).collect()}
    assert len(got) == 10 and got[("books", "isbn")] == 1 and got[("fines", "fine_id")] == 0


def test_status_values_and_return_dates(spark):
    t = _tables(spark)
    assert sorted(r["status"] for r in checks.check_book_status_values(t["books"]).collect()) == ["Yes"]
    early = checks.check_return_dates(t["return_status"], t["issued_status"]).collect()
    assert [(r["return_id"], r["days_early"]) for r in early] == [("R1", 2)]


def test_empty_tables_give_empty_results(spark):
    empty = {s.name: spark.createDataFrame([], s.schema) for s in CIRCULATION}
    assert checks.check_primary_keys(empty).count() == 0
    assert checks.check_foreign_keys(empty).count() == 0
    assert checks.check_varchar_lengths(empty).count() == 0


def test_numbering_matches_window_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        member = "HOT" if rng.random() < 0.4 else f"M{rng.randrange(50)}"
        rows.append((member, f"L{i:05d}", dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(60))))
    df = spark.createDataFrame(rows, "m string, id string, d date")
    got = number_in_order(df, ["d", "id"], ["m"], previous_cols=["d"], number_col="n", slices=7)
    w = Window.partitionBy("m").orderBy("d", "id")
    expected = df.withColumn("n", F.row_number().over(w)).withColumn("previous_d", F.lag("d").over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_dense_ids_follow_order_from_start(spark):
    df = spark.createDataFrame([(f"K{i:04d}",) for i in random.Random(1).sample(range(5000), 500)], "k string")
    got = dense_ids(df, ["k"], 101, "id").collect()
    assert sorted((r["id"], r["k"]) for r in got) == list(enumerate(sorted(r["k"] for r in got), start=101))
