"""Held-out accuracy and output rules of the learned models."""

import bisect
import datetime as dt

import duckdb

from lendwise.operators.models import book_recommendations, overdue_risk
from lendwise.plans import queries as q
from lendwise.sources.tables import Library


def _auc(pairs):
    pos = sorted(p for p, y in pairs if y)
    neg = sorted(p for p, y in pairs if not y)
    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
               for p in pos)
    return wins / (len(pos) * len(neg))


def test_overdue_risk_auc_on_later_loans(spark, sf_small):
    pred = {r[0]: r[1] for r in q.overdue_risk_model(spark, sf_small).collect()}
    labelled = duckdb.sql(f"""
        SELECT i.issued_id, (min(r.return_date) - min(i.issued_date)) > 30
        FROM '{sf_small}/issued_status.parquet' i JOIN '{sf_small}/return_status.parquet' r ON r.issued_id = i.issued_id
        WHERE i.issued_date IS NOT NULL AND r.return_date IS NOT NULL
        GROUP BY i.issued_id HAVING min(i.issued_date) >= DATE '2024-03-01'""").fetchall()
    open_ids = {r[0] for r in duckdb.sql(f"""
        SELECT DISTINCT issued_id FROM '{sf_small}/issued_status.parquet' i
        WHERE NOT EXISTS (SELECT 1 FROM '{sf_small}/return_status.parquet' r WHERE r.issued_id = i.issued_id)""").fetchall()}
    assert set(pred) == {i for i, _ in labelled} | open_ids
    assert all(0.0 <= p <= 1.0 for p in pred.values())
    assert _auc([(pred[i], y) for i, y in labelled]) >= 0.70


def test_recommendations_are_unread_and_bounded(spark, sf_small):
    recs = q.book_recommendations(spark, sf_small).collect()
    read = set(duckdb.sql(f"""SELECT DISTINCT issued_member_id, issued_book_isbn
                             FROM '{sf_small}/issued_status.parquet'""").fetchall())
    assert recs
    per_member = {}
    for r in recs:
        assert (r["member_id"], r["isbn"]) not in read
        per_member.setdefault(r["member_id"], []).append(r["rank"])
    for ranks in per_member.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 10


def test_forecast_covers_two_weeks_per_branch(spark, sf_small):
    rows = q.loan_demand_forecast(spark, sf_small).collect()
    last = duckdb.sql(f"SELECT max(issued_date) FROM '{sf_small}/issued_status.parquet'").fetchall()[0][0]
    days = {last + dt.timedelta(days=i) for i in range(1, 15)}
    per_branch = {}
    for r in rows:
        assert r["forecast_loans"] >= 0
        per_branch.setdefault(r["branch_id"], set()).add(r["day"])
    assert per_branch and all(d == days for d in per_branch.values())


def test_recommendations_find_held_out_books_better_than_chance(spark, sf_small):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from lendwise.operators.models import book_recommendations
    from lendwise.sources.tables import Library

    lib = Library(spark, sf_small)
    loans = lib.issued_status.where(F.col("issued_member_id").isNotNull() & F.col("issued_book_isbn").isNotNull()
                                    & F.col("issued_date").isNotNull())
    latest = Window.partitionBy("issued_member_id").orderBy(F.col("issued_date").desc(), F.col("issued_id").desc())
    ranked = loans.withColumn("_r", F.row_number().over(latest))
    train = ranked.where("_r > 1").drop("_r")
    seen = train.select(F.col("issued_member_id").alias("member_id"), F.col("issued_book_isbn").alias("isbn"))
    held = (ranked.where("_r = 1")
            .select(F.col("issued_member_id").alias("member_id"), F.col("issued_book_isbn").alias("isbn"))
            .join(seen, ["member_id", "isbn"], "left_anti"))
    recs = book_recommendations(train, lib.books, lib.members, k=10)
    n = held.count()
    hits = held.join(recs.select("member_id", "isbn"), ["member_id", "isbn"]).count()
    chance = 10 / lib.books.select("isbn").distinct().count()
    assert n > 0 and hits / n >= 3 * chance


def test_forecast_backtest_beats_flat_mean(spark, sf_small):
    from pyspark.sql import functions as F

    from lendwise.functions.columns import with_loan_branch
    from lendwise.operators.models import loan_demand_forecast
    from lendwise.sources.tables import Library

    lib = Library(spark, sf_small)
    last = lib.issued_status.agg(F.max("issued_date")).first()[0]
    cut = last - dt.timedelta(days=14)
    past = lib.issued_status.where(F.col("issued_date") <= F.lit(cut))
    forecast = {(r[0], r[1]): r[2] for r in loan_demand_forecast(past, lib.employees).collect()}
    later = with_loan_branch(lib.issued_status.where(F.col("issued_date") > F.lit(cut)), lib.employees)
    actual = {(r[0], r[1]): r[2] for r in later.groupBy("branch_id", "issued_date").count().collect()}
    recent = with_loan_branch(past.where(F.col("issued_date") > F.lit(cut - dt.timedelta(days=56))), lib.employees)
    flat = {r[0]: r[1] / 56 for r in recent.groupBy("branch_id").count().collect()}
    days = [cut + dt.timedelta(days=i) for i in range(1, 15)]
    branches = {b for b, _ in forecast}
    err = sum(abs(forecast[(b, d)] - actual.get((b, d), 0)) for b in branches for d in days)
    err_flat = sum(abs(flat.get(b, 0) - actual.get((b, d), 0)) for b in branches for d in days)
    assert err < err_flat


def test_overdue_risk_reads_the_loans_once(spark, sf_small):
    lib, seen = Library(spark, sf_small), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    loans = lib.issued_status
    assert overdue_risk(loans.mapInArrow(counted, loans.schema), lib.return_status, lib.members).count() > 0
    assert seen.value == loans.count()


def test_recommendations_read_the_loans_once_and_fill_every_rank(spark, sf_small):
    lib, seen = Library(spark, sf_small), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    loans = lib.issued_status
    found = {}
    for r in book_recommendations(loans.mapInArrow(counted, loans.schema), lib.books, lib.members, k=4).collect():
        found.setdefault(r["member_id"], {})[r["rank"]] = (r["isbn"], r["score"])
    assert seen.value == loans.count()
    read = {tuple(r) for r in loans.select("issued_member_id", "issued_book_isbn").distinct().collect()}
    assert found
    for member, books in found.items():
        ranks = sorted(books)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 4
        assert not any((member, isbn) in read for isbn, _ in books.values())
        assert all(books[a][1] >= books[a + 1][1] for a in ranks[:-1])
