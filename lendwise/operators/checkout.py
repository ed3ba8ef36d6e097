"""Batch checkout: decide many checkout requests as if processed one by one.

Processing requests one at a time in request_seq order lends each available
book to its first valid request and lets a proposed loan id be used once.
The batch form reaches the same decisions with set operations:

1. Facts that do not depend on other requests are joined in once: is the
   book available (every books row of the ISBN has status exactly 'yes'), is
   the request valid on its own (loan id present and new, member and employee
   known or null, values within their limits).
2. Requests that pass both compete for two resources, their ISBN and their
   proposed loan id.  A competing request that is the earliest remaining one
   for both its ISBN and its loan id is certainly lent in the one-by-one
   order, since every earlier request touching either resource lost.  Such
   requests win, the requests sharing a resource with a winner drop out, and
   the rounds repeat until no competitor is left.  The first round settles
   almost every request; each round is two aggregations and two joins, and a
   hot ISBN is just one group of a partial aggregate, never a serial scan.
3. A request that did not win is `not_available` if its book was lent to an
   earlier request (or is unknown or unavailable) and `rejected` otherwise.
   The same joins tell the reason.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import as_date, trimmed_length
from lendwise.schema import BOOKS, CHECKOUT_REQUESTS, ISSUED_STATUS
from lendwise.session import ensure_checkpoint_dir

REQUEST_COLUMNS = ["request_seq", "issued_id", "member_id", "isbn", "emp_id"]


@dataclass
class Checkout:
    outcomes: DataFrame      # request_seq, issued_id, isbn, outcome
    refusals: DataFrame      # request_seq, outcome, reason, taken_by of requests not issued
    new_loans: DataFrame     # the loans that the batch adds
    issued: DataFrame        # loans after checkout
    books: DataFrame         # books after checkout (lent ISBNs marked 'no')
    rounds: int


def _wanted_books(books: DataFrame, wanted: DataFrame) -> DataFrame:
    """_book, _available and _title of the `wanted` ISBNs that books has; available
    when every row of the ISBN has status exactly 'yes'."""
    return (books.join(wanted, "isbn", "left_semi").groupBy(F.col("isbn").alias("_book"))
            .agg(F.bool_and(F.coalesce(F.col("status") == "yes", F.lit(False))).alias("_available"),
                 F.min("book_title").alias("_title")))


def _with_faults(req: DataFrame, issued: DataFrame, members: DataFrame, employees: DataFrame) -> DataFrame:
    """Adds what is wrong with each request whatever the others do: `_id_fault`, about
    its values and loan id, and `_party_fault`, about its member and employee."""
    # Only the keys that the batch mentions are looked up: the loans, members
    # and employees are first cut down to those keys by semi joins, so the
    # distinct runs over a handful of matches, not over all loans.
    def present(table: DataFrame, col: str, req_col: str, alias: str) -> DataFrame:
        keys = req.where(F.col(req_col).isNotNull()).select(F.col(req_col).alias(col)).distinct()
        return table.select(col).join(keys, col, "left_semi").distinct().select(F.col(col).alias(alias))

    used = present(issued, "issued_id", "issued_id", "_used")
    mem = present(members, "member_id", "member_id", "_mem")
    emp = present(employees, "emp_id", "emp_id", "_emp")
    r = (req.join(used, req["issued_id"] == used["_used"], "left")
         .join(mem, req["member_id"] == mem["_mem"], "left")
         .join(emp, req["emp_id"] == emp["_emp"], "left"))
    too_long = F.lit(False)
    for c, n in CHECKOUT_REQUESTS.limits.items():
        too_long = too_long | F.coalesce(trimmed_length(c) > n, F.lit(False))
    id_fault = (F.when(too_long, "too_long").when(F.col("issued_id").isNull(), "no_loan_id")
                .when(F.col("_used").isNotNull(), "loan_id_used"))
    party_fault = (F.when(F.col("member_id").isNotNull() & F.col("_mem").isNull(), "unknown_member")
                   .when(F.col("emp_id").isNotNull() & F.col("_emp").isNull(), "unknown_employee"))
    return r.select(*req.columns, id_fault.alias("_id_fault"), party_fault.alias("_party_fault"))


def _winners(candidates: DataFrame) -> tuple[DataFrame, int]:
    """The requests lent in one-by-one order among `candidates` (request_seq,
    isbn, issued_id), each of which is valid on its own for an available book.
    Every round settles the first request that remains, so the rounds end."""
    spark = candidates.sparkSession
    ensure_checkpoint_dir(spark)
    remaining = candidates.select("request_seq", "isbn", "issued_id").checkpoint()
    won: DataFrame | None = None
    rounds = 0
    while True:
        rounds += 1
        by_isbn = remaining.groupBy("isbn").agg(F.min("request_seq").alias("_first_for_isbn"))
        by_id = remaining.groupBy("issued_id").agg(F.min("request_seq").alias("_first_for_id"))
        chosen = (remaining.join(by_isbn, "isbn").join(by_id, "issued_id")
                  .where((F.col("request_seq") == F.col("_first_for_isbn"))
                         & (F.col("request_seq") == F.col("_first_for_id")))
                  .select("request_seq", "isbn", "issued_id")
                  .checkpoint())
        if chosen.isEmpty():
            break
        won = chosen if won is None else won.unionByName(chosen)
        remaining = (remaining.join(chosen.select("isbn"), "isbn", "left_anti")
                     .join(chosen.select("issued_id"), "issued_id", "left_anti")
                     .checkpoint())
        if remaining.isEmpty():
            break
    if won is None:
        won = candidates.select("request_seq", "isbn", "issued_id").limit(0)
    return won, rounds


def decide_requests(
    requests: DataFrame,
    books: DataFrame,
    issued: DataFrame,
    members: DataFrame,
    employees: DataFrame,
) -> tuple[DataFrame, int]:
    """The requests with outcome, reason (null when issued), taken_by (the request that
    got the book before) and the book's title; and the number of rounds."""
    dup = requests.groupBy("request_seq").count().where("count > 1").limit(1)
    if not dup.isEmpty():
        raise ValueError("request_seq must be unique within a batch")
    req = requests.select(*REQUEST_COLUMNS)
    wanted = _wanted_books(books, req.where(F.col("isbn").isNotNull()).select("isbn").distinct())
    r = _with_faults(req, issued, members, employees)
    r = r.join(wanted, r["isbn"] == wanted["_book"], "left").checkpoint()
    winners, rounds = _winners(r.where(F.col("_available") & F.col("_id_fault").isNull() & F.col("_party_fault").isNull()))
    # Each book and each loan id has at most one winner.
    by_book = winners.select(F.col("isbn").alias("_won_isbn"), F.col("request_seq").alias("_book_seq"))
    by_id = winners.select(F.col("issued_id").alias("_won_id"), F.col("request_seq").alias("_id_seq"))
    unavailable = (F.when(F.col("isbn").isNull(), "no_isbn").when(F.col("_book").isNull(), "unknown_isbn")
                   .when(~F.col("_available"), "book_status")
                   .when(F.col("_book_seq") < F.col("request_seq"), "taken"))
    invalid = F.coalesce("_id_fault", F.when(F.col("_id_seq") < F.col("request_seq"), "loan_id_used"), "_party_fault")
    decided = (r.join(by_book, r["isbn"] == by_book["_won_isbn"], "left")
               .join(by_id, r["issued_id"] == by_id["_won_id"], "left")
               .withColumn("_unavailable", unavailable)
               .withColumn("reason", F.coalesce("_unavailable", invalid))
               .withColumn("outcome", F.when(F.col("_unavailable").isNotNull(), "not_available")
                           .when(F.col("reason").isNotNull(), "rejected").otherwise("issued"))
               .withColumn("taken_by", F.when(F.col("reason") == "taken", F.col("_book_seq"))))
    return decided.select(*REQUEST_COLUMNS, "outcome", "reason", "taken_by", "_title"), rounds


def issue_books(
    requests: DataFrame,
    books: DataFrame,
    issued: DataFrame,
    members: DataFrame,
    employees: DataFrame,
    as_of: _dt.date | str | None = None,
) -> Checkout:
    """Decide the batch and derive the new loans and books tables from that one decision."""
    today = as_date(as_of)
    decided, rounds = decide_requests(requests, books, issued, members, employees)
    decided = decided.checkpoint()
    lent = decided.where("outcome = 'issued'")
    new_loans = lent.select(
        F.col("issued_id"), F.col("member_id").alias("issued_member_id"),
        F.col("_title").alias("issued_book_name"), F.lit(today).alias("issued_date"),
        F.col("isbn").alias("issued_book_isbn"), F.col("emp_id").alias("issued_emp_id"))
    lent_isbns = lent.select(F.col("isbn").alias("_lent"))
    new_books = (books.join(lent_isbns, books["isbn"] == lent_isbns["_lent"], "left")
                 .withColumn("status", F.when(F.col("_lent").isNotNull(), F.lit("no")).otherwise(F.col("status")))
                 .select(*BOOKS.columns))
    return Checkout(
        outcomes=decided.select("request_seq", "issued_id", "isbn", "outcome"),
        refusals=decided.where("outcome != 'issued'").select("request_seq", "outcome", "reason", "taken_by"),
        new_loans=new_loans,
        issued=issued.select(*ISSUED_STATUS.columns).unionByName(new_loans),
        books=new_books,
        rounds=rounds)
