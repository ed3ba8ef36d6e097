"""Addresses over time, copies out at the same time, and loans without names."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import month_text, with_loan_branch
from lendwise.operators.changes import dedupe_by_key


def member_address_history(members: DataFrame, updates: DataFrame) -> DataFrame:
    """member_id, member_address, valid_from and valid_to of every address that was valid at some time.

    At any time the change with the greatest change_id so far holds, so a change that comes
    with or after one with a greater id is never valid.  Before its first change a member has the
    address in `members`."""
    by_time = Window.partitionBy("member_id").orderBy("changed_at")
    valid = (updates.select("member_id", "change_id", "member_address", "changed_at").distinct()
             .withColumn("_latest", F.max("change_id").over(by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
             .where(F.col("change_id") == F.col("_latest")))
    changes = valid.join(members.select("member_id").distinct(), "member_id", "left_semi").select(
        "member_id", "member_address", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(by_time).alias("valid_to"))
    first = updates.groupBy("member_id").agg(F.min("changed_at").alias("valid_to"))
    return (members.join(first, "member_id", "left")
            .select("member_id", "member_address", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to").union(changes))


def copies_needed(issued: DataFrame, returns: DataFrame) -> DataFrame:
    """isbn, copies, peak_day and loans: how many of a book's loans were out on one day at most, and when first.

    A loan is out from its issue to its first return on or after that day, both included, or for
    good if it has no return.  Loans whose returns all lack such a date are left out, as are loan ids held
    by differing rows.  Days are counted up per book first, so a bestseller is no larger than its days."""
    loans = (dedupe_by_key(issued, "issued_id").clean.where("issued_id is not null and issued_date is not null and issued_book_isbn is not null")
             .select("issued_id", "issued_date", F.col("issued_book_isbn").alias("isbn")))
    back = returns.select("issued_id", F.lit(True).alias("_back"), "return_date").distinct()
    out = (loans.join(back, "issued_id", "left").groupBy("issued_id", "isbn", "issued_date")
           .agg(F.bool_or("_back").alias("_back"), F.min(F.when(F.col("return_date") >= F.col("issued_date"), F.col("return_date"))).alias("_until"))
           .where("_back is null or _until is not null"))
    steps = out.select("isbn", F.explode(F.array(
        F.struct(F.col("issued_date").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("_until", 1).alias("day"), F.lit(-1).alias("step")))).alias("_s")).select("isbn", "_s.*").where("day is not null")
    daily = steps.groupBy("isbn", "day").agg(F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("loans"))
    so_far = Window.partitionBy("isbn").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.withColumn("out", F.sum("change").over(so_far)).groupBy("isbn")
            .agg(F.max(F.struct("out", (-F.unix_date("day")).alias("_early"))).alias("_peak"), F.sum("loans").alias("loans"))
            .select("isbn", F.col("_peak.out").alias("copies"), F.date_from_unix_date(-F.col("_peak._early")).alias("peak_day"), "loans"))


def keyed_digest(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text, in hex: nobody without the secret can work it out or turn it around."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def anonymous_loans(issued: DataFrame, employees: DataFrame, secret: str) -> DataFrame:
    """reader, branch_id, issued_month and isbn of every loan row.  A reader stands for one member id,
    the same in every run with the same secret."""
    return with_loan_branch(issued, employees).select(
        keyed_digest(F.col("issued_member_id"), secret).alias("reader"), "branch_id",
        month_text("issued_date").alias("issued_month"), F.col("issued_book_isbn").alias("isbn"))
