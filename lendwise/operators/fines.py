"""Late-fine assessment as a set-based job.

One fine per overdue open loan that has none yet.  The whole batch is decided
with joins and one aggregation, priced exactly in decimal, and numbered
densely after the greatest existing fine_id without a single-task window.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import as_date, open_loans
from lendwise.functions.sequence import dense_ids
from lendwise.schema import FINE_AMOUNT, FINES

MAX_FINE = Decimal("9999.99")
SENT_IDS = 200_000
"""Up to so many fined ids are sent to every task; more are shuffled with the loans."""


def _next_fine_id(fines: DataFrame) -> int:
    top = fines.agg(F.max("fine_id")).first()[0]
    return 1 if top is None else int(top) + 1


def _checked_amount(days_late, daily_rate: Decimal):
    amount = days_late.cast("decimal(12,0)") * F.lit(Decimal(daily_rate))
    return (F.when(amount > F.lit(MAX_FINE),
                   F.raise_error(F.concat(F.lit("fine amount over 9999.99 for loan "), F.col("issued_id"))))
            .otherwise(amount).cast(FINE_AMOUNT))


def overdue_first_issue(issued: DataFrame, returns: DataFrame, fines: DataFrame, cutoff: _dt.date) -> DataFrame:
    """(issued_id, d): open loans with no fine, d the earliest non-null issue
    date of the id's open rows, keeping ids with d before `cutoff`."""
    loans = issued.where(F.col("issued_date") < F.lit(cutoff)).select("issued_id", "issued_date")
    first = open_loans(loans, returns).groupBy("issued_id").agg(F.min("issued_date").alias("d"))
    return first.join(fines.select("issued_id"), "issued_id", "left_anti")


def new_late_fines(
    issued: DataFrame,
    returns: DataFrame,
    fines: DataFrame,
    as_of: _dt.date | str | None = None,
    loan_days: int = 30,
    grace_days: int = 30,
    daily_rate: Decimal | str | float = Decimal("1.00"),
    is_paid: bool | None = True,
) -> DataFrame:
    """One fine for every overdue open loan without one, priced
    (as_of - (d + loan_days)) * daily_rate and numbered after the existing fines."""
    today = as_date(as_of)
    rate = Decimal(str(daily_rate))
    # days_late > grace_days  <=>  d < today - loan_days - grace_days
    cutoff = today - _dt.timedelta(days=loan_days + grace_days)
    due = overdue_first_issue(issued, returns, fines, cutoff)
    days_late = F.datediff(F.lit(today), F.date_add("d", loan_days))
    new = due.select(
        "issued_id",
        F.lit(today).alias("fine_date"),
        _checked_amount(days_late, rate).alias("fine_amount"),
        F.lit(is_paid).cast("boolean").alias("is_paid"),
    )
    return dense_ids(new, ["issued_id"], _next_fine_id(fines), "fine_id").select(*FINES.columns)


def apply_late_fines(issued: DataFrame, returns: DataFrame, fines: DataFrame,
                     as_of: _dt.date | str | None = None, **rules) -> DataFrame:
    """The whole fines table after `new_late_fines` with the same rules."""
    return fines.select(*FINES.columns).unionByName(new_late_fines(issued, returns, fines, as_of, **rules))


def late_fines_daily_new(
    issued: DataFrame,
    returns: DataFrame,
    fines: DataFrame,
    first_day: _dt.date | str,
    last_day: _dt.date | str,
    loan_days: int = 30,
    grace_days: int = 30,
    daily_rate: Decimal | str | float = Decimal("1.00"),
    is_paid: bool | None = True,
) -> DataFrame:
    """The fines added by one `apply_late_fines` run per day from `first_day`
    to `last_day`, each run seeing the fines of the earlier ones.

    Computed in one pass: a loan first qualifies on day d + loan_days +
    grace_days + 1, so it is fined on the later of that day and `first_day`
    (if that is not after `last_day`), and later runs skip it.  Ids follow
    (fine_date, issued_id), the order in which the daily runs assign them."""
    first, last = as_date(first_day), as_date(last_day)
    rate = Decimal(str(daily_rate))
    cutoff = last - _dt.timedelta(days=loan_days + grace_days)
    due = overdue_first_issue(issued, returns, fines, cutoff)
    fine_date = F.greatest(F.lit(first), F.date_add("d", loan_days + grace_days + 1))
    new = (due.withColumn("fine_date", fine_date)
           .select("issued_id", "fine_date",
                   _checked_amount(F.datediff("fine_date", F.date_add("d", loan_days)), rate).alias("fine_amount"),
                   F.lit(is_paid).cast("boolean").alias("is_paid")))
    numbered = dense_ids(new, ["fine_date", "issued_id"], _next_fine_id(fines), "fine_id")
    return numbered.select(*FINES.columns)


def late_fines_daily_runs(issued: DataFrame, returns: DataFrame, fines: DataFrame,
                          first_day: _dt.date | str, last_day: _dt.date | str, **rules) -> DataFrame:
    """The whole fines table after the daily runs from `first_day` to `last_day`."""
    new = late_fines_daily_new(issued, returns, fines, first_day, last_day, **rules)
    return fines.select(*FINES.columns).unionByName(new)


def audit_fines(issued: DataFrame, returns: DataFrame, fines: DataFrame, loan_days: int = 30,
                grace_days: int = 30, daily_rate: Decimal | str | float = Decimal("1.00")) -> DataFrame:
    """fine_id, issued_id and problem for every rule of late-fine assessment that a fine breaks.

    Loans and returns are first cut down to those of fined ids, then reduced to one
    row per id, so repeated rows change nothing.  Only the fined ids are held in memory;
    the many loans and returns pass by them unsorted."""
    fined = fines.select("issued_id").distinct().hint("broadcast" if fines.count() <= SENT_IDS else "shuffle_hash")
    loans = (issued.join(fined, "issued_id", "left_semi").groupBy("issued_id")
             .agg(F.min("issued_date").alias("_d"), F.lit(True).alias("_known")))
    back = returns.join(fined, "issued_id", "left_semi").groupBy("issued_id").agg(F.min("return_date").alias("_back"))
    first = fines.groupBy("issued_id").agg(F.min("fine_id").alias("_first"))
    days_late = F.datediff("fine_date", F.date_add("_d", loan_days))
    problems = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), "unknown_loan"),
        F.when(F.col("_first") < F.col("fine_id"), "second_fine"),
        F.when(F.col("_back") < F.col("fine_date"), "already_returned"),
        F.when(days_late <= grace_days, "too_early"),
        F.when(F.col("fine_amount") != days_late.cast("decimal(12,0)") * F.lit(Decimal(str(daily_rate))), "wrong_amount")))
    return (fines.join(loans, "issued_id", "left").join(back, "issued_id", "left").join(first, "issued_id", "left")
            .select("fine_id", "issued_id", F.explode(problems).alias("problem")))
