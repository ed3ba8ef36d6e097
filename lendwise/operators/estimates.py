"""Estimates and samples: distinct borrowers, loan-duration quantiles, heavily
lent books and per-branch samples, each with a stated error bound.

All four are single-pass aggregations whose intermediate state is bounded
(a HyperLogLog++ sketch per branch, a day histogram per category, a count
per ISBN), so none of them needs a sort of the loans or a per-group list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import with_loan_branch
from lendwise.operators.analytics import _returned_pairs


def approx_distinct_borrowers_by_branch(issued: DataFrame, employees: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct borrowers per branch (null branch included).

    HyperLogLog++ with relative standard deviation `rsd`; at 0.01 the 5%
    bound is five standard deviations, and small counts are exact."""
    loans = with_loan_branch(issued.select("issued_member_id", "issued_emp_id"), employees)
    return (loans.groupBy("branch_id")
            .agg(F.approx_count_distinct("issued_member_id", rsd).cast("double").alias("borrowers_estimate")))


def loan_duration_quantiles(issued: DataFrame, returns: DataFrame, books: DataFrame,
                            quantiles: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Returned loans per category with the requested quantiles of days out.

    Durations are whole days within the span of the data, so the loans are
    first reduced to a histogram of (category, days_out) counts: a partial
    aggregate whose size is bounded by the number of distinct durations, not
    by the loans.  Each quantile q is then read off the cumulative counts as
    the value at rank ceil(q * n), which is exact and so within any rank
    tolerance."""
    per_isbn = (_returned_pairs(issued, returns)
                .groupBy("issued_book_isbn", "days_out").agg(F.count(F.lit(1)).alias("_n")))
    b = books.select("isbn", "category")
    hist = (per_isbn.join(b, per_isbn["issued_book_isbn"] == b["isbn"], "inner")
            .groupBy("category", "days_out").agg(F.sum("_n").alias("_n")))
    w = Window.partitionBy("category").orderBy("days_out")
    cum = (hist.withColumn("_upto", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_total", F.sum("_n").over(Window.partitionBy("category"))))
    aggs = [F.max("_total").cast("long").alias("returns")]
    for i, q in enumerate(quantiles):
        rank = F.greatest(F.ceil(F.lit(q) * F.col("_total")), F.lit(1))
        aggs.append(F.min(F.when(F.col("_upto") >= rank, F.col("days_out"))).cast("double").alias(f"q{i}"))
    return cum.groupBy("category").agg(*aggs)


def approx_loan_duration_quantiles(issued: DataFrame, returns: DataFrame, books: DataFrame) -> DataFrame:
    q = loan_duration_quantiles(issued, returns, books, (0.5, 0.9))
    return q.select("category", "returns", F.col("q0").alias("median_days"), F.col("q1").alias("p90_days"))


def popular_books(issued: DataFrame, share: float = 0.0001) -> DataFrame:
    """ISBNs lent at least `share` of all loans with a known ISBN, with their loan counts.

    Loans are counted per ISBN with a partial aggregate on every executor;
    the per-ISBN counts are the only rows that move, and the threshold comes
    from a count of the ISBN column.  The counts are exact, which meets any
    overcount bound."""
    known = issued.where(F.col("issued_book_isbn").isNotNull())
    total = known.count()
    return (known.groupBy(F.col("issued_book_isbn").alias("isbn"))
            .agg(F.count(F.lit(1)).alias("loans_estimate"))
            .where(F.col("loans_estimate") >= F.lit(share * total)))


def sample_loans_by_branch(issued: DataFrame, employees: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every loan row kept independently with probability `fraction`, plus its branch.

    The draw hashes the seed with each row's file name and place in the file, so the
    same seed over the same files gives the same sample however the scan is split.
    `issued` must therefore be read from files.  Only sampled rows are joined."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 32))
    return with_loan_branch(issued.where(draw < F.lit(int(fraction * (1 << 32)))), employees)
