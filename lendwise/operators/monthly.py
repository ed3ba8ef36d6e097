"""Three reports kept current month by month.

The reports are sums, so a month's delivery only adds to them.  New loans add to the
income of categories and to the counts of books.  For branches, a return also changes
the figures of its loan, which may be from an earlier month; for this, a few sums per
loan id are kept from every delivery, and only those of ids that the month mentions are
looked up again.  Earlier loans are never joined to books or employees anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INCOME = "category string, total_income double, books_quantity long"
BRANCHES = "branch_id string, books_issued long, books_returned long, books_not_returned long, revenue double"
BOOKS = "isbn string, book_title string, book_count long"
REPORTS = {"income_by_category": INCOME, "branch_performance": BRANCHES, "book_issued_count": BOOKS}
KEYS = {"income_by_category": ["category"], "branch_performance": ["branch_id"], "book_issued_count": ["isbn", "book_title"]}

LOAN_SUMS = "issued_id string, branch_id string, pairs long, priced long, income double"
RETURN_SUMS = "issued_id string, returns long"


def _with_earlier(new: DataFrame, earlier: DataFrame, ids: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of the new rows and, for the same ids, of earlier ones, side by side as new_x and old_x."""
    values = [c for c in new.columns if c not in keys]
    both = (new.select(*keys, *[F.col(c).alias(f"new_{c}") for c in values], *[F.lit(None).alias(f"old_{c}") for c in values])
            .union(earlier.join(ids, "issued_id", "left_semi")
                   .select(*keys, *[F.lit(None).alias(f"new_{c}") for c in values], *[F.col(c).alias(f"old_{c}") for c in values])))
    return both.groupBy(*keys).agg(*[F.coalesce(F.sum(f"{when}_{c}"), F.lit(0)).alias(f"{when}_{c}")
                                     for c in values for when in ("new", "old")])


def sold_books(loans: DataFrame, books: DataFrame) -> DataFrame:
    """The loans of a delivery with title, category and price of their books."""
    return loans.join(books.select("isbn", "book_title", "category", "rental_price"), F.col("issued_book_isbn") == F.col("isbn"))


def added_to_income(sold: DataFrame) -> DataFrame:
    return sold.groupBy("category").agg(F.sum("rental_price").alias("total_income"), F.count(F.lit(1)).alias("books_quantity"))


def added_to_books(sold: DataFrame) -> DataFrame:
    return sold.groupBy("isbn", "book_title").agg(F.count("issued_id").alias("book_count"))


def sums_by_loan(sold: DataFrame, employees: DataFrame, branch: DataFrame) -> DataFrame:
    """What later deliveries need to know of these loans (`LOAN_SUMS`)."""
    staff = employees.join(branch.select("branch_id"), "branch_id").select("emp_id", "branch_id")
    return (sold.join(staff, F.col("issued_emp_id") == F.col("emp_id")).groupBy("issued_id", "branch_id")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count("rental_price").alias("priced"),
                 F.coalesce(F.sum("rental_price"), F.lit(0.0)).alias("income")))


def sums_by_return(returns: DataFrame) -> DataFrame:
    return returns.groupBy("issued_id").agg(F.count(F.lit(1)).alias("returns"))


def added_to_branches(loan_sums: DataFrame, return_sums: DataFrame, earlier_loans: DataFrame, earlier_returns: DataFrame) -> DataFrame:
    """What a delivery changes in branch_performance, from its sums and those of all earlier ones."""
    ids = loan_sums.select("issued_id").union(return_sums.select("issued_id")).distinct()
    found = (_with_earlier(loan_sums, earlier_loans, ids, ["issued_id", "branch_id"])
             .join(_with_earlier(return_sums, earlier_returns, ids, ["issued_id"]), "issued_id", "left")
             .na.fill(0, ["new_returns", "old_returns"]))

    def change(figure) -> Column:
        """The figure with this delivery less the figure before it."""
        total = {c: F.col(f"old_{c}") + F.col(f"new_{c}") for c in ("pairs", "priced", "income", "returns")}
        return F.sum(figure(total) - figure({c: F.col(f"old_{c}") for c in total}))

    # a loan counts once for each of its returns, and once if it has none
    return (found.groupBy("branch_id").agg(
        change(lambda x: x["pairs"] * F.greatest(x["returns"], F.lit(1))).alias("books_issued"),
        change(lambda x: x["pairs"] * x["returns"]).alias("books_returned"),
        change(lambda x: F.when(x["returns"] == 0, x["pairs"]).otherwise(0)).alias("books_not_returned"),
        change(lambda x: x["income"] * x["returns"]).alias("revenue"),
        change(lambda x: x["priced"] * x["returns"]).alias("priced"))
        .withColumn("revenue", F.when(F.col("priced") > 0, F.col("revenue"))).drop("priced"))


def merged(name: str, report: DataFrame, added: DataFrame) -> DataFrame:
    """A report with what a delivery adds to it."""
    values = [c for c in report.columns if c not in KEYS[name]]
    return report.unionByName(added).groupBy(*KEYS[name]).agg(*[F.sum(c).alias(c) for c in values])


def totals(name: str, report: DataFrame) -> DataFrame:
    """One row: report, rows, loans and income."""
    loans = {"income_by_category": "books_quantity", "branch_performance": "books_issued", "book_issued_count": "book_count"}[name]
    income = {"income_by_category": F.sum("total_income"), "branch_performance": F.sum("revenue")}.get(name, F.lit(None))
    return report.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"),
                      F.coalesce(F.sum(loans), F.lit(0)).alias("loans"), income.cast("double").alias("income"))
