"""Learned models over circulation history: late-return risk, book
recommendations and loan demand forecasts.

All three are Spark ML or DataFrame jobs.  History features are built per
calendar month: events are counted per (key, month), expanded over the
bounded month calendar of the data, and accumulated with a window per key
whose length is the number of months, so a member or book with a huge
history still costs one short window.  A loan issued in month m only sees
months before m, so no feature uses anything dated on or after its issue.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.columns import as_date, with_loan_branch
from lendwise.functions.sequence import number_in_order
from lendwise.session import ensure_checkpoint_dir

LATE_AFTER_DAYS = 30


def _month_index(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c) - 1


def loan_facts(issued: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per issued_id: earliest issue date and the attributes of that
    row, first return date (null if none), whether any return row exists."""
    first_row = F.struct("issued_member_id", "issued_book_isbn", "issued_emp_id")
    loans = (issued.groupBy("issued_id")
             .agg(F.min("issued_date").alias("d"),
                  F.min_by(first_row, F.coalesce(F.col("issued_date"), F.lit(_dt.date(9999, 12, 31))))
                  .alias("_row"))
             .select("issued_id", "d", "_row.*"))
    ret = (returns.groupBy("issued_id")
           .agg(F.min("return_date").alias("r")).withColumn("_has_return", F.lit(True)))
    return (loans.join(ret, "issued_id", "left")
            .withColumn("_has_return", F.coalesce("_has_return", F.lit(False))))


def _history(labelled: DataFrame, facts: DataFrame, key: str, prefix: str) -> DataFrame:
    """(key, month, {prefix}_n, {prefix}_late): returned and late loans of the
    key in all months before `month`, for the months in which it has loans."""
    events = (labelled.where(F.col(key).isNotNull())
              .select(key, _month_index("r").alias("month"), F.lit(1).alias("_n"), F.col("label_late").cast("int").alias("_late")))
    asked = facts.where(F.col(key).isNotNull()).select(key, "month", F.lit(0).alias("_n"), F.lit(0).alias("_late"))
    monthly = events.unionByName(asked).groupBy(key, "month").agg(F.sum("_n").alias("_n"), F.sum("_late").alias("_late"))
    before = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return monthly.select(
        key, "month",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(f"{prefix}_n"),
        F.coalesce(F.sum("_late").over(before), F.lit(0)).alias(f"{prefix}_late"))


def risk_features(facts: DataFrame, members: DataFrame, labelled: DataFrame) -> DataFrame:
    """`facts` with the features of each loan.  Joins carry whole numbers, which take
    little room in a shuffle; rates are worked out after the last one."""
    out = facts = facts.withColumn("month", _month_index("d"))
    keys = (("issued_member_id", "mem"), ("issued_book_isbn", "book"), ("issued_emp_id", "emp"))
    for key, prefix in keys:
        hist = _history(labelled, facts, key, prefix)
        if prefix == "mem":  # joined here, the registration needs no pass of its own over the loans
            registered = members.groupBy(F.col("member_id").alias(key)).agg(F.first("reg_date").alias("reg_date"))
            hist = hist.join(registered, key, "left")
        out = out.join(hist, [key, "month"], "left")
    # The late rate of all loans returned in earlier months: one row per month.
    everyone = _history(labelled.withColumn("_all", F.lit(1)), facts.withColumn("_all", F.lit(1)), "_all", "all")
    out = out.join(F.broadcast(everyone.select("month", F.coalesce(F.try_divide("all_late", "all_n"), F.lit(0.0)).alias("_prior"))),
                   "month", "left")
    prior = F.coalesce("_prior", F.lit(0.0))
    for _, prefix in keys:
        n, late = F.coalesce(F.col(f"{prefix}_n"), F.lit(0)), F.coalesce(F.col(f"{prefix}_late"), F.lit(0))
        # Smoothed late rate: the prior counts as five earlier returns.
        out = (out.withColumn(f"{prefix}_rate", (late + F.lit(5) * prior) / (n + F.lit(5.0)))
               .withColumn(f"{prefix}_log_n", F.log1p(n.cast("double"))))
    return (out.withColumn("tenure_years",
                           F.coalesce(F.datediff("d", "reg_date") / F.lit(365.0), F.lit(0.0)))
            .withColumn("season", F.coalesce(F.month("d") - 1, F.lit(0)))
            .withColumn("weekday", F.coalesce(F.dayofweek("d") - 1, F.lit(0))))


FEATURES = ["mem_rate", "mem_log_n", "book_rate", "book_log_n", "emp_rate", "emp_log_n", "tenure_years"]


def overdue_risk(
    issued: DataFrame,
    returns: DataFrame,
    members: DataFrame,
    train_before: _dt.date | str = "2024-03-01",
    late_after_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """late_probability for every labelled loan issued on or after
    `train_before` and every open loan, from a logistic regression trained on
    the labelled loans issued before it.

    A loan is labelled when it has an issue date and a dated return; it is
    late when its first return came more than `late_after_days` after issue."""
    cut = as_date(train_before)
    ensure_checkpoint_dir(issued.sparkSession)
    # Loans and returns are matched once; every history reads the result.  The label
    # is null without both dates.
    facts = (loan_facts(issued, returns)
             .withColumn("label_late", F.datediff("r", "d") > F.lit(late_after_days)).checkpoint())
    feats = risk_features(facts, members, facts.where("label_late is not null"))
    # The features feed several fitting passes and the scoring; compute them
    # once and cut the lineage so a lost executor does not redo the joins.
    feats = feats.select("issued_id", "d", "_has_return", "label_late", "season", "weekday", *FEATURES).checkpoint()

    encoder = OneHotEncoder(inputCols=["season", "weekday"], outputCols=["season_vec", "weekday_vec"],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES + ["season_vec", "weekday_vec"], outputCol="raw",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    train = (feats.where(F.col("label_late").isNotNull() & (F.col("d") < F.lit(cut)))
             .withColumn("label", F.col("label_late").cast("double")))
    model = Pipeline(stages=[encoder, assembler, scaler, lr]).fit(train)

    scored_rows = feats.where(
        (F.col("label_late").isNotNull() & (F.col("d") >= F.lit(cut))) | ~F.col("_has_return"))
    return (model.transform(scored_rows)
            .select("issued_id", vector_to_array("probability")[1].alias("late_probability")))


TASTE_GROUPS = 24
"""Groups of members with similar taste, whatever their number."""


def book_recommendations(
    issued: DataFrame, books: DataFrame, members: DataFrame, k: int = 10, clusters: int = TASTE_GROUPS,
    rank: int = 16, seed: int = 7,
) -> DataFrame:
    """Up to `k` unread books per member, the most borrowed among members with
    similar borrowing histories.

    1. Implicit-feedback matrix factorisation (ALS) of who borrowed what gives
       each member a taste vector; k-means groups members by those vectors.
    2. Within each group, books are ranked by how many of its members
       borrowed them (then by loans, then ISBN).
    3. In the ranking of its group, a member has read the books in some slots.
       The first `k` slots between and after these are the suggestions.  Nothing
       scores every member against every book; the work is linear in the loans.

    Members and books are numbered with the balanced numbering, not a
    driver-side index, and loans carry only these numbers through the shuffles.
    Members who never borrowed get no suggestions."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    known_members = number_in_order(members.select("member_id").distinct(), ["member_id"], number_col="member")
    known_books = number_in_order(books.groupBy("isbn").agg(F.min("book_title").alias("book_title")), ["isbn"], number_col="item")
    borrowed = (issued.select(F.col("issued_member_id").alias("member_id"), F.col("issued_book_isbn").alias("isbn"))
                .join(known_members, "member_id").select("member", "isbn")
                .join(known_books.select("isbn", "item"), "isbn")
                .groupBy("member", "item").agg(F.count(F.lit(1)).alias("times")).checkpoint())
    # The factorisation starts from vectors drawn by number, so those who borrowed are numbered without gaps.
    borrowers = number_in_order(borrowed.select("member").distinct(), ["member"], number_col="user")
    ratings = borrowed.join(borrowers, "member").select("user", "item", "times").checkpoint()

    als = ALS(userCol="user", itemCol="item", ratingCol="times", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.05, alpha=10.0, seed=seed)
    tastes = (als.fit(ratings).userFactors
              .select(F.col("id").alias("user"), array_to_vector("features").alias("taste")))
    groups = (KMeans(k=clusters, seed=seed, featuresCol="taste", predictionCol="group").fit(tastes)
              .transform(tastes).select("user", "group"))

    in_group = ratings.join(groups, "user")
    ranking = (in_group.groupBy("group", "item")
               .agg((-F.count(F.lit(1))).alias("_borrowers"), (-F.sum("times")).alias("_loans")))
    ranking = number_in_order(ranking, ["_borrowers", "_loans", "item"], ["group"], number_col="slot")

    # Each member's read slots, after a slot 0 that holds no book.  With n books read up to
    # a slot, the suggestion in a later slot s, before the next one read, has rank s - n.
    read = (in_group.join(ranking.select("group", "item", "slot"), ["group", "item"]).select("user", "group", "slot")
            .unionByName(groups.select("user", "group", F.lit(0).alias("slot"))))
    by_slot = Window.partitionBy("user").orderBy("slot")
    unread = (read.withColumns({"n": F.row_number().over(by_slot) - 1, "next": F.lead("slot").over(by_slot)})
              .withColumn("last", F.least(F.col("next") - 1, F.col("n") + k))
              .where(F.col("last") > F.col("slot"))
              .select("user", "group", "n", F.explode(F.sequence(F.col("slot") + 1, "last")).alias("slot")))
    member_ids = borrowers.join(known_members, "member").select("user", "member_id")
    return (unread.join(member_ids, "user")
            .select("member_id", "group", "slot", (F.col("slot") - F.col("n")).alias("rank"))
            .join(ranking.select("group", "slot", "item", "_borrowers"), ["group", "slot"])
            .join(known_books, "item")
            .select("member_id", F.col("rank").cast("int"), "isbn", "book_title",
                    (-F.col("_borrowers")).cast("double").alias("score")))


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """A left join on `keys` in which null equals null."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = [left[k].eqNullSafe(right[f"_right_{k}"]) for k in keys]
    return left.join(right, on, "left").drop(*[f"_right_{k}" for k in keys])


def loan_demand_forecast(issued: DataFrame, employees: DataFrame, horizon: int = 14, weeks: int = 8) -> DataFrame:
    """Daily loans per branch for the `horizon` days after the last issue date.

    Seasonal-naive with level adjustment: the forecast for a day is the mean of
    that weekday over the last `weeks` weeks, scaled by the ratio of the last
    four weeks' volume to the mean four-week volume of the whole window.  The
    daily series is made dense over the calendar first, so days without loans
    count as zero."""
    loans = with_loan_branch(issued.where(F.col("issued_date").isNotNull())
                             .select("issued_date", "issued_emp_id"), employees)
    daily = loans.groupBy("branch_id", F.col("issued_date").alias("day")).agg(F.count(F.lit(1)).alias("loans"))
    last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        return daily.select("branch_id", F.col("day"), F.col("loans").cast("double").alias("forecast_loans")).limit(0)
    first_day = last_day - _dt.timedelta(days=7 * weeks - 1)
    branches = daily.select("branch_id").distinct()
    calendar = branches.select("branch_id", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    window = (_null_safe(calendar, daily, ["branch_id", "day"]).fillna(0, subset=["loans"])
              .withColumn("weekday", F.dayofweek("day")))
    recent_start = last_day - _dt.timedelta(days=27)
    level = (window.groupBy("branch_id")
             .agg(F.try_divide(F.sum(F.when(F.col("day") >= F.lit(recent_start), F.col("loans"))),
                               F.sum("loans") / F.lit(weeks / 4.0)).alias("_level")))
    by_weekday = window.groupBy("branch_id", "weekday").agg(F.avg("loans").alias("_base"))
    future = branches.select("branch_id", F.explode(F.sequence(F.lit(last_day + _dt.timedelta(days=1)),
                                                               F.lit(last_day + _dt.timedelta(days=horizon))))
                             .alias("day")).withColumn("weekday", F.dayofweek("day"))
    return (_null_safe(_null_safe(future, by_weekday, ["branch_id", "weekday"]), level, ["branch_id"])
            .select("branch_id", "day",
                    (F.coalesce("_base", F.lit(0.0)) * F.coalesce("_level", F.lit(1.0))).cast("double")
                    .alias("forecast_loans")))
