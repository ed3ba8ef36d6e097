"""End-to-end runs: the daily analysis job and the catalogue and circulation change job."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions.columns import as_date
from lendwise.operators import changes, checkout, fines, reports
from lendwise.plans.queries import AS_OF
from lendwise.sources.tables import Library, TableStore, table_path

_STEP_REPORT = T.StructType([T.StructField("step", T.StringType()), T.StructField("rows", T.LongType())])
_CHANGE_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_after", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_updated", T.LongType()),
    T.StructField("rows_deleted", T.LongType()),
])


def analysis_run(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Run the day's reports, snapshots, fine assessment and checkout in order.

    Every step reads the tables as given, so a rerun for the same day
    computes the same results; each written table goes to a version named
    after the day, so a rerun after a stop rewrites it instead of adding a
    second fine or a second loan."""
    today = as_date(as_of)
    lib = Library(spark, data_dir)
    store = TableStore.for_data(spark, data_dir)
    day = today.isoformat()
    steps: list[tuple[str, DataFrame]] = [
        ("books_in_category", reports.books_in_category(lib.books)),
        ("income_by_category", reports.income_by_category(lib.books, lib.issued_status)),
        ("members_registered", reports.members_registered(lib.members)),
        ("employee_managers", reports.employee_managers(lib.employees, lib.branch)),
        ("expensive_books", store.save_snapshot(reports.expensive_books(lib.books), "expensive_books", day)),
        ("unreturned_books", reports.unreturned_books(lib.issued_status, lib.books, lib.return_status)),
        ("overdue_loans", reports.overdue_loans(lib.issued_status, lib.return_status, lib.members, lib.books,
                                                as_of=today)),
    ]
    new_fines = fines.apply_late_fines(lib.issued_status, lib.return_status, lib.fines, as_of=today)
    store.write({"fines": new_fines}, f"daily-{day}")
    steps.append(("apply_late_fines", store.read("fines", f"daily-{day}")))
    steps += [
        ("branch_performance", reports.branch_performance(lib.branch, lib.employees, lib.issued_status,
                                                          lib.return_status, lib.books)),
        ("active_members", store.save_snapshot(reports.active_members(lib.members, lib.issued_status),
                                               "active_members", day)),
        ("top_employees", reports.top_employees(lib.employees, lib.issued_status, lib.books)),
    ]
    result = checkout.issue_books(lib.checkout_requests, lib.books, lib.issued_status, lib.members,
                                  lib.employees, as_of=today)
    store.write({"checkout_outcomes": result.outcomes, "checkout_refusals": result.refusals, "issued_status": result.issued, "books": result.books},
                f"daily-{day}")
    steps.append(("issue_books", store.read("checkout_outcomes", f"daily-{day}")))
    # Every write above happened in step order; counting the results only
    # reads, so the counts run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(lambda step: (step[0], step[1].count()), steps))
    return spark.createDataFrame(counts, _STEP_REPORT)


def run_analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_run(spark, data_dir, AS_OF)


def apply_circulation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add arriving books (all or nothing), apply address changes, and delete
    cancelled loans with their fines; commit the four tables together."""
    lib = Library(spark, data_dir)
    store = TableStore.for_data(spark, data_dir)
    version = "circulation-changes"

    batch = changes.insert_new_books(lib.books, lib.book_arrivals)
    update = changes.update_member_addresses(lib.members, lib.member_updates)
    delete = changes.delete_cancelled_loans(lib.issued_status, lib.loan_cancellations, lib.return_status, lib.fines)

    store.write({
        "books": batch.books,
        "members": update.members,
        "issued_status": delete.issued,
        "fines": delete.fines,
        "book_arrival_violations": batch.violations,
        "unmatched_member_updates": update.unmatched,
        "blocked_cancellations": delete.blocked,
    }, version)

    books_before = lib.books.count()
    inserted = lib.book_arrivals.count() if batch.accepted else 0
    old = lib.members.select("member_id", F.col("member_address").alias("_old"))
    new = store.read("members", version).select(F.col("member_id").alias("_mid"), "member_address")
    updated = (old.join(new, old["member_id"] == new["_mid"], "inner")
               .where(~F.col("_old").eqNullSafe(F.col("member_address"))).count())
    members_before = lib.members.count()
    rows = [
        ("books", books_before, store.read("books", version).count(), inserted, 0, 0),
        ("members", members_before, store.read("members", version).count(), 0, updated, 0),
    ]
    for name in ("issued_status", "fines"):
        before = lib.table(name).count()
        after = store.read(name, version).count()
        rows.append((name, before, after, 0, 0, before - after))
    return spark.createDataFrame(rows, _CHANGE_REPORT)


_DAY_REPORT = ("day date, requests long, issued long, not_available long, rejected long, fines_added long, "
               "amount_added decimal(16,2)")


def library_days(spark: SparkSession, data_dir: str, first_day: _dt.date | str, last_day: _dt.date | str) -> DataFrame:
    """Check out each day's requests, then assess late fines, every day continuing from
    the loans, books and fines that the day before left.

    A day adds its new loans and fines to the folders of the day before, rewrites
    books, and commits all together under a version of its own.  After a stop the
    run goes on with the first day without a version; once all days are finished, a
    new run starts over from the tables as given and gives the same results."""
    first, last = as_date(first_day), as_date(last_day)
    lib, store = Library(spark, data_dir), TableStore.for_data(spark, data_dir)
    days = [first + _dt.timedelta(days=k) for k in range((last - first).days + 1)]
    versions = [f"library-days-from-{first.isoformat()}-{day.isoformat()}" for day in days]
    done = 0
    while done < len(days) and store.paths("library_days", versions[done]):
        done += 1
    if done == len(days):
        done = 0
    tables = ("issued_status", "books", "fines")
    if done:
        paths = {name: store.paths(name, versions[done - 1]) for name in (*tables, "library_days")}
    else:
        paths = {name: [table_path(data_dir, name)] for name in tables} | {"library_days": []}

    for day, version in list(zip(days, versions, strict=True))[done:]:
        issued, books, old_fines = [store.read_paths(name, paths[name]) for name in tables]
        start = _dt.datetime.combine(day, _dt.time(), _dt.timezone.utc)
        requests = lib.checkout_requests.where((F.col("requested_at") >= F.lit(start))
                                               & (F.col("requested_at") < F.lit(start + _dt.timedelta(days=1))))
        result = checkout.issue_books(requests, books, issued, lib.members, lib.employees, as_of=day)
        new = store.write_unpublished({"issued_status": result.new_loans, "books": result.books,
                                       "checkout_outcomes": result.outcomes})
        loans = paths["issued_status"] + new["issued_status"]
        new |= store.write_unpublished({"fines": fines.new_late_fines(
            store.read_paths("issued_status", loans), lib.return_status, old_fines, as_of=day)})
        outcomes = store.read_paths("checkout_outcomes", new["checkout_outcomes"]).agg(
            F.count(F.lit(1)), *[F.count_if(F.col("outcome") == o) for o in ("issued", "not_available", "rejected")]).first()
        added = store.read_paths("fines", new["fines"]).agg(
            F.count(F.lit(1)), F.coalesce(F.sum("fine_amount"), F.lit(0)).cast("decimal(16,2)")).first()
        new |= store.write_unpublished({"library_days": spark.createDataFrame([(day, *outcomes, *added)], _DAY_REPORT)})
        paths = {name: new[name] if name == "books" else paths[name] + new[name] for name in paths}
        store.commit(paths | {"checkout_outcomes": new["checkout_outcomes"]}, version)
    return store.read("library_days", versions[-1])


def run_library_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return library_days(spark, data_dir, "2024-06-24", "2024-06-30")
