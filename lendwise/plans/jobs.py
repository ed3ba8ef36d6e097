"""Jobs that change tables: each takes (spark, data_dir), writes its new tables
and reports to the data folder's `TableStore`, and returns its main result.

Every job reads its inputs from `data_dir` and names its output version after
the job and its parameters, so running it again (for example after a stop)
rewrites the same version and commits nothing twice.  Tables that must change
together are written first and committed in one record.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.columns import as_date
from lendwise.operators import changes, checkout, fines, upkeep, uploads
from lendwise.plans.queries import AS_OF, _lib
from lendwise.sources.tables import TableStore, table_path

# The standard window of daily fine runs.
DAILY_RUNS_FIRST = "2024-07-01"
DAILY_RUNS_LAST = "2024-07-31"
# Loans returned and issued before this day can leave the live tables.
ARCHIVE_BEFORE = "2024-01-01"


def _store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore.for_data(spark, data_dir)


def insert_new_books(spark: SparkSession, data_dir: str) -> DataFrame:
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    batch = changes.insert_new_books(lib.books, lib.book_arrivals)
    store.write({"book_arrival_violations": batch.violations}, "insert-new-books")
    if not batch.accepted:
        return lib.books
    store.write({"books": batch.books}, "insert-new-books")
    return store.read("books", "insert-new-books")


def insert_missing_books(spark: SparkSession, data_dir: str) -> DataFrame:
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    store.write({"books": changes.insert_missing_books(lib.books, lib.book_arrivals)}, "insert-missing-books")
    return store.read("books", "insert-missing-books")


def upsert_books(spark: SparkSession, data_dir: str) -> DataFrame:
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    store.write({"books": changes.upsert_books(lib.books, lib.book_arrivals)}, "upsert-books")
    return store.read("books", "upsert-books")


def update_member_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    result = changes.update_member_addresses(lib.members, lib.member_updates)
    store.write({"members": result.members, "unmatched_member_updates": result.unmatched}, "update-member-addresses")
    return store.read("members", "update-member-addresses")


def delete_cancelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    result = changes.delete_cancelled_loans(lib.issued_status, lib.loan_cancellations, lib.return_status, lib.fines)
    store.write({"issued_status": result.issued, "fines": result.fines,
                 "blocked_cancellations": result.blocked}, "delete-cancelled-loans")
    return store.read("issued_status", "delete-cancelled-loans")


def dedupe_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    result = changes.dedupe_by_key(lib.issued_status, "issued_id")
    store.write({"issued_status": result.clean, "issued_status_quarantine": result.conflicts}, "dedupe-loans")
    return store.read("issued_status", "dedupe-loans")


def dedupe_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    result = changes.dedupe_by_key(lib.return_status, "return_id")
    store.write({"return_status": result.clean, "return_status_quarantine": result.conflicts}, "dedupe-returns")
    return store.read("return_status", "dedupe-returns")


def apply_late_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    new_fines = fines.apply_late_fines(lib.issued_status, lib.return_status, lib.fines, as_of=AS_OF)
    version = f"late-fines-{AS_OF.isoformat()}"
    store.write({"fines": new_fines}, version)
    return store.read("fines", version)


def late_fines_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fine run per day over the standard window, each leaving its own version of fines.

    The runs are computed together (the closed form equals running them one by one)
    and written in one job, a folder per run.  The version of a day consists of the
    fines as given and the folders up to that day."""
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    first, last = as_date(DAILY_RUNS_FIRST), as_date(DAILY_RUNS_LAST)
    new = fines.late_fines_daily_new(lib.issued_status, lib.return_status, lib.fines, first, last)
    written = store.write_unpublished({"fines": new.withColumn("run", F.col("fine_date").cast("string"))},
                                      partition_by={"fines": ["run"]})["fines"][0]
    # one row per day at most
    runs = {row.run for row in spark.read.schema("run string").parquet(written).distinct().collect()}
    paths, versions = [table_path(data_dir, "fines")], []
    for k in range((last - first).days + 1):
        day = (first + _dt.timedelta(days=k)).isoformat()
        paths = paths + ([f"{written}/run={day}"] if day in runs else [])
        versions.append((f"daily-fine-run-{day}", {"fines": paths}))
    store.commit_in_order(versions)
    return store.read("fines", versions[-1][0])


def issue_books(spark: SparkSession, data_dir: str) -> DataFrame:
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    result = checkout.issue_books(lib.checkout_requests, lib.books, lib.issued_status,
                                  lib.members, lib.employees, as_of=AS_OF)
    version = f"checkout-{AS_OF.isoformat()}"
    store.write({"checkout_outcomes": result.outcomes, "checkout_refusals": result.refusals, "issued_status": result.issued,
                 "books": result.books}, version)
    return store.read("checkout_outcomes", version)


def refresh_book_status(spark: SparkSession, data_dir: str) -> DataFrame:
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    return store.save_snapshot(upkeep.refresh_book_status(lib.books, lib.issued_status, lib.return_status),
                               "books", "refresh-book-status")


def build_loan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    return store.save_snapshot(
        upkeep.loan_facts(lib.issued_status, lib.employees, lib.books, lib.return_status, lib.fines), "loan_facts")


def archive_closed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move closed loans with their returns and fines to archive tables.

    Rows are added to the earlier archives, except those that these hold already
    because this run was done before.  All six tables switch together."""
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    live = {name: lib.table(name) for name in ("issued_status", "return_status", "fines")}
    split = upkeep.split_closed_loans(*live.values(), ARCHIVE_BEFORE)
    moved = store.write_unpublished({f"archived_{name}": df for name, df in split.archived.items()})
    paths = store.write_unpublished(split.kept)
    counts = [(name, *[store.read_paths(table, where[table]).count()
                       for table, where in ((f"archived_{name}", moved), (name, paths))]) for name in live]
    for name, where in moved.items():
        if earlier := store.paths(name):
            new = store.read_paths(name, where)
            old = store.read_paths(name, earlier).join(new.select("issued_id").distinct(), "issued_id", "left_semi")
            where = store.write_unpublished({name: new.exceptAll(old.select(*new.columns))})[name]
        paths[name] = earlier + where
    store.commit(paths, f"archive-before-{ARCHIVE_BEFORE}")
    return spark.createDataFrame([(name, archived + kept, archived, kept) for name, archived, kept in counts],
                                 "table_name string, rows_before long, rows_archived long, rows_kept long")


def import_loan_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the loans of accepted batches to issued_status and set refused rows aside."""
    lib, store = _lib(spark, data_dir), _store(spark, data_dir)
    result = uploads.import_uploads(lib.loan_uploads, lib.issued_status, lib.members, lib.books, lib.employees)
    paths = store.write_unpublished({"issued_status": result.new_loans, "refused_loan_uploads": result.refused,
                                     "loan_upload_batches": result.batches})
    paths["issued_status"].insert(0, table_path(data_dir, "issued_status"))
    store.commit(paths, "import-loan-uploads")
    return store.read("loan_upload_batches", "import-loan-uploads")
