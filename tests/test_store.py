"""Versioned writes: a failed job changes nothing, a rerun changes nothing twice."""

import datetime as dt
import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from lendwise.operators.fines import apply_late_fines
from lendwise.plans import jobs, queries
from lendwise.schema import FINES, ISSUED_STATUS, RETURN_STATUS
from lendwise.sources.tables import TableStore


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_failed_fine_run_leaves_current_fines(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store-failed-run"))
    before = spark.createDataFrame([(1, "L1", dt.date(2024, 1, 1), None, True)],
                                   "fine_id bigint, issued_id string, fine_date date, fine_amount decimal(6,2), "
                                   "is_paid boolean")
    store.write({"fines": before}, "v1")
    # A loan so old that its fine would exceed 9999.99: the run must fail as a whole.
    loans = spark.createDataFrame([("OLD", "C1", "t", dt.date(1990, 1, 1), "I", "E"),
                                   ("NEW", "C1", "t", dt.date(2024, 3, 1), "I", "E")], ISSUED_STATUS.schema)
    returns = spark.createDataFrame([], RETURN_STATUS.schema)
    fines = spark.createDataFrame([], FINES.schema)
    with pytest.raises(Exception):
        store.write({"fines": apply_late_fines(loans, returns, fines, as_of="2024-07-01")}, "v2")
    assert store.current_version("fines") == "v1"
    assert _rows(store.read("fines")) == _rows(before)


def test_rerunning_checkout_job_gives_the_same_tables(spark, data_root, scratch):
    # A copy of the small tables in a folder of its own, so this store starts empty.
    folder = os.path.join(scratch, "rerun-data")
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder)
    first = _rows(jobs.issue_books(spark, folder))
    store = TableStore.for_data(spark, folder)
    loans_first = _rows(store.read("issued_status"))
    books_first = _rows(store.read("books"))
    second = _rows(jobs.issue_books(spark, folder))
    assert first == second
    assert _rows(store.read("issued_status")) == loans_first
    assert _rows(store.read("books")) == books_first
    issued = [r for r in first if r[3] == "issued"]
    assert len(loans_first) == spark.read.parquet(os.path.join(folder, "issued_status.parquet")).count() + len(issued)


def test_commits_made_at_the_same_time_all_appear(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store-parallel"))
    rows = spark.createDataFrame([(1,)], "a int")
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda k: store.write({f"t{k}": rows}, "v"), range(40)))
    assert all(store.has(f"t{k}") for k in range(40))


def test_failed_rerun_leaves_the_live_version_readable(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store-rerun"))
    store.write({"t": spark.createDataFrame([(1,)], "a int")}, "daily")
    with pytest.raises(Exception):
        store.write({"t": spark.range(5).selectExpr("cast(raise_error('stop') as int) as a")}, "daily")
    assert _rows(store.read("t", "daily")) == [(1,)]
    store.write({"t": spark.createDataFrame([(2,)], "a int")}, "daily")
    assert _rows(store.read("t")) == [(2,)]


def test_a_cluster_session_without_a_warehouse_stores_tables_in_its_checkpoint_folder(spark, sf_tiny, scratch, monkeypatch):
    default, get = f"file:{os.getcwd()}/spark-warehouse", type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, *a: default if key == "spark.sql.warehouse.dir" else get(self, key, *a))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up-host:7077")
    assert queries.expensive_books(spark, sf_tiny).count() > 0
    assert TableStore.for_data(spark, sf_tiny).root.startswith(os.path.join(scratch, "checkpoints"))
