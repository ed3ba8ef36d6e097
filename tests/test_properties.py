"""Properties: results do not depend on partitioning; checkout equals one-by-one
processing on generated batches."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendwise import plans
from lendwise.operators.checkout import issue_books
from lendwise.schema import BOOKS, CHECKOUT_REQUESTS, EMPLOYEES, ISSUED_STATUS, MEMBERS

from test_checkout import one_by_one

JOBS = ["branch_performance", "income_by_category", "member_loan_sequence", "top_books_per_category",
        "check_primary_keys", "apply_late_fines", "issue_books", "daily_circulation"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", JOBS)
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    d = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(plans.job(name)(spark, d))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(plans.job(name)(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


ISBNS = ["I0", "I1", "I2", "I3", "NOPE", None]
IDS = ["N0", "N1", "N2", "OLD", None]

request = st.tuples(st.sampled_from(IDS), st.sampled_from(["C1", "C2", "C404", None]),
                    st.sampled_from(ISBNS), st.sampled_from(["E1", "E404", None]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(request, min_size=1, max_size=25),
       statuses=st.lists(st.sampled_from(["yes", "no", None, "YES"]), min_size=4, max_size=4))
def test_generated_batches_equal_one_by_one(spark, batch, statuses):
    books = [(f"I{i}", f"T{i}", "c", 1.0, s, "a", "p") for i, s in enumerate(statuses)]
    requests = [(seq, dt.datetime(2024, 6, 24), *r) for seq, r in enumerate(batch, start=1)]
    tables = [spark.createDataFrame(rows, spec.schema) for rows, spec in (
        (requests, CHECKOUT_REQUESTS), (books, BOOKS),
        ([("OLD", "C1", "T0", dt.date(2024, 1, 1), "I0", "E1")], ISSUED_STATUS),
        ([("C1", "m", "a", dt.date(2020, 1, 1)), ("C2", "m", "a", None)], MEMBERS),
        ([("E1", "e", "p", 1.0, "B1")], EMPLOYEES))]
    got = {r["request_seq"]: r["outcome"] for r in issue_books(*tables, as_of="2024-07-01").outcomes.collect()}
    assert got == one_by_one(*[t.collect() for t in tables])
