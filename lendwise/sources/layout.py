"""A copy of loans and returns laid out by loan id, for joins and lookups that return again and again.

Both tables lie in the same number of buckets by issued_id, sorted within each, with a
Bloom filter on the id in every row group.  A join on issued_id therefore needs no
shuffle, and a lookup of some ids opens only their buckets and, in these, only the row
groups that can hold them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.schema import SPECS
from lendwise.sources.tables import TableStore, read_table

LAID_OUT = {"issued_status": "loans_by_id", "return_status": "returns_by_id"}
KEY = "issued_id"
ROW_GROUP_BYTES = 16 << 20
FILTER_KEYS = 10_000
"""Up to so many keys are looked up by a filter, more by a join."""


def _table(spark: SparkSession, name: str, path: str, buckets: int) -> DataFrame:
    """The bucketed files at `path`.  Spark knows buckets only of catalog tables, so the session gets one for the path."""
    table = f"bucketed_{hashlib.sha1(path.encode()).hexdigest()}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SPECS[name].schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(table)


def lay_out_loans(spark: SparkSession, data_dir: str, buckets: int | None = None) -> None:
    """Store loans and returns of `data_dir` by loan id, in as many buckets as Spark has
    shuffle partitions unless given, and commit both together."""
    store = TableStore.for_data(spark, data_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = {}
    for name, stored in LAID_OUT.items():
        path = store.new_path(stored)
        _table(spark, name, path, buckets)
        rows = read_table(spark, data_dir, name).repartition(buckets, KEY)
        (rows.write.format("parquet").mode("append").bucketBy(buckets, KEY).sortBy(KEY)
         .option("path", path).option(f"parquet.bloom.filter.enabled#{KEY}", "true").option("parquet.block.size", ROW_GROUP_BYTES)
         .saveAsTable(f"bucketed_{hashlib.sha1(path.encode()).hexdigest()}"))
        paths[stored] = [path]
    store.commit(paths, f"buckets-{buckets}")


def laid_out(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """issued_status or return_status from the stored layout, which is made if there is none."""
    store = TableStore.for_data(spark, data_dir)
    if not store.has(LAID_OUT[name]):
        lay_out_loans(spark, data_dir)
    version = store.current_version(LAID_OUT[name])
    return _table(spark, name, store.paths(LAID_OUT[name])[0], int(version.removeprefix("buckets-")))


def rows_with_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of a laid-out table whose issued_id is among `ids` (one column of that name)."""
    wanted = ids.where(F.col(KEY).isNotNull()).distinct()
    few = [row[0] for row in wanted.limit(FILTER_KEYS + 1).collect()]
    if len(few) > FILTER_KEYS:
        return table.join(wanted, KEY, "left_semi")
    return table.where(F.col(KEY).isin(few))
