"""Row numbering in a total order that stays balanced when one group is huge.

A window `row_number()` over `partitionBy(group)` sends a whole group to one
task, and a global `row_number()` sends the whole table to one task.  Both
break when one member, or the whole table, holds a large share of the rows.

Here the rows are range-partitioned on (group, order) instead, so a hot group
is spread over many contiguous partitions.  Each task numbers its own slice;
a small table of per-slice counts, one row per (slice, group), gives each
slice the offset of the rows of its group in earlier slices.  The same table
carries the last values of each slice so a "previous row" value can cross a
slice boundary.  The range-partitioned rows are checkpointed first: the slice
ids must not change if a task is re-run after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.session import ensure_checkpoint_dir


def number_in_order(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    previous_cols: Sequence[str] = (),
    number_col: str = "row_number",
    slices: int | None = None,
    number_type: str = "int",
) -> DataFrame:
    """Add `number_col` (1, 2, ... within each group, following `order_cols`)
    and `previous_<c>` (the value of `c` on the previous row of the group) for
    each column in `previous_cols`.

    The order should be total (make the last order column a key); rows that
    tie on every order column are numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group_cols, order_cols = list(group_cols), list(order_cols)
    n = slices or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)

    ranged = (df.repartitionByRange(n, *group_cols, *order_cols)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))

    local_w = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    for c in previous_cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(local_w))

    order_key = F.struct(*order_cols)
    stats = ranged.groupBy("_slice", *group_cols).agg(
        F.count(F.lit(1)).alias("_count"),
        *[F.max_by(c, order_key).alias(f"_last_{c}") for c in previous_cols],
    )
    slice_w = Window.partitionBy(*group_cols).orderBy("_slice")
    stats = stats.withColumn(
        "_offset",
        F.coalesce(F.sum("_count").over(slice_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    for c in previous_cols:
        stats = stats.withColumn(f"_carry_{c}", F.lag(f"_last_{c}").over(slice_w))
    stats = stats.select("_slice", *group_cols, "_offset", *[f"_carry_{c}" for c in previous_cols])

    s = stats.alias("_s")
    cond = F.col("_l._slice") == F.col("_s._slice")
    for g in group_cols:
        cond = cond & F.col(f"_l.{g}").eqNullSafe(F.col(f"_s.{g}"))
    joined = local.alias("_l").join(s, cond, "inner")

    out_cols = [F.col(f"_l.{c}") for c in df.columns]
    out_cols.append((F.col("_s._offset") + F.col("_l._local")).cast(number_type).alias(number_col))
    for c in previous_cols:
        out_cols.append(
            F.when(F.col("_l._local") > 1, F.col(f"_l._lag_{c}"))
            .otherwise(F.col(f"_s._carry_{c}")).alias(f"previous_{c}")
        )
    return joined.select(*out_cols)


def dense_ids(df: DataFrame, order_cols: Sequence[str], start: int, id_col: str) -> DataFrame:
    """Number all rows start, start + 1, ... in `order_cols` order, without a
    single-task global window."""
    numbered = number_in_order(df, order_cols, number_col="_n", number_type="long")
    return numbered.withColumn(id_col, (F.col("_n").cast("long") + F.lit(start - 1)).cast("long")).drop("_n")
