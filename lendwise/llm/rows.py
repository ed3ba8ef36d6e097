"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lendwise.session import ensure_checkpoint_dir


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a row's id and whole text.  Rows alike in both share it, so
    they count as one document; it needs no unique or non-null ids."""
    return F.xxhash64(F.lit(1), F.col(doc_id), F.lit(2), F.col(text))


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder: computed once, and
    still there when an executor is lost."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


BROADCAST_BYTES = 64 << 20
"""Stored rows of up to this size may be sent to every executor."""


def _width(column: Column, kind: DataType) -> Column:
    """About how many bytes a value takes."""
    if isinstance(kind, (StringType, BinaryType)):
        size = F.octet_length(column) + 8
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, (StringType, BinaryType, ArrayType, StructType)):
        size = F.aggregate(column, F.lit(8).cast("long"), lambda total, value: total + _width(value, kind.elementType))
    elif isinstance(kind, ArrayType):
        size = 8 * F.size(column)
    elif isinstance(kind, StructType):
        size = sum((_width(column[f.name], f.dataType) for f in kind), F.lit(0))
    else:
        size = F.lit(8)
    return F.coalesce(size, F.lit(8)).cast("long")


def sent_if_small(df: DataFrame) -> DataFrame:
    """`df`, which must be stored already, marked for broadcast if it takes few bytes;
    else unchanged, so that joins with it shuffle."""
    total = df.agg(F.sum(sum((_width(F.col(f.name), f.dataType) for f in df.schema), F.lit(0)))).first()[0]
    return F.broadcast(df) if (total or 0) <= BROADCAST_BYTES else df


def rows_with(docs: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of `docs` whose `row_key()` is among the keys (one column, key);
    with how="left_anti", the others."""
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    return rows.join(sent_if_small(stored(keys)), "key", how).select("doc.*")
