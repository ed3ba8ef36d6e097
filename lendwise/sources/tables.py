"""Reading the circulation tables and writing derived tables.

`Library` gives typed, lazily read DataFrames for the tables in one folder of
Parquet files (one `<name>.parquet` per table).  Every read applies the
declared schema from `lendwise.schema`, so a file whose types drift fails
loudly instead of being silently re-inferred.

`TableStore` is where jobs put what they produce.  Every run writes its tables
into new folders and only then adds one commit record that names them all.
Readers follow the latest record, so a job that changes two tables (a checkout
changes loans and books) switches both together, and a job that fails half way,
first run or rerun, leaves everything readable as it was.  Records lie in folders
of their own, so jobs that commit at the same time don't touch each other's files.
A table may consist of several folders: a job that only adds rows writes these and
names the earlier folders again, instead of copying a large table.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.schema import SPECS, TableSpec
from lendwise.session import configured_checkpoint_dir, ensure_checkpoint_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All rows and columns of one table, read with its declared schema."""
    spec: TableSpec = SPECS[name]
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, name))


def load_rows(spark: SparkSession, rows: list, columns: list[str], spec: TableSpec) -> DataFrame:
    """A typed table from literal rows given for some of its columns.

    Values arrive as text (or already typed) and are cast to the declared
    types, so '2024-03-10' becomes a date; columns not listed are null."""
    raw = spark.createDataFrame(
        [tuple(None if v is None else str(v) for v in r) for r in rows],
        T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return raw.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in spec.schema.fields])


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """An empty table with the declared schema."""
    return spark.createDataFrame([], spec.schema)


class Library:
    """The circulation tables of one data folder, as lazily read DataFrames."""

    def __init__(self, spark: SparkSession, data_dir: str, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SPECS:
            return self.table(name)
        raise AttributeError(name)


_COMMIT_SCHEMA = T.StructType([
    T.StructField("number", T.LongType(), False),
    T.StructField("version", T.StringType()),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("paths", T.ArrayType(T.StringType())),
])


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def _shared_folder(spark: SparkSession) -> str:
    """The session's warehouse folder, or its checkpoint folder on a cluster where no warehouse was named:
    Spark's default lies in the working folder, which executors on other machines may not see."""
    warehouse, master = spark.conf.get("spark.sql.warehouse.dir"), spark.sparkContext.master
    if master == "local" or master.startswith("local[") or warehouse != f"file:{os.getcwd()}/spark-warehouse":
        return warehouse
    return configured_checkpoint_dir(spark) or ensure_checkpoint_dir(spark)


class TableStore:
    """Versioned output tables under one root folder (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The store that holds tables derived from `data_dir`.

        It lies under the session's warehouse folder, one sub-folder per input
        folder (its name plus a hash of its full path), so jobs over different
        inputs never share outputs or stream checkpoints.
        """
        normalized = data_dir.rstrip("/")
        if "://" not in normalized:
            normalized = os.path.abspath(normalized)
        dataset = os.path.basename(normalized) or "default"
        tag = hashlib.sha1(normalized.encode("utf-8")).hexdigest()[:10]
        return cls(spark, f"{_shared_folder(spark).rstrip('/')}/lendwise/{dataset}-{tag}")

    def _commit_log(self) -> str:
        return f"{self.root}/_commits"

    def new_path(self, name: str) -> str:
        """A folder for a table that nothing has used before."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def write_unpublished(self, tables: Mapping[str, DataFrame],
                          partition_by: Mapping[str, list[str]] | None = None) -> dict[str, list[str]]:
        """Write tables into new folders; returns the paths of each, for `commit`."""
        paths = {}
        for name, df in tables.items():
            paths[name] = [self.new_path(name)]
            df.write.partitionBy(*(partition_by or {}).get(name, [])).parquet(paths[name][0])
            self._written.add(paths[name][0])
        return paths

    def discard(self, paths: list[str]) -> None:
        """Delete folders of tables that this store object wrote itself and that no table needs any
        longer, such as the steps between in a long run.  Other paths are left alone."""
        for path in self._written.intersection(paths):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self._written.remove(path)

    def commit(self, paths: Mapping[str, list[str] | None], version: str | None) -> None:
        """Make the data under these paths the current state of their tables, in one record."""
        self.commit_in_order([(version, paths)])

    def commit_in_order(self, versions: list[tuple[str | None, Mapping[str, list[str] | None]]]) -> None:
        """Commit several versions, each replacing the one before it, in one record."""
        last = self._commits().agg(F.max("number")).first()[0] or 0
        rows = [(last + k, version, name, where)
                for k, (version, paths) in enumerate(versions, 1) for name, where in paths.items()]
        (self.spark.createDataFrame(rows, _COMMIT_SCHEMA)
         .coalesce(1).write.parquet(f"{self._commit_log()}/id={uuid.uuid4().hex}"))

    def write(self, tables: Mapping[str, DataFrame], version: str,
              partition_by: Mapping[str, list[str]] | None = None) -> None:
        """Write all `tables` as `version`, then commit them together."""
        self.commit(self.write_unpublished(tables, partition_by), version)

    def create(self, spec: TableSpec) -> DataFrame:
        """Create an empty table with its declared schema, replacing any current version."""
        return self.save_snapshot(empty_table(self.spark, spec), spec.name, "empty")

    def drop(self, name: str) -> None:
        """Drop a table: record that it has no current version.  Its files stay
        where they are, so a drop never deletes data that a reader may hold."""
        self.commit({name: None}, None)

    def _commits(self) -> DataFrame:
        schema = T.StructType([*_COMMIT_SCHEMA.fields, T.StructField("id", T.StringType())])
        try:
            return self.spark.read.schema(schema).parquet(self._commit_log())
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    def _latest(self, name: str, version: str | None = None):
        """version and paths of the last commit of a table (with that version, if given).
        Commits made at the same time share a number; their ids put them in one order."""
        commits = self._commits().where(F.col("table_name") == name)
        if version is not None:
            commits = commits.where(F.col("version") == version)
        return commits.orderBy(F.desc("number"), F.desc("id")).select("version", "paths").first()

    def current_version(self, name: str) -> str | None:
        row = self._latest(name)
        return row and row["version"]

    def has(self, name: str) -> bool:
        return self.current_version(name) is not None

    def paths(self, name: str, version: str | None = None) -> list[str]:
        """Where the current table lies, or the last one committed as `version`; empty if there is none."""
        row = self._latest(name, version)
        return (row and row["paths"]) or []

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The current table, or the last one committed as `version`."""
        paths = self.paths(name, version)
        if not paths:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.read_paths(name, paths)

    def read_paths(self, name: str, paths: list[str]) -> DataFrame:
        """A table from paths that `write_unpublished` or `paths` returned."""
        df = self.spark.read.parquet(*paths)
        if name in SPECS:
            spec = SPECS[name]
            if set(spec.columns) <= set(df.columns):
                df = df.select(*[F.col(c).cast(spec.schema[c].dataType) for c in spec.columns])
        return df

    def save_snapshot(self, df: DataFrame, name: str, version: str = "current") -> DataFrame:
        """CREATE TABLE AS: store a result, replacing any earlier one, and read it back."""
        self.write({name: df}, version)
        return self.read(name, version)
