"""Versioned Parquet tables with publish-on-success, for jobs that must be rerunnable.

Plain Parquet has no transactions, so a table here is a folder of versions:

    <root>/<table>/<version>/<attempt>/part-*.parquet, _SUCCESS

A version is named by the job step that wrote it (e.g. the run of one batch date) and
names sort in run order. Every write goes to a new attempt folder; Spark's output
committer writes `_SUCCESS` only after all tasks have committed, so an attempt without it
is an unfinished write that readers never see. The current state of a table is its
greatest committed version; an append-only table is the union of its committed versions.
Nothing is ever deleted, so a failed or repeated run cannot lose published data, and
older versions stay readable.

Listing goes through the Hadoop FileSystem of the root path, so the same code works on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paylens.session import setting
from paylens.sources.tables import empty_table

_SUCCESS = "_SUCCESS"
_COMPRESSION = "zstd"
# Buckets that a task writes side by side; only rows of further ones are sorted first.
OPEN_BUCKETS = 4


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _children(self, path: str) -> list[str]:
        p = self._path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def _committed_attempt(self, table: str, version: str) -> str | None:
        base = f"{self.root}/{table}/{version}"
        done = [a for a in self._children(base) if self._fs.exists(self._path(f"{base}/{a}/{_SUCCESS}"))]
        return f"{base}/{done[-1]}" if done else None

    def versions(self, table: str) -> list[tuple[str, str]]:
        """Committed (version, path) pairs in version order."""
        out = []
        for version in self._children(f"{self.root}/{table}"):
            path = self._committed_attempt(table, version)
            if path is not None:
                out.append((version, path))
        return out

    def has(self, table: str, version: str) -> bool:
        return self._committed_attempt(table, version) is not None

    def path_of(self, table: str, version: str) -> str | None:
        return self._committed_attempt(table, version)

    def latest_version(self, table: str, before: str | None = None) -> tuple[str, str] | None:
        found = [v for v in self.versions(table) if before is None or v[0] < before]
        return found[-1] if found else None

    def new_attempt(self, table: str, version: str) -> str:
        """A folder that the next attempt to write `version` may use."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        return f"{self.root}/{table}/{version}/attempt={stamp}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, table: str, version: str) -> str:
        """Write `df` as a new attempt of `version`; returns the committed path."""
        path = self.new_attempt(table, version)
        df.write.mode("errorifexists").parquet(path, compression=_COMPRESSION)
        return path

    def read_path(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def read(self, table: str, schema: T.StructType, before: str | None = None) -> DataFrame:
        """The current state: greatest committed version (below `before`), or empty."""
        latest = self.latest_version(table, before)
        if latest is None:
            return empty_table(self.spark, schema)
        return self.read_path(latest[1], schema)

    def read_version(self, table: str, version: str, schema: T.StructType) -> DataFrame | None:
        path = self.path_of(table, version)
        return None if path is None else self.read_path(path, schema)

    def read_appended(
        self, table: str, schema: T.StructType, upto: str | None = None, before: str | None = None
    ) -> DataFrame:
        """An append-only table: committed versions up to `upto` (inclusive) or below `before`."""
        paths = [
            p
            for v, p in self.versions(table)
            if (upto is None or v <= upto) and (before is None or v < before)
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def make_private(self, table: str) -> None:
        """Create the table's folder, if need be, and let only the current user open it."""
        path, jvm = self._path(f"{self.root}/{table}"), self.spark.sparkContext._jvm
        self._fs.mkdirs(path)
        self._fs.setPermission(path, jvm.org.apache.hadoop.fs.permission.FsPermission("700"))

    def write_buckets(self, df: DataFrame, table: str, version: str, column: str) -> str:
        """Write `df` split into one folder per value of `column` (`<column>=<value>`).

        A bucketed table's current state is, per bucket, the newest committed version
        holding that bucket, so a version needs to hold only the buckets it changes.
        A task's rows mostly belong to few buckets and go straight to their files: sorting them
        by bucket would spill a large bucket to disk.
        """
        path = self.new_attempt(table, version)
        with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_BUCKETS)):
            df.write.mode("errorifexists").partitionBy(column).parquet(path, compression=_COMPRESSION)
        return path

    def bucket_paths(self, table: str, before: str | None = None, upto: str | None = None) -> dict[str, str]:
        """Newest committed folder of each bucket, by bucket folder name."""
        out: dict[str, str] = {}
        for version, path in self.versions(table):
            if (before is not None and version >= before) or (upto is not None and version > upto):
                continue
            for child in self._children(path):
                out[child] = f"{path}/{child}"
        return out

    def crowded_buckets(self, table: str, files: int, before: str | None = None) -> set[str]:
        """Folder names of the buckets whose current rows lie in at least so many files."""
        paths = self.bucket_paths(table, before).items()
        return {name for name, path in paths if len(self._fs.listStatus(self._path(path))) >= files}

    def read_buckets(
        self,
        table: str,
        schema: T.StructType,
        names: set[str] | None = None,
        before: str | None = None,
        upto: str | None = None,
    ) -> DataFrame:
        """The current rows of a bucketed table, or of the buckets in `names` only."""
        paths = [p for n, p in sorted(self.bucket_paths(table, before, upto).items()) if names is None or n in names]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def ensure(self, table: str, schema: T.StructType, version: str = "v=0-created") -> None:
        """Create the table empty when it has no committed version; keep existing rows."""
        if not self.versions(table):
            self.write(empty_table(self.spark, schema), table, version)
