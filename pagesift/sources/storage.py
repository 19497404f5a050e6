"""Versioned Parquet tables with an atomic commit marker.

Parquet has no MERGE and a table cannot be overwritten while it is read, so
each load writes every table of a store to a new version folder and then
creates an empty marker file ``_commits/<version>-<token>``. Readers use the
highest committed version, so all tables of a store switch together and a
stopped load leaves the previous version in place. Every attempt writes under
its own token, so nothing left by a stopped attempt is ever overwritten or
removed. File-system calls go through Hadoop's
FileSystem API, so the same code works on local disks and shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class _Fs:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def list_names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def touch(self, path: str) -> None:
        self.fs.create(self._Path(path), False).close()


def write_once(spark: SparkSession, folder: str, build) -> DataFrame:
    """The table kept in ``folder``, computed by ``build()`` only the first time.

    The table is written under a fresh token and published by an empty
    ``_READY-<token>`` marker, so a run that stops half-way leaves nothing a
    later run would read, and nothing is ever overwritten.
    """
    ready = sorted(n for n in list_names(spark, folder) if n.startswith("_READY-"))
    if ready:
        return spark.read.parquet(f"{folder}/data-{ready[0][len('_READY-'):]}")
    token = uuid.uuid4().hex[:12]
    build().write.mode("errorifexists").parquet(f"{folder}/data-{token}")
    touch(spark, f"{folder}/_READY-{token}")
    return spark.read.parquet(f"{folder}/data-{token}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    return _Fs(spark, path).list_names(path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fails if it already exists."""
    _Fs(spark, path).touch(path)


class VersionedStore:
    """A folder of tables that are replaced together."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self._fs = _Fs(spark, self.root)

    def _commits(self) -> list[tuple[int, str]]:
        found = []
        for name in self._fs.list_names(f"{self.root}/_commits"):
            number, _, token = name.partition("-")
            if number.isdigit() and token:
                found.append((int(number), token))
        return sorted(found)

    def current_version(self) -> int | None:
        commits = self._commits()
        return commits[-1][0] if commits else None

    def _table_path(self, table: str, version: int, token: str) -> str:
        return f"{self.root}/{table}/v={version:08d}-{token}"

    def create_if_absent(self) -> None:
        """Create every table empty when the store has no committed version."""
        if self.current_version() is None:
            empty = {t: self.spark.createDataFrame([], s) for t, s in self.schemas.items()}
            self.commit(empty)

    def read(self, table: str) -> DataFrame:
        commits = self._commits()
        if not commits:
            return self.spark.createDataFrame([], self.schemas[table])
        version, token = commits[-1]
        return (self.spark.read.schema(self.schemas[table])
                .parquet(self._table_path(table, version, token)))

    def newest_tag(self) -> str | None:
        """The tag of the current version (see ``commit``)."""
        commits = self._commits()
        return commits[-1][1].partition("~")[2] or None if commits else None

    def commit(self, tables: dict[str, DataFrame], tag: str | None = None) -> int:
        """Write all tables as the next version, then publish it atomically.

        Tables not given are carried over from the current version. A ``tag``
        names the change, for example by a stream's batch id.
        """
        current = self.current_version()
        version = 0 if current is None else current + 1
        token = uuid.uuid4().hex[:12] + (f"~{tag}" if tag else "")
        for table in self.schemas:
            rows = tables[table] if table in tables else self.read(table)
            rows.write.mode("errorifexists").parquet(self._table_path(table, version, token))
        self._fs.touch(f"{self.root}/_commits/{version:08d}-{token}")
        return version
