"""Tables of Parquet files that can be changed row by row.

A version of a table is a list of files.  A change finds the files that hold
changed rows, writes these anew without them and with their new state, and
then stores the next list; all other files are shared between the versions.
Readers see the old list until the new one is complete, and a change that
changes nothing makes no version.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.sources.sinks import stored


def _same(file: str) -> str:
    """A file's address in the one form that can be compared."""
    return re.sub(r"^(\w+):/+", r"\1:/", unquote(file))


class Change(NamedTuple):
    """Rows taken out, rows written in their place or added, files rewritten."""

    removed: int
    written: int
    files: int


class VersionedTable:
    """A table that begins as the files ``df`` was read from; lists of files
    and rewritten files go below ``home``.  Opened again with the same
    ``home``, it goes on from its last version."""

    def __init__(self, df: DataFrame, home: str) -> None:
        self.spark, self.schema, self.home = df.sparkSession, df.schema, home.rstrip("/")
        if self._version() is None:
            self._list(0, df.inputFiles())

    def _version(self) -> int | None:
        """The last complete version."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.home}/version-*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return max((int(re.search(r"version-(\d+)/", f.getPath().toString())[1]) for f in found), default=None)

    def _list(self, version: int, files: list[str]) -> None:
        self.spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.parquet(f"{self.home}/version-{version}")

    def _files(self) -> list[str]:
        return [r.file for r in self.spark.read.schema("file string").parquet(f"{self.home}/version-{self._version()}").collect()]

    def _read(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*files)

    def current(self) -> DataFrame:
        """The rows of the last version."""
        return self._read(self._files())

    def change(self, key: str, gone: DataFrame | None = None, rows: DataFrame | None = None) -> Change:
        """Take out the rows whose ``key`` is in ``gone``, and put ``rows`` in
        place of those with the same key, or add them.  Rows that are stored
        as they are already count as no change."""
        files = self._files()
        now = self._read(files)
        fresh = self.spark.createDataFrame([], self.schema)
        if rows is not None:
            rows = rows.select(*self.schema.names)
            fresh = stored(rows.subtract(now.join(rows.select(key), key, "left_semi").select(*self.schema.names)), "changed-rows")
        keys = fresh.select(key) if gone is None else fresh.select(key).unionByName(gone.select(key))
        keys = stored(keys.distinct(), "changed-keys")
        # As many rows as there are files.
        touched = {}
        if files:
            touched = {_same(r.file): r["count"] for r in now.select(key, F.col("_metadata.file_path").alias("file")).join(keys, key, "left_semi").groupBy("file").count().collect()}
        written = fresh.count()
        if not touched and not written:
            return Change(0, 0, 0)
        old = [f for f in files if _same(f) in touched]
        folder = f"{self.home}/files-{uuid.uuid4().hex}"
        self._read(old).join(keys, key, "left_anti").select(*self.schema.names).unionByName(fresh).write.parquet(folder)
        self._list(self._version() + 1, [f for f in files if f not in set(old)] + self._read([folder]).inputFiles())
        return Change(sum(touched.values()), written, len(old))
