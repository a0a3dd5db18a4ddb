"""Result tables kept as whole versions, of which readers see the last published one.

A version is first written in full to a folder of its own and then published by one small entry in
the table's log. A write that fails part-way leaves no entry, so readers go on with the version
before; frames already opened keep reading the version they were opened on. The same log lets a job
go on from the version of a certain run, also when that version holds no rows.

Old versions stay until the storage's own retention removes them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskflow.sources.sinks import check_not_input


class NoVersionError(LookupError):
    """Raised when a table has no version to read."""


class VersionedTable:
    """The table at ``path``: versions under ``versions/``, and ``log/`` with an entry for each
    publication, named ``<number>.<version>.<key>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._log = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "log"))
        self._store = self._log.getFileSystem(spark._jsc.hadoopConfiguration())

    def publications(self) -> list[tuple[int, str, str]]:
        """Number, version and key of every publication, oldest first."""
        if not self._store.exists(self._log):
            return []
        names = [f.getPath().getName() for f in self._store.listStatus(self._log)]
        return sorted((int(n), v, k) for n, v, k in (name.split(".") for name in names if name[0] != "."))

    def folder(self, version: str | None = None, before: str | None = None) -> str:
        """Where the data of a version lies: the given one, the greatest one before ``before``, or
        by default the one published last."""
        found = self.publications()
        if version is not None:
            found = [p for p in found if p[1] == version]
        elif before is not None:
            found = sorted((p for p in found if p[1] < before), key=lambda p: (p[1], p[0]))
        if not found:
            which = f"version {version}" if version else f"version from before {before}" if before else "published version"
            raise NoVersionError(f"{self.path} holds no {which}")
        return self._data(*found[-1][1:])

    def _data(self, version: str, key: str) -> str:
        return os.path.join(self.path, "versions", f"{version}-{key}")

    def read(self, version: str | None = None, schema: StructType | None = None) -> DataFrame:
        """A version's rows, by default those of the one published last."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.folder(version))

    def publish(self, df: DataFrame, version: str, inputs: Iterable[str] = ()) -> None:
        """Write ``df`` as ``version`` and switch readers to it. Publishing a version again replaces
        it for later reads. ``df`` may read earlier versions of this table."""
        if not version or "." in version or "/" in version:
            raise ValueError(f"{version!r} can't name a version")
        key = uuid.uuid4().hex[:12]
        data = self._data(version, key)
        check_not_input(data, inputs)
        df.write.parquet(data)
        number = max((p[0] for p in self.publications()), default=0) + 1
        self._store.create(self.spark._jvm.org.apache.hadoop.fs.Path(self._log, f"{number:012d}.{version}.{key}"), False).close()
