"""Writers for the jobs' outputs.

* ``replace_table``: full refresh of a result table. It refuses to write onto any path the
  run reads, because overwriting a Parquet path while reading it destroys the data.
* ``write_run`` / ``read_run``: tables keyed by run (history, rejects, staged batches). A
  retry of one run replaces that run's partition instead of appending a second copy.
"""

from __future__ import annotations

import atexit
import contextlib
import hashlib
import os
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class UnsafeWriteError(ValueError):
    """Raised when an output path would overwrite one of the job's inputs."""


def _norm(path: str) -> str:
    p = path[len("file:"):] if path.startswith("file:") else path
    return os.path.normpath(p).rstrip("/")


def check_not_input(path: str, inputs: Iterable[str]) -> None:
    target = _norm(path)
    for src in inputs:
        s = _norm(src)
        if target == s or s.startswith(target + "/") or target.startswith(s + "/"):
            raise UnsafeWriteError(f"refusing to write {path}: the run reads {src}")


def replace_table(df: DataFrame, path: str, inputs: Iterable[str] = ()) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    check_not_input(path, inputs)
    df.write.mode("overwrite").parquet(path)


def run_id_of(run_at) -> str:
    """Partition value of a run: its wall-clock start, second precision."""
    return run_at.strftime("%Y%m%dT%H%M%S")


def run_path(path: str, run_id: str) -> str:
    """Folder of one run's partition of the table at ``path``."""
    return os.path.join(path, f"run_id={run_id}")


def write_run(df: DataFrame, path: str, run_id: str, inputs: Iterable[str] = ()) -> None:
    """Write ``df`` as the ``run_id`` partition of the table at ``path``, replacing only that
    partition, also when ``df`` has no rows. Re-running one run is idempotent; other runs are
    left untouched and may be among the inputs."""
    target = run_path(path, run_id)
    check_not_input(target, inputs)
    df.write.mode("overwrite").parquet(target)


def run_written(spark: SparkSession, path: str, run_id: str) -> bool:
    """Whether a run's partition was written to the end; it may hold no rows."""
    done = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(run_path(path, run_id), "_SUCCESS"))
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def latest_run(spark: SparkSession, path: str, before: str) -> str | None:
    """Id of the last run written before run ``before``, if there is one."""
    runs = read_if_written(spark, path, StructType().add("run_id", "string"))
    return runs.where(F.col("run_id") < before).agg(F.max("run_id")).first()[0]


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with the declared schema, or an empty frame if there is no such
    path. Any other failure to read it is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_run(spark: SparkSession, path: str, run_id: str, schema: StructType) -> DataFrame:
    """One run's partition with the declared schema; an absent table or run reads as empty."""
    full = StructType(list(schema.fields)).add("run_id", "string")
    return read_if_written(spark, path, full).where(F.col("run_id") == F.lit(run_id)).select(*schema.fieldNames())


class NoSharedFolderError(RuntimeError):
    """Raised when a cluster session names no folder that all of its executors share."""


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs keep their tables and checkpoints in: the session's
    ``spark.checkpoint.dir``, or the checkpoint folder set on its context.

    A local session without either uses the SQL warehouse folder. On a cluster that folder
    may exist on the driver's machine only, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[[^]]*\])?$", spark.sparkContext.master):
            raise NoSharedFolderError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_deskflow")
    return root.rstrip("/")


def default_output(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Default location of a job's output table for one input folder: the same inputs always
    map to the same table (a rerun replaces it), different inputs never share one."""
    key = hashlib.sha1(_norm(str(tables_dir)).encode("utf-8")).hexdigest()[:12]
    return os.path.join(work_root(spark), name, key)


@dataclass(frozen=True)
class WorkTable:
    """An intermediate result written to the shared work folder by this process."""

    frame: DataFrame
    path: str

    def drop(self) -> None:
        """Delete the table's files; frames that still read it stop working."""
        if self.path in _work_tables:
            jvm, hadoop_conf = _work_tables.pop(self.path)
            target = jvm.org.apache.hadoop.fs.Path(self.path)
            target.getFileSystem(hadoop_conf).delete(target, True)


_work_tables: dict[str, tuple] = {}


@atexit.register
def _drop_work_tables() -> None:
    """Delete what this process left in the work folder. A process that is killed leaves its
    tables behind, as does one whose JVM ended first."""
    for path in list(_work_tables):
        with contextlib.suppress(Exception):
            WorkTable(None, path).drop()


def new_work_folder(spark: SparkSession) -> str:
    """A folder name of its own in the shared work folder, deleted when the process ends."""
    path = os.path.join(work_root(spark), "_materialized", uuid.uuid4().hex)
    _work_tables[path] = (spark._jvm, spark._jsc.hadoopConfiguration())
    return path


def write_work_table(df: DataFrame) -> WorkTable:
    """Write ``df`` once as a Parquet table in the shared work folder and return it as read
    back, which cuts the lineage behind it.

    A written table is computed once, survives the loss of executors, and carries file
    statistics the planner can use; an eager RDD checkpoint would compute the plan twice.
    Tables are deleted by ``drop``, or at the latest when the process ends.
    """
    spark = df.sparkSession
    path = new_work_folder(spark)
    df.write.parquet(path)
    return WorkTable(spark.read.schema(df.schema).parquet(path), path)


def checkpoint(df: DataFrame) -> DataFrame:
    """``write_work_table`` for results that are needed until the process ends."""
    return write_work_table(df).frame
