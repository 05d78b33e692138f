"""Scratch space in shared storage accessible to all executors.

Intermediate tables are staged there rather than cached on executors, so losing an executor costs
only its running tasks. The location is the session's ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

_SCOPE: ContextVar[str | None] = ContextVar("staging_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="undertone-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/undertone/{name}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create a folder that is deleted when the ``staging_scope`` or the application exits."""
    scope = _SCOPE.get()
    folder = (
        f"{scope}/{name}-{uuid.uuid4().hex}" if scope else make_unique_path(spark, name)
    )
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    if not scope:
        filesystem.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a folder that is deleted when the ``with`` block exits."""
    folder = create_scratch_folder(spark, name)
    try:
        yield folder
    finally:
        filesystem, path = _resolve_hadoop_path(spark, folder)
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the data staged inside the ``with`` block on exit.

    This keeps a long-running job or a stream from filling the shared folder. Yields a function
    that stages a result in the enclosing scope, so that it outlives its intermediate tables.
    """
    stage_in_outer_scope = partial(copy_context().run, stage)
    with temporary_folder(spark, "scope") as folder:
        token = _SCOPE.set(folder)
        try:
            yield stage_in_outer_scope
        finally:
            _SCOPE.reset(token)


@contextmanager
def outside_scope() -> Iterator[None]:
    """Retain the data staged inside the ``with`` block until the application exits."""
    token = _SCOPE.set(None)
    try:
        yield
    finally:
        _SCOPE.reset(token)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a folder from ``create_scratch_folder`` and read it back.

    This truncates the lineage like a checkpoint, and lets later scans use column pruning.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "stage")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def write_shared_table(rows: DataFrame) -> str:
    """Write a table of bounded size to a scratch folder and return its URI for tasks to read."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "shared")
    rows.write.parquet(folder, "append", compression="none")
    return qualified_uri(spark, folder)


@contextmanager
def shared_table(rows: DataFrame) -> Iterator[str]:
    """Write a table of bounded size, yield its URI for tasks to read, and delete it on exit."""
    spark = rows.sparkSession
    with temporary_folder(spark, "shared") as folder:
        rows.write.parquet(folder, "append", compression="none")
        yield qualified_uri(spark, folder)


def list_committed_partitions(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Return the sorted values of ``n`` for which ``folder/name=n`` has a ``_SUCCESS`` marker."""
    filesystem, pattern = _resolve_hadoop_path(spark, f"{folder}/{name}=*/_SUCCESS")
    markers = filesystem.globStatus(pattern) or []
    return sorted(
        int(m.getPath().getParent().getName().partition("=")[2]) for m in markers
    )


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Add the marker ``list_committed_partitions`` needs to a folder no single write produced."""
    filesystem, marker = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    filesystem.create(marker).close()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under a folder, or 0 if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return (
        filesystem.getContentSummary(path).getLength() if filesystem.exists(path) else 0
    )


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, including the scheme, that Spark resolves ``location`` to."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
