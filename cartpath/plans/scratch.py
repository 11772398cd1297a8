"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cartpath.sources.folders import Location

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartpath-"))
    return sc.getCheckpointDir()


@cache
def _init_application_dir(application_id: str, shared: str) -> str:
    app_dir = (
        Location(SparkSession.active(), shared) / f"{application_id}-{uuid.uuid4().hex}"
    )
    app_dir.make_temporary_folder()
    return app_dir.path


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, which is deleted when Spark exits."""
    return _init_application_dir(
        spark.sparkContext.applicationId, get_checkpoint_dir(spark)
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory.

    Data written there is deleted when Spark exits or the enclosing :func:`scratch_scope` ends.
    """
    return f"{_SCOPE.get() or get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they do not accumulate in long jobs."""
    scope_dir = Location(spark, new_scratch_path(spark, "scope"))
    with scope_dir.as_temporary_folder():
        token = _SCOPE.set(scope_dir.path)
        try:
            yield
        finally:
            _SCOPE.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action in the block.

    Otherwise the files remain until garbage collection, and a multi-step job needs enough disk
    space for all of its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back, so it is computed once.

    This truncates the lineage, lets later passes prune columns, and gives the planner accurate
    size statistics for choosing between a broadcast join and a shuffle join.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the output of ``step`` and delete its intermediate results."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _write_and_reload(step(), path)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with freeing_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
