"""Fault injection helpers for simulating mid-job failures."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from cartpath.sources import folders
from cartpath.sources.folders import Location
from cartpath.sources.warehouse import Warehouse

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def run_with_injected_failure(
    job: Callable[[], object], commit_pattern: str, *, after: bool = False
) -> None:
    """Fail a job at the commit whose path contains ``commit_pattern``, then rerun it.

    The failure is raised just before the commit, or just after it if ``after`` is true.
    """
    original_publish = Location.publish_as

    def publish_or_fail(staging: Location, target: Location) -> None:
        should_fail = commit_pattern in target.path
        if after or not should_fail:
            original_publish(staging, target)
        if should_fail:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Location, "publish_as", publish_or_fail)
        job()
    job()


def second_commit_pattern(table: str) -> str:
    """Return the path substring that identifies a table's second commit."""
    return f"/{table}/commits/{1:010d}-"


@contextmanager
def stopped_write(path_end: str) -> Iterator[None]:
    """Fail the write to the table whose path ends with ``path_end`` and expect the block to raise.

    Code after the block is treated as a new run that owns none of the leftover directories.
    """
    original_write = Warehouse._write

    def write_or_fail(warehouse, df, target, partition_by):
        if target.path.endswith(path_end):
            df = df.where(
                F.when(F.rand() < 2, F.raise_error(INJECTED_FAILURE_MESSAGE)).otherwise(
                    True
                )
            )
        return original_write(warehouse, df, target, partition_by)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Warehouse, "_write", write_or_fail)
        yield
    folders._MADE_BY_THIS_RUN.clear()
