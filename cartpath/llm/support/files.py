"""Shared storage for small model files and side tables that tasks read directly."""

import io
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.typing import ArrayLike
from pyarrow import fs
from pyspark.sql import DataFrame

from cartpath.plans.scratch import new_scratch_path


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:/*", "/", path))
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def save_arrays(path: str, kind: str, **arrays: ArrayLike) -> None:
    """Atomically write a model's arrays to a new NumPy archive."""
    filesystem, target = resolve_filesystem(path)
    if filesystem.get_file_info(target).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    buffer = io.BytesIO()
    temp_path = f"{target}.{uuid.uuid4().hex}.draft"
    np.savez_compressed(buffer, kind=kind, **arrays)
    filesystem.create_dir(os.path.dirname(target))
    with filesystem.open_output_stream(temp_path) as file:
        file.write(buffer.getbuffer())
    filesystem.move(temp_path, target)


def load_arrays(path: str, kind: str) -> dict[str, np.ndarray]:
    """Load a :func:`save_arrays` archive. Pickle is disabled so untrusted files cannot run code."""
    filesystem, source = resolve_filesystem(path)
    with filesystem.open_input_file(source) as file, np.load(
        io.BytesIO(file.read())
    ) as archive:
        arrays = dict(archive)
    if arrays.pop("kind", None) != kind:
        raise ValueError(f"{path} is no {kind}")
    return arrays


@dataclass(frozen=True)
class SideTable:
    """A table that every task streams in full from shared storage, one batch at a time.

    Unlike a broadcast, it does not need to fit in memory on any single machine.
    """

    folder: str

    @classmethod
    def store(cls, df: DataFrame) -> "SideTable":
        """Write ``df`` to scratch storage as Parquet, rebalancing to avoid small files."""
        folder = new_scratch_path(df.sparkSession, "side-table")
        df.hint("rebalance").write.parquet(folder)
        return cls(folder)

    def blocks(self, batch_size: int) -> Iterator[pa.RecordBatch]:
        """Yield all rows in a deterministic order, in batches of at most ``batch_size``."""
        filesystem, folder = resolve_filesystem(self.folder)
        listing = filesystem.get_file_info(fs.FileSelector(folder))
        for path in sorted(
            file.path for file in listing if file.extension == "parquet"
        ):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                yield from file.iter_batches(batch_size, use_threads=False)
