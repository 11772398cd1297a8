"""Task-local containers that spill to disk when they exceed a memory budget.

Tuples are processed in blocks: two-dimensional arrays with one row per field and one column per
tuple. The first field is the key.
"""

import contextlib
import uuid
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyarrow import fs

from cartpath.llm.support.files import resolve_filesystem

_FAN_OUT = 32


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys``, which must be small and non-negative."""
    bits = len(keys).bit_length()
    return np.sort((keys.astype(np.int64) << bits) | np.arange(len(keys))) & (
        (1 << bits) - 1
    )


def sorted_by_key(block: np.ndarray) -> np.ndarray:
    """Return the block's tuples stably sorted by key."""
    return block.take(stable_argsort(block[0]), axis=1)


@dataclass
class _RunFile:
    path: str
    unread: int = 0


@dataclass(frozen=True)
class _StoredBlock:
    run: _RunFile
    offset: int
    size: int
    shape: tuple[int, ...]
    dtype: np.dtype


class Workspace(contextlib.AbstractContextManager):
    """A task's memory budget and private spill directory under ``parent_dir``.

    The directory is created lazily and deleted on exit. No files outlive the task, so a retried
    task starts from a clean state.
    """

    def __init__(self, parent_dir: str, memory_bytes: int, block_size: int = 1 << 14):
        self.block_size = block_size
        self.spilled_bytes = 0
        self._system, self._parent = resolve_filesystem(parent_dir)
        self._memory_bytes = memory_bytes
        self._resident_bytes = 0
        self._spools: set[Spool] = set()
        self._cleanup = contextlib.ExitStack()

    def __exit__(self, *_: object) -> None:
        self._cleanup.close()

    @cached_property
    def _folder(self) -> str:
        spill_dir = f"{self._parent}/task-{uuid.uuid4().hex}"
        self._system.create_dir(spill_dir)
        self._cleanup.callback(self._system.delete_dir, spill_dir)
        return spill_dir

    def _new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def array(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if over budget and the filesystem is local."""
        exceeds_budget = length * np.dtype(dtype).itemsize > self._memory_bytes
        if exceeds_budget and isinstance(self._system, fs.LocalFileSystem):
            return np.asarray(np.memmap(self._new_path(), dtype, "w+", shape=length))
        return np.zeros(length, dtype)

    def steps(self, length: int) -> Iterator[slice]:
        """Yield block-sized slices covering an array of the given length."""
        for start in range(0, length, self.block_size):
            yield slice(start, min(start + self.block_size, length))

    def hold(self, spool: "Spool", n_bytes: int) -> None:
        """Track bytes newly buffered by a spool, spilling all spools if the budget is exceeded."""
        self._spools.add(spool)
        self._resident_bytes += n_bytes
        if self._resident_bytes > self._memory_bytes:
            self._spill()

    def release(self, n_bytes: int) -> None:
        """Release bytes freed by a spool back to the memory budget."""
        self._resident_bytes -= n_bytes

    def _spill(self) -> None:
        run = _RunFile(self._new_path())
        with self._system.open_output_stream(run.path) as file:
            while self._spools:
                spool = self._spools.pop()
                while spool.resident:
                    block = spool.pop_resident()
                    stored = _StoredBlock(
                        run, file.tell(), block.nbytes, block.shape, block.dtype
                    )
                    spool.stored.append(stored)
                    self.spilled_bytes += file.write(block.tobytes())
                    run.unread += 1

    def load(self, block: _StoredBlock) -> np.ndarray:
        """Read a spilled block, deleting its file when no blocks remain. Call once per block."""
        with self._system.open_input_file(block.run.path) as file:
            content = bytearray(file.read_at(block.size, block.offset))
        block.run.unread -= 1
        if not block.run.unread:
            self._system.delete_file(block.run.path)
        return np.frombuffer(content, block.dtype).reshape(block.shape)


class Spool:
    """A tuple buffer that spills older entries to disk and can be consumed from either end."""

    def __init__(self, workspace: Workspace):
        self.stored: deque[_StoredBlock] = deque()
        self.resident: deque[np.ndarray] = deque()
        self._workspace = workspace
        self._length = 0

    def __len__(self) -> int:
        return self._length

    def append(self, block: np.ndarray) -> None:
        """Append a block of tuples."""
        if block.size:
            self.resident.append(block.copy())
            self._length += block.shape[1]
            self._workspace.hold(self, block.nbytes)

    def pop_first(self) -> np.ndarray:
        """Remove and return roughly one block of the oldest tuples."""
        block = (
            self._workspace.load(self.stored.popleft())
            if self.stored
            else self.pop_resident()
        )
        self._length -= block.shape[1]
        return block

    def pop_last(self) -> np.ndarray:
        """Remove and return the newest block."""
        if self.resident:
            block = self.resident.pop()
            self._workspace.release(block.nbytes)
        else:
            block = self._workspace.load(self.stored.pop())
        self._length -= block.shape[1]
        return block

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all blocks in FIFO order."""
        while self:
            yield self.pop_first()

    def pop_resident(self) -> np.ndarray:
        """Remove and return roughly one block of the oldest in-memory tuples."""
        parts, count = [], 0
        while self.resident and count < self._workspace.block_size:
            parts.append(self.resident.popleft())
            count += parts[-1].shape[1]
        block = np.concatenate(parts, axis=1)
        self._workspace.release(block.nbytes)
        return block


class RadixQueue:
    """A stable, disk-backed monotone priority queue. Pushed keys must be at least ``floor``.

    Each key range has its own spool. Only the lowest range is split, and only until it fits in one
    block or contains a single key, so each tuple is moved a logarithmic number of times.
    """

    def __init__(self, workspace: Workspace, key_limit: int):
        self._workspace = workspace
        self._edges = np.array([0, key_limit])
        self._spools = [Spool(workspace)]
        self._split_lowest()

    @property
    def floor(self) -> int:
        """The smallest key that may still be pushed."""
        return int(self._edges[0])

    def push(self, block: np.ndarray) -> None:
        """Enqueue a block of tuples, which must already be sorted by key."""
        bounds = np.searchsorted(block[0], self._edges.astype(block.dtype)).tolist()
        for spool, start, stop in zip(self._spools, bounds, bounds[1:]):
            if start < stop:
                spool.append(block[:, start:stop])

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield blocks in key order, including tuples pushed during iteration."""
        while self._spools:
            if len(self._spools[0]) <= self._workspace.block_size:
                if parts := self._close_lowest():
                    yield sorted_by_key(np.concatenate(parts, axis=1))
            elif self._edges[1] - self._edges[0] == 1:
                yield self._spools[0].pop_first()
            else:
                self._split_lowest()

    def _close_lowest(self) -> list[np.ndarray]:
        parts = []
        remaining_capacity = self._workspace.block_size
        while self._spools and len(self._spools[0]) <= remaining_capacity:
            remaining_capacity -= len(self._spools[0])
            parts.extend(self._spools.pop(0).drain())
            self._edges = self._edges[1:]
        return parts

    def _split_lowest(self) -> None:
        lowest_spool, (low, high) = self._spools[0], self._edges[:2]
        starts = np.arange(low, high, (high - low - 1) // _FAN_OUT + 1)
        self._edges = np.concatenate([starts, self._edges[1:]])
        self._spools[:1] = [Spool(self._workspace) for _ in starts]
        for block in lowest_spool.drain():
            self.push(sorted_by_key(block))
