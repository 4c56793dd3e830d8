"""Task-local arrays and a priority queue that spill to disk when large."""

import math
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike

_EMPTY_ROWS = np.empty((0, 2), np.int64)
_SENTINEL_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Workspace:
    """Task-local storage. Arrays larger than `memory_bytes` are memory-mapped to temporary files in `folder`.

    Each file is deleted when its array is released. Without a folder, everything stays in memory.
    Arrays are processed `block` items at a time.
    """

    folder: str | None = None
    memory_bytes: int = 32 << 20
    block: int = 1 << 16

    def empty(self, shape: int | tuple[int, ...], dtype: DTypeLike) -> np.ndarray:
        if (
            self.folder is None
            or np.prod(shape) * np.dtype(dtype).itemsize <= self.memory_bytes
        ):
            return np.empty(shape, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=shape))

    def concatenate(self, arrays: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        spill_threshold = self.memory_bytes if self.folder else math.inf
        with tempfile.SpooledTemporaryFile(spill_threshold, dir=self.folder) as file:
            for array in arrays:
                file.write(np.ascontiguousarray(array, dtype))
            if file.tell() > spill_threshold:
                file.flush()
                return np.asarray(np.memmap(file, dtype, "r"))
            file.seek(0)
            return np.frombuffer(file.read(), dtype)

    def blocks(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        return (
            (offset, min(offset + self.block, end))
            for offset in range(start, end, self.block)
        )


class SpillQueue:
    """A priority queue of (key, payload) rows with unique keys, pushed and popped in bulk.

    Only the head (rows with keys up to `_horizon`) is kept sorted in memory. Rows with larger keys are
    buffered into sorted runs in the workspace, each written once and read once. Keys sampled at regular
    intervals from each run (`_marks`) determine the next `_horizon`. `capacity` is the total number of
    rows pushed over the queue's lifetime.
    """

    def __init__(self, space: Workspace, capacity: int):
        self._log = space.empty((capacity, 2), np.int64)
        self._logged = 0
        self._run_rows = max(space.memory_bytes // 64, 1)
        self._head_rows = min(max(capacity // 64, 2_048), space.block)
        self._stride = max(self._head_rows // 64, 1)
        self._head, self._horizon = _EMPTY_ROWS, -1
        self._runs = []
        self._marks = np.empty(0, np.int64)
        self._waiting = []
        self._waiting_rows = 0
        self._least_waiting = _SENTINEL_KEY

    def push(self, rows: np.ndarray) -> None:
        """Add rows, which must already be sorted by key."""
        split_index = rows[:, 0].searchsorted(self._horizon, "right")
        if split_index:
            self._head = concat_and_sort_by_key([self._head, rows[:split_index]])
        if split_index < len(rows):
            self._waiting.append(rows[split_index:])
            self._waiting_rows += len(rows) - split_index
            self._least_waiting = min(self._least_waiting, rows[split_index, 0])
            if self._waiting_rows >= self._run_rows:
                self._write_run()

    def front(self, limit: int) -> np.ndarray:
        """Peek at up to `limit` rows with the smallest keys, in order. Returns no rows only if the queue is empty."""
        if not len(self._head):
            self._advance()
        return self._head[:limit]

    def pop(self, count: int) -> int:
        """Remove the first `count` rows returned by `front` and return a lower bound on the remaining keys."""
        self._head = self._head[count:]
        return self._head[0, 0] if len(self._head) else self._horizon

    def _advance(self) -> None:
        if self._waiting and self._least_waiting <= self._next_horizon():
            self._write_run()
        self._horizon = self._next_horizon()
        self._marks = self._marks[self._marks.searchsorted(self._horizon, "right") :]
        ends = [run[:, 0].searchsorted(self._horizon, "right") for run in self._runs]
        self._head = concat_and_sort_by_key(
            [_EMPTY_ROWS, *(run[:end] for run, end in zip(self._runs, ends) if end)]
        )
        self._runs = [run[end:] for run, end in zip(self._runs, ends) if end < len(run)]

    def _next_horizon(self) -> int:
        sample_index = self._head_rows // self._stride
        return (
            self._marks[sample_index]
            if sample_index < len(self._marks)
            else _SENTINEL_KEY
        )

    def _write_run(self) -> None:
        run = self._log[self._logged : self._logged + self._waiting_rows]
        run[:] = concat_and_sort_by_key(self._waiting)
        self._logged += len(run)
        self._runs.append(run)
        self._marks = np.sort(np.append(self._marks, run[:: self._stride, 0]))
        self._waiting, self._waiting_rows, self._least_waiting = [], 0, _SENTINEL_KEY


def concat_and_sort_by_key(arrays: Sequence[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(arrays)
    return rows.take(rows[:, 0].argsort(kind="stable"), axis=0)
