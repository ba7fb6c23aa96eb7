"""Task-local arrays and a priority queue that spill to shared storage when they exceed memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
from numpy.typing import DTypeLike
from pyarrow.fs import FileSystem, LocalFileSystem

from claimhouse.llm.arrays import run_offsets
from claimhouse.llm.shared_files import open_file_system

_POP_LIMIT = 2**14


@contextmanager
def workspace_in(folder_uri: str, page_items: int) -> Iterator[Workspace]:
    """Yield a workspace in a temporary subfolder that is deleted on exit."""
    file_system, parent = open_file_system(folder_uri)
    folder = f"{parent}/{uuid4().hex}"
    file_system.create_dir(folder)
    try:
        yield Workspace(file_system, folder, page_items)
    finally:
        file_system.delete_dir(folder)


class Workspace:
    """Allocates storage so that no structure keeps more than ``page_items`` items in memory.

    Larger arrays are memory-mapped files, which requires a mounted file system. On other storage,
    such as an object store, only the queues spill.
    """

    def __init__(self, file_system: FileSystem, folder: str, page_items: int) -> None:
        self.page_items = page_items
        self.step_items = max(1, page_items // 8)
        self._file_system = file_system
        self._folder = folder

    def pages(self, length: int) -> list[slice]:
        """Split ``length`` items into consecutive slices small enough to process in memory."""
        step = self.step_items
        return [
            slice(start, min(start + step, length)) for start in range(0, length, step)
        ]

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array whose storage is freed once it is no longer referenced."""
        if length <= self.page_items or not isinstance(
            self._file_system, LocalFileSystem
        ):
            return np.zeros(length, dtype)
        path = self._new_path()
        mapped = np.memmap(path, dtype, "w+", shape=length)
        self.remove(path)
        return mapped.view(np.ndarray)

    def grown(self, array: np.ndarray, min_length: int) -> np.ndarray:
        """Return the array if it has at least ``min_length`` items, otherwise an enlarged copy."""
        if min_length <= len(array):
            return array
        resized = self.zeros(max(min_length, 2 * len(array)), array.dtype)
        resized[: len(array)] = array
        return resized

    def write(self, records: np.ndarray) -> str:
        """Write the records to a new spill file and return its path."""
        path = self._new_path()
        with self._file_system.open_output_stream(path) as stream:
            stream.write(records.tobytes())
        return path

    def read(self, path: str, dtype: np.dtype, start: int, stop: int) -> np.ndarray:
        """Read records ``[start, stop)`` from a spill file created by ``write``."""
        with self._file_system.open_input_file(path) as file:
            content = file.read_at(
                (stop - start) * dtype.itemsize, start * dtype.itemsize
            )
        return np.frombuffer(content, dtype)

    def remove(self, path: str) -> None:
        """Delete a spill file created by ``write``."""
        self._file_system.delete_file(path)

    def _new_path(self) -> str:
        return f"{self._folder}/{uuid4().hex}"


class SuffixQueue:
    """An external-memory priority queue of (position, common prefix length) tuples.

    Tuples are ordered by bucket, then by insertion order. Bucket sizes are known in advance, so a
    tuple's index in the output, its *slot*, is known when it is pushed. One page of slots is held
    in memory. Tuples for later pages are buffered, spilled as runs sorted by page, and read back
    with one sequential read per run when their page is loaded. A pushed tuple must not sort before
    one that has already been popped.
    """

    def __init__(
        self, first_slots: np.ndarray, size: int, max_length: int, workspace: Workspace
    ) -> None:
        index_dtype = np.min_scalar_type(-max(max_length, 2**16))
        prefix_dtype = np.int32
        self.size = size
        self.tuple_type = np.dtype(
            [("slot", index_dtype), ("position", index_dtype), ("prefix", prefix_dtype)]
        )
        self._next_slots = first_slots
        self._space = workspace
        self._buffer: list[np.ndarray] = []
        self._buffered = 0
        self._runs: list[tuple[str, np.ndarray]] = []
        self._open_page(0)

    def push(
        self, buckets: np.ndarray, positions: np.ndarray, prefixes: np.ndarray
    ) -> None:
        """Append tuples to their buckets. Tuples for the same bucket must be contiguous."""
        if not len(buckets):
            return
        offsets = run_offsets(buckets)
        unique_buckets = buckets[offsets[:-1]].astype(np.intp)
        counts = offsets[1:] - offsets[:-1]
        first_slots = self._next_slots[unique_buckets]
        self._next_slots[unique_buckets] = first_slots + counts
        slots = (first_slots - offsets[:-1]).repeat(counts) + np.arange(len(buckets))
        if self._page_end < self.size:
            in_page = slots < self._page_end
            (current,), (deferred,) = in_page.nonzero(), (~in_page).nonzero()
            self._defer(slots[deferred], positions[deferred], prefixes[deferred])
            slots = slots[current]
            positions = positions[current]
            prefixes = prefixes[current]
        self._place(slots, positions, prefixes)

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pop all tuples in order, in batches that stop before any slot a later push could fill."""
        batch_size = min(_POP_LIMIT, self._space.step_items)
        for page, page_start in enumerate(range(0, self.size, self._space.page_items)):
            if page:
                self._open_page(page)
            head = 0
            while head < self._page_end - page_start:
                is_filled = self._is_filled[head : head + batch_size]
                if not is_filled[0]:
                    raise RuntimeError("A tuple is due that was never pushed")
                ready = slice(head, head + (int(is_filled.argmin()) or len(is_filled)))
                yield self._positions[ready], self._prefixes[ready]
                head = ready.stop
        for path, _ in self._runs:
            self._space.remove(path)

    def _place(
        self, slots: np.ndarray, positions: np.ndarray, prefixes: np.ndarray
    ) -> None:
        indices = slots - self._page_start
        self._positions[indices], self._prefixes[indices] = positions, prefixes
        self._is_filled[indices] = True

    def _defer(
        self, slots: np.ndarray, positions: np.ndarray, prefixes: np.ndarray
    ) -> None:
        tuples = np.empty(len(slots), self.tuple_type)
        tuples["slot"], tuples["position"], tuples["prefix"] = (
            slots,
            positions,
            prefixes,
        )
        self._buffer.append(tuples)
        self._buffered += len(tuples)
        if 4 * self._buffered >= self._space.page_items:
            self._write_run()

    def _write_run(self) -> None:
        if self._buffered:
            tuples = np.concatenate(self._buffer)
            pages = tuples["slot"] // self._space.page_items
            order = np.argsort(pages, kind="stable")
            page_count = -(-self.size // self._space.page_items)
            offsets = np.searchsorted(pages[order], np.arange(page_count + 1))
            self._runs.append(
                (self._space.write(tuples.take(order)), offsets.astype(np.int32))
            )
        self._buffer, self._buffered = [], 0

    def _open_page(self, page: int) -> None:
        self._write_run()
        self._page_start = page * self._space.page_items
        self._page_end = min(self._page_start + self._space.page_items, self.size)
        slot_count = self._page_end - self._page_start
        self._positions = np.empty(slot_count, self.tuple_type["position"])
        self._prefixes = np.empty(slot_count, self.tuple_type["prefix"])
        self._is_filled = np.zeros(slot_count, bool)
        for path, offsets in self._runs:
            tuples = self._space.read(
                path, self.tuple_type, *offsets[page : page + 2].tolist()
            )
            self._place(tuples["slot"], tuples["position"], tuples["prefix"])
