"""Helpers for Arrow batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``limit`` bytes, or one long text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


class ChunkCache:
    """Encodes texts chunk by chunk and remembers the code of each distinct chunk.

    Words repeat, so most chunks are a dictionary look-up.  ``encode`` turns
    a list of new chunks into a list of codes (bytes).  The memory held is
    bounded: once it holds ``limit`` bytes, the cache keeps only the chunks
    that the next texts need, which are mostly the frequent ones.
    """

    ENTRY_BYTES = 200

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], limit: int = 250 << 20):
        self.encode, self.limit = encode, limit
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def codes(self, texts: list[list[bytes]]) -> list[bytes]:
        """The concatenated codes of each text, given as its list of chunks."""
        needed = set().union(*texts)
        if self.size > self.limit:
            self.known = {chunk: self.known[chunk] for chunk in needed.intersection(self.known)}
            self.size = sum(len(chunk) + len(code) + self.ENTRY_BYTES for chunk, code in self.known.items())
        new = list(needed.difference(self.known))
        for chunk, code in zip(new, self.encode(new)):
            self.known[chunk] = code
            self.size += len(chunk) + len(code) + self.ENTRY_BYTES
        find = self.known.__getitem__
        return [b"".join(map(find, chunks)) for chunks in texts]


class ChunkTable:
    """Measures of distinct chunks, kept as rows of a matrix.

    ``measure`` turns a list of new chunks into one row each.  Memory is
    bounded like that of ``ChunkCache``.
    """

    def __init__(self, measure: Callable[[list[bytes]], np.ndarray], width: int, limit: int = 200 << 20):
        self.measure, self.width = measure, width
        self.most = limit // (4 * width + ChunkCache.ENTRY_BYTES)
        self.clear()

    def clear(self) -> None:
        self.places: dict[bytes, int] = {}
        self.table = np.zeros((1024, self.width), np.float32)

    def rows(self, texts: list[list[bytes]]) -> Iterator[np.ndarray]:
        """For each text, given as its list of chunks, the rows of its chunks in order."""
        if len(self.places) > self.most:
            self.clear()
        new = list(set().union(*texts).difference(self.places))
        if new:
            start, end = len(self.places), len(self.places) + len(new)
            if end > len(self.table):
                self.table = np.concatenate([self.table[:start], np.zeros((end, self.width), np.float32)])
            self.table[start:end] = self.measure(new)
            self.places.update(zip(new, range(start, end)))
        for chunks in texts:
            yield self.table[np.fromiter(map(self.places.__getitem__, chunks), np.int64, len(chunks))]
