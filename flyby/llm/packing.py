"""Packing documents into training windows by the sum-of-squares rule.

Each task packs the documents of its partition as they come.  It keeps, for every fill level,
the number of open windows filled that far.  The rest of a document that doesn't fill a whole
window goes to the level where the sum of the squared numbers over all levels ends up smallest.
That keeps every level about equally rare, so most windows close exactly full with few cuts.

At the end of a partition, and whenever ``MAX_OPEN`` windows are open, the emptiest windows are
poured into the gaps of the fullest, cutting documents where a gap ends.  So one window at most
stays partly filled in each partition, and a task never holds more than ``MAX_OPEN`` windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flyby.llm.batches import by_size
from flyby.llm.word_tokens import tokenizer

#: Windows that a task holds open at most; one takes up to 16 kB.
MAX_OPEN = 4096
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: A part of a document: its id, where it starts, its token ids and the document's number of tokens.
Piece = tuple[int, int, np.ndarray, int]


class Packer:
    """Sum-of-squares packing of a stream of documents into windows of ``size`` tokens."""

    def __init__(self, size: int, max_open: int = MAX_OPEN) -> None:
        self.size, self.max_open = size, max_open
        self.count = np.zeros(size + 1, np.int64)  # open windows at each fill level
        self.open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]
        self.n_open = 0

    def level_for(self, length: int) -> int:
        """The fill level (0: a new window) that gives the smallest sum of squared counts."""
        count, last = self.count, self.size - length
        # Half the change of the sum: one window leaves level h and joins level h + length.
        change = count[length:] - count[: last + 1] + 1.0
        change[0] = count[length] + 0.5  # a new window leaves no level
        change[last] = 0.5 - count[last]  # a full window joins none
        change[1:][count[1 : last + 1] == 0] = np.inf
        return int(change.argmin())

    def add(self, doc: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place one document; yields the windows that are full now."""
        total = len(ids)
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            yield [(doc, start, ids[start : start + self.size], total)]
        if whole == total:
            return
        rest = ids[whole:].copy()
        level = self.level_for(len(rest))
        window = self.open[level].pop() if level else []
        window.append((doc, whole, rest, total))
        fill = level + len(rest)
        if level:
            self.count[level] -= 1
            self.n_open -= 1
        if fill == self.size:
            yield window
            return
        self.count[fill] += 1
        self.n_open += 1
        self.open[fill].append(window)
        if self.n_open >= self.max_open:
            yield from self.pour(keep_last=True)

    def pour(self, keep_last: bool = False) -> Iterator[list[Piece]]:
        """Fill the gaps of the fullest windows from the emptiest; yields all windows, one partly filled."""
        windows = [(fill, w) for fill in range(self.size, 0, -1) for w in self.open[fill]]
        self.count[:] = 0
        self.open = [[] for _ in range(self.size + 1)]
        self.n_open = 0
        first, last = 0, len(windows) - 1
        while first <= last:
            fill, window = windows[first]
            while fill < self.size and first < last:
                source = windows[last][1]
                doc, start, ids, total = source.pop()
                taken = ids[: self.size - fill]
                window.append((doc, start, taken, total))
                fill += len(taken)
                if len(taken) < len(ids):
                    source.append((doc, start + len(taken), ids[len(taken) :], total))
                if not source:
                    last -= 1
            if fill < self.size and keep_last:
                self.count[fill] = self.n_open = 1
                self.open[fill].append(window)
            else:
                yield window
            first += 1


def _rows(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence, window in windows:
        offset = 0
        for doc, start, ids, total in window:
            rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset))
            offset += len(ids)
    names = [c.split()[0] for c in PIECES.split(", ")]
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def pack_documents(docs: DataFrame, path: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack the token ids of all documents into windows of at most ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  ``path`` is a tokenizer file
    that every executor can open.  ``end_id`` follows each document, so one with a null or empty
    text is that id alone.  Rows that repeat are packed once each.  An empty table gives no rows.

    One row per piece of a document: ``start`` tokens of it come before the piece, ``ids`` holds the
    piece's ids as little-endian 32-bit integers, ``sequence_id`` and ``offset`` say where it lies.
    Nothing is shuffled.  Window numbers follow the order of rows in a partition; save the result
    before reading it twice if the documents come from a shuffle.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = tokenizer(path), Packer(size)
        sequence = TaskContext.get().partitionId() << 33
        done: list[tuple[int, list[Piece]]] = []
        for batch in by_size(batches, "text", 2 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode(texts)):
                for window in packer.add(doc, np.append(ids, np.uint32(end_id))):
                    done.append((sequence, window))
                    sequence += 1
            if done:
                yield _rows(done)
                done = []
        done = [(sequence + i, window) for i, window in enumerate(packer.pour())]
        for i in range(0, len(done), 512):
            yield _rows(done[i : i + 512])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, PIECES)


def packed_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
