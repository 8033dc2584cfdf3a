"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with a cosine of at least ``c`` lie within a squared distance of ``2 - 2c``.  The vectors
are rotated to their principal axes, which are dealt to a few blocks of coordinates.  Each block gets
a share of the squared distance in proportion to its variance.  If two vectors exceeded the share in
every block they would exceed the whole, so each linked pair is within it in one block at least.

So each block is joined by itself: its leading axes halve the vectors into cells, and two cells meet in a
task of their own with those vectors that have the other cell within reach.  Pairs that keep to the
block's share are candidates; their cosine is then computed in double precision.  A pair counts in
the first block where it keeps to the share, so the union needs no list of pairs.  Of the links only
their number per vector and one link to each group's smallest vector leave a task.

The rotation and the cells come from a bounded sample and affect speed only: no link is missed.  How many
cells a vector can be spared depends on the data: without leading axes most have most others within reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flyby.llm.saved import saved
from flyby.llm.vectors import into_chunks, matrix, sample_vectors, usable
from flyby.operators.components import linked_components

BLOCKS = 4
#: Vectors whose variance sets the rotation.
SAMPLE = 4096
#: Vectors that a cell holds at most before it is split over several tasks, and that cells aim at.
CELL_ROWS = 30_000
#: Vectors compared at once with so many others: their distances stay in a processor's cache.
STRIP, TILE = 256, 2048


class Blocks:
    """Rotation of unit vectors into blocks, and the squared distance that each block may use."""

    def __init__(self, sample: np.ndarray, distance: float, rows: int) -> None:
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True) if len(sample) else np.ones((1, 1))
        variance, axes = np.linalg.eigh(unit.T @ unit / len(unit))
        variance, axes = np.maximum(variance[::-1], 1e-9), axes[:, ::-1]
        n = min(BLOCKS, len(variance))
        self.axes = [np.ascontiguousarray(axes[:, b::n]) for b in range(n)]
        self.budget = [distance * variance[b::n].sum() / variance.sum() for b in range(n)]
        cut = min(self.axes[-1].shape[1], math.ceil(math.log2(max(1, rows / CELL_ROWS))))
        #: Where each block's leading axes halve the vectors.
        self.middle = [np.median(unit @ own[:, :cut], axis=0) for own in self.axes]

    def cells(self, unit: np.ndarray, block: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows, the cell that each is in, and one that it has within reach: first its own, then others."""
        middle = self.middle[block]
        beyond = unit @ self.axes[block][:, : len(middle)] - middle
        bits = 1 << np.arange(len(middle))
        own = (beyond > 0) @ bits
        for crossed in range(1 << len(middle)):
            distance = (beyond[:, (bits & crossed) > 0] ** 2).sum(axis=1)
            rows = np.flatnonzero(distance <= self.budget[block] * (1 + 1e-6) + 1e-9)
            yield rows, own[rows], own[rows] ^ crossed


def _posted(vectors: DataFrame, blocks: Blocks) -> DataFrame:
    """One row for each block and pair of cells, ``low`` and ``high``, that a vector meets others in.

    ``home`` says that it is in the lower cell, ``reach`` that it is in the higher one.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                unit = _unit(matrix(batch.column("embedding")))
                found = []
                for block in range(len(blocks.axes)):
                    found += [(rows, np.full(len(rows), block), own, other) for rows, own, other in blocks.cells(unit, block)]
                rows, block, own, other = map(np.concatenate, zip(*found))
                columns = [block, np.minimum(own, other), np.maximum(own, other), own <= other, own >= other]
                order, ends = np.argsort(rows, kind="stable"), np.cumsum(np.bincount(rows, minlength=len(unit)))
                pairs = pa.StructArray.from_arrays([pa.array(c[order]) for c in columns], ["block", "low", "high", "home", "reach"])
                lists = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pairs)
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "embedding", "cells"])

    cells = "array<struct<block: long, low: long, high: long, home: boolean, reach: boolean>>"
    listed = vectors.mapInArrow(work, f"vec_id long, embedding array<float>, cells {cells}")
    return listed.select("vec_id", "embedding", F.inline("cells"))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small values stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _square_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2 * (a @ b.T)


def _links(table: pa.Table, blocks: Blocks, cosine: float) -> pa.Table:
    """Links that two cells find: their number for each vector, and a link to the group's smallest."""
    block, low, high = (table.column(c)[0].as_py() for c in ("block", "low", "high"))
    table = table.sort_by("vec_id")
    ids, unit = table.column("vec_id").to_numpy(), _unit(matrix(table.column("embedding")))
    home = np.flatnonzero(table.column("home").to_numpy(zero_copy_only=False))
    reach = np.flatnonzero(table.column("reach").to_numpy(zero_copy_only=False))
    own = (unit @ blocks.axes[block]).astype("f4")
    squares = (own * own).sum(axis=1)
    # The product of two such rows is the pair's squared distance without the first one's own square.
    first, second = np.column_stack([-2 * own, np.ones_like(squares)])[home], np.column_stack([own, squares])[reach]
    most = (blocks.budget[block] + 1e-5 - squares)[home]
    n_links, group, reached = np.zeros(len(ids), "i8"), np.arange(len(ids)), ids[reach]

    def tiles() -> Iterator[tuple[slice, slice]]:
        for start in range(0, len(home), STRIP):
            # Inside a cell, each pair comes from its smaller id.
            after = np.searchsorted(reached, ids[home[start]], "right") if low == high else 0
            for other in range(after, len(reach), TILE):
                yield slice(start, start + STRIP), slice(other, other + TILE)

    for strip, tile in tiles():
        apart = first[strip] @ second[tile].T
        rows = np.flatnonzero(apart.min(axis=1) <= most[strip])
        if not len(rows):
            continue
        columns = np.flatnonzero((apart[rows] <= most[strip][rows, None]).any(axis=0))
        a, b = home[strip][rows], reach[tile][columns]
        ordered = (np.less if low == high else np.not_equal)(ids[a][:, None], ids[b][None])
        link = (unit[a] @ unit[b].T >= cosine) & ordered
        rows, columns = np.flatnonzero(link.any(axis=1)), np.flatnonzero(link.any(axis=0))
        if not len(rows):
            continue
        a, b, link = a[rows], b[columns], link[np.ix_(rows, columns)]
        for k in range(block + 1):  # the pair counts where it first keeps to the share
            within = _square_distance(unit[a] @ blocks.axes[k], unit[b] @ blocks.axes[k]) <= blocks.budget[k] + 1e-12
            link &= within if k == block else ~within
        n_links[a] += link.sum(axis=1)
        n_links[b] += link.sum(axis=0)
        for i, row in zip(a, link):
            members = group[b[row]]
            if len(members) and (members != group[i]).any():
                merged = np.union1d(members, group[i])
                group[np.isin(group, merged)] = merged[0]
    found = np.flatnonzero(n_links)
    columns = [ids[found], n_links[found], ids[group[found]]]
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["vec_id", "links", "smallest"])


def link_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link all vectors with a cosine of at least ``cosine`` (over 0).

    ``vectors`` has ``vec_id``, each once, and ``embedding``, vectors of one length; other columns are
    left out.  Returns ``vec_id``, ``n_links``, the number of vectors linked directly, ``component_id``,
    the smallest id that links reach, itself included, and ``kept``, true for that smallest one.
    Vectors that are null, zero or hold null or non-finite components stay unlinked.
    """
    known = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    known = known.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    blocks = Blocks(sample_vectors(known, "embedding", SAMPLE), 2 - 2 * cosine, known.count())
    cells = ["block", "low", "high"]
    rows = into_chunks(_posted(known, blocks), cells, "home", "reach", CELL_ROWS)
    found = rows.groupBy(*cells, "chunk").applyInArrow(lambda t: _links(t, blocks, cosine), "vec_id long, links long, smallest long")
    found = saved(found, "vector-links")
    groups = linked_components(found, "vec_id", "smallest").withColumnRenamed("node", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    out = vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
