"""Hard negatives: rows of other labels that score nearly as high as a positive.

Every vector is turned once into one-bit codes.  A random rotation spreads it evenly over its
components, whose signs are the first code; how far the vector points along its code, the alignment,
is stored beside it, and what is left is coded the same way, ``LEVELS`` times.  An inner product
with an anchor is then estimated by counting bits: the anchor's components are cut into bit planes,
and the bits that a plane and a code have in common give the part that lies along the code.

What the codes leave out is a vector of known length, so by Cauchy and Schwarz the true product lies
within a known distance of the estimate, always.  Rows whose interval can't reach the scores asked
for are left out; all others are scored exactly, in integers.  So nothing is missed.

Anchors are a stated part of the rows.  They meet all rows in blocks of bounded size, whatever the
labels, so a common label is no burden.  Each block keeps the few best rows of each anchor: first those
of its own label, the positives, then those of other labels in the window below each positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flyby.llm.saved import saved
from flyby.llm.vectors import matrix

#: One-bit codes of each vector; each leaves about 0.6 of the length that the one before left.
LEVELS = 4
#: Bits of each component of an anchor.
PLANES = 8
#: Anchors and rows that meet in one task at most, on average.
BLOCK_ANCHORS, BLOCK_ROWS = 20_000, 20_000
CODED = "vec_id long, label long, vector array<long>, asks boolean, codes binary, along array<double>, rest double"


def _rotation(size: int) -> np.ndarray:
    """Orthonormal rows that turn vectors of ``size`` components into whole words of 64 components."""
    width = -(-size // 64) * 64
    return np.linalg.qr(np.random.default_rng(7).normal(size=(width, width)))[0][:size]


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's one-bit codes, its alignments with them and the length left over."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = matrix(batch.column("vector"))
        rest, codes, along = vectors @ _rotation(vectors.shape[1]), [], []
        unit = 1 / np.sqrt(rest.shape[1])
        for _ in range(LEVELS):
            positive = rest > 0
            codes.append(np.packbits(positive, axis=1))
            along.append(np.abs(rest).sum(axis=1) * unit)
            rest = rest - np.where(positive, unit, -unit) * along[-1][:, None]
        columns = [
            pa.array([row.tobytes() for row in np.concatenate(codes, axis=1)], pa.binary()),
            pa.array(np.stack(along, axis=1).tolist(), pa.list_(pa.float64())),
            pa.array(np.linalg.norm(rest, axis=1)),
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "codes", "along", "rest"])


class Found(NamedTuple):
    """Rows of a block, the best first, and their scores."""

    rows: np.ndarray
    scores: np.ndarray


class Block:
    """Coded rows in order of label and id, ready to be compared with anchors."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([("label", "ascending"), ("vec_id", "ascending")])
        self.ids, self.labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        self.vectors = matrix(table.column("vector"), "i8")
        codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), "u8").reshape(len(self.ids), LEVELS, -1)
        self.codes = np.ascontiguousarray(codes.transpose(1, 2, 0))
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype="i8")
        self.along, self.rest = np.ascontiguousarray(matrix(table.column("along")).T), table.column("rest").to_numpy()
        self.coded_length = self.along.sum(axis=0)  # at least as long as the sum of the parts along the codes
        self.rotation = _rotation(self.vectors.shape[1])

    def of_label(self, label: int) -> slice:
        """Where the rows of a label lie."""
        return slice(*np.searchsorted(self.labels, [label, label + 1]))

    def bounds(self, anchor: np.ndarray, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest inner product that each row of a part can have with ``anchor``."""
        turned = anchor @ self.rotation
        low, step = turned.min(), max(np.ptp(turned) / ((1 << PLANES) - 1), 1e-300)
        cut = np.rint((turned - low) / step).astype("u1")
        lost = np.linalg.norm(turned - (low + step * cut))
        planes = [np.packbits((cut >> p) & 1).view("u8") for p in range(PLANES)]
        total = low * len(cut) + step * cut.sum(dtype="i8")
        estimate = 0.0
        for code, ones, along in zip(self.codes[:, :, part], self.ones[:, part], self.along[:, part]):
            common = np.zeros(code.shape[1], "i4")
            for p, plane in enumerate(planes):
                for words, mask in zip(code, plane):
                    common += np.bitwise_count(words & mask).astype("i4") << p
            estimate = estimate + along * (2 * (low * ones + step * common) - total)
        estimate = estimate / np.sqrt(len(cut))
        length, coded, rest = np.linalg.norm(anchor), self.coded_length[part], self.rest[part]
        margin = rest * length + coded * lost + 1e-9 * (coded + rest) * length + 1e-6  # the last two for rounding
        return estimate - margin, estimate + margin

    def best(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, k: int, window: tuple[int, int] | None = None) -> Found:
        """The ``k`` of ``rows`` that score best, within ``window`` if given; ties to smaller ids.

        ``low`` and ``high`` are the bounds of the rows' scores.
        """
        least, most = window or (-np.inf, np.inf)
        possible = (high >= least) & (low <= most)
        sure = low[(low >= least) & (high <= most)]
        if len(sure) > k:  # k rows surely reach this score
            possible &= high >= np.partition(sure, -k)[-k]
        rows = rows[possible]
        scores = self.vectors[rows] @ anchor
        inside = (scores >= least) & (scores <= most)
        rows, scores = rows[inside], scores[inside]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return Found(rows[order], scores[order])


def _positives(block: Block, vec_id: int, label: int, anchor: np.ndarray, k: int) -> Found:
    """The best rows of the anchor's own label."""
    part = block.of_label(label)
    low, high = block.bounds(anchor, part)
    other = np.flatnonzero(block.ids[part] != vec_id)
    return block.best(other + part.start, low[other], high[other], anchor, k)


def _negatives(block: Block, label: int, anchor: np.ndarray, positives: list[int], k: int, percent: int) -> Found:
    """All rows of other labels that are among the best below one of the positive scores."""
    own = block.of_label(label)
    rows = np.concatenate([np.arange(own.start), np.arange(own.stop, len(block.ids))])
    low, high = (b[rows] for b in block.bounds(anchor, slice(None)))
    windows = {(-(-percent * score // 100), score) for score in positives}
    found = [block.best(rows, low, high, anchor, k, w) for w in windows]
    together, first = np.unique(np.concatenate([f.rows for f in found]), return_index=True)
    return Found(together, np.concatenate([f.scores for f in found])[first])


def _met(anchors: DataFrame, rows: DataFrame, k: int, percent: int | None = None) -> DataFrame:
    """What each block of rows holds for each anchor: positives, or with ``percent`` negatives."""
    anchor_blocks, row_blocks = anchors.count() // BLOCK_ANCHORS + 1, rows.count() // BLOCK_ROWS + 1

    def side(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own)
        return df.select("*", own_block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def work(asking: pa.Table, table: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if asking.num_rows and table.num_rows:
            block = Block(table)
            vectors = matrix(asking.column("vector"), "i8")
            scores = asking.column("scores").to_pylist() if percent else [None] * len(vectors)
            for vec_id, label, anchor, positives in zip(*(asking.column(c).to_pylist() for c in ("vec_id", "label")), vectors, scores):
                if percent:
                    found = _negatives(block, label, anchor, positives, k, percent)
                else:
                    found = _positives(block, vec_id, label, anchor, k)
                out.append((np.full(len(found.rows), vec_id), block.ids[found.rows], found.scores))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "vec_id", "score"])

    left = side(anchors, "anchors", anchor_blocks, "rows", row_blocks).groupBy("anchors", "rows")
    right = side(rows, "rows", row_blocks, "anchors", anchor_blocks).groupBy("anchors", "rows")
    return left.cogroup(right).applyInArrow(work, "anchor_id long, vec_id long, score long")


def hard_negatives(
    vectors: DataFrame, asks: str, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels below the positive.

    ``vectors`` has ``vec_id``, ``embedding``, vectors of one length, and an integer ``label``; anchors are
    the rows for which the SQL condition ``asks`` holds.  Components are multiplied by ``scale`` and rounded
    down, and a score is the inner product of two such vectors, which must fit into 64 bits.  An anchor's
    positives are the ``positives`` other rows of its label with the highest scores.  The negatives of a
    positive score at least ``percent`` per cent of what it scores, and no more than it does.

    Rows with a null id, label or vector, or with null or non-finite components, take no part; zero vectors
    do.  Of rows that repeat an id, the one of smallest label and then vector stays.  Ties go to smaller
    ids.  Other columns are left out.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    row = F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), F.expr(asks).alias("asks"))
    once = known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")
    rows = saved(once.mapInArrow(_coded, CODED), "vector-codes")
    anchors = saved(rows.where("asks").select("vec_id", "label", "vector"), "anchors")
    rows = rows.drop("asks")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    close = _met(anchors, rows, positives).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    close = saved(close.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    scores = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    far = _met(anchors.join(scores, "vec_id"), rows, negatives, percent)
    far = far.select("anchor_id", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    inside = (percent * F.col("positive_score") <= 100 * F.col("negative_score")) & (F.col("negative_score") <= F.col("positive_score"))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = close.join(far, "anchor_id").where(inside).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
