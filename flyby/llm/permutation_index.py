"""Approximate nearest neighbours by a permutation index.

A vector is described by the order in which it sees a set of pivots, nearest first.  Close vectors
see them in similar order.  Each vector is posted in the inverted files of its ``POSTED`` nearest
pivots; a query looks into those of its ``PROBED`` nearest ones.  In each file the candidates are
ranked by footrule distance, the sum of the differences between the places that the two orders give
the candidate's first ``PREFIX`` pivots.  The nearest share by footrule is ranked again by the exact
inner product; of equal footrules the smaller ids come first.  Of equal vectors only those with the
smallest ids can be among the nearest, so the others don't take up places in that share.

Pivots are a bounded sample of the different vectors, so that copies don't fill it; every vector is
indexed.  Files that hold more than ``FILE_ROWS`` vectors are split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flyby.llm.saved import saved
from flyby.llm.vectors import into_chunks, matrix, sample_distinct, usable

PIVOTS = 128
POSTED, PROBED, PREFIX = 8, 24, 32
#: Share of a file, and number of its vectors at least, that is ranked by inner product.
RERANKED, RERANKED_LEAST = 0.25, 500
FILE_ROWS = 20_000


def _described(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with ``seen``, all pivots from the nearest to the farthest."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-(matrix(batch.column("embedding")) @ pivots.T), axis=1, kind="stable")
                seen = pa.array(order.astype("i4").tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, seen], [*batch.schema.names, "seen"])

    return vectors.mapInArrow(work, "vec_id long, embedding array<float>, asks boolean, seen array<int>")


def _smallest_copies(table: pa.Table, n: int) -> pa.Table:
    """``table`` in order of ``vec_id``, with the first ``n`` different ids of each vector."""
    table = table.sort_by("vec_id")
    ids, x = table.column("vec_id").to_numpy(), matrix(table.column("embedding"), "f4") + np.float32(0)  # no -0.0
    _, group = np.unique(x.view(f"V{x.itemsize * x.shape[1]}").ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    group, ids = group[order], ids[order]
    new_group = np.concatenate([[True], group[1:] != group[:-1]])
    new = new_group | np.concatenate([[True], ids[1:] != ids[:-1]])
    count = np.cumsum(new)
    place = count - np.maximum.accumulate(np.where(new_group, count, 0))
    return table.take(np.sort(order[new & (place < n)]))


def _search(table: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest vectors of one inverted file for each query that looks into it."""
    posted, asking = table.filter(table.column("posted")), table.filter(table.column("probes"))
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if posted.num_rows and asking.num_rows:
        posted = _smallest_copies(posted, k + 1)  # one may be the query itself
        ids, x = posted.column("vec_id").to_numpy(), matrix(posted.column("embedding"))
        seen = matrix(posted.column("seen"), "i4")[:, :PREFIX]
        # Where a table of (pivot, place) holds the part that each place of a candidate's order adds.
        cells = np.ascontiguousarray((seen.astype("i8") * seen.shape[1] + np.arange(seen.shape[1])).T)
        longest = np.linalg.norm(x, axis=1).max()
        queries, q, orders = asking.column("vec_id").to_numpy(), matrix(asking.column("embedding")), matrix(asking.column("seen"), "i4")
        kept = max(RERANKED_LEAST, int(RERANKED * len(ids)))
        own_place = np.arange(seen.shape[1], dtype="i2")
        for query, vector, order in zip(queries, q, orders):
            near = np.arange(len(ids))
            if kept < len(ids):
                place = np.empty(len(order), "i2")
                place[order] = np.arange(len(order))
                parts = np.abs(place[:, None] - own_place).ravel()
                footrule = parts[cells].sum(axis=0, dtype="i4")
                last = np.partition(footrule, kept - 1)[kept - 1]
                nearer = np.flatnonzero(footrule < last)
                near = np.concatenate([nearer, np.flatnonzero(footrule == last)[: kept - len(nearer)]])  # ids are in order
            near = near[ids[near] != query]
            if len(near) > k:
                # A fast product leaves out all that surely isn't among the k best.  Its rounding depends on
                # a row's place, so equal vectors are told apart only by the sum below.
                rough = x[near] @ vector
                least = np.partition(rough, -k)[-k] - 1e-12 * longest * np.linalg.norm(vector)
                near = near[rough >= least]
            score = (x[near] * vector).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            out.append((np.full(len(best), query), ids[near][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0)] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, asks: str, k: int = 20) -> DataFrame:
    """The ``k`` vectors found with the largest inner product with each query, nearest first.

    ``vectors`` has ``vec_id`` and ``embedding``, vectors of one length; rows for which the SQL
    condition ``asks`` holds are queries too, and never their own neighbours.  Vectors that are null,
    zero or hold null or non-finite components take no part.  Ties go to the smaller id; a repeated
    id counts once for each different score.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the exact inner product in double precision.
    """
    known = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    known = known.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"), F.expr(asks).alias("asks"))
    pivots = sample_distinct(known, "embedding", PIVOTS)
    index = saved(_described(known, pivots), "pivot-orders")
    place = F.posexplode(F.slice("seen", 1, PROBED)).alias("place", "pivot")
    rows = index.select("*", place).withColumns({"posted": F.col("place") < POSTED, "probes": F.col("asks")})
    rows = into_chunks(rows.where("posted OR probes").drop("asks", "place"), ["pivot"], "posted", "probes", FILE_ROWS)
    found = rows.groupBy("pivot", "chunk").applyInArrow(lambda t: _search(t, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
