"""Shards of nearly equal size for groups of equal texts, by Karmarkar-Karp differencing.

Documents with the same text stay in one shard.  Differencing works on *partial partitions*: each
holds the byte sums of its shards-to-be.  The two with the largest spread between their sums are
combined in opposite order, largest with smallest, until one is left.  The spreads cancel, so the
result is much tighter than filling the smallest shard first.

The groups of a Spark partition are combined in chunks of ``CHUNK``, each into one partial
partition.  Those are combined by ``FAN_IN`` at a time, in as many levels as it takes, so no task
and no driver holds more than one chunk.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flyby.llm.saved import saved

#: Groups that a task combines at once.
CHUNK = 20_000
#: Partial partitions that a task combines at once.
FAN_IN = 2_000
#: Rows numbered together when places in a shard are dealt.
ROWS_PER_CELL = 20_000


def difference(parts: list[list[int]]) -> tuple[list[list[int]], list[int]]:
    """Combine partial partitions of equal length into one.

    Returns for each part the final place of each of its sums, and the final sums.
    """
    sums = list(parts)
    heap = [(min(s) - max(s), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    joined: list[tuple[int, list[int]]] = [(0, [])] * len(sums)  # of each node: what it went into, and where
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        down = sorted(range(len(sums[a])), key=sums[a].__getitem__, reverse=True)
        up = sorted(range(len(sums[b])), key=sums[b].__getitem__)
        node = [sums[a][i] + sums[b][j] for i, j in zip(down, up)]
        for child, order in ((a, down), (b, up)):
            places = [0] * len(order)
            for place, i in enumerate(order):
                places[i] = place
            joined[child] = (len(sums), places)
        heapq.heappush(heap, (min(node) - max(node), len(sums)))
        sums.append(node)
        joined.append((0, []))
    final = [list(range(len(s))) for s in sums]
    for child in range(len(sums) - 2, -1, -1):  # a node is made after all that it holds
        parent, places = joined[child]
        final[child] = [final[parent][p] for p in places]
    return final[: len(parts)], sums[-1] if sums else []


def _partial_partitions(groups: DataFrame, shards: int) -> DataFrame:
    """The groups with the partial partition ``part`` they are in and their ``place`` there."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                chunk = batch.slice(start, CHUNK)
                sizes = chunk.column("bytes").to_pylist()
                places, _ = difference([[s] + [0] * (shards - 1) for s in sizes])
                added = [pa.array([part] * len(sizes), pa.int64()), pa.array([p[0] for p in places], pa.int32())]
                yield pa.RecordBatch.from_arrays([*chunk.columns, *added], [*chunk.schema.names, "part", "place"])
                part += 1

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in groups.schema)
    return groups.mapInArrow(work, f"{kinds}, part long, place int")


def _combined(sums: DataFrame, shards: int) -> DataFrame:
    """Combine the partial partitions of each ``parent``; adds the ``new_place`` of each of their sums."""

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("place", "ascending")])
        ids = table.column("part").unique().to_pylist()
        index = {p: i for i, p in enumerate(ids)}
        parts = [[0] * shards for _ in ids]
        rows = list(zip(table.column("part").to_pylist(), table.column("place").to_pylist()))
        for (part, place), size in zip(rows, table.column("bytes").to_pylist()):
            parts[index[part]][place] = size
        places, _ = difference(parts)
        return table.append_column("new_place", pa.array([places[index[p]][i] for p, i in rows], pa.int32()))

    return sums.groupBy("parent").applyInArrow(work, "part long, place int, bytes long, parent long, new_place int")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal all documents into ``shards`` of nearly equal bytes, equal texts together.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  A document counts the UTF-8
    bytes of its text (null: none, as if empty) and one more.  Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` from 0, and ``slot``, its place in the shard, from 0 without gaps.
    Repeated rows are dealt once each.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    size, crc = (F.octet_length(text) + 1).cast("long"), F.crc32(text.cast("binary"))
    rows = saved(docs.select("doc_id", size.alias("size"), crc.alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "sizes")
    same = ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(same).agg((F.count(F.lit(1)) * F.first("size")).alias("bytes"))
    groups = saved(_partial_partitions(groups, shards), "partial-partitions")
    sums = groups.groupBy("part", "place").agg(F.sum("bytes").alias("bytes"))
    parts = groups.select("part").distinct().count()
    while True:
        parents = -(-parts // FAN_IN) or 1
        sums = saved(_combined(sums.withColumn("parent", F.pmod(F.xxhash64("part"), F.lit(parents))), shards), "sums")
        groups = groups.join(sums.drop("bytes"), ["part", "place"]).drop("part", "place")
        groups = groups.withColumnsRenamed({"parent": "part", "new_place": "place"})
        if parents == 1:
            break
        sums = sums.groupBy(F.col("parent").alias("part"), F.col("new_place").alias("place")).agg(F.sum("bytes").alias("bytes"))
        parts = parents
    cells = F.lit(rows.count() // ROWS_PER_CELL + 1)
    placed = rows.join(groups.select(*same, F.col("place").alias("shard")), same)
    placed = saved(placed.withColumn("cell", F.pmod(F.xxhash64("doc_id"), cells)).drop("text_hash"), "placed")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("rows"))
    offsets = counts.select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id"))
    numbered = placed.withColumn("place", place).join(offsets, ["shard", "cell"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))


def balanced_shards(docs: DataFrame) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with the rule that the shards follow."""
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
