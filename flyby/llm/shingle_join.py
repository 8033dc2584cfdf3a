"""Near-duplicate documents by a parity-sketch join on word shingles.

Documents with similar shingle sets are found without comparing all pairs:

*Sketches.*  Every shingle is XORed into one word of a sketch, chosen by its hash.  What two sets
share cancels out, so two sketches differ in no more words than the sets differ in shingles.  Sets
whose Jaccard similarity is at least ``s`` differ in at most ``(1 - s) / (1 + s)`` of the sum of their
sizes.  So sketches are made per size band, with more words than the pairs of the band may differ in,
and such pairs agree in at least one word.

*Join.*  The documents that share a sketch word are candidates.  By the pigeonhole principle the first
``d + 1`` words that aren't empty suffice for sets that differ in ``d`` shingles.  Large sets need far
fewer, because each word has a chance of about 0.4 or more to come through even at the threshold: with
``SKETCH_WORDS`` words the chance to miss a pair is below 1e-9, like that of a hash collision.

*Verification.*  A second sketch with one bit for each shingle bounds the difference more tightly, and
what passes is compared exactly, shingle by shingle.

Copies are joined as one set.  In each group that shares a word, all documents are first compared with
the smallest id alone, which resolves most groups of near copies in one step.  Documents that are still in
different components then meet each other in blocks of bounded size: bit sketches say which of them may be
similar to any other, and these are compared exactly where they meet.  A task passes on a link only if it
joins two components, so no group gives more links than it has documents, however many pairs are similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flyby.llm.batches import by_size
from flyby.llm.saved import saved
from flyby.llm.shingles import mixed, shingle_sets
from flyby.operators.components import linked_components

SKETCH_WORDS = 48
#: Rows of one shared word that a task compares with each other at most.
GROUP_ROWS = 4096
#: Rows of many small groups that a task holds at once.
TASK_ROWS = 50_000
#: Shingles of one shared word's documents that a task compares at most, and of many small groups.
GROUP_SHINGLES, TASK_SHINGLES = 2_000_000, 4_000_000
SET = ["n_shingles", "set_hash", "set_sum"]
SKETCHED = "doc_id long, n_shingles long, set_hash long, set_sum long, sketches array<struct<band: int, words: array<long>, bits: array<long>>>"


def _sketch(found: np.ndarray, band: int, similarity: float) -> dict:
    """Words and bits of a set's sketch for sets of ``2 ** band`` shingles up to twice as many."""
    size = 1 << band
    differ = int((1 - similarity) * len(found) / similarity + 1e-9)  # most shingles lacking or added
    width = np.uint64(max(64, size * 6 // 10) if size >= 64 else 1 << 20)
    place = ((found >> np.uint64(32)) * width) >> np.uint64(32)  # in order, because hashes are sorted
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    used = min(differ + 1, SKETCH_WORDS, len(starts))
    end = starts[used] if used < len(starts) else len(found)
    words = np.bitwise_xor.reduceat(found[:end], starts[:used])
    keys = mixed(words ^ (place[starts[:used]] * np.uint64(0x9E3779B97F4A7C15)) + np.uint64(band))
    bits = np.bincount((found & np.uint64(0xFFFFFFFF)).astype("i8") % max(64, 4 * size), minlength=max(64, 4 * size)) & 1
    return {"band": band, "words": keys.view("i8"), "bits": np.packbits(bits.astype("u1")).view("i8")}


def _sketched(docs: DataFrame, similarity: float) -> DataFrame:
    """Size, hashes and sketches of every document's set; a set near a band's lower end has two."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("band", pa.int32()), ("words", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))]))
        for batch in by_size(batches, "text", 2 << 20):
            sets = shingle_sets(batch.column("text"))
            sketches = []
            for found in sets:
                n = len(found)
                band = max(n.bit_length() - 1, 0)
                lower = band and int(n * similarity) < 1 << band  # a similar set may lie in the band below
                sketches.append([_sketch(found, b, similarity) for b in ([band, band - 1] if lower else [band])] if n else [])
            hashes = [np.bitwise_xor.reduce(s) for s in sets], [mixed(s).sum(dtype="u8") for s in sets]
            columns = [
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(np.array(h, "u8").view("i8")) for h in hashes), pa.array(sketches, kind),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *SET, "sketches"])

    return docs.mapInArrow(work, SKETCHED)


def _may_link(similarity: float) -> Column:
    """Whether sizes and bit sketches of the sets ``a`` and ``b`` allow the similarity."""
    a, b = F.col("a_n"), F.col("b_n")
    differing = F.aggregate(F.zip_with("a_bits", "b_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return (F.least(a, b) >= similarity * F.greatest(a, b) - 1e-6) & (differing <= (a + b) * ((1 - similarity) / (1 + similarity)) + 1e-6)


def _shingle_sets(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """The sorted shingle hashes of the documents in ``needed``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", 2 << 20):
            sets = pa.array([s.view("i8") for s in shingle_sets(batch.column("text"))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])

    found = docs.join(needed.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(work, "doc_id long, shingles array<long>")
    return saved(found, "shingle-sets")


def _verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar, compared exactly."""
    pairs = pairs.groupBy("a", "b").agg(F.min("band").alias("band"))
    for side in "ab":
        columns = [F.col("doc_id").alias(side), "band", F.col("n_shingles").alias(f"{side}_n"), F.col("bits").alias(f"{side}_bits")]
        pairs = pairs.join(sketches.select(columns), [side, "band"])
    pairs = saved(pairs.where(_may_link(percent / 100)).select("a", "b"), "candidate-pairs")
    sets = _shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.where(100 * common >= percent * union).select("a", "b")


def _groups(table: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
    """``table`` in order of word and chunk, and where each group starts and ends."""
    table = table.sort_by([("word", "ascending"), ("chunk", "ascending")])
    word, chunk = table.column("word").to_numpy(), table.column("chunk").to_numpy()
    cuts = (np.flatnonzero((word[1:] != word[:-1]) | (chunk[1:] != chunk[:-1])) + 1).tolist()
    return table, list(zip([0, *cuts], [*cuts, len(word)]))


def _meeting(rows: DataFrame, size: Column | int, weight: Column, most: int) -> DataFrame:
    """Rows that share a word, dealt so that those of different components meet, many small groups to a ``task``.

    The documents of the smallest component in a group, mostly the largest part of it, needn't meet each
    other.  So only the others stand on the ``left`` side, and all on the ``right``.  Sides of more than
    ``size`` rows are cut into chunks, and every left chunk meets every right chunk.
    """
    key = ["word", "band"]
    groups = rows.groupBy(key).agg(F.min("component").alias("low"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(groups, key).withColumn("main", F.col("component") == F.col("low"))
    others = rows.groupBy(key).agg(F.count_if(~F.col("main")).alias("others"))
    chunks = {"a": F.ceil(F.col("others") / size).cast("int"), "b": F.ceil(F.col("n") / size).cast("int")}
    rows = rows.join(others, key).withColumns(chunks).where("a > 0")
    hashed = F.xxhash64("doc_id", F.lit(7))
    rows = rows.withColumns({"own_a": F.pmod(hashed, "a").cast("int"), "own_b": F.pmod(hashed, "b").cast("int")})

    def place(a: Column, b: Column, left: Column, right: bool) -> Column:
        return F.struct((a * F.col("b") + b).alias("chunk"), left.alias("left"), F.lit(right).alias("right"))

    other, own_a, own_b = ~F.col("main"), F.col("own_a"), F.col("own_b")
    as_right = F.transform(F.sequence(F.lit(0), F.col("a") - 1), lambda i: place(i, own_b, other & (i == own_a), True))
    elsewhere = F.filter(F.sequence(F.lit(0), F.col("b") - 1), lambda i: other & (i != own_b))
    as_left = F.transform(elsewhere, lambda i: place(own_a, i, F.lit(True), False))
    rows = rows.select("*", F.inline(F.concat(as_right, as_left))).drop("low", "n", "others", "a", "b", "own_a", "own_b")
    rows = saved(rows, "meeting-documents")
    tasks = rows.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0] // most + 8
    return rows.withColumn("task", F.pmod(F.xxhash64("word", "chunk"), F.lit(tasks)))


def _crossing(rows: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Which documents may be similar to one of another component, and the words that they share with it."""
    share = (1 - similarity) / (1 + similarity)

    def work(table: pa.Table) -> pa.Table:
        table, groups = _groups(table)
        ids, component, n = (table.column(c).to_numpy() for c in ("doc_id", "component", "n_shingles"))
        left, right, main = (table.column(c).to_numpy(zero_copy_only=False) for c in ("left", "right", "main"))
        bits, found = table.column("bits").combine_chunks(), np.zeros(len(ids), bool)
        for start, end in groups:
            sketch = bits.slice(start, end - start).flatten().to_numpy().view("u8").reshape(end - start, -1)
            for i in np.flatnonzero(left[start:end]) + start:
                later = main[start:end] | (ids[start:end] > ids[i])
                other = np.flatnonzero(right[start:end] & later & (component[start:end] != component[i]))
                differing = np.bitwise_count(sketch[other] ^ sketch[i - start]).sum(axis=1)
                other = other[differing <= (n[other + start] + n[i]) * share + 1e-6] + start
                found[other] = True
                found[i] |= len(other) > 0
        return table.select(["word", "band", "doc_id", "component", "n_shingles"]).filter(pa.array(found))

    # Sketches, like sets below, are sent only once, after the rows are dealt.
    meeting = _meeting(rows, GROUP_ROWS, F.lit(1), TASK_ROWS).join(sketches.drop("words"), ["doc_id", "band"])
    found = meeting.groupBy("task").applyInArrow(work, "word long, band int, doc_id long, component long, n_shingles long")
    return found.distinct()


def _joining(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between similar documents, enough to join all components that any such pair joins."""

    def work(table: pa.Table) -> pa.Table:
        table, groups = _groups(table)
        ids, (_, own) = table.column("doc_id").to_numpy(), np.unique(table.column("component").to_numpy(), return_inverse=True)
        left, right, main = (table.column(c).to_numpy(zero_copy_only=False) for c in ("left", "right", "main"))
        sets = table.column("shingles").combine_chunks()
        shingles, ends = sets.values.to_numpy(), sets.offsets.to_numpy().astype("i8")
        n = np.diff(ends)
        joined, links = np.arange(own.max() + 1), []  # the component that each one has become part of
        for start, end in groups:
            for i in np.flatnonzero(left[start:end]) + start:
                now = joined[own[start:end]]
                near = (percent * np.maximum(n[start:end], n[i]) <= 100 * np.minimum(n[start:end], n[i])) & right[start:end]
                later = main[start:end] | (ids[start:end] > ids[i])
                other = np.flatnonzero(near & later & (now != joined[own[i]])) + start
                if not len(other):
                    continue
                mine, sizes = shingles[ends[i] : ends[i + 1]], n[other]
                before = np.cumsum(sizes) - sizes
                theirs = shingles[np.repeat(ends[other] - before, sizes) + np.arange(sizes.sum())]
                common = np.add.reduceat(np.isin(theirs, mine), before, dtype="i8")
                for j in other[100 * common >= percent * (sizes + n[i] - common)]:
                    if joined[own[j]] != joined[own[i]]:
                        joined[joined == joined[own[j]]] = joined[own[i]]
                        links.append((ids[i], ids[j]))
        a, b = np.array(links, "i8").reshape(-1, 2).T
        return pa.table([pa.array(a), pa.array(b)], ["a", "b"])

    size = F.greatest(F.lit(1), F.least(F.lit(GROUP_ROWS), F.lit(GROUP_SHINGLES) / F.pow(F.lit(2), F.col("band") + 2)))
    meeting = _meeting(rows, size, F.col("n_shingles"), TASK_SHINGLES).join(sets, "doc_id")
    return meeting.groupBy("task").applyInArrow(work, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group all documents whose sets of five-word shingles have a Jaccard similarity of ``percent``.

    ``docs`` has ``doc_id``, each once and not null, and ``text``; other columns are left out.  Words and
    shingles are those of ``shingle_sets``.  Returns ``doc_id``, ``n_shingles``, the size of the set, and
    ``component_id``, the smallest id that links reach, itself included.  Documents without words, null
    texts among them, link with nothing.
    """
    similarity = percent / 100
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = saved(_sketched(docs, similarity), "sketches")
    copies = sketched.where("n_shingles > 0").groupBy(SET).agg(F.min("doc_id").alias("first"))
    members = sketched.select("doc_id", *SET).join(copies, SET, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))
    members = saved(members, "copies")
    firsts = sketched.join(members.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    sketches = saved(firsts.select("doc_id", "n_shingles", F.inline("sketches")), "first-sketches")

    words = sketches.select("doc_id", "band", F.explode("words").alias("word"))
    shared = words.groupBy("word").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    words = saved(words.join(shared.drop("most"), "word"), "shared-words")
    links = saved(_verified(words.where("least < doc_id").select(F.col("least").alias("a"), F.col("doc_id").alias("b"), "band"), sketches, docs, percent), "links")

    component = linked_components(links).withColumnRenamed("node", "doc_id")
    words = words.drop("least").join(component, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    apart = words.groupBy("word").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
    apart = apart.where("low < high AND n > 2").select("word")  # two documents have met already
    crossing = saved(_crossing(words.join(apart, "word", "left_semi"), sketches, similarity), "crossing-documents")
    links = links.union(saved(_joining(crossing, _shingle_sets(docs, crossing), percent), "joining-links"))

    component = linked_components(links).withColumnRenamed("node", "first")
    found = members.join(component, "first", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
