"""Removal of passages that repeat across documents, by overlapping windows of three lines.

Every three consecutive lines are hashed.  A window that occurs more than once anywhere marks a
repeated passage; its first occurrence, by document id and position, stays.  The lines that later
occurrences cover are merged and removed.  Every different line survives at least once, because the
first place where it occurs is never covered by a later occurrence.  A text of fewer lines is one
window as a whole, so its copies go too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flyby.llm.saved import saved

LINES = 3


def _windows(lines: Column) -> Column:
    """Position and two hashes of every three consecutive lines, or of all if there are fewer, that aren't all blank."""
    hashes = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("a"), F.hash(x).alias("b"), (F.trim(x) != "").alias("seen")))
    last = F.greatest(F.size(lines) - LINES, F.lit(0))
    at = F.when(lines.isNotNull(), F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

    def window(i: Column, known: Column) -> Column:
        three = [F.get(known, i + k) for k in range(LINES)]
        seen = F.coalesce(three[0]["seen"] | three[1]["seen"] | three[2]["seen"], F.lit(False))  # null: no such line
        wide = F.xxhash64(*(x["a"] for x in three))
        return F.struct(i.alias("line"), wide.alias("wide"), F.hash(*(x["b"] for x in three)).alias("narrow"), seen.alias("seen"))

    # The outer transform holds the hashes, so they are worked out once for each text.
    all_windows = F.flatten(F.transform(F.array(hashes), lambda known: F.transform(at, lambda i: window(i, known))))
    return F.filter(all_windows, lambda w: w["seen"])


def remove_repeated_lines(docs: DataFrame, removed: str = "removed_lines") -> DataFrame:
    """Remove the lines of repeated three-line passages from ``text``, but for their first occurrence.

    Of shorter texts that are equal as a whole only the first keeps its lines; the others become empty.

    Lines end at ``\\n`` and are compared exactly; windows of blank lines alone don't count.  All rows
    and columns stay, a null text stays null, and ``removed`` gains the number of lines removed.
    A passage that overlaps its own first occurrence, as in a run of equal lines, isn't a later one.
    Rows that repeat with the same id and text count as one document and come out alike; rows with a
    null id come first.  The name ``removed`` must be free.
    """
    if removed in docs.columns:
        raise ValueError(f"column already present: {removed}")
    text_hash = F.xxhash64("text")
    lines = F.split("text", "\n", -1)
    known = docs.select("doc_id", text_hash.alias("text_hash"), F.inline(_windows(lines))).drop("seen")
    windows = saved(known, "line-windows")
    place = F.struct("doc_id", "text_hash", "line")
    same = ["wide", "narrow"]
    ends = windows.groupBy(same).agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = ends.where(~F.col("first").eqNullSafe(F.col("last"))).drop("last")
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    later = windows.join(repeated, same).where(~own | (F.col("line") >= F.col("first.line") + LINES))
    covered = later.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("starts"))
    covered = covered.select(F.col("doc_id").alias("covered_id"), F.col("text_hash").alias("covered_hash"), "starts")
    match = F.col("doc_id").eqNullSafe(F.col("covered_id")) & (text_hash == F.col("covered_hash"))
    gone = F.array_distinct(F.flatten(F.transform("starts", lambda i: F.array(*(i + k for k in range(LINES))))))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)  # in order
    kept = F.flatten(F.transform(F.array(lines), lambda x: F.transform(left, lambda i: F.get(x, i))))
    changed = {
        "text": F.when(F.col("starts").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        removed: F.when(F.col("starts").isNull(), 0).otherwise(F.size(lines) - F.size(left)),
    }
    return docs.join(covered, match, "left").withColumns(changed).select(*docs.columns, removed)
