"""Verdicts on URLs by a list of canonical URL beginnings, found through a blocked Bloom filter.

The canonical form of a URL is its host in lower case and its path.  An entry such as
``example.org/en/`` covers its host with all subdomains and every path that starts like its own,
so each URL has a few keys to look up: the last labels of its host, each with beginnings of its
path.  A blocked Bloom filter holds the hosts and the entries of the list.  One key sets and tests
bits in a single block of eight 32-bit words, so a test touches one place in memory.  Only keys
that pass it go on to an exact hash join with the list, which removes the false positives.

The filter is sized for the list but never beyond ``MAX_BLOCKS``.  With a list that is too long for
that, more keys pass and the join does more of the work; verdicts stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of 32 bytes that the filter has at most: 8 MB, sent to each task.
MAX_BLOCKS = 1 << 18
#: Keys that share a block when the list fits: 16 bits for each.
KEYS_PER_BLOCK = 16


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column) -> list[Column]:
    """The bit that the key sets in each of the eight words of its block."""
    return [F.pmod(F.xxhash64(key, F.lit(word)), F.lit(32)).cast("int") for word in range(8)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with ``words``: the filter over the column ``key`` as a map from block to its words."""
    word = [F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(f"w{i}") for i, bit in enumerate(_bits(F.col("key")))]
    rows = keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(*word)
    full = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block")).join(rows, "block", "left")
    each = F.struct("block", F.array(*(F.coalesce(f"w{i}", F.lit(0)) for i in range(8))).alias("words"))
    return full.agg(F.transform(F.sort_array(F.collect_list(each)), lambda x: x["words"]).alias("words"))


def _may_hold(words: Column, key: Column, blocks: int) -> Column:
    """Whether the filter may hold the key; never false for a key that it holds."""
    block = F.get(words, _block(key, blocks))
    tests = [F.getbit(F.get(block, F.lit(i)), bit) == 1 for i, bit in enumerate(_bits(key))]
    out = tests[0]
    for test in tests[1:]:
        out = out & test
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages.

    ``rules`` has ``rule``, a host and the beginning of a path such as ``example.org/en/``, and its
    ``verdict``.  The longest rule that fits a URL decides; for the same rule listed twice the smaller
    verdict does.  Null rules and rules without a ``/`` fit nothing.  A URL that no rule fits gets a
    null ``rule`` and the verdict ``default``; so does a null URL or one without ``://``, whose host and
    path are empty.  Repeated pages are judged alike.  The four column names must be free.
    """
    spark = pages.sparkSession
    slash = F.instr("rule", "/")
    rules = rules.where(slash > 0).groupBy("rule").agg(F.min("verdict").alias("verdict"))
    parts = rules.select("rule", F.col("rule").substr(F.lit(1), slash - 1).alias("on_host"), (F.length("rule") - slash + 1).alias("reach"))
    shape = parts.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.size(F.split("on_host", r"\."))).alias("labels"),
        F.sort_array(F.collect_set("reach")).alias("reaches"),  # lengths of paths: a few hundred values at most
    ).first()
    blocks = max(1, min(MAX_BLOCKS, 2 * shape["n"] // KEYS_PER_BLOCK + 1))
    words = bloom_filter(parts.select(F.explode(F.array("on_host", "rule")).alias("key")).distinct(), blocks).scalar()

    labels = F.split("host", r"\.")
    n = F.size(labels)
    ends = F.transform(
        F.sequence(F.lit(1), F.least(n, F.lit(shape["labels"] or 1))),
        lambda k: F.array_join(F.slice(labels, n - k + 1, k), "."),
    )
    reaches = F.array(*map(F.lit, shape["reaches"])).cast("array<int>")
    parsed = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    keys = parsed.select("host", "path").distinct().select("host", "path", F.explode(ends).alias("on_host"))
    keys = keys.where(_may_hold(words, F.col("on_host"), blocks)).withColumn("reach", F.explode(reaches))
    key = F.concat("on_host", F.col("path").substr(F.lit(1), F.col("reach"))).alias("rule")
    keys = keys.where(F.col("reach") <= F.length("path")).select("host", "path", key)
    exact = keys.where(_may_hold(words, F.col("rule"), blocks)).join(rules, "rule")
    best = exact.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("best"))
    added = {"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))}
    judged = parsed.join(best, ["host", "path"], "left").withColumns(added)
    return judged.select(*pages.columns, "host", "path", *added)


#: Which parts of which sites may be used; the longest rule that fits decides.
SITE_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def page_verdicts(pages: DataFrame) -> DataFrame:
    """The verdict of ``SITE_RULES`` on every page."""
    rules = pages.sparkSession.createDataFrame(SITE_RULES, "rule string, verdict string")
    return judge_urls(pages.select("page_id", "url"), rules).drop("url")
