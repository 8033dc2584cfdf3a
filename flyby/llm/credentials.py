"""Secrets in texts, with weak findings that count only next to their counterparts.

Three kinds are certain enough to report wherever they occur: values assigned to names such as
``password``, access keys with a known beginning, and long hexadecimal strings.  Credentials often
come in parts, though: an identifier, a secret and an endpoint, none of which says much alone.  Such
parts are reported when at most ``REACH`` characters lie between complementary ones: a secret with an
identifier, an identifier with a secret, and an endpoint with both.  A key that is wrapped over
several lines is one part.

In order of their starts, each part needs only the farthest end of each role before it and the next
start after it, so a document full of parts costs no more than its length.  All of it is built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters between the end of one part of a credential and the start of the next at most.
REACH = 300

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

KEY_LINE = r"[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=_-])"
LINE_BREAK = r"\r?\n[\x20\t]*"
#: The rest of a wrapped key, alone on its line below a long one.
KEY_REST = rf"(?<=[A-Za-z0-9+/]{{60}}){LINE_BREAK}(?=[A-Za-z]*[0-9+/=]|[A-Za-z]{{16}})[A-Za-z0-9+/]+={{0,2}}(?=[\x20\t\r]*(?:\n|\z))"
KEY = rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]*[0-9]){KEY_LINE}(?:{LINE_BREAK}{KEY_LINE})*+(?:{KEY_REST})?"

#: Kind, pattern, role and whether it is reported without a counterpart; spans are listed in this order.
KINDS = [
    ("assign", ASSIGN, "secret", True),
    ("access", r"AKIA[A-Z0-9]{16,}", "identifier", True),
    ("hex", r"[0-9a-f]{24,}", "secret", True),
    ("identifier", r"""(?i:\b(?:user(?:name)?|login|client_?id|account_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.+-]{3,}""", "identifier", False),
    ("secret", KEY, "secret", False),
    ("endpoint", r"""\b(?:https|http|jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""", "endpoint", False),
]
WORD_CHARACTERS = 6


def _found(kind: int, pattern: str) -> Column:
    """Number, distance from the match before, length and validity of each match."""
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.split("text", pattern, -1)  # one more than there are matches

    def row(match: Column, i: Column, gaps: Column) -> Column:
        valid = F.length(F.regexp_extract(match, pattern, 2)) >= WORD_CHARACTERS if pattern == ASSIGN else F.lit(True)
        gap, length = F.length(F.get(gaps, i)).alias("gap"), F.length(match).alias("length")
        return F.struct(F.lit(kind).alias("kind"), i.alias("number"), gap, length, valid.alias("valid"))

    rows = F.flatten(F.transform(F.array(between), lambda gaps: F.transform(matches, lambda m, i: row(m, i, gaps))))
    return F.when(F.col("text").rlike(pattern), rows)


def _near(role: str, key: list[str]) -> Column:
    """Whether another part of the role lies within reach of a part of the same document."""
    others = Window.partitionBy(key).rowsBetween(Window.unboundedPreceding, -1)
    before = F.max(F.when(F.col("role") == role, F.col("end"))).over(others.orderBy("start", "kind"))
    after = F.min(F.when(F.col("role") == role, F.col("start"))).over(others.orderBy(F.desc("start"), F.desc("kind")))
    return F.coalesce(before >= F.col("start") - REACH, F.lit(False)) | F.coalesce(after <= F.col("end") + REACH, F.lit(False))


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per secret found in the whole text of each document.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``kind`` as a place in ``KINDS``,
    ``start`` and ``end`` in characters, end exclusive.  Documents without secrets have no row; rows
    that repeat with the same id and text count once.  Null and empty texts hold nothing.
    """
    key = ["doc_id", "text_hash"]
    found = F.flatten(F.filter(F.array(*(_found(k, p) for k, (_, p, _, _) in enumerate(KINDS))), lambda x: x.isNotNull()))
    matches = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(found)).distinct()
    so_far = Window.partitionBy(*key, "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    spans = matches.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where("valid")
    pick = F.array(*(F.struct(F.lit(role).alias("role"), F.lit(certain).alias("certain")) for _, _, role, certain in KINDS))
    parts = spans.withColumn("is", F.get(pick, F.col("kind"))).select(*key, "kind", "start", "end", "is.*")
    near = parts.withColumns({"by_secret": _near("secret", key), "by_identifier": _near("identifier", key)})
    secret, identifier = F.col("by_secret"), F.col("by_identifier")
    whole = F.when(F.col("role") == "secret", identifier).when(F.col("role") == "identifier", secret).otherwise(identifier & secret)
    spans = near.where(F.col("certain") | whole).select(*key, "kind", "start", "end")
    # A weak part inside a span that starts no later and ends no earlier adds nothing.
    before = Window.partitionBy(key).orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.max("end").over(before) >= F.col("end"), F.lit(False))
    certain = F.get(F.array(*(F.lit(c) for *_, c in KINDS)), F.col("kind"))
    return spans.withColumn("inside", inside).where(certain | ~F.col("inside")).drop("inside")


def _by_document(docs: DataFrame, spans: DataFrame, *found: Column) -> DataFrame:
    """``docs`` with aggregates over the spans of each document, null where it has none."""
    each = spans.groupBy("doc_id", "text_hash").agg(*found).withColumnsRenamed({"doc_id": "span_id", "text_hash": "span_hash"})
    match = F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.xxhash64("text") == F.col("span_hash"))
    return docs.join(each, match, "left").drop("span_id", "span_hash")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; touching and overlapping ones by one.

    All rows and columns stay, and texts without secrets don't change.
    """
    before = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = secret_spans(docs).withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
    new = spans.where((F.col("end") > F.col("done")))
    cuts = F.sort_array(F.collect_list(F.struct("done", "start", "end"))).alias("secret_cuts")
    marked = _by_document(docs, new, cuts)

    def masked(letters: Column) -> Column:
        def piece(cut: Column) -> Column:
            kept = F.array_join(F.slice(letters, cut["done"] + 1, F.greatest(cut["start"] - cut["done"], F.lit(0))), "")
            return F.when((cut["start"] > cut["done"]) | (cut["done"] == 0), F.concat(kept, F.lit(mask))).otherwise("")

        last = F.get(F.col("secret_cuts"), F.size("secret_cuts") - 1)["end"]
        tail = F.array_join(F.slice(letters, last + 1, F.size(letters)), "")
        return F.concat(F.array_join(F.transform("secret_cuts", piece), ""), tail)

    text = F.get(F.transform(F.array(F.split("text", "")), masked), F.lit(0))
    return marked.withColumn("text", F.when(F.col("secret_cuts").isNull(), F.col("text")).otherwise(text)).drop("secret_cuts")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of certain secrets of each kind, and where all secrets lie."""
    name = F.get(F.array(*(F.lit(k[0]) for k in KINDS)), F.col("kind"))
    where = F.struct("start", "kind", F.concat_ws(":", name, "start", "end").alias("span"))
    n = [F.count_if(F.col("kind") == k).alias(f"n_{KINDS[k][0]}") for k in range(3)]
    listed = _by_document(docs.select("doc_id", "text"), secret_spans(docs), *n, F.sort_array(F.collect_list(where)).alias("found"))
    certain = F.filter("found", lambda x: x["kind"] < 3)
    joined = [F.coalesce(F.array_join(F.transform(x, lambda s: s["span"]), ","), F.lit("")) for x in (certain, F.col("found"))]
    return listed.select(
        "doc_id", *(F.coalesce(f"n_{k[0]}", F.lit(0)).cast("long").alias(f"n_{k[0]}") for k in KINDS[:3]),
        F.sha2(joined[0], 256).alias("base_sha256"), joined[1].alias("spans"),
    )
