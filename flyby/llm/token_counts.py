"""Exact token counts of every prefix of a text, for byte-level BPE.

Whether a text fits a budget, where to cut it and what a cut would save are all questions about
prefixes.  One pass answers them for good: the encoding of a prefix ends in the one token whose
left neighbour, the last token of the shorter prefix before it, stays as it is beside it.  So the
count of each prefix is that of a shorter one plus one, and nothing is encoded again.

Texts are split into words before merging, and the words of a prefix differ from those of the whole
text only at its end: white space there isn't shared with a following word, and a contraction may be
incomplete.  Both are counted as the prefix alone would be.  Chunks of white space and the visible
characters behind it don't depend on each other, so their counts are remembered by each Python
worker, up to ``MEMO`` entries.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flyby.llm.batches import by_size, in_worker, with_columns
from flyby.llm.byte_bpe import PATTERN, SPACE

#: Entries that a worker remembers in each of its tables, and the longest text among them.
MEMO, MEMO_LENGTH = 400_000, 100


def _byte_letters() -> dict[str, str]:
    """The letter that stands for each byte in the vocabulary file, and the byte as a Latin-1 character."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # visible ones stand for themselves
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): chr(b) for b in shown} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


class PrefixCounter:
    """Counts the tokens of all prefixes by the merges of one tokenizer file in JSON."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        letters = str.maketrans(_byte_letters())
        merges = [m.split(" ") if isinstance(m, str) else m for m in saved["model"]["merges"]]
        self.merges = {(a.translate(letters), b.translate(letters)): rank for rank, (a, b) in enumerate(merges)}
        special = [t["content"] for t in saved["added_tokens"]]
        self.tokens = [t.translate(letters) for t in saved["model"]["vocab"] if t not in special]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.automaton = ahocorasick.Automaton()
        for number, token in enumerate(self.tokens):
            self.automaton.add_word(token, (len(token), number))
        self.automaton.make_automaton()
        self.split = regex.compile(PATTERN)
        self.chunks = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.space = re.compile(rf"[{SPACE}]*")
        self.compatible: dict[int, bool] = {}
        self.pieces: dict[str, list[int]] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, piece: str) -> list[str]:
        """The tokens of a short piece, by joining the first pair of lowest rank again and again."""
        parts = list(piece)
        while len(parts) > 1:
            ranks = [self.merges.get(pair, len(self.merges)) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.merges):
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when they stand side by side."""
        a, b = self.tokens[left], self.tokens[right]
        verdict = self.merge(a + b) == [a, b]
        if len(self.compatible) < MEMO:
            self.compatible[left << 32 | right] = verdict
        return verdict

    def piece_counts(self, piece: str) -> list[int]:
        """The number of tokens of the first 1, 2, … characters of a piece that isn't split further."""
        known = self.pieces.get(piece)
        if known is not None:
            return known
        data = piece.encode().decode("latin-1")
        last, counts, verdicts = [-1] * (len(data) + 1), [0] * (len(data) + 1), self.compatible
        for end, (length, token) in self.automaton.iter(data):
            end += 1
            if last[end] < 0:
                start = end - length
                # A start inside a character has a last token too: the bytes up to there have an encoding.
                fits = not start or verdicts.get(last[start] << 32 | token)
                if fits or fits is None and self.fits(last[start], token):
                    last[end], counts[end] = token, counts[start] + 1
        if len(data) == len(piece):
            found = counts[1:]
        else:
            found = [counts[end] for end in np.cumsum([len(c.encode()) for c in piece]).tolist()]
        if len(self.pieces) < MEMO and len(piece) <= MEMO_LENGTH:
            self.pieces[piece] = found
        return found

    def chunk_counts(self, chunk: str) -> bytes:
        """The same for white space with the visible characters behind it, as 32-bit integers."""
        counts: list[int] = []
        before = 0
        for piece in self.split.findall(chunk):
            own = self.piece_counts(piece)
            if piece in ("'re", "'ve", "'ll"):
                own = [1, 2, own[2]]  # without its last letter it is a quote and a word
            counts += [before + n for n in own]
            before = counts[-1]
        space = self.space.match(chunk)[0]
        if space:  # a prefix that ends here has it as one piece
            counts[: len(space)] = self.piece_counts(space)
        found = np.array(counts, "<i4").tobytes()
        if len(self.known) < MEMO and len(chunk) <= MEMO_LENGTH:
            self.known[chunk] = found
        return found

    def plain_counts(self, text: str) -> np.ndarray:
        """The number of tokens of the first 0, 1, 2, … characters, special tokens read as text."""
        get, count = self.known.get, self.chunk_counts
        parts = [get(c) or count(c) for c in self.chunks.findall(text)]
        counts = np.frombuffer(b"".join([b"\0\0\0\0", *parts]), "<i4")
        if len(parts) < 2:
            return counts
        lengths = np.fromiter(map(len, parts), "i8", len(parts)) // 4
        totals = counts[np.cumsum(lengths)]
        before = np.concatenate([[0], np.cumsum(totals[:-1])])
        return np.concatenate([[0], counts[1:] + np.repeat(before, lengths)]).astype("i4")

    def counts(self, text: str) -> np.ndarray:
        """The number of tokens of the first 0, 1, 2, … characters of a text."""
        parts, start, before = [], 0, 0
        for found in self.special.finditer(text):
            # Only the complete special token is one token; up to its last character it is plain text.
            plain = self.plain_counts(text[start : found.end() - 1]) + before
            parts.append(plain)
            start, before = found.end(), int(plain[found.start() - start]) + 1
        parts.append(self.plain_counts(text[start:]) + before)
        return np.concatenate(parts) if len(parts) > 1 else parts[0]


def with_prefix_counts(docs: DataFrame, path: str, text: str = "text", counts: str = "prefix_tokens") -> DataFrame:
    """Add how many tokens the first 0, 1, 2, … characters of every whole text have.

    ``path`` is a byte-level BPE tokenizer file in JSON that every executor can open.  Special tokens in a
    text count as one, and none are added.  Null and empty texts give ``[0]``.  Rows are neither moved nor
    merged, so repeated rows and other columns stay; a column already called ``counts`` raises ``ValueError``.
    """
    schema = with_columns(docs, **{counts: T.ArrayType(T.IntegerType(), False)})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = in_worker(PrefixCounter, path)
        for batch in by_size(batches, text, 2 << 20):
            found = [counter.counts(t or "") for t in batch.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, found)], dtype="i4")
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found), pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [f.name for f in schema])

    return docs.mapInArrow(work, schema)


def tokens_of(counts: Column | str) -> Column:
    """The number of tokens of the whole text."""
    return F.element_at(counts, -1)


def longest_start(counts: Column | str, budget: int) -> Column:
    """How many characters the longest start of the text has that takes at most ``budget`` tokens.

    A longer start can take fewer tokens than a shorter one, so all of them are looked at.
    """
    fits = F.transform(F.reverse(counts), lambda n: n <= budget)
    return (F.size(counts) - F.array_position(fits, True)).cast("int")


def cut_to_budget(docs: DataFrame, path: str, budget: int, text: str = "text") -> DataFrame:
    """``docs`` with every text cut to its longest start of at most ``budget`` tokens; nulls stay."""
    counted = with_prefix_counts(docs, path, text, "prefix_tokens")
    return counted.withColumn(text, F.substring(text, F.lit(1), longest_start("prefix_tokens", budget))).drop("prefix_tokens")


def token_counts(docs: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """Per document its bytes, its tokens, and whether it has more than ``limit`` tokens."""
    counted = with_prefix_counts(docs.select("doc_id", "text"), path)
    n_tokens = tokens_of("prefix_tokens").cast("long")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
