"""Byte-level BPE encoding and decoding of whole texts.

Merging by rank always gives the one sequence of tokens in which every two neighbours are
*compatible*: encoding their joined bytes gives the same two tokens back.  So a piece of
text is encoded without merging: take the longest token at each position, shorten it until
it is compatible with the token before, and step back where no shorter one is left.  A
position that led nowhere is never tried again, which keeps the work linear.

The tokens that match anywhere in a piece come from one pass of an Aho-Corasick automaton.
It reads characters, so bytes are mapped to the 256 characters of Latin-1.  Verdicts on
neighbouring tokens and encoded pieces are remembered for the life of the Python worker, up to
``MEMO`` entries each; beyond that they are worked out again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flyby.llm.batches import by_size, in_worker, with_columns

#: White space as Unicode defines it; some regular expression engines add control characters.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Splits a text into pieces that are encoded separately.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Entries that a worker remembers in each of its two tables.
MEMO = 1_000_000


class ByteBpe:
    """Encoder and decoder for the ranks of one vocabulary file.

    The file has one token a line: its bytes in base64, a space and its rank, which is its id.
    """

    def __init__(self, path: str, pattern: str = PATTERN) -> None:
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.bytes_of = {int(rank): base64.b64decode(token) for token, rank in pairs}
        self.ranks = {token.decode("latin-1"): rank for rank, token in self.bytes_of.items()}
        self.text_of = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern)
        self.shorter = {rank: self._longest_start(token) for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, (len(token), rank))
        self.automaton.make_automaton()
        self.length = {rank: len(token) for rank, token in self.bytes_of.items()}
        self.compatible: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}

    def _longest_start(self, token: str) -> int | None:
        """The longest other token that ``token`` starts with."""
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def merge(self, piece: str) -> list[int]:
        """Token ids by merging the neighbours of lowest rank again and again; for short strings."""
        parts = list(piece)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.ranks):
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when they stand side by side."""
        verdict = self.merge(self.text_of[left] + self.text_of[right]) == [left, right]
        if len(self.compatible) < MEMO:
            self.compatible[left << 32 | right] = verdict
        return verdict

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, given as Latin-1 characters."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        size, length, verdicts = len(piece), self.length, self.compatible
        longest = [0] * size
        for end, (n, rank) in self.automaton.iter(piece):
            longest[end - n + 1] = rank  # later ends are longer matches
        dead: set[int] = set()
        ids: list[int] = []
        at, token, last = 0, longest[0], -1
        while True:
            end = at + length[token]
            if end not in dead:
                fits = last < 0 or verdicts.get(last << 32 | token)
                if fits or fits is None and self.fits(last, token):
                    ids.append(token)
                    if end == size:
                        return ids
                    at, last, token = end, token, longest[end]
                    continue
            shorter = self.shorter[token]
            while shorter is None:  # nothing fits here: give up this position and the token before it
                dead.add(at)
                ids.pop()
                at -= length[last]
                shorter = self.shorter[last]
                last = ids[-1] if ids else -1
            token = shorter

    def encode_chunk(self, chunk: str) -> bytes:
        """Token ids of a chunk of text as 32-bit integers, remembered by chunk."""
        known = self.pieces.get(chunk)
        if known is None:
            ids = [i for p in self.split.findall(chunk) for i in self.encode_piece(p.encode().decode("latin-1"))]
            known = np.array(ids, "<i4").tobytes()
            if len(self.pieces) < MEMO and len(chunk) < 100:
                self.pieces[chunk] = known
        return known

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text.

        A piece never reaches across the start of a space that a visible character follows, so
        the text is cut there first and most chunks are remembered words.
        """
        if LOOSE_SPACE.search(text):
            chunks = CHUNK_START.split(text)
        else:
            chunks = text.split(" ")
        get, encode = self.pieces.get, self.encode_chunk
        first = encode(chunks[0]) if chunks[0] else b""
        rest = [get(c) or encode(c) for c in map(" ".__add__, chunks[1:])]
        return np.frombuffer(b"".join([first, *rest]), "<i4")

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


#: A space before which text can't be cut by looking for spaces alone.
LOOSE_SPACE = re.compile(rf" (?:[{SPACE}]|\Z)")
CHUNK_START = re.compile(rf" (?=[^{SPACE}])")


def vocabulary(path: str, pattern: str = PATTERN) -> ByteBpe:
    """The encoder for ``path``, loaded once in each Python worker."""
    return in_worker(ByteBpe, path, pattern)


def encode_texts(docs: DataFrame, path: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of every whole text, and with ``decoded`` the bytes read back from them.

    ``path`` is a rank file that every executor can open.  Null and empty texts give no ids and
    no bytes.  Rows are neither moved nor merged, so repeated rows and other columns stay as they
    are; a column that is already called ``ids`` or ``decoded`` raises ``ValueError``.
    """
    added = {ids: T.ArrayType(T.IntegerType(), False)} | ({decoded: T.BinaryType()} if decoded else {})
    schema = with_columns(docs, **added)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in by_size(batches, text, 2 << 20):
            found = [bpe.encode(t or "") for t in batch.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, found)], dtype="i4")
            flat = pa.array(np.concatenate(found), pa.int32())
            columns = [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), flat)]
            if decoded:
                columns.append(pa.array([bpe.decode(x.tolist()) for x in found], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    return docs.mapInArrow(work, schema)


def decode_ids(docs: DataFrame, path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the tokens of ``ids`` stand for; a null list gives no bytes.

    An id that the vocabulary lacks raises ``KeyError``.
    """
    schema = with_columns(docs, **{decoded: T.BinaryType()})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in by_size(batches, ids):
            out = pa.array([bpe.decode(x or ()) for x in batch.column(ids).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, out], [f.name for f in schema])

    return docs.mapInArrow(work, schema)


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the text decoded from them."""
    encoded = encode_texts(docs.select("doc_id", "text"), path, decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
