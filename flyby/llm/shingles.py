"""Sets of word shingles as 64-bit hashes, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from flyby.llm.batches import in_worker

WORDS = 5
#: Bytes of text hashed at once; a longer word is hashed whole.
BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], "u8")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    return tuple(
        np.multiply.accumulate(np.concatenate([np.ones(1, "u8"), np.full(n, b, "u8")])) for b in (_BASE, pow(_BASE, -1, 1 << 64))
    )


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each word, worked out for about ``BLOCK`` bytes at a time."""
    out, word = np.empty(len(starts), "u8"), 0
    while word < len(starts):
        low = starts[word]
        past = max(word + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        block = data[low : ends[past - 1]].astype("u8") + np.uint64(1)
        up, down = in_worker(_powers, max(BLOCK, len(block)))
        so_far = np.concatenate([np.zeros(1, "u8"), np.cumsum(block * up[: len(block)], dtype="u8")])
        a, b = starts[word:past] - low, ends[word:past] - low
        out[word:past] = mixed((so_far[b] - so_far[a]) * down[a] + (b - a).astype("u8"))
        word = past
    return out


def shingle_sets(texts: pa.StringArray, words: int = WORDS) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``words`` words.

    Words lie between the white space characters of ASCII, with A-Z in lower case.  A text with fewer
    words has its whole sequence as the only shingle; one without words, or null, has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = np.zeros(len(data) + 1, bool)  # a text begins here
    first[offsets] = True
    starts = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]]) | inside & first[:-1])
    ends = np.flatnonzero(inside & np.concatenate([~inside[1:], [True]]) | inside & first[1:]) + 1
    word = _word_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    runs = np.zeros(max(len(word) - words + 1, 0), "u8")
    for k in range(words):
        runs += word[k : k + len(runs)] * _PLACES[k % len(_PLACES)]
    runs = mixed(runs)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            found = np.sort(runs[a : b - words + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif b > a:
            out.append(mixed((word[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, "u8"))
    return out
