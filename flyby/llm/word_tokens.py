"""Token ids of whole texts by a word-level BPE tokenizer file, reusing the ids of known words."""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np

from flyby.llm.batches import in_worker

#: Chunks of text whose ids a worker remembers; others are encoded again when they come back.
MEMO = 1_000_000
#: Words handed to the tokenizer as one text.
JOINED = 500


class WordTokenizer:
    """A tokenizer that drops white space, lower-cases, and never merges across a word's end.

    Texts are cut at spaces and line ends.  A chunk of letters, or of letters with one full stop
    or comma behind them, is looked up as a word; everything else goes to the tokenizer as it is.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core for each task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of Latin letters, each of which is one word to the tokenizer too."""
        out: dict[str, bytes] = {}
        groups = [words[i : i + JOINED] for i in range(0, len(words), JOINED)]
        for group, ids in zip(groups, self._ids([" ".join(g) for g in groups])):
            flat = np.array(ids, "<u4")
            ends = np.flatnonzero(self.ends_word[flat]) + 1
            data, start = flat.tobytes(), 0
            for word, end in zip(group, (ends * 4).tolist(), strict=True):
                out[word] = data[start:end]
                start = end
        return out

    def _chunks(self, chunks: Iterable[str]) -> dict[str, bytes]:
        words, others = {}, []
        for c in chunks:
            core = c[:-1] if c[-1] in ".," else c
            if core.isalpha() and max(core) < "Ā":
                words[c] = core.lower()
            else:
                others.append(c)
        marks = {m: np.array(self._ids([m])[0], "<u4").tobytes() for m in ".,"}
        cores = {w: self.known.get(w) for w in words.values()}
        cores |= self._words([w for w, ids in cores.items() if ids is None])
        out = {c: cores[w] + marks.get(c[-1], b"") for c, w in words.items()}
        return out | {c: np.array(ids, "<u4").tobytes() for c, ids in zip(others, self._ids(others))}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens."""
        cut = [t.replace("\n", " ").split(" ") for t in texts]
        found = [list(map(self.known.get, chunks)) for chunks in cut]
        gaps = [i for i, ids in enumerate(found) if None in ids]
        new = self._chunks({c for i in gaps for c, ids in zip(cut[i], found[i]) if ids is None})
        for i in gaps:
            found[i] = [new[c] if ids is None else ids for c, ids in zip(cut[i], found[i])]
        if len(self.known) < MEMO:
            self.known |= new
        return [np.frombuffer(b"".join(ids), "<u4") for ids in found]


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer for ``path``, loaded once in each Python worker."""
    return in_worker(WordTokenizer, path)
