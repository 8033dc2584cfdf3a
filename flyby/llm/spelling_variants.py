"""Misspelt words and the frequent words they stand for, by search schemes on an FM-index.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Then one
half of a word stands unchanged in the other, at its start or at its end.  So each word is looked for
twice: one half exactly, then onwards across the other half, allowing one error.

The vocabulary is indexed in both directions, because a search goes on from either half.  An index
holds many words, told apart by a delimiter.  All places that continue with the same letters are one
interval of suffix ranks, and adding a letter in front maps it to another interval by counting
letters in the Burrows-Wheeler transform.  The search carries intervals only; a word's own letters
and one other letter at each place decide which survive.

Words go to tasks by their halves, so that no task needs the whole vocabulary, and a half that very
many words share is split over several tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flyby.llm.batches import with_columns
from flyby.llm.saved import saved
from flyby.llm.vectors import into_chunks

#: Letters that an index holds on average, and words that share a half and meet in one index.
INDEX_LETTERS, SHARED_HALF = 500_000, 50_000
#: Words searched for at once inside a task.
SEARCHED = 4_000
LETTERS = "A-Za-zÀ-ÿ"


class Intervals:
    """States of a search: word number, interval of suffix ranks and the place of the next letter."""

    def __init__(self, word: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray) -> None:
        self.word, self.low, self.high, self.at = word, low, high, at

    def __getitem__(self, which: np.ndarray) -> Intervals:
        return Intervals(self.word[which], self.low[which], self.high[which], self.at[which])

    def __add__(self, other: Intervals) -> Intervals:
        return Intervals(*(np.concatenate(both) for both in zip(vars(self).values(), vars(other).values())))


class FmIndex:
    """An index of different words that finds what stands in front of known endings."""

    def __init__(self, words: list[str]) -> None:
        lengths = np.array([len(w) for w in words])
        self.ends = np.cumsum(lengths + 1)  # where the next word's delimiter stands; the text is a ring
        size = self.size = int(self.ends[-1])
        self.starts = self.ends - lengths - 1
        inside = np.ones(size, bool)
        inside[self.starts] = False
        letters, numbers = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), return_inverse=True)
        self.text = np.zeros(size, "i8")  # 0 is the delimiter
        self.text[inside] = numbers + 1
        self.letters = np.arange(1, len(letters) + 1)
        rank, step = self.text, 1
        while True:  # order by 1, 2, 4, … symbols until all suffixes differ
            known, rank = np.unique(rank * size + np.roll(rank, -step), return_inverse=True)
            if len(known) == size:
                break
            step *= 2
        order = np.argsort(rank)
        # Symbols before the suffixes, by symbol and rank: a position here is the rank of the longer suffix.
        self.before = np.sort(self.text[order - 1] * (size + 1) + np.arange(size))
        self.word_at = np.searchsorted(self.starts, order[: len(words)])

    def extended(self, symbol: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Where the bound of an interval moves when ``symbol`` is put in front."""
        return np.searchsorted(self.before, symbol * (self.size + 1) + bound)

    def with_next(self, states: Intervals) -> Intervals:
        """``states`` after their own next letter, without those that end there."""
        symbol = self.text[states.at]
        low, high = self.extended(symbol, states.low), self.extended(symbol, states.high)
        return Intervals(states.word, low, high, states.at - 1)[low < high]

    def with_one_error(self, states: Intervals) -> Intervals:
        """``states`` after one letter that is missing, added or replaced."""
        own = self.text[states.at]
        row, symbol = (a.ravel() for a in np.broadcast_arrays(np.arange(len(own))[:, None], self.letters))
        low, high = self.extended(symbol, states.low[row]), self.extended(symbol, states.high[row])
        found = low < high
        row, symbol = row[found], symbol[found]
        added = Intervals(states.word[row], low[found], high[found], states.at[row])
        replaced = added[(symbol != own[row]) & (own[row] > 0)]
        missing = states[own > 0]
        replaced.at, missing.at = replaced.at - 1, missing.at - 1
        return added + replaced + missing

    def near(self, words: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of word numbers: each of ``words``, and a word that ends like it and is near it.

        ``exact`` says how many last letters of each word are the same in both.
        """
        clean = Intervals(words, np.zeros_like(words), np.full_like(words, len(self.ends)), self.ends[words] - 1)
        waiting, exact = clean, exact.copy()
        parts = []
        while len(waiting.word):
            ready = exact == 0
            parts.append(waiting[ready])
            waiting, exact = waiting[~ready], exact[~ready] - 1
            waiting = self.with_next(waiting)  # the word itself is there, so no state ends
        clean = parts[0]
        for part in parts[1:]:
            clean = clean + part
        found, wrong = [], clean[:0]
        while len(clean.word) or len(wrong.word):
            wrong = wrong + self.with_one_error(clean)
            clean = self.with_next(clean[self.text[clean.at] > 0])
            whole = self.text[wrong.at] == 0
            # An added letter may still come in front of a whole word, so the delimiter is the last step.
            done, wrong = self.with_next(wrong[whole]), self.with_next(wrong[~whole])
            found.append(np.stack([done.word, self.word_at[done.low]]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), "i8")
        return pairs[0], pairs[1]


def _search(table: pa.Table) -> pa.Table:
    """Near words among those of one task, all spelt in the direction in which they are searched."""
    words = table.column("spelt").to_pylist()
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    known, counts = list(number), np.zeros(len(number), "i8")
    at = np.array([number[w] for w in words])
    counts[at] = table.column("n").to_numpy()
    asks = table.column("asks").to_numpy(zero_copy_only=False)
    asked, exact = at[asks], table.column("exact").to_numpy()[asks].astype("i8")
    asked, first = np.unique(asked, return_index=True)  # a word of a split half asks in several chunks
    exact, index, out = exact[first], FmIndex(known), []
    for i in range(0, len(asked), SEARCHED):
        out.append(np.stack(index.near(asked[i : i + SEARCHED], exact[i : i + SEARCHED])))
    a, b = np.concatenate(out, axis=1) if out else np.zeros((2, 0), "i8")
    turned = [w[::-1] for w in known] if table.column("side")[0].as_py() == "start" else known
    names = pa.array(turned, pa.string())
    return pa.table([names.take(pa.array(a)), pa.array(counts[a]), names.take(pa.array(b)), pa.array(counts[b])], ["word", "n", "near", "near_n"])


def _halves() -> Column:
    """Under which halves a word is searched for and found, at its start and at its end.

    A near word is longer or shorter by one letter at most, and so its half may be too.
    """
    size = F.length("word")
    half, odd = F.floor(size / 2).cast("int"), size % 2

    def entry(side: str, exact: Column, asks: bool) -> Column:
        spelt = F.reverse("word") if side == "start" else F.col("word")
        key = F.concat(F.lit(side), F.substring(spelt, size - exact + 1, exact))
        return F.struct(F.lit(side).alias("side"), spelt.alias("spelt"), key.alias("half"), exact.alias("exact"), F.lit(asks).alias("asks"))

    return F.array(
        entry("start", half, True), entry("start", half - 1 + 2 * odd, False),
        entry("end", half + odd, True), entry("end", half + 1 - odd, False),
    )


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of different words, both ways round, that one changed letter turns into each other.

    ``counts`` has each ``word`` of two or more letters once, and its number ``n``.  Returns ``word``, ``n``,
    ``near`` and ``near_n``.
    """
    rows = counts.select("n", F.inline(_halves())).withColumn("posted", F.lit(True))
    letters = rows.agg(F.coalesce(F.sum(F.length("spelt") + 1), F.lit(0))).first()[0]
    rows = into_chunks(rows, ["half"], "asks", "posted", SHARED_HALF, "spelt").drop("posted", "half")
    index = F.pmod(F.xxhash64(F.right("spelt", F.col("exact")), "chunk"), F.lit(letters // INDEX_LETTERS + 1)).alias("index")
    return rows.groupBy("side", index).applyInArrow(_search, "word string, n long, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """For each word with a form, the last one that forms of forms lead to."""
    further = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:  # each form is several times as frequent as the last, so there are few rounds
        roots = roots.join(further, "root", "left")
        roots = saved(roots.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return roots


def words_of(docs: DataFrame, text: str = "text", least: int = 1) -> DataFrame:
    """``docs`` with a row for each ``word`` of Latin letters, as often as it occurs, instead of the text.

    Only A to Z are lower-cased.  Words of fewer than ``least`` letters are left out.  Null texts have no words.
    A column that is already called ``word`` raises ``ValueError``.
    """
    with_columns(docs, word=T.StringType())
    words = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    rows = docs.select(*(c for c in docs.columns if c != text), F.explode(words).alias("word"))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return rows.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), lower).otherwise(F.col("word")))


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Group the spellings of each word around the most frequent one.

    ``words`` has a row for each occurrence of a ``word``; nulls and other columns are left out.  Words of at
    least ``least_letters`` (two or more) that occur ``least_count`` times form the vocabulary.  The ``form`` of a
    word is the most frequent near word, of equals the first in code-point order, if it is at least ``times``
    (more than one) as frequent; else null.  ``root`` is where forms of forms lead, the word itself if it
    has none.  Returns ``word``, ``form``, ``root``, ``n``, its occurrences, ``n_near``, its near words, and ``form_n``.
    """
    if least_letters < 2 or times <= 1:
        raise ValueError("words need two letters, and forms must be more frequent than their variants")
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = saved(counts.where(F.col("n") >= least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(counts).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= times * F.col("n")
    form, form_n = F.when(frequent, F.col("best.form")), F.when(frequent, -F.col("best.order"))
    near = saved(near.select("word", "n_near", form.alias("form"), form_n.alias("form_n")), "near-words")
    found = counts.join(near, "word", "left").join(_roots(near.where("form IS NOT NULL")), "word", "left")
    n_near = F.coalesce("n_near", F.lit(0)).alias("n_near")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", n_near, "form_n")
