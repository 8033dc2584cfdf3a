"""Toxicity of documents from the toxicity of their sentences, learnt from document labels.

Multiple-instance learning: a document is a bag of sentences, and it is toxic when at least one
of them is.  A logistic score is given to each sentence, and the document's score is the
noisy-or of them, ``1 - prod(1 - sentence)``.  Only documents have labels; fitting the noisy-or
to them teaches the sentence scores, which then show where the offending sentences are.

Harmless sentences score a little above 0 too, and in a long document this adds up.  How much it is
for a clean sentence, and how much that varies, is measured on documents that the measuring model was
not fitted to.  A document's noisy-or counts only as far as it exceeds what as many clean sentences
add up to, so length alone makes no document toxic.

The features of a sentence are its words in lower case and their first letters, so that inflected
and compound forms count together.  Words and beginnings are counted over the sampled documents;
the ``FEATURES`` that differ most between the classes get a weight.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flyby.llm.batches import by_size, in_worker, with_columns

#: Labelled documents of each class that are fitted on at most, chosen by a hash of their id.
SAMPLE = 4000
FEATURES = 3000
SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"\w+")
#: Words whose weights a task remembers, to look up frequent words once; the others are looked up each time.
REMEMBERED = 100_000
#: Standard deviations by which the sum over clean sentences may exceed its mean.
SPREAD = 2.0
#: Width of the passage from sums that clean sentences explain to those that count in full.
SOFT = 0.3
#: Letters that a word's beginnings have.
STARTS = (4, 6)


def sentence_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence that holds more than white space."""
    spans, start = [], 0
    for end in SENTENCE_END.finditer(text):
        spans.append((start, end.start()))
        start = end.end()
    spans.append((start, len(text)))
    return [(a, b) for a, b in spans if text[a:b].strip()]


def features(sentence: str) -> set[str]:
    """The words of a sentence, and the beginnings of the longer ones marked by a star."""
    words = set(WORD.findall(sentence.lower()))
    return words | {w[:n] + "*" for w in words for n in STARTS if len(w) >= n}


@dataclass(frozen=True)
class SentenceModel:
    """Weights of features, and the score that a sentence without any of them gets.

    ``mean`` and ``deviation`` are those of ``-log(1 - score)`` over the sentences of clean documents.
    """

    weights: dict[str, float]
    bias: float
    mean: float = 0.0
    deviation: float = 0.0

    def words(self) -> tuple[dict[str, float], dict[str, float]]:
        """Weights of whole words, and of beginnings without their star."""
        starts = {k[:-1]: w for k, w in self.weights.items() if k[-1] == "*"}
        return {k: w for k, w in self.weights.items() if k[-1] != "*"}, starts

    def sentence(self, text: str) -> float:
        """Probability that this sentence makes its document toxic."""
        return float(_sigmoid(self.bias + sum(self.weights.get(f, 0.0) for f in features(text))))

    def document(self, total: float, sentences: int) -> float:
        """Score of a document whose sentences' ``-log(1 - score)`` add up to ``total``."""
        if total <= 0:
            return 0.0
        usual = sentences * self.mean + SPREAD * math.sqrt(sentences) * self.deviation
        x = (total - usual) / SOFT + math.log(-math.expm1(-total / SOFT))
        return -math.expm1(-SOFT * (max(x, 0.0) + math.log1p(math.exp(-abs(x)))))  # all of `total` if `usual` is 0


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gain(hits: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How far apart the classes' shares of documents with a feature lie, in standard errors."""
    share = hits / n
    pooled = hits.sum(1) / n.sum()
    return np.abs(share[:, 1] - share[:, 0]) / np.sqrt(pooled * (1 - pooled) * (1 / n).sum() + 1e-9)


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray, steps: int = 300) -> SentenceModel:
    """Fit sentence weights so that the noisy-or of each text's sentences meets its label.

    ``weight`` says how many labelled documents each text stands for.
    """
    n = np.array([max((toxic == k).sum(), 1) for k in (0, 1)], float)
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, toxic.tolist()):
        counts[label].update(features(text))
    names = [f for f, k in (counts[0] + counts[1]).items() if k >= 5]
    hits = np.array([[counts[0][f], counts[1][f]] for f in names], float).reshape(-1, 2)
    names = [names[i] for i in np.argsort(-_gain(hits, n), kind="stable")[:FEATURES]]
    index = {f: i for i, f in enumerate(names)}
    bag, rows, columns, sentences = [], [], [], 0
    for doc, text in enumerate(texts):
        for a, b in sentence_spans(text):
            found = [index[f] for f in features(text[a:b]) if f in index]
            rows += [sentences] * len(found)
            columns += found
            bag.append(doc)
            sentences += 1
    bag, rows, columns = (np.array(x, np.int64) for x in (bag, rows, columns))
    share = float(np.clip(np.average(toxic, weights=weight), 0.001, 0.999)) if len(toxic) else 0.5
    x = np.zeros(len(names) + 1)  # the last is the bias
    x[-1] = np.log(share / max(1, sentences / max(1, len(texts))))
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        score = x[-1] + np.bincount(rows, x[columns], sentences)
        p = _sigmoid(score)
        clean = np.bincount(bag, -np.log1p(-np.minimum(p, 1 - 1e-9)), len(texts))  # -log P(no toxic sentence)
        # Slope of the log-likelihood in `clean`: exp(-c)/(1-exp(-c)) for toxic texts, -1 for others.
        slope = np.where(toxic == 1, 1 / np.expm1(np.clip(clean, 1e-6, 50)), -1.0) * weight / weight.sum()
        each = slope[bag] * p
        gradient = np.append(np.bincount(columns, each[rows], len(names)), each.sum())
        gradient[:-1] -= 1e-5 * x[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        x += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    kept = {f: float(w) for f, w in zip(names, x) if abs(w) > 1e-3}
    return SentenceModel(kept, float(x[-1]))


def clean_sentences(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Mean and standard deviation of ``-log(1 - score)`` over the sentences of clean texts.

    Each half of the texts of either class is scored by a model fitted to the other half.
    """
    half, found = np.where(toxic == 1, np.cumsum(toxic == 1), np.cumsum(toxic == 0)) % 2, []
    for k in (0, 1):
        other = np.flatnonzero(half != k)
        model = fit([texts[i] for i in other], toxic[other], weight[other])
        for i in np.flatnonzero((half == k) & (toxic == 0)):
            found += [model.sentence(texts[i][a:b]) for a, b in sentence_spans(texts[i])]
    each = -np.log1p(-np.array(found or [0.0]))
    return float(each.mean()), float(each.std())


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SentenceModel:
    """Fit the model on at most ``sample`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with a null in either don't count), ``docs``
    has ``doc_id`` and ``text`` (null: empty).  Without labels every sentence scores the same.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.where(F.col("doc_id").isNotNull())
    order = F.xxhash64("doc_id")
    parts = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(sample) for k in (0, 1)]
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = F.broadcast(parts[0].union(parts[1]))  # at most 2 * sample rows of two numbers
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    table = rows.select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    toxic = table.column("toxic").to_numpy().astype(np.int64)
    weight = np.array([totals.get(k, 0) / max((toxic == k).sum(), 1) for k in (0, 1)])[toxic]
    texts = table.column("text").to_pylist()
    model = fit(texts, toxic, weight)
    if len(set(toxic.tolist())) < 2:
        return model
    mean, deviation = clean_sentences(texts, toxic, weight)
    return replace(model, mean=mean, deviation=deviation)


def score_documents(docs: DataFrame, model: SentenceModel, locate: float | None = None) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a document is toxic.

    Whole texts are scored; a null or empty text has no sentence and scores 0.  With ``locate``
    the column ``offending`` lists start and end of the sentences that score at least that much.
    Rows are neither moved nor merged.  A column that already has such a name raises ``ValueError``.
    """
    spans = T.ArrayType(T.ArrayType(T.IntegerType()))
    added = {"score": T.DoubleType()} | ({"offending": spans} if locate is not None else {})
    schema = with_columns(docs, **added)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_worker.cache_clear()  # what earlier steps left in this worker
        whole, starts = model.words()
        weigh: dict[str, tuple] = {}

        def weights(word: str) -> tuple:
            found = [(word, whole[word])] if word in whole else []
            return (*found, *((word[:n] + "*", starts[word[:n]]) for n in STARTS if len(word) >= n and word[:n] in starts))

        plain = float(_sigmoid(model.bias))  # of a sentence without any known feature
        base = math.log1p(-plain)
        for batch in by_size(batches, "text"):
            scores, places = [], []
            for text in batch.column("text").to_pylist():
                clean, offending = 0.0, []
                sentences = sentence_spans(text or "")
                for a, b in sentences:
                    found = {}
                    for word in WORD.findall(text[a:b].lower()):
                        known = weigh.get(word)
                        if known is None:
                            known = weights(word)
                            if len(weigh) < REMEMBERED:
                                weigh[word] = known
                        if known:
                            found.update(known)
                    if found:
                        p = 1 / (1 + math.exp(-min(model.bias + sum(found.values()), 27.0)))
                        clean += math.log1p(-p)
                    else:
                        p = plain
                        clean += base
                    if locate is not None and p >= locate:
                        offending.append([a, b])
                scores.append(model.document(-clean, len(sentences)))
                places.append(offending)
            columns = [*batch.columns, pa.array(scores, pa.float64())]
            if locate is not None:
                columns.append(pa.array(places, pa.list_(pa.list_(pa.int32()))))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    return docs.mapInArrow(work, schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document by a model that never saw a held-out document's label.

    A document is held out when the CRC-32 of its id, as text, leaves 2 when divided by 4.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs, labels.where(~held_out))
    scored = score_documents(docs.select("doc_id", "text"), model)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))
