"""Spelling variants, compared with all pairs on small vocabularies. All words are made up."""

import random
from collections import Counter

import pytest

from flyby.llm import spelling_variants as sv


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(counts, times=10):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def vocabulary():
    draw, words = random.Random(4), Counter()
    for letters, size in (("ab", 7), ("abcdé", 8), ("xyzÿ", 9), ("pq", 12)):
        for _ in range(90):
            word = "".join(draw.choices(letters, k=size))
            words[word] += draw.choice([2, 3, 40, 500])
            i = draw.randrange(size)
            words[draw.choice([word[:i] + word[i + 1 :], word[:i] + "e" + word[i:], word[:i] + "ñ" + word[i + 1 :]])] += 2
    words |= Counter({"lantern": 900, "lanterm": 60, "lantermm": 5, "aaaaaaa": 3, "aaaaaaaa": 30, "k" * 3000: 2, "k" * 3001: 50})
    return Counter({w: n for w, n in words.items() if len(w) >= 7})


def test_variants_equal_those_of_all_pairs(spark, monkeypatch):
    counts = vocabulary()
    rows = [(w, i) for w, n in counts.items() for i in range(n)] + [(None, 1), ("", 1), ("onlyonce", 1), ("short", 1), ("short", 2)]
    words, expected = spark.createDataFrame(rows, "word string, n int"), all_pairs(counts)
    found = [tuple(r) for r in sv.spelling_variants(words).collect()]
    assert len(found) == len(counts) and set(found) == expected
    assert ("lantermm", "lanterm", "lantern", 5, 1, 60) in expected and sum(r[4] for r in expected) > 500
    monkeypatch.setattr(sv, "SHARED_HALF", 3)  # a common half is split over several tasks
    monkeypatch.setattr(sv, "INDEX_LETTERS", 200)
    assert {tuple(r) for r in sv.spelling_variants(words).collect()} == expected


def test_words_are_runs_of_latin_letters(spark):
    texts = [None, "", "Grün-DÉJÀ vu2Vu", "éa 日本 x_y", "Vu Vu"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = Counter((r.doc_id, r.word) for r in sv.words_of(docs).collect())
    assert found == Counter([(2, "grün"), (2, "dÉjÀ"), (2, "vu"), (2, "vu"), (3, "éa"), (3, "x"), (3, "y"), (4, "vu"), (4, "vu")])
    assert {r.word for r in sv.words_of(docs, least=4).collect()} == {"grün", "dÉjÀ"}
    with pytest.raises(ValueError, match="already present"):
        sv.words_of(docs.withColumnRenamed("doc_id", "Word"))


def test_an_empty_vocabulary_has_no_variants(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    with pytest.raises(ValueError, match="more frequent"):
        sv.spelling_variants(spark.createDataFrame([], "word string"), times=1)
