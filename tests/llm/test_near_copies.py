"""Large groups of near copies, compared with all pairs. All texts are made up."""

import numpy as np

import corpus_pipeline
from flyby.llm import shingle_join


def near_copies(copies, words, draw):
    """Copies of one text with one to four words replaced, so that many pairs lie around the threshold."""
    base = [f"w{i}" for i in range(words)]
    for k in range(copies):
        text = base.copy()
        for place in draw.integers(0, words, 1 + k % 4):
            text[place] = f"x{draw.integers(1 << 40)}"
        yield " ".join(text)


def components(texts):
    """The smallest text that similar texts lead to, from the similarity of all pairs."""
    known, rows, columns = {}, [], []
    for i, text in enumerate(texts):
        words = text.split(" ")
        for shingle in {" ".join(words[j : j + 5]) for j in range(len(words) - 4)}:
            rows.append(i)
            columns.append(known.setdefault(shingle, len(known)))
    held = np.zeros((len(texts), len(known)), "f4")
    held[rows, columns] = 1
    common, size = held @ held.T, held.sum(axis=1)
    linked = 100 * common >= 80 * (size[:, None] + size - common)
    component = np.arange(len(texts))
    while True:
        lower = np.where(linked, component[None], len(texts)).min(axis=1)
        if (lower == component).all():
            return component, linked
        component = lower


def test_a_large_group_gives_fewer_links_than_documents(spark, monkeypatch):
    draw, counts, saved = np.random.default_rng(5), {}, shingle_join.saved

    def counted(df, name):
        df = saved(df, name)
        counts[name] = df.count()
        return df

    monkeypatch.setattr(shingle_join, "saved", counted)
    texts = [*near_copies(1200, 150, draw), *near_copies(300, 90, draw)]
    expected, linked = components(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()}
    assert found == dict(enumerate(expected.tolist()))
    assert linked.sum() > 100 * len(texts) and 2 < len(set(expected.tolist())) < len(texts)
    assert 0 < counts["joining-links"] < 8 * len(texts)  # each of eight tasks joins all documents once at most
    monkeypatch.setattr(shingle_join, "GROUP_ROWS", 500)  # groups are split over tasks
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()}
    assert found == dict(enumerate(expected.tolist()))


def test_copies_of_pages_leave_no_empty_documents(spark):
    page = "\n".join(f"line {i} of a page that was copied" for i in range(6))
    rows = [(1, page), (2, page), (3, page), (4, ""), (5, None), (6, "another\n" + page), (7, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "length(text) AS n_chars")
    kept = corpus_pipeline.cut_repeated_lines(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, page, len(page)), (4, "", 0), (5, None, None), (6, "another", 7), (7, " ", 1)]
