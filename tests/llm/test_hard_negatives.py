"""Hard negatives, compared with scoring all rows on small tables."""

import numpy as np
import pytest

from flyby.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def all_scored(rows, every, k=5):
    """The same by plain sorting of all exact scores."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(np.array([r[1] for r in rows], "f4").astype("f8") * 256).astype("i8")
    out = []
    for i in np.flatnonzero(ids % every == 0):
        score = x @ x[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:k]:
            near = [j for j in order if labels[j] != labels[i] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            out += [tuple(map(int, (ids[i], ids[p], n + 1, ids[j], score[p], score[j]))) for n, j in enumerate(near[:k])]
    return sorted(out)


@pytest.mark.parametrize("size", [16, 64, 70])
def test_rows_equal_those_of_scoring_everything(spark, monkeypatch, size):
    draw = np.random.default_rng(size)
    x = draw.normal(size=(700, size)) / np.sqrt(size)
    x[200:420] = x[3] + draw.normal(size=(220, size)) * 0.02  # a large group of near copies
    x[420:480] = x[5]  # and equal rows, so that ids decide
    x[480] = 0
    rows = [(i, v.astype("f4").tolist(), 0 if i % 3 else int(draw.integers(1, 6)), "x") for i, v in enumerate(x)]
    odd = [
        (700, None, 1, "x"), (800, [None] * size, 1, "x"), (900, [float("nan")] * size, 1, "x"), (1000, rows[0][1], None, "x"),
        (None, rows[0][1], 1, "x"), (1100, [float("inf")] * size, 1, "x"), rows[20], rows[20], rows[300],
    ]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    expected = all_scored(rows, 20)
    assert len(expected) > 300 and sorted(map(tuple, hn.hard_negatives(df, "vec_id % 20 = 0").collect())) == expected
    monkeypatch.setattr(hn, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 10)
    assert sorted(map(tuple, hn.hard_negatives(df, "vec_id % 20 = 0").collect())) == expected


def test_bounds_hold_and_leave_most_rows_out():
    import pyarrow as pa

    x = np.random.default_rng(1).normal(size=(4000, 128)).astype("f8") * 30
    x = np.floor(x).astype("i8")
    table = pa.table({"vec_id": np.arange(4000), "label": np.zeros(4000, "i8"), "vector": pa.array(x.tolist(), pa.list_(pa.int64()))})
    block = hn.Block(pa.Table.from_batches(list(hn._coded(table.to_batches()))))
    scored = 0
    for anchor in x[:40]:
        low, high = block.bounds(anchor, slice(None))
        score = block.vectors @ anchor
        assert (low <= score).all() and (score <= high).all()
        scored += (high >= np.sort(score)[-6]).mean() / 40
    assert scored < 0.3


def test_no_rows_no_negatives(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 20 = 0").count() == 0
    alone = spark.createDataFrame([(0, [1.0] * 4, 1, "x"), (1, [1.0] * 4, 2, "x")], SCHEMA)
    assert hn.hard_negatives(alone, "vec_id = 0").count() == 0
