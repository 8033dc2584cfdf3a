"""Operators on vectors, compared with all pairs on small rows."""

import numpy as np

from flyby.llm import permutation_index, vector_links

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors():
    draw = np.random.default_rng(2)
    x = draw.normal(size=(900, 16))
    x[300:700] = x[5] + draw.normal(size=(400, 16)) * 0.22  # one large group around the threshold
    x[800] = x[801] * 1e-20
    return x.astype("f4")


def odd_rows(n):
    return [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, [None] * 16, 1), (n + 4, [], 1)]


def test_links_equal_all_pairs(spark):
    x = vectors()
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + odd_rows(900)
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    component = np.arange(len(x))
    for _ in range(50):
        component = np.minimum(component, np.where(linked, component[None], len(x)).min(axis=1))
    found = vector_links.link_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas().set_index("vec_id").sort_index()
    assert len(found) == len(rows)
    assert (found["n_links"][:900] == linked.sum(axis=1)).all() and linked.sum() > 1000
    assert (found["component_id"][:900] == component).all()
    assert (found["n_links"][900:] == 0).all() and found["kept"][900:].all()


def test_cells_split_over_tasks_give_the_same_links(spark, monkeypatch):
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors())], SCHEMA)
    whole = vector_links.link_vectors(df).toPandas().sort_values("vec_id").reset_index(drop=True)
    monkeypatch.setattr(vector_links, "CELL_ROWS", 100)
    split = vector_links.link_vectors(df).toPandas().sort_values("vec_id").reset_index(drop=True)
    assert whole.equals(split)


def test_a_vector_goes_only_to_cells_within_its_reach(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_ROWS", 30)
    x = np.random.default_rng(6).normal(size=(900, 16)).astype("f4")
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    blocks = vector_links.Blocks(x.astype("f8"), 0.1, len(x))
    assert vector_links._posted(df, blocks).count() <= 900 * len(blocks.axes) * 8  # of 16 cells or more


def test_rows_of_repeated_or_null_ids_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_ROWS", 20)
    x = np.random.default_rng(7).normal(size=(3, 16)).repeat(30, axis=0).astype("f4")
    x += np.random.default_rng(8).normal(size=x.shape).astype("f4") * 0.05
    ids = [i // 2 for i in range(90)]  # each id twice, with two vectors
    rows = [(i, v.tolist(), 0) for i, v in zip(ids, x)] + [(None, x[0].tolist(), 0)]
    found = vector_links.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 91
    for r in found:
        expected = (None, 0, None, None) if r.vec_id is None else (r.vec_id, 2 * 28, r.vec_id // 15 * 15, r.vec_id % 15 == 0)
        assert tuple(r) == expected


def test_nearest_vectors_are_found_and_exactly_ranked(spark):
    x = vectors()
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + odd_rows(900)
    found = permutation_index.nearest_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", 10).toPandas()
    score = x.astype("f8") @ x.astype("f8").T
    np.fill_diagonal(score, -np.inf)
    hits = 0
    for query, near in found.groupby("query_id"):
        near = near.sort_values("rank")
        assert np.allclose(near["score"], score[query, near["vec_id"]], rtol=1e-12) and near["score"].is_monotonic_decreasing
        hits += len(set(near["vec_id"]) & set(np.argsort(-score[query])[:10]))
    assert found["query_id"].nunique() == 45 and hits >= 0.9 * 450


def test_the_smallest_ids_of_many_equal_vectors_are_nearest(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(6000, 16)).astype("f4")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    equal = np.sort(draw.permutation(6000)[:2500])
    x[equal] = x[equal[0]]
    df = spark.createDataFrame([(i, x[i].tolist(), 0) for i in draw.permutation(6000).tolist()], SCHEMA)
    asking = equal[::500].tolist()
    found = permutation_index.nearest_vectors(df, f"vec_id IN ({', '.join(map(str, asking))})").toPandas()
    for query in asking:
        near = found[found["query_id"] == query].sort_values("rank")["vec_id"].tolist()
        assert near == [i for i in equal.tolist() if i != query][:20]


def test_copies_leave_ordinary_vectors_their_neighbours(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(4000, 16)).astype("f4")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[1000:] = np.repeat(x[1000:1020], 150, axis=0)  # 20 vectors with 150 copies each
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)
    pivots = permutation_index.sample_distinct(df, "embedding", permutation_index.PIVOTS)
    assert len(np.unique(pivots, axis=0)) == permutation_index.PIVOTS
    found = permutation_index.nearest_vectors(df, "vec_id < 1000 AND vec_id % 20 = 0").toPandas()
    score = x.astype("f8") @ x.astype("f8").T
    np.fill_diagonal(score, -np.inf)
    reached = found[found["rank"] == 20].set_index("query_id")["score"]
    assert np.mean([reached[q] >= np.sort(score[q])[-20] - 1e-9 for q in range(0, 1000, 20)]) >= 0.9


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [1.0, 0.1], 0), (2, [0.0, 1.0], 0)], SCHEMA)
    found = permutation_index.nearest_vectors(df, "vec_id = 0").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 1), (2, 2)]
    assert permutation_index.nearest_vectors(df.where("false"), "vec_id = 0").count() == 0
    assert vector_links.link_vectors(df.where("false")).count() == 0
