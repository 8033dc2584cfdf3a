import random

from pyspark.sql import functions as F

from flyby.operators.components import connected_components, linked_components


def test_a_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = linked_components(links)
    assert found.count() == 1000
    assert found.agg(F.min("component"), F.max("component")).first() == (0, 0)


def test_random_graph_equals_a_plain_search(spark):
    draw = random.Random(7)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(5, 5), (None, 3), (4, None)]
    component = {i: i for i in range(300)}
    for _ in range(300):
        for a, b in links:
            if a is not None and b is not None:
                component[a] = component[b] = min(component[a], component[b])
    linked = {x for a, b in links if None not in (a, b) and a != b for x in (a, b)}
    found = linked_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(linked)
    assert {r["node"]: r["component"] for r in found} == {x: component[x] for x in linked}


def test_shared_keys_link_and_empty_input_gives_nothing(spark):
    rows = [(1, "x"), (2, "x"), (2, "y"), (9, "y"), (4, "z"), (None, "x"), (5, None)]
    edges = spark.createDataFrame(rows, "node long, key string")
    assert sorted(map(tuple, connected_components(edges).collect())) == [(1, 1), (2, 1), (9, 1)]
    assert connected_components(edges.where("false")).count() == 0
