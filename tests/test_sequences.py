"""Sequence helpers against plain Python, on made-up rows with one hot key and ties of buckets."""

import random

from pyspark.sql import functions as F

from flyby.operators.sequences import next_in_sequence, number_in_order, number_within_key, previous_in_sequence


def _rows():
    # Made up for the test: key 1 holds most rows and spans many buckets; key 3 has a
    # single row; buckets have gaps.
    rnd = random.Random(7)
    rows = []
    order = 0
    for _ in range(3000):
        key = 1 if rnd.random() < 0.7 else rnd.choice([2, 4, 5])
        order += rnd.randint(1, 3)
        rows.append((key, rnd.choice([0, 1, 3, 7, 8]), order, rnd.random()))
    rows.append((3, 5, 10**9, 0.5))
    return rows


def _by_key(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        out.setdefault(r[0], []).append(r)
    return out


def test_previous_and_next(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, b int, o long, v double")
    prev = {(r.k, r.o): (r.prev.v if r.prev else None)
            for r in previous_in_sequence(df, "k", "b", "o", ["v"]).collect()}
    nxt = {(r.k, r.o): (r.next.v if r.next else None)
           for r in next_in_sequence(df, "k", "b", "o", ["v"]).collect()}
    for seq in _by_key(rows).values():
        for i, r in enumerate(seq):
            assert prev[(r[0], r[2])] == (seq[i - 1][3] if i else None)
            assert nxt[(r[0], r[2])] == (seq[i + 1][3] if i + 1 < len(seq) else None)


def test_number_within_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, b int, o long, v double")
    got = {(r.k, r.o): r.n for r in number_within_key(df, "k", "b", "o", "n").collect()}
    for seq in _by_key(rows).values():
        for i, r in enumerate(seq, start=1):
            assert got[(r[0], r[2])] == i


def test_number_in_order_is_dense_and_follows_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, b int, o long, v double")
    out = number_in_order(df, ["k", "b", "o"], "n", F.lit(41)).collect()
    got = {(r.k, r.b, r.o): r.n for r in out}
    want = sorted((r[0], r[1], r[2]) for r in rows)
    assert [got[w] for w in want] == list(range(42, 42 + len(want)))
    empty = number_in_order(df.where("k < 0"), ["k", "o"], "n", 5)
    assert empty.count() == 0
