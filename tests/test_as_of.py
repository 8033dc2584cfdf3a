"""What was known at a time, compared with a plain search."""

import random
from datetime import datetime, timedelta

from flyby.operators.as_of import as_of_join
from flyby.plans import feed_history as H
from tests import feed_model as M
from tests.test_feed_queries import case, model_rows, spark_rows


def test_rows_equal_a_plain_search_also_for_a_key_that_holds_most_rows(spark):
    draw = random.Random(6)
    keys = [1] * 8 + [2, 3]
    known = [(draw.choice(keys), draw.randrange(300), i, draw.choice([None, i])) for i in range(4000)]
    asked = [(draw.choice([*keys, 4]), draw.randrange(-5, 300), f"r{i}") for i in range(3000)]
    odd = [(None, 5, "no key"), (1, None, "no time"), asked[0], asked[0]]
    a = spark.createDataFrame(asked + odd, "k int, t int, name string")
    b = spark.createDataFrame([*known, (None, 1, -1, 1), (1, None, -2, 2)], "k int, t int, nr int, value int").repartition(7)
    found = as_of_join(a, b, "k", "t", ["nr"], ["nr", "value"], "last")
    want = []
    for k, t, name in asked + odd:
        before = [(u, nr, value) for key, u, nr, value in known if key == k and t is not None and u <= t]
        want.append((k, t, name, max(before, key=lambda x: x[:2])[1:] if before else None))
    assert sorted(((r.k, r.t, r.name, r["last"] and tuple(r["last"])) for r in found.collect()), key=str) == sorted(want, key=str)


def test_attributes_are_those_known_at_the_flyby(spark, case):
    d, responses = case
    entries, stored = {}, {r.reference_id: r for r in spark.read.parquet(f"{d}/near_earth_objects.parquet").collect()}
    for o in M.valid_objects(responses):  # in document order
        entries.setdefault(o["reference_id"], []).append(o)
    fields, want = ("absolute_magnitude_h", "is_potentially_hazardous"), {}
    for a in M.valid_approaches(responses):
        key = a["reference_id"], a["close_approach_date_epoch"], a["orbiting_body"]
        at = datetime(1970, 1, 1) + timedelta(milliseconds=key[1])
        own = entries[key[0]]
        known = next((o for o in reversed(own) if o["fetched_at"] <= at), None)
        then = known or (stored[key[0]].asDict() if key[0] in stored else dict.fromkeys(fields))
        want[key] = dict(
            zip(("reference_id", "close_approach_date_epoch", "orbiting_body"), key), **{f: then[f] for f in fields},
            known_at=known and known["fetched_at"], revised_later=any(then[f] != own[-1][f] for f in fields),
        )
    found = H.attributes_at_flyby(spark, d)
    assert spark_rows(found) == model_rows(list(want.values()), found.columns)
    assert any(w["revised_later"] for w in want.values()) and any(w["known_at"] for w in want.values())
