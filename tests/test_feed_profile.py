"""The field profile against a recursive walk over the decoded documents, and on small documents."""

from datetime import datetime

from flyby.plans.feed_profile import feed_field_profile, feed_field_profile_from
from tests import feed_model as M
from tests.test_feed_queries import case, model_rows, spark_rows


def _walk(value, path, out, top=False):
    """Collect (path, type) of everything inside ``value``; the last of repeated names counts."""
    if isinstance(value, tuple):
        for name, inner in dict(value[1]).items():
            name = "*" if path == "near_earth_objects" else name
            _add(inner, name if top else f"{path}.{name}", out)
    elif isinstance(value, list):
        for inner in value:
            _add(inner, f"{path}[]", out)


def _add(value, path, out):
    kind = "null" if value is None else {tuple: "object", list: "array", str: "string", bool: "boolean"}.get(type(value), "number")
    out.append((path, kind))
    _walk(value, path, out)


def test_profile_equals_a_walk_over_all_documents(spark, case):
    d, responses = case
    seen = {}
    for r in responses:
        doc = M.decode(r["payload"])
        if M.feed_lists(doc) is None:
            continue
        fields = []
        _walk(doc, "", fields, top=True)
        for f in fields:
            seen.setdefault(f, []).append(r)
    want = [
        dict(path=p, json_type=t, occurrences=len(rs), documents=len({r["response_id"] for r in rs}),
             first_fetched_at=min(r["fetched_at"] for r in rs), last_fetched_at=max(r["fetched_at"] for r in rs))
        for (p, t), rs in seen.items()
    ]
    got = feed_field_profile(spark, d)
    assert want and spark_rows(got, got.columns) == model_rows(want, got.columns)


def test_names_types_and_repeats(spark):
    at = datetime(2024, 1, 1)
    # Documents made up for this test.
    payloads = [
        '{"element_count": 1, "near_earth_objects": {"2024-01-01": [{"A b": 1, "A b": "x", "": {"n": null}, "l": [[true], 1e999]}]}}',
        '{"element_count": 0, "near_earth_objects": {}}',
        '{"error": "none of these fields count"}',
        "", "no document", None,
    ]
    rows = spark.createDataFrame([(i, at, p) for i, p in enumerate(payloads)], "response_id long, fetched_at timestamp, payload string")
    got = {(r.path, r.json_type): (r.occurrences, r.documents) for r in feed_field_profile_from(rows).collect()}
    entry = "near_earth_objects.*[]"
    assert got == {
        ("element_count", "number"): (2, 2), ("near_earth_objects", "object"): (2, 2),
        ("near_earth_objects.*", "array"): (1, 1), (entry, "object"): (1, 1), (f"{entry}.A b", "string"): (1, 1),
        (f"{entry}.", "object"): (1, 1), (f"{entry}..n", "null"): (1, 1), (f"{entry}.l", "array"): (1, 1),
        (f"{entry}.l[]", "array"): (1, 1), (f"{entry}.l[][]", "boolean"): (1, 1), (f"{entry}.l[]", "number"): (1, 1),
    }
    assert feed_field_profile_from(rows.where("response_id > 1")).count() == 0
