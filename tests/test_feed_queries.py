"""Feed-side queries against the plain-Python model of the feed rules."""

import os
from collections import defaultdict

import pytest

from flyby.plans import feed_history as H
from tests import feed_model as M
from tests.compare import _norm
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def model_rows(rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    d = os.path.join(data_root(), request.param)
    return d, M.load_responses(d)


def test_parse_feed(spark, case):
    d, responses = case
    want = []
    for r in responses:
        doc = M.decode(r["payload"])
        lists = M.feed_lists(doc)
        feed = lists is not None
        want.append(dict(
            response_id=r["response_id"], is_json=doc is not M.MISSING and r["payload"].strip() != "",
            is_feed=feed, element_count=int(M.obj_get(doc, "element_count")) if feed else None,
            date_keys=[k for k, _ in lists] if feed else None,
            occurrences=sum(len(x) for _, x in lists) if feed else None,
        ))
    cols = ["response_id", "is_json", "is_feed", "element_count", "date_keys", "occurrences"]
    assert spark_rows(H.parse_feed(spark, d), cols) == model_rows(want, cols)


def test_validate_objects(spark, case):
    d, responses = case
    want = []
    for r, kp, key, op, e in M.walk(responses):
        reasons = M.object_reasons(e)
        if reasons:
            nid = M.obj_get(e, "neo_reference_id")
            want.append(dict(response_id=r["response_id"], key_pos=kp, object_pos=op,
                             neo_reference_id=nid if isinstance(nid, str) else None, reasons=reasons))
    cols = ["response_id", "key_pos", "object_pos", "neo_reference_id", "reasons"]
    assert spark_rows(H.validate_objects(spark, d), cols) == model_rows(want, cols)


def test_validate_approaches(spark, case):
    d, responses = case
    want = []
    for o in M.valid_objects(responses):
        for ap, a in enumerate(o["approaches"]):
            reasons = M.approach_reasons(a)
            if reasons:
                want.append(dict(response_id=o["response_id"], key_pos=o["key_pos"], object_pos=o["object_pos"],
                                 approach_pos=ap, reference_id=o["reference_id"], reasons=reasons))
    cols = ["response_id", "key_pos", "object_pos", "approach_pos", "reference_id", "reasons"]
    assert spark_rows(H.validate_approaches(spark, d), cols) == model_rows(want, cols)


def test_flatten_objects_and_approaches(spark, case):
    d, responses = case
    ocols = ["response_id", "key_pos", "object_pos", "reference_id", "neo_name", "nasa_jpl_url",
             "absolute_magnitude_h", "estimated_diameter_min_km", "estimated_diameter_max_km",
             "is_potentially_hazardous", "is_sentry_object"]
    assert spark_rows(H.flatten_objects(spark, d), ocols) == model_rows(M.valid_objects(responses), ocols)
    acols = ["response_id", "key_pos", "object_pos", "approach_pos", "reference_id", "close_approach_date_epoch",
             "relative_velocity_kms", "miss_distance_km", "orbiting_body"]
    assert spark_rows(H.flatten_approaches(spark, d), acols) == model_rows(M.valid_approaches(responses), acols)


def test_clean_names_follow_python_regex(spark, case):
    d, responses = case
    names = {o["neo_name"] for o in M.valid_objects(responses)}
    want = [dict(neo_name=n, clean_neo_name=M.clean(n)) for n in names]
    cols = ["neo_name", "clean_neo_name"]
    assert spark_rows(H.clean_names(spark, d), cols) == model_rows(want, cols)


def test_upsert_objects_last_entry_wins(spark, case):
    d, responses = case
    stored = {r.reference_id: r.asDict() for r in spark.read.parquet(f"{d}/near_earth_objects.parquet").collect()}
    for o in M.valid_objects(responses):
        row = {k: o[k] for k in ["reference_id", "nasa_jpl_url", "absolute_magnitude_h", "estimated_diameter_min_km",
                                 "estimated_diameter_max_km", "is_potentially_hazardous", "is_sentry_object"]}
        row["neo_name"] = M.clean(o["neo_name"])
        stored[o["reference_id"]] = row
    cols = ["reference_id", "neo_name", "nasa_jpl_url", "absolute_magnitude_h", "estimated_diameter_min_km",
            "estimated_diameter_max_km", "is_potentially_hazardous", "is_sentry_object"]
    assert spark_rows(H.upsert_objects(spark, d), cols) == model_rows(stored.values(), cols)


def test_latest_feed_approaches_and_revisions(spark, case):
    d, responses = case
    groups = defaultdict(list)
    for a in M.valid_approaches(responses):
        groups[(a["reference_id"], a["close_approach_date_epoch"], a["orbiting_body"])].append(a)
    latest, revised = [], []
    for (ref, ep, body), g in groups.items():
        last = g[-1]
        latest.append(dict(reference_id=ref, close_approach_date_epoch=ep, orbiting_body=body,
                           relative_velocity_kms=last["relative_velocity_kms"],
                           miss_distance_km=last["miss_distance_km"],
                           last_response_id=last["response_id"], occurrences=len(g)))
        pairs = {(x["relative_velocity_kms"], x["miss_distance_km"]) for x in g}
        if len(pairs) > 1:
            revised.append(dict(reference_id=ref, close_approach_date_epoch=ep, orbiting_body=body,
                                documents=len({x["response_id"] for x in g}), versions=len(pairs),
                                first_velocity_kms=g[0]["relative_velocity_kms"],
                                first_miss_distance_km=g[0]["miss_distance_km"],
                                last_velocity_kms=last["relative_velocity_kms"],
                                last_miss_distance_km=last["miss_distance_km"]))
    lcols = ["reference_id", "close_approach_date_epoch", "orbiting_body", "relative_velocity_kms",
             "miss_distance_km", "last_response_id", "occurrences"]
    assert spark_rows(H.latest_feed_approaches(spark, d), lcols) == model_rows(latest, lcols)
    rcols = list(revised[0].keys()) if revised else ["reference_id"]
    assert spark_rows(H.approach_revisions(spark, d), rcols) == model_rows(revised, rcols)


def test_flag_changes(spark, case):
    d, responses = case
    stored = {r.reference_id: r for r in spark.read.parquet(f"{d}/near_earth_objects.parquet").collect()}
    prev = {}
    want = []
    for o in M.valid_objects(responses):
        ref = o["reference_id"]
        if ref not in prev and ref in stored:
            prev[ref] = (stored[ref].is_potentially_hazardous, stored[ref].is_sentry_object)
        cur = (o["is_potentially_hazardous"], o["is_sentry_object"])
        if ref in prev:
            for i, flag in enumerate(["hazardous", "sentry"]):
                if prev[ref][i] is None or prev[ref][i] != cur[i]:
                    want.append(dict(reference_id=ref, response_id=o["response_id"], key_pos=o["key_pos"],
                                     object_pos=o["object_pos"], flag=flag, old_value=prev[ref][i],
                                     new_value=cur[i]))
        prev[ref] = cur
    cols = ["reference_id", "response_id", "key_pos", "object_pos", "flag", "old_value", "new_value"]
    assert spark_rows(H.flag_changes(spark, d), cols) == model_rows(want, cols)


def test_object_versions(spark, case):
    d, responses = case
    attrs = ["neo_name", "nasa_jpl_url", "absolute_magnitude_h", "estimated_diameter_min_km",
             "estimated_diameter_max_km", "is_potentially_hazardous", "is_sentry_object"]
    versions = defaultdict(list)
    for o in M.valid_objects(responses):
        vals = dict({a: o[a] for a in attrs}, neo_name=M.clean(o["neo_name"]))
        seq = versions[o["reference_id"]]
        if not seq or any(seq[-1][a] != vals[a] for a in attrs):
            seq.append(dict(vals, valid_from=o["fetched_at"]))
    want = []
    for ref, seq in versions.items():
        for i, v in enumerate(seq):
            want.append(dict(v, reference_id=ref, version=i + 1,
                             valid_to=seq[i + 1]["valid_from"] if i + 1 < len(seq) else None))
    cols = ["reference_id", "version", *attrs, "valid_from", "valid_to"]
    assert spark_rows(H.object_versions(spark, d), cols) == model_rows(want, cols)


def test_insert_new_bodies_and_append(spark, case):
    d, responses = case
    approaches = M.valid_approaches(responses)
    bodies = {r.body: r.id for r in spark.read.parquet(f"{d}/orbiting_bodies.parquet").collect()}
    got_bodies = {r.body: r.id for r in H.insert_new_bodies(spark, d).collect()}
    new_names = []
    for a in approaches:
        if a["orbiting_body"] not in bodies and a["orbiting_body"] not in new_names:
            new_names.append(a["orbiting_body"])
    for name, i in bodies.items():
        assert got_bodies[name] == i
    new_ids = [got_bodies[n] for n in new_names]
    assert set(got_bodies) == set(bodies) | set(new_names)
    assert new_ids == sorted(new_ids) and len(set(new_ids)) == len(new_ids)
    assert all(i > max(bodies.values()) for i in new_ids)

    stored_max = spark.read.parquet(f"{d}/close_approaches.parquet").agg({"id": "max"}).first()[0]
    appended = [r for r in H.append_approaches(spark, d).collect() if r.id > stored_max]
    appended.sort(key=lambda r: r.id)
    assert len(appended) == len(approaches)
    for r, a in zip(appended, approaches):
        assert r.reference_id == a["reference_id"]
        assert r.orbiting_body == got_bodies[a["orbiting_body"]]
        ms = a["close_approach_date_epoch"]
        secs = ms // 1000 if ms >= 0 else -((-ms) // 1000)
        assert r.close_approach_date_stamp.timestamp() == secs


def _revision_summary_model(responses):
    seqs = defaultdict(list)
    for o in M.valid_objects(responses):
        seqs[o["reference_id"]].append(o)

    def largest(pairs, *fields):
        diffs = [abs(b[f] - a[f]) for a, b in pairs for f in fields if a[f] is not None and b[f] is not None]
        return max(diffs) if diffs else None

    want = []
    for ref, seq in seqs.items():
        pairs = list(zip(seq, seq[1:]))

        def count(*fields):
            return sum(1 for a, b in pairs if any(a[f] != b[f] for f in fields))

        want.append(dict(
            reference_id=ref, entries=len(seq),
            magnitude_revisions=count("absolute_magnitude_h"),
            max_magnitude_change=largest(pairs, "absolute_magnitude_h"),
            diameter_revisions=count("estimated_diameter_min_km", "estimated_diameter_max_km"),
            max_diameter_change_km=largest(pairs, "estimated_diameter_min_km", "estimated_diameter_max_km"),
            hazard_flag_changes=count("is_potentially_hazardous"),
            sentry_flag_changes=count("is_sentry_object"),
        ))
    return want


def test_object_revision_summary(spark, case):
    d, responses = case
    want = _revision_summary_model(responses)
    cols = list(want[0])
    assert spark_rows(H.object_revision_summary(spark, d), cols) == model_rows(want, cols)


def test_object_revision_summary_counts_flag_and_size_revisions(spark, sf001, tmp_path):
    import json
    from datetime import timedelta

    import pyarrow as pa
    import pyarrow.parquet as pq

    entry = None
    for r in M.load_responses(sf001):
        valid = M.valid_objects([r])
        if valid:
            doc = json.loads(r["payload"])
            lists = list(doc["near_earth_objects"].values())
            entry = lists[valid[0]["key_pos"]][valid[0]["object_pos"]]
            break
    # Made up for the test: one real entry re-reported in six documents, two per day,
    # with flags toggled, the magnitude revised and the size revised once;
    # each edit applied to the original entry, so every toggle is followed by a change back.
    edits = [
        {},
        {"is_potentially_hazardous_asteroid": not entry["is_potentially_hazardous_asteroid"]},
        {"is_sentry_object": not entry["is_sentry_object"]},
        {"absolute_magnitude_h": 30.5},
        {"absolute_magnitude_h": 18.25, "is_sentry_object": not entry["is_sentry_object"]},
        {"estimated_diameter": {"kilometers": {"estimated_diameter_min": 0.5, "estimated_diameter_max": 1.75}}},
    ]
    base = M.load_responses(sf001)[0]["fetched_at"]
    rows = []
    for i, edit in enumerate(edits):
        e = dict(entry, **edit)
        if "estimated_diameter" in edit:
            e["estimated_diameter"] = dict(entry["estimated_diameter"], **edit["estimated_diameter"])
        payload = json.dumps({"element_count": 1, "near_earth_objects": {"2030-01-01": [e]}})
        fetched = base + timedelta(hours=12 * i)
        rows.append(dict(response_id=1000 + i, start_date=fetched.date(), fetched_at=fetched,
                         http_status=200, payload=payload))
    table = pa.Table.from_pylist(rows, schema=pa.schema([
        ("response_id", pa.int64()), ("start_date", pa.date32()), ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("http_status", pa.int32()), ("payload", pa.string()),
    ]))
    pq.write_table(table, tmp_path / "feed_responses.parquet")
    responses = M.load_responses(str(tmp_path))
    want = _revision_summary_model(responses)
    assert len(want) == 1 and want[0]["entries"] == 6
    assert want[0]["hazard_flag_changes"] == 2 and want[0]["sentry_flag_changes"] == 4
    assert want[0]["magnitude_revisions"] >= 2 and want[0]["diameter_revisions"] == 1
    cols = list(want[0])
    assert spark_rows(H.object_revision_summary(spark, str(tmp_path)), cols) == model_rows(want, cols)
