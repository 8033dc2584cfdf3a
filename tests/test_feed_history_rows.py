"""Rows of the feed-history jobs, of the archive and of a fetched load, against the plain-Python rules."""

import json
import math
import os
import uuid
from collections import Counter
from datetime import datetime, timedelta

import pytest

from flyby.operators.sequences import number_in_order
from flyby.plans import feed_history as H
from flyby.session import run_folder
from flyby.sources.store import create_missing_tables
from tests import feed_model as M
from tests.test_feed_queries import case, model_rows, spark_rows

BLANK = ("", "null", "{}", "[]")


def _empty(payload) -> bool:
    return payload is None or payload.strip() in BLANK


def _stored(spark, d) -> dict:
    return {r.reference_id: r for r in spark.read.parquet(f"{d}/near_earth_objects.parquet").collect()}


def _same(df, want):
    assert spark_rows(df) == model_rows(want, df.columns)


def test_documents_worth_processing_and_their_counts(spark, case):
    d, responses = case
    kept = [r for r in responses if M.decode(r["payload"]) is not M.MISSING and not _empty(r["payload"])]
    _same(H.skip_empty(spark, d), kept)
    want = []
    for r in responses:
        lists = M.feed_lists(M.decode(r["payload"]))
        if lists is not None:
            declared = int(M.obj_get(M.decode(r["payload"]), "element_count"))
            held = sum(len(entries) for _, entries in lists)
            want.append(dict(response_id=r["response_id"], neo_count=declared, occurrences=held, matches=declared == held))
    _same(H.feed_count(spark, d), want)


def test_exploded_entries_and_approaches(spark, case):
    d, responses = case
    entries = []
    for r, key_pos, key, object_pos, e in M.walk(responses):
        ref = M.obj_get(e, "neo_reference_id")
        entries.append(dict(response_id=r["response_id"], date_key=key, key_pos=key_pos, object_pos=object_pos,
                            neo_reference_id=ref if isinstance(ref, str) else None))
    _same(H.explode_feed(spark, d), entries)
    objects = M.valid_objects(responses)
    _same(H.explode_approaches(spark, d), [o | {"approach_pos": i} for o in objects for i in range(len(o["approaches"]))])
    first = [o | {"clean_neo_name": M.clean(o["neo_name"])} for o in objects[:5]]
    _same(H.preview_objects(spark, d), first)


def test_first_sightings(spark, case):
    d, responses = case
    stored, seen = _stored(spark, d), {}
    for o in M.valid_objects(responses):
        seen.setdefault(o["reference_id"], []).append(o)
    _same(H.first_last_seen(spark, d), [
        dict(reference_id=ref, first_fetched_at=found[0]["fetched_at"], last_fetched_at=found[-1]["fetched_at"],
             documents=len({o["response_id"] for o in found}), entries=len(found), stored=ref in stored)
        for ref, found in seen.items()
    ])
    new = [found[0] for ref, found in seen.items() if ref not in stored]
    days = Counter(o["fetched_at"].date() for o in new)
    hazardous = Counter(o["fetched_at"].date() for o in new if o["is_potentially_hazardous"])
    _same(H.new_objects_per_day(spark, d),
          [dict(fetch_date=day, new_objects=n, new_hazardous=hazardous[day]) for day, n in days.items()])


def test_late_documents_and_response_counts(spark, case):
    d, responses = case
    approaches = Counter(a["response_id"] for a in M.valid_approaches(responses))
    late, counts = [], {}
    for r in responses:
        is_feed = M.feed_lists(M.decode(r["payload"])) is not None
        if r["start_date"] is not None and r["fetched_at"].date() - r["start_date"] > timedelta(days=1):
            late.append(r | dict(lag_days=(r["fetched_at"].date() - r["start_date"]).days, is_feed=is_feed,
                                 approaches=approaches[r["response_id"]]))
        group = counts.setdefault((r["fetched_at"].date(), r["http_status"]), [0, 0, 0])
        for i, hit in enumerate((True, is_feed, _empty(r["payload"]))):
            group[i] += hit
    _same(H.late_documents(spark, d), late)
    _same(H.response_status_counts(spark, d), [
        dict(fetch_date=day, http_status=status, responses=n, feed_documents=feeds, empty=empty)
        for (day, status), (n, feeds, empty) in counts.items()
    ])


def test_approaches_keep_the_object_attributes_of_their_entry(spark, case):
    d, responses = case
    objects = {(o["response_id"], o["key_pos"], o["object_pos"]): o for o in M.valid_objects(responses)}
    columns = ["response_id", "key_pos", "object_pos", "approach_pos", "reference_id", "relative_velocity_kms",
               "miss_distance_km", "orbiting_body", "absolute_magnitude_h", "is_potentially_hazardous"]
    want = [a | {"absolute_magnitude_h": objects[a["response_id"], a["key_pos"], a["object_pos"]]["absolute_magnitude_h"]}
            for a in M.valid_approaches(responses)]
    assert spark_rows(H.approaches_at_load_version(spark, d), columns) == model_rows(want, columns)


def test_objects_as_of_an_instant_ignore_later_documents(spark, sf001):
    responses = M.load_responses(sf001)
    cut = responses[len(responses) // 2]["fetched_at"]
    columns = ["reference_id", "neo_name", "absolute_magnitude_h", "is_potentially_hazardous"]
    want = {ref: r.asDict() for ref, r in _stored(spark, sf001).items()}
    for o in M.valid_objects([r for r in responses if r["fetched_at"] <= cut]):
        want[o["reference_id"]] = o | {"neo_name": M.clean(o["neo_name"])}
    got = H.objects_as_of(spark, sf001, cut.isoformat(sep=" "))
    assert spark_rows(got, columns) == model_rows(want.values(), columns)


def _last_of_each_day(responses) -> dict:
    return {r["fetched_at"].date(): r for r in responses if M.is_archivable(r["payload"])}


def test_approaches_are_numbered_without_their_text(spark, sf0001, monkeypatch):
    numbered = []
    monkeypatch.setattr(H.keyed, "number_in_order", lambda df, *a: numbered.append(df.columns) or number_in_order(df, *a))
    assert H.append_approaches(spark, sf0001).count() > 0
    assert numbered and not {"approach", "entry", "neo_name", "nasa_jpl_url"} & set(numbered[0])


def test_distance_error_by_lead_time(spark, case):
    d, responses = case
    reports = M.valid_approaches(responses)
    key = lambda a: (a["reference_id"], a["close_approach_date_epoch"], a["orbiting_body"])
    final = {key(a): a["miss_distance_km"] for a in reports}
    groups = {}
    for a in reports:
        fetched = (a["fetched_at"] - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        days = (a["close_approach_date_epoch"] * 1000 - fetched) // 86_400_000_000
        groups.setdefault(days, []).append((key(a), abs(a["miss_distance_km"] - final[key(a)])))
    _same(H.distance_error_by_lead_time(spark, d), [
        dict(lead_days=days, reports=len(found), approaches=len({k for k, _ in found}),
             off_final=sum(e > 0 for _, e in found), mean_error_km=math.fsum(e for _, e in found) / len(found),
             max_error_km=max(e for _, e in found)) for days, found in groups.items()
    ])


def test_missing_tables_are_created_and_others_kept(spark):
    namespace = f"neo_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{run_folder(spark, 'test-namespace')}'")
    spark.sql(f"CREATE TABLE {namespace}.orbiting_bodies USING parquet AS SELECT 1 AS id, 'Earth' AS body")
    for _ in range(2):
        rows = create_missing_tables(spark, namespace).collect()
        assert Counter((r.table_name, r.table_rows) for r in rows) == {
            ("near_earth_objects", 0): 8, ("close_approaches", 0): 6, ("orbiting_bodies", 1): 2}
        assert ("close_approaches", 3, "close_approach_date_stamp", "TIMESTAMP") in {tuple(r)[:4] for r in rows}
