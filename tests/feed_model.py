"""A slow, obviously-correct model of the feed rules in plain Python, for tests only.

It decodes each payload with the standard ``json`` module, keeping object keys in text
order, and applies the validation and ordering rules entry by entry.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import duckdb

DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
NAME = re.compile(r"\d{4} [\w]+")


def load_responses(data_dir: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(
        f"SELECT response_id, start_date, fetched_at, http_status, payload "
        f"FROM read_parquet('{data_dir}/feed_responses.parquet')"
    ).fetchall()
    out = []
    for rid, start, fetched, status, payload in rows:
        fetched = fetched.astimezone(timezone.utc).replace(tzinfo=None)
        out.append(dict(response_id=rid, start_date=start, fetched_at=fetched, http_status=status, payload=payload))
    out.sort(key=lambda r: (r["fetched_at"], r["response_id"]))
    return out


class _Missing:
    pass


MISSING = _Missing()


def decode(payload):
    if payload is None:
        return MISSING
    try:
        return json.loads(payload, object_pairs_hook=lambda pairs: ("obj", pairs))
    except ValueError:
        return MISSING


def obj_get(v, *path):
    for p in path:
        if not (isinstance(v, tuple) and v[0] == "obj"):
            return MISSING
        found = MISSING
        for k, x in v[1]:
            if k == p:
                found = x
        v = found
    return v


def is_int(v):
    return (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, float) and v.is_integer())


def is_num(v):
    return (isinstance(v, (int, float)) and not isinstance(v, bool)) or (isinstance(v, str) and bool(DECIMAL.match(v)))


def to_float(v):
    return float(v)


def feed_lists(doc):
    """Date-key lists of a feed document, or None when it is not one."""
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return None
    ec = obj_get(doc, "element_count")
    neo = obj_get(doc, "near_earth_objects")
    if not is_int(ec) or not (isinstance(neo, tuple) and neo[0] == "obj"):
        return None
    if not all(isinstance(x, list) for _, x in neo[1]):
        return None
    return neo[1]


def object_reasons(e):
    checks = {
        "neo_reference_id": (isinstance(obj_get(e, "neo_reference_id"), str)
                             and re.fullmatch(r"[0-9]+", obj_get(e, "neo_reference_id")) is not None)
        or is_int(obj_get(e, "neo_reference_id")),
        "name": isinstance(obj_get(e, "name"), str),
        "nasa_jpl_url": isinstance(obj_get(e, "nasa_jpl_url"), str),
        "absolute_magnitude_h": is_num(obj_get(e, "absolute_magnitude_h")),
        "estimated_diameter_min": is_num(obj_get(e, "estimated_diameter", "kilometers", "estimated_diameter_min")),
        "estimated_diameter_max": is_num(obj_get(e, "estimated_diameter", "kilometers", "estimated_diameter_max")),
        "is_potentially_hazardous_asteroid": isinstance(obj_get(e, "is_potentially_hazardous_asteroid"), bool),
        "is_sentry_object": isinstance(obj_get(e, "is_sentry_object"), bool),
        "close_approach_data": isinstance(obj_get(e, "close_approach_data"), list),
    }
    return sorted(k for k, ok in checks.items() if not ok)


def approach_reasons(a):
    checks = {
        "epoch_date_close_approach": is_int(obj_get(a, "epoch_date_close_approach")),
        "kilometers_per_second": is_num(obj_get(a, "relative_velocity", "kilometers_per_second")),
        "kilometers": is_num(obj_get(a, "miss_distance", "kilometers")),
        "orbiting_body": isinstance(obj_get(a, "orbiting_body"), str),
    }
    return sorted(k for k, ok in checks.items() if not ok)


def clean(name: str) -> str:
    m = NAME.search(name)
    return m.group(0) if m else name


def walk(responses):
    """Yield (response, key_pos, date_key, object_pos, entry) in document order."""
    for r in responses:
        lists = feed_lists(decode(r["payload"]))
        if lists is None:
            continue
        for kp, (key, entries) in enumerate(lists):
            for op, e in enumerate(entries):
                yield r, kp, key, op, e


def valid_objects(responses):
    out = []
    for r, kp, key, op, e in walk(responses):
        if object_reasons(e):
            continue
        out.append(dict(
            response_id=r["response_id"], fetched_at=r["fetched_at"], key_pos=kp, object_pos=op,
            reference_id=int(obj_get(e, "neo_reference_id")),
            neo_name=obj_get(e, "name"), nasa_jpl_url=obj_get(e, "nasa_jpl_url"),
            absolute_magnitude_h=to_float(obj_get(e, "absolute_magnitude_h")),
            estimated_diameter_min_km=to_float(obj_get(e, "estimated_diameter", "kilometers", "estimated_diameter_min")),
            estimated_diameter_max_km=to_float(obj_get(e, "estimated_diameter", "kilometers", "estimated_diameter_max")),
            is_potentially_hazardous=obj_get(e, "is_potentially_hazardous_asteroid"),
            is_sentry_object=obj_get(e, "is_sentry_object"),
            approaches=obj_get(e, "close_approach_data"),
        ))
    return out


def valid_approaches(responses):
    out = []
    for o in valid_objects(responses):
        for ap, a in enumerate(o["approaches"]):
            if approach_reasons(a):
                continue
            out.append(dict(
                response_id=o["response_id"], fetched_at=o["fetched_at"], key_pos=o["key_pos"],
                object_pos=o["object_pos"], approach_pos=ap, reference_id=o["reference_id"],
                close_approach_date_epoch=int(obj_get(a, "epoch_date_close_approach")),
                relative_velocity_kms=to_float(obj_get(a, "relative_velocity", "kilometers_per_second")),
                miss_distance_km=to_float(obj_get(a, "miss_distance", "kilometers")),
                orbiting_body=obj_get(a, "orbiting_body"),
                neo_name=o["neo_name"], is_potentially_hazardous=o["is_potentially_hazardous"],
            ))
    return out


def is_archivable(payload) -> bool:
    doc = decode(payload)
    return isinstance(doc, tuple) and doc[0] == "obj" and len(doc[1]) > 0


def utc_day(ts: datetime):
    return ts.date()
