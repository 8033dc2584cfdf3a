"""Approximate queries against exact brute-force answers; models against closed forms."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from flyby.operators.components import component_groups
from flyby.plans import models, sketches
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def _approaches(spark, d):
    return spark.read.parquet(f"{d}/close_approaches.parquet").collect()


def _rank_ok(values, v, q, n):
    """``v`` is a value whose rank is within 1 % of n from q n, or, where no value
    can be (ranks are whole numbers), as near as any value gets."""
    def dist(x):
        return abs(sum(1 for y in values if y <= x) - q * n)

    best = min(dist(x) for x in set(values))
    return v in values and dist(v) <= max(0.01 * n, best) + 1e-9


def test_velocity_quantiles_meet_rank_bound(spark, data_dir):
    groups = defaultdict(list)
    for r in _approaches(spark, data_dir):
        if r.relative_velocity_kms is not None and r.orbiting_body is not None:
            groups[r.orbiting_body].append(r.relative_velocity_kms)
    got = {r.orbiting_body: r for r in sketches.velocity_quantiles(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for body, values in groups.items():
        row = got[body]
        assert row.n == len(values)
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert _rank_ok(values, v, q, len(values)), (body, q)


def test_median_miss_distance_meets_rank_bound(spark, data_dir):
    groups = defaultdict(list)
    for r in _approaches(spark, data_dir):
        if r.close_approach_date_stamp is not None and r.miss_distance_km is not None:
            groups[r.close_approach_date_stamp.year].append(r.miss_distance_km)
    got = {r.year: r for r in sketches.miss_distance_median_approx(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for year, values in groups.items():
        assert got[year].n == len(values)
        assert _rank_ok(values, got[year].median_km, 0.5, len(values))


def test_distinct_objects_within_bounds(spark, data_dir):
    rows, objs = Counter(), defaultdict(set)
    for r in _approaches(spark, data_dir):
        if r.close_approach_date_stamp is not None:
            y = r.close_approach_date_stamp.year
            rows[y] += 1
            if r.reference_id is not None:
                objs[y].add(r.reference_id)
    got = {r.year: r for r in sketches.distinct_objects_approx(spark, data_dir).collect()}
    assert set(got) == set(rows)
    for y in rows:
        exact = len(objs[y])
        assert got[y].row_count == rows[y]
        if exact < 100:
            assert got[y].objects == exact
        else:
            assert abs(got[y].objects - exact) <= 0.05 * exact


def test_frequent_objects_within_bounds(spark, data_dir):
    counts = Counter(r.reference_id for r in _approaches(spark, data_dir) if r.reference_id is not None)
    n, share = sum(counts.values()), 0.01
    got = {r.reference_id: r.approaches for r in sketches.frequent_objects_approx(spark, data_dir).collect()}
    for x, c in counts.items():
        if c >= 1.1 * share * n:
            assert x in got
    for x, est in got.items():
        assert counts[x] >= 0.9 * share * n
        assert abs(est - counts[x]) <= 0.1 * share * n


def test_sample_is_bernoulli_per_body(spark, data_dir):
    rows = _approaches(spark, data_dir)
    by_id = {r.id: r for r in rows}
    got = sketches.sample_approaches(spark, data_dir).collect()
    ids = [r.id for r in got]
    assert len(ids) == len(set(ids))
    assert all(r == by_id[r.id] for r in got)
    f = 0.01
    per_body, sampled = Counter(r.orbiting_body for r in rows), Counter(r.orbiting_body for r in got)
    for body, n in per_body.items():
        assert abs(sampled[body] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_diameter_fit_matches_numpy(spark, data_dir):
    objs = spark.read.parquet(f"{data_dir}/near_earth_objects.parquet").collect()
    pts = [(o.absolute_magnitude_h, math.log10(o.estimated_diameter_max_km)) for o in objs
           if o.absolute_magnitude_h is not None and o.estimated_diameter_max_km is not None
           and o.estimated_diameter_max_km > 0]
    x, y = np.array(pts).T
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    got = models.diameter_magnitude_fit(spark, data_dir).first()
    assert got.n == len(pts)
    assert got.slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
    assert got.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)
    assert got.r2 == pytest.approx(r2, rel=1e-6)


def _union_find_groups(edges):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_key = defaultdict(list)
    for node, key in edges:
        if node is not None and key is not None:
            by_key[key].append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            ra, rb = find(nodes[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(set)
    for nodes in by_key.values():
        for n in nodes:
            members[find(n)].add(n)
    out = {}
    for group in members.values():
        if len(group) >= 2:
            for n in group:
                out[n] = (min(group), len(group))
    return out


def test_components_match_union_find_on_chains_and_hubs(spark):
    # Made-up graph: a long chain (needs many rounds), a hub key shared by many nodes,
    # a repeated edge, NULL keys and an isolated node.
    edges = [(i, f"chain{i // 2}" if i % 2 == 0 else f"chain{(i - 1) // 2 + 1}") for i in range(1, 40)]
    edges += [(100 + i, "hub") for i in range(50)] + [(100, "hub"), (200, None), (300, "alone")]
    edges += [(149, "bridge"), (39, "bridge")]
    want = _union_find_groups(edges)
    df = spark.createDataFrame(edges, "node long, key string")
    got = {r.node: (r.group_id, r.group_size) for r in component_groups(df).collect()}
    assert got == want


def test_name_collision_groups_match_union_find(spark, data_dir):
    objs = spark.read.parquet(f"{data_dir}/near_earth_objects.parquet").collect()
    edges = [(o.reference_id, f"name:{o.neo_name}" if o.neo_name is not None else None) for o in objs]
    edges += [(o.reference_id, f"url:{o.nasa_jpl_url}" if o.nasa_jpl_url is not None else None) for o in objs]
    want = _union_find_groups(edges)
    got = {r.reference_id: (r.group_id, r.group_size) for r in models.name_collision_groups(spark, data_dir).collect()}
    assert got == want


def test_hazard_classifier_ranks_held_out_objects(spark, data_dir):
    """Held-out ROC AUC well above chance; the flag is only partly predictable from the
    stored measures, so accuracy alone cannot beat always answering false."""
    scored = models.hazard_classifier(spark, data_dir)
    assert scored.count() == spark.read.parquet(f"{data_dir}/near_earth_objects.parquet").count()
    rows = scored.where("held_out and is_potentially_hazardous is not null").collect()
    pos = [r.probability for r in rows if r.is_potentially_hazardous]
    neg = [r.probability for r in rows if not r.is_potentially_hazardous]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.6


def test_hazard_metrics_of_each_distinct_approach(spark, data_dir):
    objects = defaultdict(list)
    for o in spark.read.parquet(f"{data_dir}/near_earth_objects.parquet").collect():
        objects[o.reference_id].append(o)
    latest = {}
    for a in sorted(_approaches(spark, data_dir), key=lambda a: a.id):
        latest[a.reference_id, a.close_approach_date_stamp, a.orbiting_body] = a
    want = {}
    for (ref, at, body), a in latest.items():
        for o in objects[ref] if ref is not None else []:
            low, high, v, km = o.estimated_diameter_min_km, o.estimated_diameter_max_km, a.relative_velocity_kms, a.miss_distance_km
            metres = None if low is None or high is None else 500 * (low + high)
            # A sphere of 2600 kg/m3; a megaton of TNT is 4.184e15 J.
            energy = None if metres is None or v is None else 2600 * math.pi / 12 * metres**3 * (1000 * v) ** 2 / 4.184e15
            near = None if km is None else km < 7479893.535
            bright = None if o.absolute_magnitude_h is None else o.absolute_magnitude_h <= 22
            both = False if near is False or bright is False else None if near is None or bright is None else True
            want[ref, at, body] = (metres, energy, both)
    got = models.hazard_metrics(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        metres, energy, both = want[r.reference_id, r.close_approach_date_stamp, r.orbiting_body]
        assert r.mean_diameter_m == (metres if metres is None else pytest.approx(metres))
        assert r.impact_energy_mt == (energy if energy is None else pytest.approx(energy))
        assert r.screened_hazardous == both


def test_approach_clusters_hold_all_measured_approaches_near_their_centres(spark, data_dir):
    rows = models.approach_clusters(spark, data_dir).collect()
    bright = {
        o.reference_id for o in spark.read.parquet(f"{data_dir}/near_earth_objects.parquet").collect() if o.absolute_magnitude_h is not None
    }
    measured = [
        a.id for a in _approaches(spark, data_dir)
        if a.reference_id in bright and a.relative_velocity_kms is not None and (a.miss_distance_km or 0) > 0
    ]
    assert sorted(r.id for r in rows) == sorted(measured)
    x = np.array([[math.log10(r.miss_distance_km), r.relative_velocity_kms, r.absolute_magnitude_h] for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    cluster = np.array([r.cluster for r in rows])
    centres = np.array([x[cluster == c].mean(axis=0) for c in np.unique(cluster)])
    nearest = np.unique(cluster)[((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)]
    assert len(centres) == 6 and (nearest == cluster).mean() > 0.97
