"""No task gets a share of the approaches that grows with one object, one body or one time."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flyby.operators import even
from flyby.plans import models, repair, reports, sketches
from flyby.sources.store import _approaches_schema, _objects_schema

START = datetime(2024, 1, 1)
ROWS = 4000


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to broadcast, without merging small partitions."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def _tables(spark, timed=True):
    """One made-up object and all its approaches to one body."""
    objects = spark.createDataFrame([(7, "2024 AA", None, 20.0, 0.1, 0.2, True, False)], _objects_schema())
    rows = [(i, 7, START + timedelta(hours=i // 2) if timed else None, 5.0 + i % 90, 1e5 + 1e4 * i, 1) for i in range(ROWS)]
    return objects, spark.createDataFrame(rows, _approaches_schema()), spark.createDataFrame([(1, "Earth")], "id int, body string")


def _largest_share(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] / df.count()


def test_quantiles_bring_no_group_together(large_tables):
    quantiles = sketches.velocity_quantiles_from(_tables(large_tables)[1])
    plan = quantiles._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "SortAggregate" not in plan
    assert [r.n for r in quantiles.collect()] == [ROWS]


def test_repair_shares_the_approaches_of_an_object(large_tables):
    objects, approaches, bodies = _tables(large_tables)
    kept = repair.kept_approaches(repair.judged_approaches(approaches, objects, bodies), 8)
    assert _largest_share(kept) < 0.5
    assert kept.count() == ROWS // 2


def test_approaches_without_a_time_are_shared(large_tables):
    objects, approaches, bodies = _tables(large_tables, timed=False)
    listed = reports.all_approaches_from(objects, approaches, bodies)
    assert _largest_share(listed) < 0.5
    assert listed.count() == ROWS


def test_clustering_shares_the_approaches_of_an_object(large_tables, monkeypatch):
    monkeypatch.setattr(even, "ROWS_PER_TASK", ROWS // 8)
    objects, approaches, _ = _tables(large_tables)
    clusters = models.approach_clusters_from(objects, approaches, k=2)
    assert _largest_share(clusters) < 0.5
    assert clusters.count() == ROWS
