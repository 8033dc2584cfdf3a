"""Stored-table queries against their reference SQL, on the regular and the odd tables."""

import os

import pytest

from flyby.operators import quality
from flyby.plans import aggregates, models, repair, reports
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (reports.all_approaches, reports.ALL_APPROACHES_SQL),
    (reports.hazardous_approaches, reports.HAZARDOUS_APPROACHES_SQL),
    (reports.filter_hazardous, reports.FILTER_HAZARDOUS_SQL),
    (reports.object_history, reports.OBJECT_HISTORY_SQL),
    (reports.approaches_to_body, reports.APPROACHES_TO_BODY_SQL),
    (reports.latest_approaches, reports.LATEST_APPROACHES_SQL),
    (reports.closest_of_year, reports.CLOSEST_OF_YEAR_SQL),
    (reports.close_calls, reports.CLOSE_CALLS_SQL),
    (reports.sentry_approaches, reports.SENTRY_APPROACHES_SQL),
    (reports.standardise_units, reports.STANDARDISE_UNITS_SQL),
    (aggregates.approach_stats_by_body, aggregates.APPROACH_STATS_BY_BODY_SQL),
    (aggregates.yearly_approach_counts, aggregates.YEARLY_APPROACH_COUNTS_SQL),
    (aggregates.daily_approach_counts, aggregates.DAILY_APPROACH_COUNTS_SQL),
    (aggregates.busiest_days, aggregates.BUSIEST_DAYS_SQL),
    (aggregates.closest_approach_per_object, aggregates.CLOSEST_APPROACH_PER_OBJECT_SQL),
    (aggregates.next_approach_after, aggregates.NEXT_APPROACH_AFTER_SQL),
    (aggregates.duplicate_approach_groups, aggregates.DUPLICATE_APPROACH_GROUPS_SQL),
    (aggregates.objects_without_approaches, aggregates.OBJECTS_WITHOUT_APPROACHES_SQL),
    (aggregates.top_objects_by_approaches, aggregates.TOP_OBJECTS_BY_APPROACHES_SQL),
    (aggregates.approach_gaps, aggregates.APPROACH_GAPS_SQL),
    (aggregates.velocity_histogram, aggregates.VELOCITY_HISTOGRAM_SQL),
    (aggregates.size_class_counts, aggregates.SIZE_CLASS_COUNTS_SQL),
    (aggregates.rolling_hazard_counts, aggregates.ROLLING_HAZARD_COUNTS_SQL),
    (aggregates.name_collisions, aggregates.NAME_COLLISIONS_SQL),
    (quality.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality.dedupe_approaches, quality.DEDUPE_APPROACHES_SQL),
    (models.approach_energy_ranking, models.APPROACH_ENERGY_RANKING_SQL),
    (models.orbit_hazard_metrics, models.ORBIT_HAZARD_METRICS_SQL),
    (repair.repair_tables, repair.REPAIR_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_reports_ignore_session_time_zone(spark, sf001):
    con = duck(sf001)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(aggregates.daily_approach_counts(spark, sf001), con, aggregates.DAILY_APPROACH_COUNTS_SQL)
        assert_same(reports.closest_of_year(spark, sf001), con, reports.CLOSEST_OF_YEAR_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_all_approaches_sorted_nulls_last(spark, sf001):
    dates = [r.close_approach_date for r in reports.all_approaches(spark, sf001).collect()]
    present = [d for d in dates if d is not None]
    assert present == sorted(present)
    assert all(d is None for d in dates[len(present):])
