"""Tests that validate sketch estimates and samples against exact counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from odoflow.catalog import QUERIES
from odoflow.plans.alerts.cars import find_heavy_hitter_cars
from odoflow.plans.alerts.sampling import sample_by_brand_and_day
from odoflow.plans.driving.activity import (
    estimate_distinct_cars,
    build_quarter_hour_sketches,
)
from odoflow.specs import load_spec_sql
from odoflow.streaming.brands import RPM_QUANTILES
from tests.support import at, connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["large_fleet", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_active_cars_is_within_tolerance(spark, data_dir):
    exact_rows = run_reference_query(
        data_dir,
        f"""
        SELECT grain, period_start, count(*), count(DISTINCT car_id),
               count(DISTINCT car_id) FILTER (is_alert)
        FROM (
            SELECT *, unnest(['quarter_hour', 'day', 'all']) AS grain,
                   unnest([time_bucket(INTERVAL 15 MINUTE, event_time), event_time::DATE, NULL])
                       AS period_start
            FROM ({load_spec_sql("utc_readings")}) WHERE car_id IS NOT NULL AND event_time IS NOT NULL
        ) GROUP BY ALL
        """,
    )
    result = QUERIES["approx_active_cars"](spark, data_dir)
    estimates = {row[:2]: row[2:] for row in collect_sorted_rows(result)}
    assert len(estimates) == len(exact_rows)
    for grain, start, n_readings, *car_counts in exact_rows:
        assert estimates[grain, start][0] == n_readings
        assert estimates[grain, start][1:] == pytest.approx(car_counts, rel=0.05)


def test_car_sketches_have_bounded_size_and_error_at_high_cardinality(spark):
    readings = spark.range(600_000).select(
        (F.col("id") % 200_000).alias("car_id"),
        F.timestamp_seconds(F.col("id") / 100).alias("event_time"),
        *(F.lit(0).alias(name) for name in ("speed", "rpm", "gear")),
    )
    sketches = build_quarter_hour_sketches(readings)
    assert sketches.agg(F.max(F.length("active_cars"))).first()[0] < 17_000
    overall = estimate_distinct_cars(sketches).filter("grain = 'all'").first()
    assert overall.active_cars == pytest.approx(200_000, rel=0.03)
    assert overall.alerting_cars == 0


def test_approx_rpm_quantiles_have_bounded_rank_error(spark, data_dir):
    exact_rows = run_reference_query(
        data_dir,
        f"""
        SELECT brand_name, event_time::DATE, list(rpm) FROM ({load_spec_sql("enriched_events")})
        WHERE event_time IS NOT NULL AND rpm IS NOT NULL GROUP BY ALL
        """,
    )
    rpms_by_group = {row[:2]: row[2] for row in exact_rows}
    for row in QUERIES["approx_rpm_quantiles"](spark, data_dir).collect():
        values = rpms_by_group.pop((row.brand_name, row.event_date))
        assert row.n_messages == len(values)
        for name, quantile in RPM_QUANTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.005
            ) * len(values)
    assert not rpms_by_group


def assert_finds_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.car_id: row.estimated_alerts for row in heavy_hitters}
    assert len(estimates) == len(heavy_hitters)
    assert {row.total_alerts for row in heavy_hitters} == {total}
    assert estimates.keys() >= {
        car_id for car_id, count in exact_counts.items() if count >= 0.005 * total
    }
    for car_id, estimate in estimates.items():
        assert (
            exact_counts[car_id]
            >= 0.0025 * total
            >= abs(estimate - exact_counts[car_id])
        )


def test_approx_heavy_alert_cars_finds_heavy_hitters(spark, data_dir):
    alerts_sql = load_spec_sql("alert_events")
    sql = f"SELECT car_id, count(*) FROM ({alerts_sql}) WHERE car_id IS NOT NULL GROUP BY car_id"
    heavy_hitters = QUERIES["approx_heavy_alert_cars"](spark, data_dir).collect()
    assert_finds_heavy_hitters(heavy_hitters, dict(run_reference_query(data_dir, sql)))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    car_id = (
        F.when(bucket < 5, -1)
        .when(bucket < 7, -2)
        .when(bucket < 300, -3)
        .otherwise(F.col("id"))
    )
    heavy_hitters = find_heavy_hitter_cars(
        spark.range(400_000).select(car_id.alias("car_id"))
    ).collect()
    singleton_counts = dict.fromkeys(range(280_000), 1)
    assert_finds_heavy_hitters(
        heavy_hitters, {-1: 2000, -2: 800, -3: 117_200, **singleton_counts}
    )


def test_sample_covers_every_stratum(spark, data_dir):
    strata = run_reference_query(
        data_dir,
        f"""
        SELECT brand_name, event_time::DATE, list(message_id)
        FROM ({load_spec_sql("timed_alerts")}) GROUP BY ALL
        """,
    )
    sample = QUERIES["alert_review_sample"](spark, data_dir).collect()
    assert len(sample) == sum(min(20, len(message_ids)) for *_, message_ids in strata)
    for brand, day, message_ids in strata:
        sampled_rows = [
            row for row in sample if (row.brand_name, row.event_date) == (brand, day)
        ]
        assert sorted(row.draw_no for row in sampled_rows) == list(
            range(1, min(20, len(message_ids)) + 1)
        )
        assert len(
            {row.message_id for row in sampled_rows}.intersection(message_ids)
        ) == len(sampled_rows)
        sizes_and_weights = {(row.stratum_size, row.weight) for row in sampled_rows}
        assert sizes_and_weights == {
            (len(message_ids), len(message_ids) / len(sampled_rows))
        }


def test_sample_is_uniform_and_deterministic_for_a_given_seed(spark):
    alerts = spark.range(20_000).select(
        F.col("id").alias("message_id"),
        F.floor(F.col("id") / 100).cast("string").alias("brand_name"),
        F.lit(at()).alias("event_time"),
    )
    sample = collect_sorted_rows(sample_by_brand_and_day(alerts, seed=1))
    assert sample == collect_sorted_rows(
        sample_by_brand_and_day(alerts.repartition(3), seed=1)
    )
    assert sample != collect_sorted_rows(sample_by_brand_and_day(alerts, seed=2))
    counts_by_decile = Counter(row[3] % 100 // 10 for row in sample)
    assert all(320 < counts_by_decile[decile] < 480 for decile in range(10))
