"""Tests for shuffle behavior, edge cases and duplicate handling in the data quality jobs.

All readings in this module are synthetic.
"""

import re

import pytest

from odoflow.catalog import QUERIES
from tests.support import (
    at,
    sort_rows,
    get_executed_plan,
    collect_sorted_rows,
    count_shuffled_rows,
    write_tables,
)


def make_reading(
    second, speed=50, rpm=2000, gear=2, *, car=1, event_id=None, arrival=0
):
    event_time = None if second is None else at(seconds=second)
    return event_id, event_time, car, speed, rpm, gear, at(seconds=arrival)


# Baseline readings from a healthy car, so a few rows sharing an ID or timestamp don't count as skew.
DRIVE_READINGS = [
    make_reading(5 * n, rpm=1000 + n, car=99, event_id=f"drive-{n}") for n in range(600)
]


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, readings):
        return QUERIES[name](spark, write_tables(tmp_path, sensor_readings=readings))

    return run_query


def test_repeated_event_report_shuffles_once(query):
    assert (
        get_executed_plan(query("repeated_event_report", DRIVE_READINGS)).count(
            "Exchange"
        )
        == 1
    )


def test_skewed_event_id_is_aggregated_before_shuffle(query):
    skewed_rows = [
        make_reading(0, [50, 60, None][n % 3], event_id="flood", arrival=n)
        for n in range(300)
    ]
    report = query("repeated_event_report", DRIVE_READINGS + skewed_rows)
    assert len(DRIVE_READINGS) <= count_shuffled_rows(report) < len(DRIVE_READINGS) + 10
    assert collect_sorted_rows(report) == [("flood", 300, 3, at(), at(seconds=299))]


@pytest.mark.parametrize("others", [[], DRIVE_READINGS])
def test_event_variant_count_is_null_safe(query, others):
    null_fields = dict.fromkeys(["second", "speed", "rpm", "gear", "car"])
    readings = [
        *(make_reading(**null_fields, event_id="blank", arrival=n) for n in (7, 3)),
        *(
            make_reading(**null_fields | {name: 1}, event_id="moved")
            for name in null_fields
        ),
        *(
            make_reading(0, speed, event_id="", arrival=n)
            for n, speed in enumerate([60, None, 60, 50])
        ),
        *(
            make_reading(0, event_id=event_id)
            for event_id in ("a", "a", "A", "a ", None, None)
        ),
    ]
    assert collect_sorted_rows(query("repeated_event_report", readings + others)) == [
        ("", 4, 3, at(), at(seconds=3)),
        ("a", 2, 1, at(), at()),
        ("blank", 2, 1, at(seconds=3), at(seconds=7)),
        ("moved", 5, 5, at(), at()),
    ]


def test_stuck_runs_shuffle_and_sort_once_each_for_time_buckets_and_boundaries(query):
    plan = get_executed_plan(query("stuck_sensor_runs", DRIVE_READINGS))
    assert plan.count("Exchange") == plan.count("Sort [") == 2


def test_single_point_runs_are_filtered_before_aggregation(query):
    pre_aggregation_plan = get_executed_plan(
        query("stuck_sensor_runs", DRIVE_READINGS)
    ).rpartition("Aggregate")[2]
    assert re.search("Filter .*_span_no.*_opens", pre_aggregation_plan)


def test_stuck_runs_deduplicate_skewed_timestamp_before_shuffle(query):
    skewed_rows = [
        make_reading(20, 50 - n % 2, 2000 + n % 2 * n - n % 7) for n in range(300)
    ]
    runs = query(
        "stuck_sensor_runs",
        DRIVE_READINGS + skewed_rows + [make_reading(5 * n) for n in range(4)],
    )
    assert len(DRIVE_READINGS) <= count_shuffled_rows(runs) < len(DRIVE_READINGS) + 30
    assert collect_sorted_rows(runs) == [(1, at(), at(seconds=20), 5, 50, 2000)]


@pytest.mark.parametrize("others", [[], DRIVE_READINGS])
def test_stuck_runs_use_max_complete_reading_per_timestamp(query, others):
    seconds = (-1, 0, 299.999999, 300, 90_000)
    readings = [
        make_reading(second, car=car) for second in seconds for car in (1, 1, 2, None)
    ]
    readings += [
        make_reading(0, 49, 9000),
        make_reading(0, 50, -1),
        make_reading(0, 99, None),
        make_reading(1, None),
    ]
    readings += [make_reading(None), make_reading(300, rpm=2001, car=2)]
    readings += [make_reading(second, car=3) for second in (0, 1, 2, 3, 3)]
    readings += [make_reading(second, 0, car=4) for second in range(5)]
    assert collect_sorted_rows(query("stuck_sensor_runs", readings + others)) == [
        (1, at(seconds=-1), at(seconds=90_000), 5, 50, 2000)
    ]


@pytest.mark.parametrize("step", [1, 60, 75, 300])
def test_single_different_reading_ends_stuck_run(query, step):
    speeds = [50] * 4 + [60] + [50] * 5 + [60] + [50] * 4
    readings = [make_reading(n * step, speed) for n, speed in enumerate(speeds)]
    assert collect_sorted_rows(query("stuck_sensor_runs", readings)) == [
        (1, at(seconds=5 * step), at(seconds=9 * step), 5, 50, 2000)
    ]


def test_forward_fill_shuffles_once_with_only_readings_and_time_bucket(query):
    plan = get_executed_plan(query("fill_missing_measures", DRIVE_READINGS))
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "CASE WHEN" not in plan.partition("Exchange")[2]


def test_forward_fill_deduplicates_skewed_timestamp_before_shuffle(query):
    skewed_rows = [make_reading(599, n, 3000 - n, None) for n in range(300)]
    readings = [
        make_reading(590, gear=4),
        *skewed_rows,
        make_reading(601, None, None, None),
    ]
    baseline_count = count_shuffled_rows(query("fill_missing_measures", DRIVE_READINGS))
    filled = query("fill_missing_measures", DRIVE_READINGS + readings)
    assert baseline_count < count_shuffled_rows(filled) < baseline_count + 10
    assert collect_sorted_rows(filled.filter("car_id = 1")) == [
        (1, at(seconds=590), 50, 2000, 4, 0),
        (1, at(seconds=599), 299, 3000, 4, 1),
        (1, at(seconds=601), 299, 3000, 4, 3),
    ]


@pytest.mark.parametrize("others", [[], DRIVE_READINGS])
def test_forward_fill_uses_max_observed_values_per_timestamp_within_one_minute(
    query, others
):
    same_time_measures = [
        (70, None, None),
        (-15, 3000, None),
        (None, 900, None),
        (None, None, None),
    ]
    readings = [make_reading(570, *measures) for measures in same_time_measures * 2]
    readings += [
        make_reading(560, 99, 9000, 3),
        make_reading(None),
        make_reading(570, car=None),
    ]
    readings += [
        make_reading(second, None, None, None) for second in (620, 630, 630, 630.000001)
    ]
    readings += [make_reading(571, None, None, None, car=2)]
    filled = query("fill_missing_measures", readings + others)
    assert [row for row in collect_sorted_rows(filled) if row[0] != 99] == sort_rows(
        [
            (1, at(seconds=560), 99, 9000, 3, 0),
            (1, at(seconds=570), 70, 3000, 3, 1),
            (1, at(seconds=620), 70, 3000, 3, 3),
            (1, at(seconds=630), 70, 3000, None, 2),
            (1, at(seconds=630.000001), None, None, None, 0),
            (2, at(seconds=571), None, None, None, 0),
        ]
    )
