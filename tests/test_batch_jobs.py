"""Tests for batch job output, reruns and failure handling."""

import re
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.catalog import QUERIES
from odoflow.functions.rules import NORMAL_RANGES
from odoflow.plans.driving.activity import (
    LoadedDayChangedError,
    load_car_days,
    read_car_days,
)
from odoflow.plans.enrichment.backfill import write_enriched
from odoflow.plans.fleet.changes import merge_changes
from odoflow.plans.fleet.dimensions import (
    generate_cars,
    build_seed_catalogue,
    write_dimension,
)
from odoflow.plans.publishing.sensor_topic import SAMPLE_TIME, generate_sample_events
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.tables import (
    SchemaViolationError,
    WriteError,
    read_table,
    replace_table,
)
from odoflow.specs import load_spec_sql
from tests.support import (
    assert_matches_sql,
    at,
    get_executed_plan,
    collect_sorted_rows,
    write_tables,
)

UUID_PATTERN = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


@pytest.mark.parametrize(
    "row, schema",
    [
        ((1, None), "color_id long, color_name string"),
        (("one", "Red"), "color_id string, color_name string"),
        ((1.5, "Red"), "color_id double, color_name string"),
        ((1,), "color_id long"),
    ],
)
def test_schema_violation_leaves_stored_catalogue_unchanged(
    spark, tmp_path, row, schema
):
    stored = write_dimension(
        build_seed_catalogue(spark, "car_colors"), tmp_path, "car_colors"
    )
    with pytest.raises(SchemaViolationError):
        write_dimension(spark.createDataFrame([row], schema), tmp_path, "car_colors")
    assert stored.count() == 7


def test_write_dimension_overwrites_table_and_prints_preview(spark, tmp_path, capsys):
    write_dimension(generate_cars(spark, 50), tmp_path, "cars")
    assert (
        write_dimension(
            generate_cars(spark, 30), tmp_path, "cars", preview=True
        ).count()
        == 30
    )
    assert len(re.findall(r"^\|10000\d\d", capsys.readouterr().out, re.MULTILINE)) == 20


def test_overwriting_source_dimension_fails_without_data_loss(spark, tmp_path):
    stored = write_dimension(generate_cars(spark, 5), tmp_path / "the fleet", "cars")
    with pytest.raises(WriteError):
        write_dimension(stored, tmp_path / "the fleet", "cars")
    assert read_table(spark, tmp_path / "the fleet", "cars").count() == 5
    assert replace_table(stored, str(tmp_path / "the fleet" / "car")).count() == 5

    single_file_dir = write_tables(tmp_path / "files", cars=[(1, 2, 3, 4)])
    with pytest.raises(WriteError):
        Dimensions.load(spark, single_file_dir).store(single_file_dir)
    assert read_table(spark, single_file_dir, "cars").count() == 1


def test_failed_write_raises_write_error(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(WriteError, match="file/cars"):
        write_dimension(generate_cars(spark, 1), tmp_path / "file", "cars")


def test_generated_cars_are_sequential_uniform_and_deterministic(spark):
    cars = generate_cars(spark, 14_000, seed=1).toPandas()
    assert sorted(cars.car_id) == list(range(1_000_000, 1_014_000))
    assert cars.driver_id.between(100_000_000, 999_999_999).all()
    assert cars.driver_id.mean() == pytest.approx(550_000_000, rel=0.02)
    combination_counts = cars.groupby(["model_id", "color_id"]).size()
    assert list(combination_counts.index) == [
        (m, c) for m in range(1, 8) for c in range(1, 8)
    ]
    assert combination_counts.between(215, 357).all()

    subset = generate_cars(spark, 100, seed=1).toPandas()
    assert subset.equals(cars.head(100))
    assert not subset.equals(generate_cars(spark, 100, seed=2).toPandas())


def test_built_cars_dimension_matches_fleet_size(spark, fleet):
    n_cars = read_table(spark, fleet, "cars").count()
    dimension = QUERIES["cars_dimension_build"](spark, fleet)
    assert collect_sorted_rows(dimension) == collect_sorted_rows(
        generate_cars(spark, n_cars)
    )


def test_generates_one_sample_event_per_car(spark, awkward):
    events = QUERIES["fleet_sample_publish"](spark, awkward)
    assert collect_sorted_rows(events[["car_id"]]) == collect_sorted_rows(
        read_table(spark, awkward, "cars")[["car_id"]]
    )
    for event in events.collect():
        assert UUID_PATTERN.fullmatch(event.event_id)
        assert event.event_time.replace(tzinfo=UTC) == SAMPLE_TIME
        assert None not in tuple(event)


def test_sample_events_span_normal_ranges_and_have_unique_ids(spark):
    cars = generate_cars(spark, 100_000)
    events = generate_sample_events(cars, at()).union(
        generate_sample_events(cars, at(seconds=1))
    )
    bounds = events.agg(
        *(F.struct(F.min(name), F.max(name)) for name in NORMAL_RANGES)
    ).first()
    assert list(map(tuple, bounds)) == list(NORMAL_RANGES.values())
    assert events.select("event_id").distinct().count() == 200_000
    assert abs(events.corr("speed", "rpm")) < 0.02


def test_merge_changes_is_idempotent(spark, awkward, tmp_path):
    path = str(tmp_path / "cars")
    replace_table(read_table(spark, awkward, "cars"), path)
    changes = read_table(spark, awkward, "car_changes")
    is_early = F.col("changed_at") < at(hours=50)
    merge_changes(changes.where(is_early), path)
    merged = merge_changes(changes.where(~is_early), path)
    assert_matches_sql(merged, load_spec_sql("cars_upsert"), awkward)
    assert_matches_sql(
        merge_changes(changes, path), load_spec_sql("cars_upsert"), awkward
    )


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 0, 1, 1)])
def test_merge_changes_is_order_independent(spark, fleet, tmp_path, order):
    path = str(tmp_path / "cars")
    replace_table(read_table(spark, fleet, "cars"), path)
    changes = read_table(spark, fleet, "car_changes")
    for batch_id in order:
        merged = merge_changes(
            changes.where(F.pmod("change_id", F.lit(3)) == batch_id), path
        )
    assert_matches_sql(merged, load_spec_sql("cars_upsert"), fleet)


def test_long_chain_of_driver_changes_forms_one_pool(spark, tmp_path):
    cars = [(car, car, 1, 1) for car in range(300)] + [(1000, None, 1, 1)]
    driver_changes = [(car, car, at(), False, car + 1, 1, 1) for car in range(299)]
    data_dir = write_tables(tmp_path, cars=cars, car_changes=driver_changes)
    pools = collect_sorted_rows(QUERIES["driver_car_pools"](spark, data_dir))
    assert pools == [(car, 0, 300, 300) for car in range(300)] + [(1000, 1000, 1, 0)]


def test_backfill_overwrites_all_existing_partitions(spark, awkward, tmp_path):
    readings = read_table(spark, awkward, "sensor_readings")
    dimensions = Dimensions.load(spark, awkward)
    write_enriched(readings, dimensions, str(tmp_path))
    single_day_readings = readings.where(
        F.col("event_time").between(at(), at(hours=23))
    )
    write_enriched(single_day_readings, dimensions, str(tmp_path))
    assert [path.name for path in Path(tmp_path).glob("event_date=*")] == [
        "event_date=2025-03-09"
    ]


def test_incremental_load_resumes_and_skips_loaded_days(spark, awkward, tmp_path):
    readings = read_table(spark, awkward, "sensor_readings")
    path = str(tmp_path / "days")
    initial_days = load_car_days(
        readings.where(F.col("received_at") < at(days=2)), path
    )
    remaining_days = load_car_days(readings, path)
    assert initial_days and remaining_days and max(initial_days) < min(remaining_days)
    assert load_car_days(readings, path) == []
    assert_matches_sql(
        read_car_days(spark, path), load_spec_sql("car_days_incremental"), awkward
    )


def test_incomplete_day_is_deferred_by_cutoff_or_fails_on_reload(spark, tmp_path):
    rows = [(None, at(), 1, 50, 900, 2, at(hours=3 * n)) for n in range(16)]
    partial_df, complete_df = (
        spark.createDataFrame(rows[:n], schemas.SENSOR_READINGS) for n in (10, 16)
    )
    cutoff_path = str(tmp_path / "patient")
    no_cutoff_path = str(tmp_path / "hasty")

    assert load_car_days(partial_df, cutoff_path, through=at().date()) == [at().date()]
    load_car_days(complete_df, cutoff_path)
    assert read_car_days(spark, cutoff_path).first().n_readings == 16

    load_car_days(partial_df, no_cutoff_path)
    with pytest.raises(LoadedDayChangedError, match="2025-03-10"):
        load_car_days(complete_df, no_cutoff_path)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_fleet):
    plan = get_executed_plan(QUERIES["car_trips"](spark, small_fleet))
    assert "ReadSchema: struct<event_time:timestamp,car_id:bigint,speed:int>" in plan
    assert "PushedFilters: [IsNotNull(" in plan


@pytest.mark.parametrize("name", ["alert_counters_backfill", "stream_alert_counters"])
def test_counters_are_sorted_by_window_start(spark, small_fleet, name):
    window_starts = [
        row.window_start for row in QUERIES[name](spark, small_fleet).collect()
    ]
    assert window_starts and window_starts == sorted(window_starts)


def make_reading(car, minute, speed=60, arrival=None):
    event_time = at(minutes=minute)
    return None, event_time, car, speed, 2000, round(speed / 30), arrival or event_time


def test_fast_clock_report_flags_skew_over_one_minute(spark, tmp_path):
    readings = [make_reading(1, minute, arrival=at()) for minute in (0, 1, 3)]
    readings += [
        make_reading(1, 12, arrival=at(minutes=10)),
        make_reading(2, 1, arrival=at()),
    ]
    report = QUERIES["fast_clock_report"](
        spark, write_tables(tmp_path, sensor_readings=readings)
    )
    assert collect_sorted_rows(report) == [(1, 4, 2, 180.0, at(minutes=10))]


def test_peak_usage_treats_trip_end_as_inclusive(spark, tmp_path):
    minutes_by_car = {
        1: (50, 54, 58, 62),
        2: (40, 44),
        3: (52, 54),
        4: (54,),
        5: (62,),
        6: (70,),
    }
    readings = [
        make_reading(car, minute)
        for car, minutes in minutes_by_car.items()
        for minute in minutes
    ]
    usage = QUERIES["fleet_peak_usage"](
        spark, write_tables(tmp_path, sensor_readings=readings)
    )
    assert collect_sorted_rows(usage) == [
        (at(), 4, 3, at(minutes=54)),
        (at(hours=1), 2, 2, at(minutes=62)),
    ]


def test_alerts_after_driver_change_are_attributed_to_new_driver(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        cars=[(1, 100, 1, 1)],
        car_changes=[
            (1, 1, at(minutes=10), False, 200, 1, 1),
            (2, 1, at(hours=1), True, 0, 1, 1),
        ],
        sensor_readings=[
            make_reading(1, 9),
            make_reading(1, 10, 150),
            make_reading(1, 11),
            make_reading(1, 60, 150),
        ],
    )
    assert collect_sorted_rows(QUERIES["driver_scorecard_as_of"](spark, data_dir)) == [
        (100, 1, 1, 0, 0, 0, 0, 0.0, 2),
        (200, 1, 2, 1, 0, 0, 1, 0.5, 1),
    ]
